"""Similarity join on word n-grams: documents whose shingle sets have a high Jaccard index.

Three exact filters come before any two texts are compared, so no link is lost:

1. Equal sets are one class, represented by its smallest id.
2. Two linked sets of sizes a and b miss at most a small share of each other.
   So among the smallest hashes of each (its probe) a known number must be
   shared. Documents with fewer shared probe hashes can't have a partner.
   The rest fall into blocks, joined by the rarest hashes that partners share.
3. Within a block, shingles are hashed into groups and a document becomes the
   point of its group counts. The sum of coordinate-wise minima bounds the
   overlap of two sets. An R-tree over the points bounds it for whole boxes.

Pairs that survive are verified on their full sets. Blocks of any size are cut
into chunks and compared chunk against chunk, so no task holds a whole block.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.components import connected_components
from lodgeflow.llm.text import shingle_sets, text_blocks
from lodgeflow.session import work_dir

CHUNK_DOCS, CHUNK_SHINGLES = 2048, 1_000_000
LEAF = 32
LEAST_PERCENT = 63


def least_overlap(a, b, percent: int):
    """Smallest overlap of sets of sizes a and b whose Jaccard index reaches `percent` hundredths."""
    return -(-percent * (a + b) // (100 + percent))


class GroupCountTree:
    """R-tree over group-count points; answers which sets may overlap a query enough."""

    def __init__(self, sets: list[np.ndarray], groups: int, percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.points = np.stack([np.bincount((s % np.uint64(groups)).astype(np.int64), minlength=groups)
                                for s in sets]).astype(np.float32)
        self.ones = np.ones(groups, np.float32)  # a product sums rows faster than sum() does
        order = [np.arange(len(sets))]
        while len(order[0]) > LEAF:  # halve along the widest coordinate until boxes are leaves
            order = [half for part in order for half in self._halves(part)]
        self.levels = [order]
        while len(self.levels[0]) > 1:
            below = self.levels[0]
            self.levels.insert(0, [np.concatenate(below[i:i + 8]) for i in range(0, len(below), 8)])
        self.boxes = [(np.stack([self.points[part].max(axis=0) for part in level]),
                       np.array([self.sizes[part].min() for part in level])) for level in self.levels]

    def _halves(self, part: np.ndarray) -> list[np.ndarray]:
        spread = np.column_stack([self.points[part], self.sizes[part]])
        axis = int(np.argmax(spread.max(axis=0) - spread.min(axis=0)))
        part = part[np.argsort(spread[:, axis], kind="stable")]
        return [part[:len(part) // 2], part[len(part) // 2:]]

    def candidates(self, query: int, wanted: np.ndarray) -> np.ndarray:
        """Those `wanted` positions whose overlap bound with the query's point reaches what a link needs."""
        point, size = self.points[query], self.sizes[query]
        nodes = np.array([0])
        for depth, (upper, smallest) in enumerate(self.boxes):
            if depth:
                nodes = np.concatenate([np.arange(8 * n, min(8 * n + 8, len(upper))) for n in nodes])
            bound = np.minimum(upper[nodes], point) @ self.ones
            nodes = nodes[bound >= least_overlap(size, smallest[nodes], self.percent)]
            if not len(nodes):
                return nodes
        near = np.concatenate([self.levels[-1][n] for n in nodes])
        near = near[wanted[near]]
        bound = np.minimum(self.points[near], point) @ self.ones
        return near[bound >= least_overlap(size, self.sizes[near], self.percent)]


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of the first set of its component under verified links."""
    groups = 1 << int(np.clip(np.log2(max(1, np.median([len(s) for s in sets]))), 3, 10))
    tree = GroupCountTree(sets, groups, percent)
    root = np.full(len(sets), -1)
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], queue = first, [first]
        while queue:
            i = queue.pop()
            for j in tree.candidates(i, root < 0):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    root[j] = first
                    queue.append(j)
    return root


def _sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def summarise(batches):
        for block in text_blocks(batches):
            sets = shingle_sets(block.column("text").to_pylist(), width)
            spare = [len(s) * (100 - percent) // 100 for s in sets]  # so many shingles a partner may lack
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                         pa.binary()),
                pa.array([max(1, m) for m in spare], pa.int32()),
                pa.array([s[:m + max(1, m)].view(np.int64) for s, m in zip(sets, spare)], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_id", "shared_least", "probe"])

    return docs.select("doc_id", "text").mapInArrow(
        summarise, "doc_id long, n_shingles long, set_id binary, shared_least int, probe array<long>")


def _blocks(classes: DataFrame) -> DataFrame:
    """`(node, component)` of the classes that may have a partner.

    A partner shares at least `shared_least` of a document's probe hashes. So
    with these ordered from rare to common ones, the rarest that both hold still
    has that many from its own place to the end. Only such hashes join documents
    into a block; passages that many documents quote come last and seldom do.
    """
    probes = classes.select("doc_id", "own.shared_least", F.explode("own.probe").alias("probe"))
    # Counted and joined back rather than ranked in a window, which would put all holders of a hash into one task.
    hubs = (probes.groupBy("probe").agg(F.min("doc_id").alias("hub"), F.count("*").alias("holders")).where("holders > 1")
            .select("probe", "hub", F.floor(F.log2("holders")).cast("int").alias("common")))
    shared = probes.join(hubs, "probe")
    # Hashes of one hub and one class of frequency stay together in the order, so a row for them all is enough.
    shared = shared.groupBy("doc_id", "common", "hub").agg(F.count("*").alias("hits"), F.min("shared_least").alias("least"))
    document = Window.partitionBy("doc_id")
    to_end = document.orderBy("common", "hub").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    joining = (shared.withColumn("rest", F.sum("hits").over(to_end)).withColumn("least", F.min("least").over(document))
               .where("rest >= least").select("doc_id", "common", "hub").checkpoint())
    first = joining.groupBy("common", "hub").agg(F.min("doc_id").alias("first"))
    return connected_components(joining.join(first, ["common", "hub"]).select(F.col("doc_id").alias("src"),
                                                                              F.col("first").alias("dst")))


def _chunks(rows: DataFrame, *keys: str) -> DataFrame:
    """Number of chunks that each group's documents need, so that two chunks fit in a task."""
    return rows.groupBy(*keys).agg(F.ceil(F.greatest(
        F.count("*") / CHUNK_DOCS, F.sum("n_shingles") / CHUNK_SHINGLES)).cast("int").alias("chunks"))


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard index of at least `percent` hundredths on runs of `width` words.

    Reads `doc_id` and `text`; other columns are ignored. Returns one row per
    input row: `doc_id`, `n_shingles` (distinct runs; a shorter text is one run
    of all its words) and `component_id`, the smallest id reachable by links.
    A null text, or one without words, has no runs and is its own component.
    Repeated rows are linked like any equal texts. An empty table gives no rows.
    Below 63 hundredths, two linked texts may share too few probe hashes to meet,
    so a smaller `percent` is refused.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be between {LEAST_PERCENT} and 100")
    work_dir(docs.sparkSession)
    described = _sets(docs, width, percent)
    # Probes are large: they are made once more rather than stored.
    sets = described.select("doc_id", "n_shingles", "set_id").checkpoint()
    classes = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles")).checkpoint()
    # Equal sets have equal probes, so any row of a class can give them. As one column they are shuffled once for all uses.
    members = described.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first(F.struct("shared_least", "probe")).alias("own"))
    blocks = _blocks(members)

    # Linked sets differ little in size: a block too large for a task is first cut into overlapping bands of
    # sizes, each holding two neighbouring steps, then into chunks that are compared pair by pair.
    sized = blocks.join(classes.select(F.col("class_id").alias("node"), "n_shingles"), "node").checkpoint()
    step = F.floor(F.log("n_shingles") / (math.log(100 / percent) * (1 + 1e-9)))
    bands = (sized.join(_chunks(sized, "component"), "component")
             .withColumn("band", F.explode(F.when(F.col("chunks") > 1, F.array(step, step + 1))
                                           .otherwise(F.array(F.lit(-1).cast("long"))))).drop("chunks"))
    placed = (bands.join(_chunks(bands, "component", "band"), ["component", "band"])
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select(F.col("node").alias("doc_id"), "component", "band", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        sets = [s for block in text_blocks(table.to_batches())
                for s in shingle_sets(block.column("text").to_pylist(), width)]
        root = linked_roots([sets[i] for i in order], percent)
        return pa.table({"src": ids[order][root], "dst": ids[order]})

    texts = docs.select("doc_id", "text").join(placed, "doc_id").dropDuplicates(["doc_id", "band", "low", "high"])
    links = texts.groupBy("component", "band", "low", "high").applyInArrow(link, "src long, dst long")
    linked = connected_components(links)

    found = classes.join(linked, classes.class_id == linked.node, "left").select(
        "set_id", F.coalesce("component", "class_id").alias("component_id"))
    return sets.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
