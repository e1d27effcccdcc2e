"""Stretches in which a text repeats itself word for word, found with string synchronising sets.

A run is a stretch with period q: words q apart are identical. Runs are searched
at scales 1, 2, 4 and so on. At each scale, hashes of short windows choose
positions that depend on the words around them only, so equal surroundings are
chosen alike. Two neighbouring chosen positions with equal surroundings then
propose their distance as a period, and the words themselves decide how far it
holds. Where a text repeats with a far smaller period than the scale, no
position is chosen: the runs found at smaller scales already tell these places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.text import mix, text_blocks

#: A run has at least so many words, and its period fits into it at least so often.
LEAST_WORDS, LEAST_PERIODS = 6, 4
_SEPARATORS = "[ \t-\r]+"
_NEVER = np.uint64((1 << 64) - 1)


def _chosen(windows: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Synchronising positions: the smallest hash of the `scale` + 1 windows from there is that of the first or last.

    Windows inside a known run with a period of at most a quarter of the scale don't count.
    """
    hashes = np.minimum(windows, _NEVER - np.uint64(1))
    start, length, period = runs[(LEAST_PERIODS * runs[:, 2] <= scale) & (runs[:, 1] >= scale)].T
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + length - scale + 1, -1)
    hashes[np.cumsum(edges[:-1]) > 0] = _NEVER
    low, width = hashes, 1
    while width < scale:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    first, last = hashes[:-scale], hashes[scale:]
    low = np.minimum(low[:len(last)], last)
    return np.flatnonzero((low != _NEVER) & ((first == low) | (last == low)))


def _extended(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """The longest run around each place with its proposed period, without those of too few periods."""
    runs = [np.empty((0, 3), np.int64)]
    for period in np.unique(periods).tolist():
        breaks = np.concatenate([[-1], np.flatnonzero(words[period:] != words[:-period]), [len(words) - period]])
        after = np.unique(np.searchsorted(breaks, places[periods == period]))
        start, length = breaks[after - 1] + 1, breaks[after] - breaks[after - 1] - 1 + period
        runs.append(np.stack([start, length, np.full(len(start), period)], 1)[length >= LEAST_PERIODS * period])
    return np.concatenate(runs)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and smallest period of every maximal run of at least four periods, sorted.

    `words` holds one number for each word of many texts; between texts stands
    a number that occurs nowhere else. `longest` is the length of the longest text.
    """
    runs, scale = np.empty((0, 3), np.int64), 1
    windows = mix(words.astype(np.uint64) + np.uint64(1))
    while LEAST_PERIODS * scale <= longest:
        around = mix(windows[:-scale] + mix(windows[scale:] + np.uint64(scale)))
        places = _chosen(windows, scale, runs)
        places = places[np.argsort(around[places], kind="stable")]
        distance = np.diff(places)
        near = np.flatnonzero((np.diff(around[places]) == 0) & (distance >= scale) & (distance < 2 * scale))
        runs = np.concatenate([runs, _extended(words, places[near], distance[near])])
        windows, scale = around, 2 * scale
    return runs[np.lexsort(runs.T[[2, 0]])]


def _runs_and_rest(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without the repetitions, joined by single spaces."""
    split = pc.split_pattern_regex(pc.fill_null(texts, ""), _SEPARATORS)
    parts = split.flatten()
    real = pc.greater(pc.binary_length(parts), 0)
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[
        np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]
    parts = parts.filter(real)
    first = np.concatenate([[0], ends[:-1]])
    codes = parts.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # A number of its own before each text, so that no run goes from one text into the next.
    own = np.insert(codes, first, len(codes) + np.arange(len(first)))
    runs = find_runs(own, int((ends - first).max(initial=0)))
    runs = runs[runs[:, 1] >= LEAST_WORDS]
    text = np.searchsorted(first + np.arange(len(first)), runs[:, 0], side="right") - 1
    runs[:, 0] -= text + 1

    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    rest_ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
    rest = pa.ListArray.from_arrays(pa.array(rest_ends, pa.int32()), parts.filter(pa.array(kept)))
    fields = [runs[:, 0] - first[text], runs[:, 1], runs[:, 2]]
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(first) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"]))
    return listed, pc.binary_join(rest, " ")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """`doc_id`, `runs` and `collapsed` of every row, from its whole text; other columns are ignored.

    A word is a run of characters other than space and the controls tab to
    carriage return. `runs` lists each longest stretch of at least six words and
    four periods by its first word's number, its length and its smallest period,
    in this order. `collapsed` is the text with each run cut to its first period.
    A null or empty text has no runs and collapses to an empty text; repeated
    rows are treated one by one.
    """
    def find(batches):
        for block in text_blocks(batches):
            runs, rest = _runs_and_rest(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), runs, rest], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def repetition_report(docs: DataFrame) -> DataFrame:
    """How often every document repeats itself, its strongest run, and digests of all runs and of the collapsed text.

    The strongest run has the greatest number of periods; of equally strong ones
    the first counts, then the one with the smaller period. A document without
    runs has nulls there. `runs_sha256` is taken over a line `start,length,period`
    for each run.
    """
    strength = F.array_sort("runs", lambda a, b: F.when(
        a["length"] * b["period"] != b["length"] * a["period"],
        F.when(a["length"] * b["period"] > b["length"] * a["period"], -1).otherwise(1)
    ).when(a < b, -1).when(a > b, 1).otherwise(0))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return repeated_stretches(docs).withColumn("top", F.get(strength, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
