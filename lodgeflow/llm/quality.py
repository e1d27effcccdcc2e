"""Text-quality classifier: a factorisation machine over hashed words, structure and length.

Every text becomes a sparse vector of hashed distinct words and a few measures
of its structure. A factorisation machine adds to the linear score a low-rank
weight for every pair of features. With the sum-of-squares identity all pairs
together cost one pass over a text's features.

The model is fitted on a bounded sample of labelled rows; scoring reads every
text whole, in the tasks that read the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.text import keep_texts, text_blocks, word_hashes

BUCKETS = 1 << 16
#: Byte classes whose share of a text describes its structure.
CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (9, 11, 12, 13, 32),
    "line": (10,), "stop": tuple(b".,;:'"), "symbol": tuple(b"#$%&*+/<=>@\\^_`|~{}[]()-"), "shout": tuple(b"!?"),
}
BINS = 16
MEASURES = len(CLASSES) + 3


def _measures(raw: bytes, words: int, distinct: int) -> np.ndarray:
    """Each measure of a text as a bin number, so that the machine can learn any curve over it."""
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(1, len(raw))
    shares = [counts[list(codes)].sum() / size for codes in CLASSES.values()]
    shares += [distinct / max(1, words), min(1.0, len(raw) / max(1, words) / 32)]
    bins = [min(BINS - 1, int(np.sqrt(s) * BINS)) for s in shares]
    return np.array([*bins, min(BINS - 1, int(np.log2(size)))]) + BINS * np.arange(MEASURES)


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in a row, and where each text's features start."""
    words, first = word_hashes(texts)
    buckets = (words >> np.uint64(40)).astype(np.int64) % BUCKETS
    index, value, sizes = [], [], []
    for text, a, b in zip(texts, first[:-1], first[1:]):
        own = np.unique(buckets[a:b])
        measured = _measures((text or "").encode("utf-8", "surrogatepass"), b - a, len(own)) + BUCKETS
        index += [own, measured]
        value += [np.full(len(own), 1 / np.sqrt(max(1, len(own)))), np.full(MEASURES, 1 / np.sqrt(MEASURES))]
        sizes.append(len(own) + MEASURES)
    return np.concatenate(index), np.concatenate(value).astype(np.float32), np.cumsum([0, *sizes[:-1]])


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def _sums(self, index, value, start):
        weighted = self.factors[index] * value[:, None]
        total = np.add.reduceat(weighted, start, axis=0)
        own = np.add.reduceat((weighted ** 2).sum(axis=1), start)
        line = np.add.reduceat(self.linear[index] * value, start)
        return weighted, total, self.bias + line + 0.5 * ((total ** 2).sum(axis=1) - own)

    def score(self, index, value, start) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self._sums(index, value, start)[2], -30, 30)))

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8, steps: int = 1200,
            rate: float = 0.1, decay: float = 1e-5, batch: int = 64, seed: int = 7) -> FactorisationMachine:
        """Logistic loss by adaptive gradient steps over small batches."""
        rng = np.random.default_rng(seed)
        width = BUCKETS + BINS * MEASURES
        mean = np.clip(labels.mean(), 0.01, 0.99)
        model = cls(float(np.log(mean / (1 - mean))), np.zeros(width, np.float32),
                    rng.normal(0, 0.05, (width, rank)).astype(np.float32))
        seen_linear, seen_factors = np.full(width, 1e-2, np.float32), np.full((width, rank), 1e-2, np.float32)
        done = 0
        while done < steps:
            order = rng.permutation(len(rows))
            for part in np.array_split(order, max(1, len(order) // batch)):
                done += 1
                index = np.concatenate([rows[i][0] for i in part])
                value = np.concatenate([rows[i][1] for i in part])
                sizes = [len(rows[i][0]) for i in part]
                start = np.cumsum([0, *sizes[:-1]])
                weighted, total, logit = model._sums(index, value, start)
                error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[part]).astype(np.float32) / len(part)
                per_value = np.repeat(error, sizes) * value
                step = per_value[:, None] * (np.repeat(total, sizes, axis=0) - weighted)
                used, where = np.unique(index, return_inverse=True)
                for weights, seen, raw in ((model.linear, seen_linear, per_value), (model.factors, seen_factors, step)):
                    grad = np.zeros((len(used), *raw.shape[1:]), np.float32)
                    np.add.at(grad, where, raw)
                    grad += decay * weights[used]
                    seen[used] += grad ** 2
                    weights[used] -= rate * grad / np.sqrt(seen[used])
                model.bias -= rate * float(error.sum())
        return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> FactorisationMachine:
    """Fit on at most `max_rows` labelled documents, chosen by a hash of their id.

    `labels` holds `doc_id` and `label` (0 or 1; others and nulls are ignored).
    Only the features of the sample reach the driver. Without any labelled text
    the model scores every text 0.5.
    """
    sample = (labels.where("label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))

    def vectors(batches):
        for block in text_blocks(batches):
            index, value, start = features(block.column("text").to_pylist())
            ends = pa.array([*start, len(index)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("label"), pa.ListArray.from_arrays(ends, pa.array(index.astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(value))], ["doc_id", "label", "index", "value"])

    found = (docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "label", "text")
             .mapInArrow(vectors, "doc_id long, label int, index array<int>, value array<float>").toArrow())
    if not found.num_rows:
        return FactorisationMachine(0.0, np.zeros(BUCKETS + BINS * MEASURES, np.float32),
                                    np.zeros((BUCKETS + BINS * MEASURES, 1), np.float32))
    found = found.sort_by("doc_id")  # fitting takes the rows in turn, and partitions must not change the result
    rows = [(i.values.to_numpy(), v.values.to_numpy()) for i, v in zip(found.column("index"), found.column("value"))]
    return FactorisationMachine.fit(rows, found.column("label").to_numpy())


def score_quality(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.3) -> DataFrame:
    """`doc_id`, `score` (0 to 1, higher is better) and `predicted` (1 from `threshold` on) of every row.

    Other columns are ignored. A null text counts as empty; an empty text is
    scored by its structure alone. Equal texts have equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for block in text_blocks(batches):
            scores = shared.value.score(*features(block.column("text").to_pylist())).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def keep_quality(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.3) -> DataFrame:
    """Rows, with all their columns, whose text scores at least `threshold`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, lambda texts: shared.value.score(*features(texts)) >= threshold)
