"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit, over
hashed byte trigrams, predicts that bit for a text. The language whose codeword
fits all predicted bits best, weighted by how sure each classifier is, wins; a
few wrong bits don't change it. If the runner-up fits nearly as well, the text
is flagged as ambiguous. If even the best codeword fits worse than for any
labelled text of that length, the text is in none of the languages.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.text import keep_texts, text_blocks

BUCKETS = 1 << 12
UNKNOWN = "und"
#: Labelled texts that one task learns from, about.
TEXTS_PER_TASK = 20_000
#: Letters in lower case; every other ASCII byte counts as a space.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def trigram_profile(texts: list[str | None]) -> np.ndarray:
    """One row per text: square roots of its trigram shares, which have length 1 as a vector."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = _FOLD[np.frombuffer(b"  ".join([b"", *raw, b""]), np.uint8)].astype(np.uint32)
    packed = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    bucket = (packed * np.uint32(2654435761)) >> np.uint32(20)
    keep = data[1:-1] != 32
    out = np.zeros((len(raw), BUCKETS), np.float32)
    at = 1
    for row, text in enumerate(raw):
        part = slice(at, at + len(text))
        at += len(text) + 2
        counts = np.bincount(bucket[part][keep[part]], minlength=BUCKETS)
        out[row] = np.sqrt(counts / max(1, counts.sum()))
    return out


def codewords(classes: int, bits: int = 15, draws: int = 200, seed: int = 3) -> np.ndarray:
    """Codewords of +1 and -1, one row per class, far apart from each other.

    Up to five classes get every way to split them in two; more get the draw
    whose nearest codewords are farthest apart.
    """
    if classes <= 5:
        splits = np.arange(max(1, 2 ** (classes - 1) - 1)) * 2 + 1
        return np.where(splits >> np.arange(classes)[:, None] & 1, 1, -1)
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(draws):
        code = rng.choice([-1, 1], (classes, max(bits, 4 * int(np.ceil(np.log2(classes))))))
        near = ((code[:, None] != code).sum(axis=2) + code.shape[1] * np.eye(classes, dtype=int)).min()
        if near > apart and (abs(code.sum(axis=0)) < classes).all():
            best, apart = code, near
    return best


@dataclass
class LanguageCodes:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    #: Largest loss of the best codeword, by the number of bits of a text's length in bytes.
    limits: np.ndarray | None = None

    @classmethod
    def blank(cls, languages: list[str]) -> LanguageCodes:
        code = codewords(len(languages))
        return cls(languages, code, np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32))

    def learn(self, profiles: np.ndarray, place: np.ndarray, share: np.ndarray, steps: int, rate: float = 20.0) -> None:
        """Fit all bits' logistic classifiers further, by gradient steps with momentum; `place` numbers each text's language."""
        wanted = (self.code[place] > 0).astype(np.float32)
        share = (share / share.sum()).astype(np.float32)[:, None]
        speed, speed_bias = np.zeros_like(self.weights), np.zeros_like(self.bias)
        for _ in range(steps):
            error = (1 / (1 + np.exp(-(profiles @ self.weights + self.bias))) - wanted) * share
            speed = 0.9 * speed - rate * (profiles.T @ error + 1e-5 * self.weights)
            speed_bias = 0.9 * speed_bias - error.sum(axis=0)
            self.weights, self.bias = self.weights + speed, self.bias + speed_bias

    def loss(self, profiles: np.ndarray) -> np.ndarray:
        """How badly each language's codeword fits the predicted bits of each text."""
        margin = profiles @ self.weights + self.bias
        return np.logaddexp(0, -margin[:, None, :] * self.code).sum(axis=2)

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language number, its share of the evidence, and the runner-up's share."""
        loss = self.loss(profiles)
        fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
        fit /= fit.sum(axis=1, keepdims=True)
        ranked = np.sort(fit, axis=1)
        second = ranked[:, -2] if fit.shape[1] > 1 else np.zeros(len(fit))
        return fit.argmax(axis=1), ranked[:, -1], second


def _length_class(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.asarray(sizes, float))[1]


def _halves(block: pa.RecordBatch):
    """Number, profiles, languages and sizes of the texts in each half; a hash deals them, so copies stay together."""
    raw = [t.encode("utf-8", "surrogatepass") for t in block.column("text").to_pylist()]
    dealt = np.array([zlib.crc32(t) & 1 for t in raw])
    profiles, sizes = trigram_profile(block.column("text").to_pylist()), np.array([len(t) for t in raw])
    langs = np.array(block.column("lang").to_pylist(), object)
    for half in np.unique(dealt):
        own = dealt == half
        yield int(half), profiles[own], langs[own], sizes[own]


def _mean_model(group: pa.Table) -> pa.Table:
    """One bit's classifier, as the mean of those from all tasks, weighted by their texts."""
    found = np.stack([np.frombuffer(w.as_py(), np.float32) for w in group.column("weights")])
    mean = np.average(found, axis=0, weights=group.column("texts").to_numpy()).astype(np.float32)
    return group.slice(0, 1).set_column(3, "weights", pa.array([mean.tobytes()], pa.binary()))


def _fit_halves(labelled: DataFrame, rows: dict[str, int]) -> dict[int, LanguageCodes]:
    """A model of each half of the texts, by its number; a half without texts has none.

    Each task learns from its share of the texts, block by block, and the
    classifiers of all tasks are averaged. Texts are dealt and ordered by id, so
    that every task sees all languages and the cluster doesn't change the result.
    """
    blank = LanguageCodes.blank(sorted(rows))
    number = {name: i for i, name in enumerate(blank.languages)}

    def learn(batches):
        models, texts, blocks = {}, {0: 0, 1: 0}, {0: 0, 1: 0}
        for block in text_blocks(batches):
            for half, profiles, langs, _ in _halves(block):
                texts[half], blocks[half] = texts[half] + len(langs), blocks[half] + 1
                share = np.array([1 / rows[x] for x in langs])  # every language weighs the same
                models.setdefault(half, LanguageCodes.blank(blank.languages)).learn(
                    profiles, np.array([number[x] for x in langs]), share, max(5, 100 // blocks[half]))
        for half, model in models.items():
            for bit, weights in enumerate(np.vstack([model.weights, model.bias]).T):
                yield pa.RecordBatch.from_pylist(
                    [{"half": half, "bit": bit, "texts": texts[half], "weights": weights.astype(np.float32).tobytes()}])

    schema = "half long, bit long, texts long, weights binary"
    dealt = labelled.repartition(1 + sum(rows.values()) // TEXTS_PER_TASK, "doc_id").sortWithinPartitions("doc_id", "lang", "text")
    found = dealt.mapInArrow(learn, schema).groupBy("half", "bit").applyInArrow(_mean_model, schema).toArrow().to_pylist()
    models = {}
    for half in {r["half"] for r in found}:
        bits = np.stack([np.frombuffer(r["weights"], np.float32) for r in sorted(found, key=lambda r: r["bit"]) if r["half"] == half])
        models[half] = LanguageCodes(blank.languages, blank.code, bits[:, :-1].T, bits[:, -1])
    return models


def loss_limits(labelled: DataFrame, models: dict[int, LanguageCodes]) -> np.ndarray:
    """Largest best loss among labelled texts of each length or longer, each judged by the model of the other half.

    Short texts fit worse, so they have a wider limit. If a half is empty,
    nothing is known and no limit holds.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def judge(batches):
        worst = np.full(65, -1.0)
        for block in text_blocks(batches):
            for half, profiles, _, sizes in _halves(block):
                other = shared.value.get(1 - half)
                loss = np.full(len(sizes), np.inf) if other is None else other.loss(profiles).min(axis=1)
                np.maximum.at(worst, _length_class(sizes), loss)
        seen = np.flatnonzero(worst >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(worst[seen])], ["length", "loss"])

    found = labelled.mapInArrow(judge, "length long, loss double").groupBy("length").agg(F.max("loss").alias("loss")).collect()
    limits = np.zeros(65)
    limits[[r.length for r in found]] = [r.loss for r in found]
    longest = max(r.length for r in found)
    limits[longest:] = limits[longest]
    return np.maximum.accumulate(limits[::-1])[::-1]


def fit_languages(docs: DataFrame) -> LanguageCodes | None:
    """Learn the non-null `lang` values from every text that has one, and how well such texts fit.

    Texts are read in tasks; only the classifiers and limits reach the driver.
    Returns None when no text has a language.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    rows = {r.lang: r.rows for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")).collect()}
    if not rows:
        return None
    halves = _fit_halves(labelled, rows)
    weights, bias = (np.mean([getattr(m, part) for m in halves.values()], axis=0) for part in ("weights", "bias"))
    first = next(iter(halves.values()))
    return LanguageCodes(first.languages, first.code, weights, bias, loss_limits(labelled, halves))


def identify(model: LanguageCodes | None, texts: list[str | None],
             margin: float = 0.2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and ambiguity of each text."""
    known = np.array([model is not None and has_letter(t) for t in texts], bool)
    names, score, second = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
    if known.any():
        best, top, runner = model.decode(trigram_profile([t for t, k in zip(texts, known) if k]))
        names[known], score[known], second[known] = np.array(model.languages, object)[best], top, runner
    return names, np.clip(score, 0, 1), known & (score - second < margin)


def predict_language(docs: DataFrame, model: LanguageCodes | None) -> DataFrame:
    """`doc_id`, `lang_pred`, `score` (0 to 1) and `ambiguous` of every row, from its whole text.

    A null text, or one without any letter, is `und` with score 0, as is every
    text when there was nothing to learn from. `ambiguous` marks texts whose two
    best languages are nearly as likely. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for block in text_blocks(batches):
            names, score, ambiguous = identify(shared.value, block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(ambiguous)],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean")


def in_known_language(model: LanguageCodes, texts: list[str | None]) -> np.ndarray:
    """Whether each text has a letter and fits a language as well as labelled texts of its length do."""
    best = model.loss(trigram_profile(texts)).min(axis=1)
    sizes = [len((t or "").encode("utf-8", "surrogatepass")) for t in texts]
    return np.array([has_letter(t) for t in texts], bool) & (best <= model.limits[_length_class(sizes)])


def keep_identified(docs: DataFrame, model: LanguageCodes | None) -> DataFrame:
    """Rows, with all their columns, whose text is in one of the languages learned; it takes a model to tell."""
    if model is None:
        raise ValueError("no text has a language, so there is nothing to learn languages from")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, lambda texts: in_known_language(shared.value, texts))
