"""Phrases whose words occur together more often than apart, mined from truncated suffix trees.

Every word begins a suffix of up to four words. Suffixes that start with the same
two words belong to one subtree, and subtrees are put together into groups that
fit the memory of a task. Each group sorts its suffixes, which makes them the
leaves of its subtrees; the count of a phrase is the total of the leaves below it.
Only pairs of words that occur often enough start or continue a suffix.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.text import mix, span_hashes, text_blocks
from lodgeflow.session import work_dir

LONGEST = 4
#: Suffixes in a group, and bits of the filters that tell a task which pairs are frequent.
GROUP_SUFFIXES, FILTER_BITS = 1_000_000, 27
_COPIED = 1 << 13
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BETWEEN_WORDS = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of a UTF-8 buffer from each start to its end, copied a few thousand at a time to save memory."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    copy = np.empty(offsets[-1], np.uint8)
    for a in range(0, len(starts), _COPIED):
        to = offsets[a:a + _COPIED + 1]
        index = np.repeat(starts[a:a + _COPIED] - to[:-1], np.diff(to))
        index += np.arange(to[0], to[-1])
        copy[to[0]:to[-1]] = data[index]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(copy))


class _Words:
    """Lower-case words of a block of texts, one after the other, each with a space behind it."""

    def __init__(self, texts: list[str | None], langs: list[str]):
        raw = [(t or "").encode() for t in texts]
        data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
        gap = _BETWEEN_WORDS[data]
        before = np.concatenate([[True], gap[:-1]])
        starts, ends = np.flatnonzero(before & ~gap), np.flatnonzero(gap & ~before)
        kept = ~gap
        kept[ends] = True
        lower = np.where(gap, np.uint8(32), data + np.uint8(32) * ((data >= 65) & (data <= 90)))
        self.text, self.at = lower[kept], np.concatenate([[0], np.cumsum(ends - starts + 1)])
        self.names = sorted(set(langs))
        of_text = np.searchsorted(self.names, langs)
        self.lang = of_text[np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), starts, side="right")]
        salt = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in self.names], np.uint64)
        self.keys = mix(span_hashes(data, starts, ends) ^ salt[self.lang])
        piece = np.cumsum(_ENDS_PIECE[data])[starts]
        self.pairs = mix(self.keys[:-1] + mix(self.keys[1:]))
        self.paired = piece[1:] == piece[:-1]

    def phrases(self, first: np.ndarray, words: np.ndarray | int) -> pa.Array:
        """Text of `words` words from each word `first` on, with the space behind the last."""
        return _strings(self.text, self.at[first], self.at[first + words])

    def langs_of(self, first: np.ndarray) -> pa.Array:
        return pa.array(self.names, pa.string()).take(pa.array(self.lang[first]))


def _blocks(batches):
    for block in text_blocks(batches):
        words = _Words(block.column("text").to_pylist(), block.column("lang").to_pylist())
        if len(words.keys):
            yield words


def _frequent_words_and_pairs(docs: DataFrame, least: int) -> DataFrame:
    """`lang`, `word`, `pair` (a hash) and `n` of all frequent words and pairs; a row without either counts all words."""
    def count(batches):
        for words in _blocks(batches):
            _, first, n = np.unique(words.keys, return_index=True, return_counts=True)
            pairs, pair_n = np.unique(words.pairs[words.paired], return_counts=True)
            total = np.bincount(words.lang, minlength=len(words.names))
            none = [len(total), len(first), len(pairs)]
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([pa.array(words.names, pa.string()), words.langs_of(first), pa.nulls(none[2], pa.string())]),
                pa.concat_arrays([pa.nulls(none[0], pa.string()), words.phrases(first, 1), pa.nulls(none[2], pa.string())]),
                pa.concat_arrays([pa.nulls(none[0] + none[1], pa.int64()), pa.array(pairs.view(np.int64))]),
                pa.array(np.concatenate([total, n, pair_n]))], ["lang", "word", "pair", "n"])

    rows = docs.mapInArrow(count, "lang string, word string, pair long, n long").groupBy("lang", "word", "pair")
    return rows.agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("word").isNull() & F.col("pair").isNull())


def _filter_of(pairs: DataFrame) -> np.ndarray:
    """Bits that are set for all of the given pairs, and by chance for a few others; always of the same size."""
    bit = F.col("pair").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    parts = pairs.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for part, bits in parts.toLocalIterator():
        found[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _holds(bits: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    bit = pairs & np.uint64((1 << FILTER_BITS) - 1)
    return bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0


def _suffixes(docs: DataFrame, frequent: np.ndarray, hot: np.ndarray, groups: int) -> DataFrame:
    """Suffixes that start with a frequent pair, with the group of their subtree, counted within each block of texts.

    A pair that alone would overfill a group is dealt over further groups,
    numbered from `groups` on, which know only a part of its leaves.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, hot))

    def emit(batches):
        frequent, hot = shared.value
        for number, words in enumerate(_blocks(batches)):
            goes_on = np.append(words.paired & _holds(frequent, words.pairs), [False] * LONGEST)
            first = np.flatnonzero(goes_on)
            length, going = np.full(len(first), 2), np.ones(len(first), bool)
            for more in range(1, LONGEST - 1):
                going &= goes_on[first + more]
                length += going
            keys = words.pairs[first] + length.astype(np.uint64)
            for more in range(2, LONGEST):
                keys = mix(keys + np.where(length > more, words.keys[np.minimum(first + more, len(words.keys) - 1)], np.uint64(0)))
            keys, index, n = np.unique(keys, return_index=True, return_counts=True)
            first, length = first[index], length[index]
            pairs = words.pairs[first]
            spread = np.uint64(groups) + mix(keys + np.uint64(number)) % np.uint64(groups)
            group = np.where(_holds(hot, pairs), spread, mix(pairs) % np.uint64(groups))
            yield pa.RecordBatch.from_arrays(
                [pa.array(group.astype(np.int64)), words.langs_of(first), words.phrases(first, length), pa.array(n)],
                ["group", "lang", "suffix", "n"])

    return docs.mapInArrow(emit, "group long, lang string, suffix string, n long")


def _node_totals(leaves: pa.Table, least: int) -> pa.Table:
    """Phrases of two words and more with their counts, from the sorted suffixes of a group's subtrees."""
    leaves = leaves.sort_by([("lang", "ascending"), ("suffix", "ascending")]).combine_chunks()
    suffix, lang = (leaves.column(c).combine_chunks() for c in ("suffix", "lang"))
    up_to = np.concatenate([[0], np.cumsum(leaves.column("n").to_numpy())])
    offsets = np.frombuffer(suffix.buffers()[1], np.int32)[suffix.offset:suffix.offset + len(suffix) + 1].astype(np.int64)
    data = np.frombuffer(suffix.buffers()[2], np.uint8)
    spaces = np.flatnonzero(data == 32)
    first_space = np.searchsorted(spaces, offsets)
    same_lang = np.concatenate([[False], pc.equal(lang[1:], lang[:-1]).to_numpy(zero_copy_only=False)])
    found = []
    for depth in range(2, LONGEST + 1):
        deep = np.diff(first_space) >= depth
        ends = np.where(deep, spaces[np.minimum(first_space[:-1] + depth - 1, len(spaces) - 1)] + 1, offsets[:-1])
        node = _strings(data, offsets[:-1], ends)
        same = same_lang.copy()
        same[1:] &= pc.equal(node[1:], node[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(~same)
        n = np.diff(up_to[np.append(starts, len(node))])
        kept = deep[starts] & (n >= least)
        rows = pa.array(starts[kept])
        found.append(pa.table({"lang": lang.take(rows), "phrase": node.take(rows), "n": n[kept]}))
    return pa.concat_tables(found)


def phrase_counts(docs: DataFrame, least: int = 30, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of one to four words that occur `least` times in a language, and all words of each.

    Returns tables (`lang`, `phrase`, `n`) and (`lang`, `n`). Both are read from checkpoints.
    """
    work_dir(docs.sparkSession)
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = _frequent_words_and_pairs(docs, least).checkpoint()
    pairs = counted.where("pair IS NOT NULL")
    groups = 1 + (pairs.agg(F.sum("n")).first()[0] or 0) // group_suffixes
    suffixes = _suffixes(docs, _filter_of(pairs), _filter_of(pairs.where(F.col("n") > group_suffixes)), groups)

    def subtree(key, leaves):
        return _node_totals(leaves, least if key[0].as_py() < groups else 1)

    phrases = (suffixes.groupBy("group").applyInArrow(subtree, "lang string, phrase string, n long")
               .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    words = counted.where("word IS NOT NULL").select("lang", F.col("word").alias("phrase"), "n")
    phrases = phrases.union(words).withColumn("phrase", F.expr("left(phrase, length(phrase) - 1)"))
    return phrases.checkpoint(), counted.where("word IS NULL AND pair IS NULL").select("lang", "n")


def _wide(count: str) -> Column:
    """A count as a decimal, so that products with it stay exact."""
    return F.col(count).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80,
                 group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The `top` phrases of two to four words of each language that hold together best.

    Reads `text` and `lang`; null texts count as empty, rows without a language
    form the language `und`, and repeated rows count again. Phrases don't go over
    punctuation or line ends. With `a` occurrences of a phrase, and `l` and `r`
    of the parts before and after a cut, a cut scores two million times
    a / (l + r), rounded down. A phrase is as good as its worst cut. It is left out if
    a longer phrase around it has at least `covered_percent` of its occurrences.

    Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (all words of the language) and `score`.
    """
    counts, totals = phrase_counts(docs, least, group_suffixes)
    words = F.size(F.split("phrase", " "))
    candidates = counts.where(words > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    left = F.substring_index("phrase", " ", 1)
    for k in range(2, LONGEST):
        left = F.when(F.col("cut") == k, F.substring_index("phrase", " ", k)).otherwise(left)
    cuts = cuts.withColumn("left", left).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    cuts = cuts.withColumn("_l", _wide("l")).withColumn("_r", _wide("r")).withColumn("_a", 2_000_000 * _wide("a"))
    scored = cuts.withColumn("score", F.expr("_a div (_l + _r)")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("worst"))

    longer = candidates.where("words > 2").withColumn("parts", F.split("phrase", " "))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice("parts", at, size), " "))))
    around = longer.select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("around"))
    covered = 100 * _wide("around") >= covered_percent * _wide("a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
        .select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
