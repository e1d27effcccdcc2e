"""Phrase mining against plain counting; texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lodgeflow.llm.collocations import _node_totals, collocations


def _rows():
    rng = random.Random(8)
    pool = ["New", "york", "city", "the", "of", "a", "é", "中文", "x\x01y", "(b)", "İst", "the\x02"]
    rows = [(None, None, 1), ("", "en", 1), (" .,\n", "fr", 1), ("one", None, 1)]
    for _ in range(500):
        words = [rng.choice(pool) for _ in range(rng.randrange(1, 30))]
        for k in range(rng.randrange(4)):
            words[k:k] = ["Machine", "learning", "works"][:rng.randrange(1, 4)]
        gaps = [rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b"]) for _ in words]
        rows.append(("".join(map("".join, zip(words, gaps))), rng.choice(["en", "en", "en", "und", "de", None]), 1))
    return rows + rows[10:40]


def _expected(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    phrases = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    found = []
    for (lang, words), a in phrases.items():
        around = [b for (other, longer), b in phrases.items() if other == lang and len(longer) > len(words) and any(
            longer[i:i + len(words)] == words for i in range(len(longer)))]
        if any(100 * b >= 80 * a for b in around):
            continue
        cuts = [(2000000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    result, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return result


@pytest.mark.parametrize("group_suffixes", [1_000_000, 150, 20])  # the last two split the subtrees of frequent pairs
def test_collocations_equal_plain_counting(spark, group_suffixes):
    rows = _rows()
    docs = spark.createDataFrame(rows, "text string, lang string, n int").repartition(5)
    got = collocations(docs, least=9, top=40, group_suffixes=group_suffixes).collect()
    assert sorted(map(tuple, got)) == _expected(rows, 9, 40)
    assert len(got) > 80


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([("a b", "en"), (None, None)], "text string, lang string")).count() == 0


def test_a_group_of_subtrees_takes_little_memory():
    suffixes = [f"first{i % 100} second{i % 1000} third{i % 10000} fourth{i} " for i in range(200_000)]
    leaves = pa.table({"lang": ["en"] * len(suffixes), "suffix": suffixes, "n": np.ones(len(suffixes), np.int64)})
    tracemalloc.start()
    found = _node_totals(leaves, 30)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 1000 and set(found["n"].to_pylist()) == {200}
    assert most < 6 * leaves.nbytes
