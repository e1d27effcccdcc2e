"""Repeated stretches against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from lodgeflow.llm.periodic_runs import find_runs, repeated_stretches, repetition_report


def _all_runs(words, least=6):
    """Every maximal run of at least four smallest periods, by trying all of them."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def _texts():
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "x\ty\x0bx y\r\nx y x y  x",
             "a a a a b a a a a b a a a a b a a a a b a", "é 中 é 中 é 中 é 中 é 中", "w " * 3000]
    for letters in ("ab", "abc", "abcdefgh"):
        texts += [" ".join(rng.choice(letters) for _ in range(rng.randrange(1, 400))) for _ in range(60)]
    for _ in range(60):  # a period of any size, inside other words
        block = [f"w{rng.randrange(9)}" for _ in range(rng.randrange(1, 130))]
        copies = (block * 12)[:int(len(block) * rng.uniform(2, 11))]
        texts.append(" ".join([rng.choice("xyz") for _ in range(rng.randrange(30))] + copies + ["end"] * rng.randrange(9)))
    return texts + texts[5:9]


def test_runs_equal_an_exhaustive_search(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, [1], "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs array<int>, collapsed string")
    got = {r.doc_id: r for r in repeated_stretches(docs).collect()}
    reported = {r.doc_id: r for r in repetition_report(docs).collect()}
    assert len(got) == len(reported) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = _all_runs(words)
        assert [tuple(r) for r in got[i].runs] == want, text
        dropped = {k for start, length, q in want for k in range(start + q, start + length)}
        rest = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert got[i].collapsed == rest
        top = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        row = reported[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(want), *top)
        assert row.exponent_milli == (1000 * top[1] // top[2] if want else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in want).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(rest.encode()).hexdigest()
    assert repetition_report(docs.limit(0)).count() == 0


def test_runs_of_all_periods_are_found_in_a_long_text():
    rng = np.random.default_rng(1)
    parts, want, at = [], [], 0
    for period in (1, 2, 3, 5, 8, 13, 100, 255, 256, 257, 1000):
        length = 4 * period + int(rng.integers(0, period)) if period > 1 else 9
        parts += [np.resize(rng.permutation(period) + 10_000 * period, length), rng.integers(1 << 40, 1 << 41, 20)]
        want.append((at, length, period))
        at += length + 20
    words = np.concatenate(parts)
    assert [tuple(r) for r in find_runs(words, len(words)).tolist()] == want
