"""License scan against a search of every place; texts are made up for the tests or quote public notices."""

from __future__ import annotations

import random
import re

from lodgeflow.llm.licenses import BASE_PHRASES, NOTICES, find_licenses


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_base_phrases_equal_a_search_of_every_place(spark):
    rng = random.Random(4)
    pool = ["MIT", "License", "apache", "general", "Public", "license", "the", "é", "中文", "licenses", "mit2"]
    texts = [None, "", " ..", "mit", "MIT-License", "mit license mit license", "General\x00public\x7flicense", "general public",
             "(Apache) [LICENSE]", "mitlicense", "general public licenseé", "license"]
    texts += [rng.choice([" ", ", ", "\n"]).join(rng.choice(pool) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += texts[4:8]
    rows = [(i // 2 if i > 150 else i, t, "x") for i, t in enumerate(texts)]  # some ids are repeated
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    want = []
    for i, text, _ in rows:
        words = _words(text)
        places = [(k, label) for label, phrase in BASE_PHRASES for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places] or [None]
        want.append((i, len(words), len(places), min(starts), max(starts), ",".join(sorted({x for _, x in places}))))
    assert sorted(map(str, (tuple(r)[:6] for r in got))) == sorted(map(str, want))
    assert all(r.labels == r.base_labels and r.score == (1 if r.n_base else 0) for r in got)


def test_notices_are_found_also_with_changed_words(spark):
    filler = " ".join(f"word{k}" for k in range(40))
    texts = []
    for label, notice in NOTICES:
        words = notice.split()
        texts += [(label, notice), (label, f"{filler} {notice.upper()} {filler} {notice}"),
                  (label, " ".join([filler, *words[:8], "also", *words[8:]])), (None, " ".join(words[:6]) + " " + filler)]
    rows = [(i, text) for i, (_, text) in enumerate(texts)]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (label, _) in enumerate(texts):
        if label:
            assert label in got[i].labels.split(",") and got[i].score >= 0.5
        else:
            assert got[i].labels == got[i].base_labels
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
