"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lodgeflow.llm import queries
from lodgeflow.llm.components import connected_components
from lodgeflow.llm.decontamination import contained_items
from lodgeflow.llm.fingerprints import containment, fingerprints_under_edit, sketched, with_compared_sets
from lodgeflow.llm.jaccard_join import jaccard_components, linked_roots
from lodgeflow.llm.language import LanguageCodes, codewords, fit_languages, keep_identified, predict_language, trigram_profile
from lodgeflow.llm.pieces import PieceCodec, Segmenter, decode_documents, encode_documents, read_model
from lodgeflow.llm.quality import (
    BINS,
    BUCKETS,
    MEASURES,
    FactorisationMachine,
    features,
    fit_quality,
    keep_quality,
    score_quality,
)
from lodgeflow.llm.sharding import balanced_shards
from lodgeflow.llm.token_files import count_tokens, read_blocks, write_token_files
from lodgeflow.llm.url_filter import judge_urls, suffix_rates

SCHEMA = "doc_id long, text string, score string, component_id string"  # the last two clash with result columns
ODD = [None, "", "   \n", "one", "One\ttwo", "one two", "1234 !!", "é 中文 ▁ 😀  x", "a" * 3000]


def _documents():
    rng = random.Random(5)
    pool = [f"w{rng.randrange(4000)}" for _ in range(3000)]
    texts = list(ODD)
    for _ in range(12):
        base = [rng.choice(pool) for _ in range(rng.choice([6, 40, 150]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 5])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(pool)
            texts.append(" ".join(copy))
    texts += texts[3:12]
    return list(enumerate(texts, 100))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in _documents()], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_jaccard_components_equal_brute_force(docs, empty):
    sets = {i: _shingles(t, 4) for i, t in _documents()}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, 4, 85).collect()}
    assert got == {i: (len(s), top(i)) for i, s in sets.items()}
    assert jaccard_components(empty).count() == 0


def test_tree_finds_every_link():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 60, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(200) < 0.93], rng.integers(0, 1 << 60, 6, dtype=np.uint64)]))
            for _ in range(150)]
    adjacent = [[j for j, b in enumerate(sets) if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))]
                for a in sets]
    want, seen = list(range(len(sets))), set()
    for i in range(len(sets)):
        queue = [] if i in seen else [i]
        while queue:
            j = queue.pop()
            if j not in seen:
                seen.add(j)
                want[j] = i
                queue += adjacent[j]
    assert linked_roots(sets, 85).tolist() == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(99, i) for i in range(50, 60)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "src long, dst long")).collect()))
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys([*range(50, 60), 99], 50)}


def test_contained_items_equal_brute_force(spark, docs, empty):
    long = _documents()[-12][1] + " tail"
    items = [(1, long), (2, None), (3, ""), (4, "one two"), (5, " ".join(long.split()[:5] + ["other"] * 9)), (1, long)]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for item, text in items:
        own = _shingles(text, 5)
        want |= {(i, item) for i, t in _documents()
                 if own and 100 * len(own & _shingles(t, 5)) >= 80 * len(own)}
    assert sorted((r.doc_id, r.item_id) for r in contained_items(docs, table).collect()) == sorted(want)
    assert contained_items(empty, table).count() == contained_items(docs, table.limit(0)).count() == 0


def test_short_items_are_found_inside_longer_documents(spark):
    texts = ["The Blue whale, sings at night in the bay", "blue", "whale blue", "a blue whale sings", None]
    items = ["blue whale", "Blue", "whale sings at night", "night in", "whale night", "", None, "sings at night in the bay"]
    got = contained_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                          spark.createDataFrame(list(enumerate(items)) + [(1, "Blue")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [
        (0, 0), (0, 1), (0, 2), (0, 3), (0, 7), (1, 1), (2, 1), (3, 0), (3, 1)]


def _word_runs(text, width=5):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_fingerprints_under_edit(spark, docs, empty):
    rows = [(i * 700, t) for i, t in _documents()]  # ids far apart, so that groups of ids have borders
    got = {r.doc_id: r for r in fingerprints_under_edit(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    rows.sort(reverse=True)
    prints = {}

    def likeness(whole, texts, sketches):
        sets = [_word_runs(t) if whole else {s[k:k + 12] for k in range(0, len(s), 12)} for t, s in zip(texts, sketches)]
        return len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1.0

    for k, (i, text) in enumerate(rows):
        after = got[rows[(k + 1) % len(rows)][0]]
        text, following = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, got[i].fingerprint) == got[i].fingerprint
        whole = got[i].compared_whole
        assert whole or all(int(p[:12] or "0", 16) < 1 << 45 for p in (got[i].fingerprint, got[i].edited_fingerprint))
        assert got[i].near_edited == likeness(whole, (text, edited), (got[i].fingerprint, got[i].edited_fingerprint))
        assert got[i].near_next == likeness(whole, (text, following), (got[i].fingerprint, after.fingerprint))
    assert fingerprints_under_edit(empty).count() == 0
    assert fingerprints_under_edit(docs.limit(1)).count() == 1


def test_short_texts_are_compared_by_all_shingles(spark):
    rng = random.Random(4)
    long = [f"w{rng.randrange(900)}" for _ in range(300)]
    rows = [(k, " ".join(long[k:k + 6]), " ".join(long)) for k in range(60)] + [(60, "", " ".join(long))]
    table = spark.createDataFrame(rows, "doc_id long, part string, whole string")
    table = sketched(sketched(table, text="part", name="a"), text="whole", name="b")
    sets = with_compared_sets(table, {"part": "a", "whole": "b"})
    assert {r[0] for r in sets.select(containment(F.col("a"), F.col("b"))).collect()} == {1.0}
    pairs = [(k, f"a{k} b c d e f g h i j k l") for k in range(40)]
    for r in fingerprints_under_edit(spark.createDataFrame(pairs, "doc_id long, text string")).collect():
        if int(r.fingerprint, 16) >= 1 << 45:  # no hash below the threshold; seven of eight shingles are shared
            assert r.near_next == 7 / 9


def test_shards_are_balanced_and_gapless(spark, tables_01, empty):
    rows = balanced_shards(queries.read(spark, tables_01, "documents")).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(16)) and sizes.max() - sizes.min() < 2 * rows["size"].max()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert balanced_shards(empty).count() == 0
    copies = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    assert balanced_shards(copies).groupBy("shard").count().agg(F.max("count") - F.min("count")).first()[0] <= 2


def test_shard_rows_tell_size_and_checksum_however_the_work_is_dealt(docs):
    rows = {r.doc_id: r for r in balanced_shards(docs, 3).collect()}
    assert {i: (r["size"], r.text_crc32) for i, r in rows.items()} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in _documents()}
    assert {r.doc_id: r for r in balanced_shards(docs, 3, rows_per_range=1).collect()} == rows


def test_pieces_match_the_model_and_decode():
    model = read_model()
    codec, own = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t for _, t in _documents() if t]
    assert all(codec.encode(t).tolist() == own.encode(t) for t in texts if "▁" not in t)
    assert all(codec.decode(codec.encode(t, 0.3, seed)) == t for t in texts for seed in (1, 2))
    assert any(codec.encode(t, 0.3, 1).tolist() != codec.encode(t, 0.3, 2).tolist() for t in texts)
    words = list({f" {w}" for t in texts for w in t.split()})
    segmenter = Segmenter(codec, 0.3, 4)
    segmenter.learn(words)
    assert segmenter and all(ids == np.array(segmenter._segment(w), np.int32).tobytes() for w, ids in segmenter.items())


def test_dropout_cuts_a_word_anew_wherever_it_stands():
    codec = PieceCodec(read_model())
    words = [f" {w}" for _, t in _documents() for w in (t or "").split()] + [" the"] * 400
    keys = np.random.default_rng(1).integers(0, 1 << 63, len(words), dtype=np.uint64)
    segmenter = Segmenter(codec, 0.3, 4)
    ids, ends = segmenter.with_dropout(words, keys)
    got = [x.astype(np.int32).tobytes() for x in np.split(ids, ends[:-1])]
    assert got == [np.array(segmenter._segment(w, int(k)), np.int32).tobytes() for w, k in zip(words, keys)]
    assert len(set(got[-400:])) > 1
    text = "information " * 300
    first, second = codec.encode_all([text, text], 0.1, 0, [4, 8])
    assert first.tolist() != second.tolist() and codec.decode(first) == codec.decode(second) == text
    assert len({tuple(codec.encode(text[:12 * n], 0.1)[-6:]) for n in range(1, 200)}) > 4


def test_encoded_documents_decode_to_their_text(docs, empty):
    tokens = encode_documents(docs, read_model())
    assert {r.doc_id: r.text for r in decode_documents(tokens, read_model()).collect()} == {
        i: t or "" for i, t in _documents()}
    assert encode_documents(empty, read_model()).count() == 0


@pytest.mark.parametrize("block_tokens", [8, 64, 1 << 19])
def test_token_counts_over_block_borders(spark, docs, tmp_path, block_tokens):
    path = os.path.join(tmp_path, "tokens")
    write_token_files(docs, read_model(), path)
    codec = PieceCodec(read_model())
    got = count_tokens(read_blocks(spark, path, block_tokens), block_tokens).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in got) == [(i, len(codec.encode(t))) for i, t in _documents()]


def test_token_files_stay_small_however_much_a_task_encodes(spark, tmp_path):
    path, text = os.path.join(tmp_path, "tokens"), "one two three " * 50_000
    docs = spark.createDataFrame([(i, text) for i in range(9)], "doc_id long, text string").coalesce(1)
    write_token_files(docs, read_model(), path, file_blocks=2)
    got = count_tokens(read_blocks(spark, path)).collect()
    n_tokens = len(PieceCodec(read_model()).encode(text))
    assert sorted((r.doc_id, r.n_tokens) for r in got) == [(i, n_tokens) for i in range(9)]
    assert max(Counter(r.file for r in got).values()) <= 4


def test_codewords_are_decoded_by_the_smallest_summed_loss():
    rng = np.random.default_rng(6)
    code = codewords(7)
    model = LanguageCodes(list("abcdefg"), code, rng.normal(0, 9, (4096, code.shape[1])), rng.normal(0, 1, code.shape[1]))
    profiles = trigram_profile(["one two three", "Ein Text", "x", "中文 text"])
    best, top, second = model.decode(profiles)
    for row, profile in enumerate(profiles):
        losses = [sum(math.log1p(math.exp(-bit * (profile @ model.weights[:, k] + model.bias[k]))) for k, bit in enumerate(word))
                  for word in code]
        shares = sorted((math.exp(-x) / sum(math.exp(-y) for y in losses) for x in losses), reverse=True)
        assert best[row] == int(np.argmin(losses)) and np.allclose([top[row], second[row]], shares[:2])


def test_languages_on_held_out_documents(spark, tables_01, docs, empty):
    table = queries.read(spark, tables_01, "documents")
    found = queries.document_languages(spark, tables_01).where("held_out").join(table, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = fit_languages(table)
    unknown = {r.doc_id for r in predict_language(docs, model).where("lang_pred = 'und'").collect()}
    assert unknown == {i for i, t in _documents() if not any(map(str.isalpha, t or ""))}
    assert keep_identified(docs, model).columns == docs.columns
    assert predict_language(empty, model).count() == 0 and fit_languages(table.limit(0)) is None


def test_every_labelled_text_teaches_its_language(spark):
    # Made up for the test: a single text of many thousand has words of its own.
    common = spark.range(16_000).selectExpr("id AS doc_id", "id % 2 = 0 AS even", "translate(id, '0123456789', 'aehilnorst') AS word").selectExpr(
        "doc_id", "IF(even, 'the cat sat on the mat ', 'der hund liegt vor dem haus ') || word AS text", "IF(even, 'en', 'de') AS lang")
    rare = spark.createDataFrame([(16_000, "qyx zqk wvx xqz kzw", "en")], common.schema)
    assert keep_identified(rare, fit_languages(common)).count() == 0
    assert keep_identified(rare, fit_languages(common.union(rare))).count() == 1


def test_only_texts_in_a_learned_language_stay(spark, tables_01, docs):
    table = queries.read(spark, tables_01, "documents").select("doc_id", "text", "lang")
    rng = random.Random(3)
    noise = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(900)),  # made up for the test
             "Это русский текст, которого модель не знает. " * 20, "7 " * 400 + "x"]
    odd = spark.createDataFrame([(-1 - k, t, "en") for k, t in enumerate(noise)], table.schema)
    kept = keep_identified(table.union(odd), fit_languages(table)).select("doc_id").toPandas().doc_id
    assert (kept >= 0).all() and len(kept) > 0.995 * table.where("text rlike '[a-zA-Z]'").count()
    with pytest.raises(ValueError, match="nothing to learn"):
        keep_identified(docs, None)


def test_quality_scores_equal_the_sum_over_all_pairs_of_features():
    rng = np.random.default_rng(8)
    width = BUCKETS + BINS * MEASURES
    model = FactorisationMachine(0.2, rng.normal(0, 1, width), rng.normal(0, 0.5, (width, 4)))
    texts = ["Some words, some more words!", "", None, "one"]
    index, value, start = features(texts)
    for score, at in zip(model.score(index, value, start), np.split(np.arange(len(index)), start[1:])):
        total = 0.2 + sum(model.linear[index[i]] * value[i] for i in at)
        total += sum(model.factors[index[i]] @ model.factors[index[j]] * value[i] * value[j] for i in at for j in at if i < j)
        assert abs(score - 1 / (1 + math.exp(-total))) < 1e-5


def test_quality_on_held_out_documents(spark, tables_01, docs, empty):
    scored = queries.quality_scores(spark, tables_01).where("held_out").join(
        queries.read(spark, tables_01, "labels"), "doc_id").toPandas()
    good, bad = (scored[scored.quality == q].score for q in (1, 0))
    assert np.mean([[(g > b) + (g == b) / 2 for b in bad] for g in good]) > 0.9
    assert (scored[scored.quality == 1].predicted == 1).mean() > 0.95
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert score_quality(docs, model).where("score = 0.5").count() == len(_documents())
    assert keep_quality(docs, model).count() == len(_documents()) and score_quality(empty, model).count() == 0


PAGE = """<html><head><title>T</title><script>var a="<p>x</p>";</script></head><body><header>Site</header>
<div class="menu"><a>m{0}</a></div><div id="post"><h1>Title {0}</h1><p>First   <b>bold &amp; {0}<p>Second<br>line {1}
<div class="comments"><p>reader {0}</p></div></div><aside>side {0}</aside><form>f</form><footer>&copy; x</footer></body>"""


def test_url_rules_and_filter(spark):
    urls = ["http://WWW.example.com/en/1?x=/fr/", "http://a.example.com/en/1", "http://a.example.com", "https://b.net/fr/",
            "notnet/fr/", "", None, "http://xnet/fr/1"]
    urls += [f"http://site{k}.org/page/{k}" for k in range(60)] + [f"http://free-bets-{k}.org/page/{k}" for k in range(60)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(table, queries.URL_RULES).collect()}
    assert [rows[k].rule for k in range(8)] == ["www.example.com/en/", "example.com/en/", None, "net/fr/", *[None] * 4]
    assert [rows[k].verdict for k in (0, 1, 3)] == ["allow", "block", "block"]
    assert (rows[0].host, rows[0].path, rows[4].host, rows[6].path) == ("www.example.com", "/en/1", "", "")
    assert np.mean([(rows[k].verdict == "block") == (k >= 68) for k in range(8, 128)]) > 0.95
    assert judge_urls(table.limit(0), []).count() == 0


def test_suffixes_count_over_all_urls_without_the_own_host(spark):
    rows = [("a.bad.com", "bad.com", 1.0)] * 3 + [("b.bad.com", "bad.com", 1.0), ("c.bad.com", "bad.com", 0.0), ("x.org", "x.org", 1.0)]
    rates = dict(map(tuple, suffix_rates(spark.createDataFrame(rows, "host string, suffix string, label double")).collect()))
    assert rates == {"a.bad.com": 2 / 4, "b.bad.com": 4 / 6, "c.bad.com": 5 / 6, "x.org": 1 / 2}
    urls = [f"http://{name}{k}.site{k}.org/p" for k in range(150) for name in ("casino-a-b-", "garden")]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(table, [], max_rows=60).collect()}
    assert np.mean([(v == "block") == (k % 2 == 0) for k, v in verdicts.items()]) > 0.95


def test_rare_blocked_sites_are_learned_from(spark):
    urls = [f"http://garden{k}.site{k}.org/p" for k in range(1500)] + [f"http://casino-a-b-{k}.win/p?x={k}" for k in range(12)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(table, [], max_rows=40).collect()}
    assert np.mean([(v == "block") == (k >= 1500) for k, v in verdicts.items()]) > 0.99
    assert all(verdicts[k] == "block" for k in range(1500, 1512))
