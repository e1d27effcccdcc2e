"""Largest fill, order outcomes, current offers and name suggestions against plain Python."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators import names
from lodgeflow.plans import queries, runs
from lodgeflow.sources.tables import Tables


@pytest.fixture(scope="module", params=["tables_01", "tables_odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_current_offers_equal_plain_reading(spark, root):
    parsed = queries._parsed(Tables(spark, root))
    answers, rows = defaultdict(list), defaultdict(list)
    info = F.col("doc.request_info")
    for r in parsed.filter("verdict IN ('usable', 'no_offers')").select("file_name", info.alias("i")).collect():
        answers[r.i.resort_id, r.i.check_in or "", r.i.check_out or ""].append((r.i.fetch_timestamp or "", r.file_name))
    for r in queries.offers.offer_rows(parsed, "2026-01-15 06:00:00").collect():
        rows[r.file_name].append(((r.product_id, r.offering_name, r.unit_type, r.unit_name), r.current_points, r.available_count))
    want = set()
    for stay, own in answers.items():
        now, before = [*sorted(own, reverse=True), None][:2]
        offered = [[x for x in rows[a[1]]] if a else [] for a in (now, before)]
        for key in {x[0] for side in offered for x in side}:
            figures = []
            for side in offered:
                mine = [x for x in side if x[0] == key]
                figures += [min(x[1] for x in mine), max(x[2] for x in mine)] if mine else [None, None]
            want.add((*stay, *key, *figures, now[0], before and before[0]))
    got = [tuple(r) for r in queries.current_offers(spark, root).collect()]
    assert set(got) == want and len(got) == len(want)


def _pieces(name):
    text = " " + re.sub(r"[\W_]+", " ", name.lower()).strip() + " "
    return {text[i:i + 3] for i in range(len(text) - 2)}


@pytest.mark.parametrize("least", [0.6, 0.25])
def test_suggestions_equal_comparing_all_names(spark, root, least):
    wanted = Counter((r.ResortId, r.Resort) for r in queries.request_rejects(spark, root).filter("reason = 'no_mapping'").collect())
    offered = {(r.product_id, r.resort_name) for r in queries.offer_details(spark, root).collect()
               if r.product_id and r.resort_name != "Unknown Resort"}
    want = set()
    for (resort, name), n in wanted.items():
        found = []
        for product, other in offered:
            a, b = _pieces(name), _pieces(other)
            share = len(a & b) / len(a | b) if a | b else 0
            found += [(-share, product, other)] if share >= least else []
        best = min(found, default=(None, None, None))
        equal = len({f[1] for f in found if f[0] == best[0]})
        want.add((resort, name, n, best[1], best[2], -best[0] if found else None, equal))
    assert {tuple(r) for r in queries.mapping_suggestions(spark, root, least).collect()} == want


def test_names_without_letters_are_like_nothing(spark):
    one = spark.createDataFrame([("!!",), (None,), ("Él  Sol!",), ("",)], "name string")
    other = spark.createDataFrame([("--",), ("él sol",), (None,), ("el sol",)], "other string")
    assert [tuple(r) for r in names.similar_names(one, other, 0.6).collect()] == [("Él  Sol!", "él sol", 1.0)]
