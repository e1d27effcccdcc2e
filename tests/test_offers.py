"""Reply documents: verdicts and flattened tables.

Checked two ways: against a plain-Python reading of every archived reply in
the test tables (json.loads, walking the nesting by hand), and on small
invented documents for each edge case.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import pandas as pd
import pytest

from lodgeflow.operators import offers, planning
from lodgeflow.plans import queries
from lodgeflow.schemas import FETCH_REPLIES

RUN_TS = "2026-01-15 06:00:00"
INT = re.compile(r"\A-?[0-9]+\Z")


def _list(v):
    return [x for x in (v or []) if x is not None]


def _int(v):
    return int(v) if v is not None else 0


def brute_verdict(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict) or doc.get("request_info") is None:
        return "malformed", None
    api = doc.get("api_response")
    classes = []
    if isinstance(api, dict):
        for r in _list(api.get("resorts")):
            for o in _list(r.get("resortOfferings")):
                for c in _list(o.get("accomdationClasses")):
                    classes.append((r, o, c))
                    values = [c.get("totalPointsBeforeDiscount"), c.get("totalPointsAfterDiscount")]
                    for d in _list(c.get("calendarDays")):
                        values += [e.get("availableCount") for e in _list(d.get("inventoryOfferings"))]
                    if any(v is not None and not (isinstance(v, str) and INT.match(v)) for v in values):
                        return "malformed", None
    if not isinstance(api, dict) or all(v is None for v in api.values()):
        return "failed", doc
    if not classes:
        return "no_offers", doc
    return "usable", doc


def brute_offers(doc):
    info = doc["request_info"]
    for r in _list(doc["api_response"].get("resorts")):
        for o in _list(r.get("resortOfferings")):
            for c in _list(o.get("accomdationClasses")):
                before, after = _int(c.get("totalPointsBeforeDiscount")), _int(c.get("totalPointsAfterDiscount"))
                days = [max(0, max([_int(e.get("availableCount")) for e in _list(d.get("inventoryOfferings"))],
                                   default=0)) for d in _list(c.get("calendarDays"))]
                pct = round((before - after) / before * 100, 1) if before > 0 else 0.0
                yield (info.get("resort_id"), info.get("check_in") or "", info.get("check_out") or "",
                       r.get("name") or "Unknown Resort", o.get("offeringName") or "", c.get("unitType") or "",
                       c.get("unitName") or "", r.get("productId") or "", before, after, min(days, default=0),
                       before - after, pct, RUN_TS, info.get("fetch_timestamp") or "")


def brute_daily(doc):
    info = doc["request_info"]
    for r in _list(doc["api_response"].get("resorts")):
        for o in _list(r.get("resortOfferings")):
            for c in _list(o.get("accomdationClasses")):
                for d in _list(c.get("calendarDays")):
                    for e in _list(d.get("inventoryOfferings")):
                        yield (info.get("resort_id"), info.get("check_in") or "", info.get("check_out") or "",
                               r.get("name") or "Unknown Resort", d.get("date") or "", c.get("unitName") or "",
                               e.get("consumerType") or "", _int(e.get("availableCount")))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def archive(request, spark, tables_01, tables_odd):
    root = tables_01 if request.param == "sf0.01" else tables_odd
    replies = pd.read_parquet(os.path.join(root, "fetch_replies.parquet"))
    parsed = offers.parse_replies(spark.read.schema(FETCH_REPLIES).parquet(os.path.join(root, "fetch_replies.parquet")))
    verdicts = {f: brute_verdict(b) for f, b in zip(replies.file_name, replies.body)}
    return parsed, verdicts


def test_verdicts_match_plain_reading(archive):
    parsed, verdicts = archive
    got = {r.file_name: r.verdict for r in offers.response_quality(parsed).collect()}
    assert got == {f: v for f, (v, _) in verdicts.items()}


def test_offer_details_match_plain_reading(archive):
    parsed, verdicts = archive
    want = Counter(row for v, doc in verdicts.values() if v == "usable" for row in brute_offers(doc))
    got = Counter(tuple(r) for r in offers.offer_details(parsed, RUN_TS).collect())
    assert got == want


def test_daily_breakdown_matches_plain_reading(archive):
    parsed, verdicts = archive
    want = Counter(row for v, doc in verdicts.values() if v == "usable" for row in brute_daily(doc))
    got = Counter(tuple(r) for r in offers.daily_breakdown(parsed).collect())
    assert got == want


def test_offer_summary_matches_plain_reading(archive):
    parsed, verdicts = archive
    groups = {}
    for f in sorted(verdicts):
        v, doc = verdicts[f]
        if v != "usable":
            continue
        for row in brute_offers(doc):
            key = (row[0], row[3], row[1], row[2])
            g = groups.setdefault(key, {"units": 0, "types": [], "pts": [], "n": 0})
            g["units"] += row[10]
            if row[5] not in g["types"]:
                g["types"].append(row[5])
            g["pts"].append(row[9])
            g["n"] += 1
    want = {k: (g["units"], ", ".join(g["types"]), min(g["pts"]), max(g["pts"]), g["n"]) for k, g in groups.items()}
    rows = offers.offer_summary(offers.offer_rows(parsed, RUN_TS)).collect()
    got = {(r.resort_id, r.resort_name, r.check_in, r.check_out):
           (r.total_available_units, r.unit_types_available, r.min_points_required, r.max_points_required,
            r.accommodation_options) for r in rows}
    assert got == want


def test_extraction_summary_matches_plain_reading(archive):
    parsed, verdicts = archive
    per_doc = [sum(1 for _ in brute_offers(doc)) if v == "usable" else 0 for v, doc in verdicts.values()]
    got = offers.extraction_summary(parsed).first()
    assert tuple(got) == (len(per_doc), sum(1 for n in per_doc if n > 0), sum(per_doc))


# Invented documents, one per edge case. All names and values are made up for the test.

def _doc(resorts, status="OK", info=None):
    info = info or {"resort_id": 7, "resort_name": "Made-up Resort", "check_in": "2026-03-01",
                    "check_out": "2026-03-03", "fetch_timestamp": "2026-01-11T10:00:00.5", "success": True}
    return json.dumps({"request_info": info, "api_response": {"status": status, "resorts": resorts,
                                                                "facets": [{"code": "POOL"}]}})


def _cls(days, before="100", after="80", unit="STUDIO"):
    return {"unitType": unit, "unitName": unit.title(), "totalPointsBeforeDiscount": before,
            "totalPointsAfterDiscount": after, "calendarDays": days, "hashKey": "x"}


def _day(*counts):
    return {"date": "2026-03-01", "inventoryOfferings": [{"consumerType": "M", "availableCount": c} for c in counts]}


CASES = {
    "a.json": _doc([{"name": "Other Resort", "productId": "P1", "resortOfferings": [{"offeringName": "O", "accomdationClasses": [
        _cls([_day("4"), _day("3"), _day("1")]), _cls([_day("1", "3"), _day("1", "3")], unit="1 BEDROOM"),
        _cls([_day("5"), {"date": "2026-03-02", "inventoryOfferings": []}], unit="2 BEDROOM"),
        _cls([], unit="3 BEDROOM"), _cls([_day("-2")], unit="4 BEDROOM")]}]}]),
    "b.json": _doc([{"resortOfferings": [{"accomdationClasses": [_cls([_day("x")])]}]}]),
    "c.json": json.dumps({"request_info": {"resort_id": 7}, "api_response": None}),
    "d.json": json.dumps({"request_info": {"resort_id": 7}, "api_response": {}}),
    "e.json": _doc(None, status="NO_RESULTS"),
    "f.json": _doc([])[:-20],
    "g.json": json.dumps({"api_response": {"status": "OK"}}),
    "h.json": _doc([{"resortOfferings": [{"accomdationClasses": [_cls([_day("2")], before=None, after=None)]}]}]),
}


@pytest.fixture(scope="module")
def invented(spark):
    df = spark.createDataFrame(sorted(CASES.items()), "file_name string, body string")
    return offers.parse_replies(df)


def test_invented_verdicts(invented):
    got = {r.file_name: r.verdict for r in offers.response_quality(invented).collect()}
    assert got == {"a.json": "usable", "b.json": "malformed", "c.json": "failed", "d.json": "failed",
                   "e.json": "no_offers", "f.json": "malformed", "g.json": "malformed", "h.json": "usable"}


def test_invented_bottlenecks_and_defaults(invented):
    rows = {(r.resort_name, r.unit_type): r for r in offers.offer_details(invented, RUN_TS).collect()}
    counts = {k: r.available_count for k, r in rows.items()}
    assert counts == {
        ("Other Resort", "STUDIO"): 1,
        ("Other Resort", "1 BEDROOM"): 3,
        ("Other Resort", "2 BEDROOM"): 0,
        ("Other Resort", "3 BEDROOM"): 0,
        ("Other Resort", "4 BEDROOM"): 0,
        ("Unknown Resort", "STUDIO"): 2,
    }
    studio = rows[("Other Resort", "STUDIO")]
    assert (studio.resort_id, studio.product_id, studio.savings, studio.discount_percentage) == (7, "P1", 20, 20.0)
    assert studio.extraction_date == RUN_TS
    unnamed = [r for k, r in rows.items() if k[0] == "Unknown Resort"]
    assert len(unnamed) == 1 and (unnamed[0].original_points, unnamed[0].discount_percentage) == (0, 0.0)


def test_invented_daily_keeps_negatives_and_skips_empty_lists(invented):
    rows = offers.daily_breakdown(invented).collect()
    by_unit = Counter(r.unit_name for r in rows)
    assert by_unit == Counter({"Studio": 4, "1 Bedroom": 4, "2 Bedroom": 1, "4 Bedroom": 1})
    assert [r.available_count for r in rows if r.unit_name == "4 Bedroom"] == [-2]


def test_archive_lines_keep_raw_envelope(invented):
    rows = {r.file_name: r for r in offers.reply_archive_lines(invented).collect()}
    assert "f.json" not in rows
    a = rows["a.json"]
    assert a.archive_name == "resort_7_Made-up_Resort_2026-03-01_to_2026-03-03_20260111_100000.json"
    assert a.success is True and json.loads(a.record)["api_response"]["facets"] == [{"code": "POOL"}]
    assert rows["c.json"].success is False and json.loads(rows["c.json"].record)["api_response"] is None
    assert rows["d.json"].success is True


def test_refetches_add_twice(spark):
    body = CASES["a.json"]
    df = spark.createDataFrame([("x/1.json", body), ("x/2.json", body)], "file_name string, body string")
    summary = offers.offer_summary(offers.offer_rows(offers.parse_replies(df), RUN_TS)).first()
    assert summary.accommodation_options == 10
    assert summary.unit_types_available == "STUDIO, 1 BEDROOM, 2 BEDROOM, 3 BEDROOM, 4 BEDROOM"


def test_archive_names_do_not_depend_on_session_time_zone(spark, invented):
    want = {r.file_name: r.archive_name for r in offers.reply_archive_lines(invented).collect()}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = {r.file_name: r.archive_name for r in offers.reply_archive_lines(invented).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == want


def test_verdicts_of_unusual_documents(spark):
    # Documents made up for this test.
    reply = ('{"request_info": {"resort_id": 1, "success": "yes"}, "api_response": {"resorts": [{"resortOfferings": '
             '[{"accomdationClasses": [{"totalPointsBeforeDiscount": %s}]}]}]}}')
    good = reply % '"5"'
    cases = {
        good: "usable", good + "\n": "usable", "\n\t " + good: "usable", good + good: "malformed",
        good + "junk}": "malformed", good[:-1]: "malformed", reply % "5": "malformed", reply % '"5\\n"': "malformed",
        reply % "null": "usable", "[]": "malformed", "": "malformed",
        '{"request_info": {"resort_id": 1}, "api_response": {"message": "x"}}': "no_offers",
        '{"request_info": {"resort_id": 1}, "api_response": {"message": null}}': "failed",
        '{"request_info": {"resort_id": 1}, "api_response": {"resorts": {}}}': "malformed",
    }
    rows = spark.createDataFrame([(body, body) for body in cases], "file_name string, body string")
    got = {r.file_name: r.verdict for r in offers.parse_replies(rows).collect()}
    assert got == cases


def test_documents_with_fields_of_other_types_still_count_as_replies(spark):
    # Documents made up for this test.
    info = {"resort_id": "69", "resort_name": "A & B", "check_in": "2026-03-01", "check_out": "2026-03-03",
            "fetch_timestamp": "2026-01-11T10:00:00"}
    docs = {
        "text_id": {"request_info": info, "api_response": {"x": 1}, "note": {"kept": None}},
        "text_response": {"request_info": {**info, "resort_id": 69}, "api_response": "error"},
        "list_name": {"request_info": {**info, "resort_name": ["A"]}, "api_response": {"resorts": 5}},
        "no_info": {"api_response": None, "request_info": 3},
        "broken": None,
    }
    rows = [(name, json.dumps(d, indent=1) if d else '{"request_info": ') for name, d in docs.items()]
    parsed = offers.parse_replies(spark.createDataFrame(rows, "file_name string, body string"))
    got = {r.file_name: r for r in offers.reply_archive_lines(parsed).collect()}
    assert {name: json.loads(r.record) for name, r in got.items()} == {k: d for k, d in docs.items() if d}
    assert all("\n" not in r.record for r in got.values())
    assert {name: (r.resort_id, r.success) for name, r in got.items()} == {
        "text_id": (69, True), "text_response": (69, True), "list_name": (69, True), "no_info": (None, False)}
    assert got["text_id"].archive_name == "resort_69_A__B_2026-03-01_to_2026-03-03_20260111_100000.json"
    plan = spark.createDataFrame([(69, "A", 1.0, "P", "2026-03-01", "2026-03-03")],
                                 "ResortId long, Resort string, external_id double, product_id string, "
                                 "check_in string, check_out string")
    ledger = {r.filepath: r.status for r in planning.fetch_ledger(plan, parsed).collect()}
    assert ledger == {"text_id": "SUCCESS", "text_response": "FAILED", "list_name": "SUCCESS"}
    assert {r.verdict for r in offers.response_quality(parsed).collect()} == {"malformed"}


def test_replies_are_parsed_once(spark, tables_01):
    for name in ("offer_details", "daily_breakdown", "offer_summary", "fetch_ledger"):
        plan = getattr(queries, name)(spark, tables_01)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == (name != "fetch_ledger"), name  # the ledger needs no typed document
        assert plan.count("AS _objects") == 1, name
