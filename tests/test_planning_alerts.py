"""Request planning and alert rendering on small invented rows, plus coverage properties."""

from __future__ import annotations

import datetime as dt
import html

import pytest

from lodgeflow.operators import planning
from lodgeflow.plans import queries

DEMAND = "ResortId bigint, Resort string, Arrival string, Departure string, MinUnits bigint"
ID_MAP = "ResortId bigint, external_id double, row_no bigint"


def test_first_mapping_row_wins_even_when_null(spark):
    id_map = spark.createDataFrame(
        [(1, None, 1), (1, 10.0, 2), (2, 20.5, 5), (2, 21.0, 3), (3, 1234567890123.0, 9)], ID_MAP
    )
    got = {r.ResortId: r.external_id for r in planning.resort_id_mapping(id_map).collect()}
    assert got == {2: 21.0, 3: 1234567890123.0}


def test_plan_and_rejects(spark):
    demand = spark.createDataFrame([
        (2, "Made-up Bay", "2026-03-01", "2026-03-04", 2),
        (2, "Made-up Bay", "03/01/2026", "2026-03-04 00:00:00", 3),
        (2, "Made-up Bay", "TBD", "2026-03-04", 2),
        (2, "Made-up Bay", "2026-02-30", "2026-03-04", 2),
        (1, "Unmapped", "TBD", "2026-03-04", 5),
        (2, "Made-up Bay", "2026-03-01", "2026-03-04", 1),
        (2, "Made-up Bay", "2026-03-01", "2026-03-04", None),
        (2, "Made-up Bay", "2026-03-01", "2026-03-04", 4),
    ], DEMAND)
    mapping = spark.createDataFrame([(2, 568.9)], "ResortId bigint, external_id double")
    wanted = planning.request_demand(demand)
    assert wanted.count() == 5
    plan = sorted(tuple(r) for r in planning.request_plan(wanted, mapping).collect())
    assert plan == [(2, "Made-up Bay", 568.9, "PI|R000000000568", "2026-03-01", "2026-03-04")] * 2
    rejects = sorted((r.Arrival, r.reason) for r in planning.request_rejects(wanted, mapping).collect())
    assert rejects == [("2026-02-30", "bad_date"), ("TBD", "bad_date"), ("TBD", "no_mapping")]


def test_plan_plus_rejects_equal_demand(spark, tables_01, tables_odd):
    for root in (tables_01, tables_odd):
        demand = queries.request_demand(spark, root)
        plan = queries.request_plan(spark, root)
        rejects = queries.request_rejects(spark, root)
        assert plan.count() + rejects.count() == demand.count()


def test_fetch_summary_counts_rejects_as_errors(spark, tables_01):
    ledger = queries.fetch_ledger(spark, tables_01)
    rejects = queries.request_rejects(spark, tables_01)
    s = queries.fetch_summary(spark, tables_01).first()
    assert s.total_requests == ledger.count() == s.successful + s.failed
    assert s.errors == s.failed + rejects.count()


PER_ORDER = ("Resort string, BedType string, Arrival date, Departure date, Min_Available bigint, "
             "RoomType string, PropertyType string, Vendor string")


def _text_of(value):
    if value is None:
        return ""
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)
