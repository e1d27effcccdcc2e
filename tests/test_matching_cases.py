"""Hand-computed matching cases on small invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from lodgeflow.operators import matching, orders, reports
from lodgeflow.schemas import SNAPSHOT_COLUMNS

D = dt.date
T = dt.datetime


def _snapshot(spark, rows):
    base = dict(ResortId=1, PropertyTypeId=1, RoomTypeId=1, Studio=False, Bed1=False, Bed2=False, Bed3=False,
                Bed4=False, Date=None, AvailableCount=0, RunCount=1, CreationDate=T(2026, 1, 15))
    full = [Row(**{**base, **r}) for r in rows]
    schema = ("ResortId bigint, PropertyTypeId bigint, RoomTypeId bigint, Studio boolean, Bed1 boolean, "
              "Bed2 boolean, Bed3 boolean, Bed4 boolean, Date date, AvailableCount bigint, RunCount bigint, "
              "CreationDate timestamp_ntz")
    return spark.createDataFrame([tuple(r[c] for c in SNAPSHOT_COLUMNS) for r in full], schema)


OPEN_SCHEMA = ("OrderId bigint, Dated timestamp_ntz, ResortId bigint, Resort string, VendorId bigint, "
               "Vendor string, Arrival timestamp_ntz, Departure timestamp_ntz, PropertyType string, "
               "PropertyTypeId bigint, RoomType string, RoomTypeId bigint, Studio boolean, Bed1 boolean, "
               "Bed2 boolean, Bed3 boolean, Bed4 boolean, Status string")


def _orders(spark, rows):
    out = []
    for oid, flags, arrival, departure in rows:
        f = {k: (k in flags) for k in ("Studio", "Bed1", "Bed2", "Bed3", "Bed4")}
        out.append((oid, T(2026, 1, 1), 1, "Resort A", 2, "V", arrival, departure, "Condo", 1, "Std", 1,
                    f["Studio"], f["Bed1"], f["Bed2"], f["Bed3"], f["Bed4"], "Open"))
    return spark.createDataFrame(out, OPEN_SCHEMA)


@pytest.fixture(scope="module")
def case(spark):
    snapshot = _snapshot(spark, [
        dict(Date=D(2026, 3, 1), RoomTypeId=1, Bed1=True, AvailableCount=2),
        dict(Date=D(2026, 3, 1), RoomTypeId=2, Bed1=True, Bed2=True, AvailableCount=3),
        dict(Date=D(2026, 3, 2), RoomTypeId=1, Bed1=True, AvailableCount=1),
        dict(Date=D(2026, 3, 2), RoomTypeId=1, Studio=True, Bed2=None, AvailableCount=4),
    ])
    open_orders = _orders(spark, [
        (1, {"Bed1"}, T(2026, 3, 1), T(2026, 3, 3)),
        (2, {"Bed1"}, T(2026, 3, 1), T(2026, 3, 4)),
        (3, {"Bed2"}, T(2026, 3, 1), T(2026, 3, 3)),
        (4, {"Studio", "Bed1"}, T(2026, 3, 2), T(2026, 3, 3)),
        (5, set(), T(2026, 3, 1), T(2026, 3, 3)),
        (6, {"Bed1"}, T(2026, 3, 2), T(2026, 3, 2)),
        (7, {"Bed1"}, None, T(2026, 3, 2)),
    ])
    nightly = matching.nightly_availability(open_orders, snapshot)
    return open_orders, snapshot, nightly


def test_nightly_counts(case):
    _, _, nightly = case
    got = sorted((r.OrderId, r.Date.day, r.AvailableCount) for r in nightly.collect())
    assert got == [
        (1, 1, 5), (1, 2, 1),
        (2, 1, 5), (2, 2, 1), (2, 3, 0),
        (3, 1, 3), (3, 2, 4),
        (4, 2, 4),
        (5, 1, 5), (5, 2, 5),
    ]


def test_bed_type_is_first_true_flag(case):
    _, _, nightly = case
    beds = {r.OrderId: r.BedType for r in nightly.collect()}
    assert beds == {1: "Bed1", 2: "Bed1", 3: "Bed2", 4: "Studio", 5: None}


def test_minimum_per_order_drops_null_bed(case):
    open_orders, _, nightly = case
    got = sorted((r.BedType, r.Arrival.day, r.Departure.day, r.Min_Available)
                 for r in matching.minimum_availability_per_order(nightly, open_orders).collect())
    assert got == [("Bed1", 1, 3, 1), ("Bed1", 1, 4, 0), ("Bed2", 1, 3, 3), ("Studio", 2, 3, 4)]


def test_rejected_stays_cover_the_rest(case):
    open_orders, _, _ = case
    rejected = {r.OrderId: r.reason for r in orders.rejected_stays(open_orders).collect()}
    assert rejected == {6: "no_nights", 7: "missing_date"}


def test_overall_risk_and_rates(case):
    open_orders, _, nightly = case
    overall = {r.BedType: (r.Absolute_Min_Available, r.Risk_Level)
               for r in reports.overall_minimum_availability(nightly).collect()}
    assert overall == {"Bed1": (0, "Critical"), "Bed2": (3, "Medium Risk"), "Studio": (4, "Low Risk")}
    per_order = matching.minimum_availability_per_order(nightly, open_orders)
    rate = reports.order_success_rate(per_order).first()
    assert (rate.total_rows, rate.available_rows, rate.unavailable_rows, rate.success_pct) == (4, 3, 1, 75.0)
    summary = reports.resort_summary(nightly).first()
    assert (summary.Unique_Orders, summary.Unique_BedTypes, summary.Total_Date_Records,
            summary.Total_Available, summary.Avg_Available) == (5, 3, 10, 33, 3.3)


def test_negative_minimum_is_high_risk_but_not_available(spark):
    rows = [("R", "Bed1", d, -1, 1) for d in (1,)]
    nightly = spark.createDataFrame(
        [(1, 1, r[0], 1, 1, r[1], D(2026, 3, r[2]), D(2026, 3, 1), D(2026, 3, 2), r[3], "Open") for r in rows],
        "OrderId bigint, ResortId bigint, Resort string, PropertyTypeId bigint, RoomTypeId bigint, "
        "BedType string, Date date, Arrival date, Departure date, AvailableCount bigint, Status string",
    )
    overall = reports.overall_minimum_availability(nightly).first()
    assert (overall.Overall_Status, overall.Risk_Level) == ("Not Available", "High Risk")
    rate = reports.bottleneck_success_rate(reports.overall_minimum_availability(nightly)).first()
    assert (rate.available, rate.unavailable) == (0, 0)


def test_repeated_order_rows_each_expand(spark):
    snapshot = _snapshot(spark, [dict(Date=D(2026, 3, 1), Bed1=True, AvailableCount=2)])
    open_orders = _orders(spark, [(1, {"Bed1"}, T(2026, 3, 1), T(2026, 3, 2))])
    nightly = matching.nightly_availability(open_orders.unionAll(open_orders), snapshot)
    assert nightly.count() == 2


def test_time_of_day_is_cut_to_the_calendar_day(spark):
    snapshot = _snapshot(spark, [dict(Date=D(2026, 3, 1), Bed1=True, AvailableCount=2)])
    open_orders = _orders(spark, [(1, {"Bed1"}, T(2026, 3, 1, 15), T(2026, 3, 2, 11))])
    got = [(r.Date, r.AvailableCount) for r in matching.nightly_availability(open_orders, snapshot).collect()]
    assert got == [(D(2026, 3, 1), 2)]


def test_fused_night_sums_equal_snapshot_then_sums(spark, tables_odd):
    from lodgeflow.operators import inventory
    from lodgeflow.sources.tables import read_table

    inv = read_table(spark, tables_odd, "inventory")
    for day in ("2026-01-15", "2026-01-14"):
        fused = matching.latest_available_by_night(inv, day)
        staged = matching.available_by_night(inventory.latest_snapshot(inv, day))
        assert sorted(fused.collect()) == sorted(staged.select(*fused.columns).collect())


def test_approximate_resort_summary_is_within_five_percent(spark, tables_01):
    from lodgeflow.plans import queries

    exact = {r.Resort: r for r in queries.resort_summary(spark, tables_01).collect()}
    approx = {r.Resort: r for r in queries.resort_summary_approx(spark, tables_01).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a.Total_Date_Records, a.Total_Available, a.Avg_Available) == \
            (e.Total_Date_Records, e.Total_Available, e.Avg_Available)
        for col in ("Unique_Orders", "Unique_BedTypes"):
            assert abs(a[col] - e[col]) <= 0.05 * e[col]
            assert e[col] == 0 or a[col] >= 1


def test_null_flag_can_count_as_unset(spark):
    snapshot = _snapshot(spark, [dict(Date=D(2026, 3, 1), Bed1=None, AvailableCount=2),
                                 dict(Date=D(2026, 3, 1), Bed1=True, AvailableCount=5)])
    open_orders = _orders(spark, [(1, {"Bed1"}, T(2026, 3, 1), T(2026, 3, 2))])
    as_set = matching.nightly_availability(open_orders, snapshot).first().AvailableCount
    as_unset = matching.nightly_availability(open_orders, snapshot, null_flag=False).first().AvailableCount
    assert (as_set, as_unset) == (7, 5)


def test_one_pass_minima_equal_two_input_operator(spark, tables_odd, tables_01):
    from collections import Counter

    from lodgeflow.operators import inventory
    from lodgeflow.plans import queries
    from lodgeflow.sources.tables import Tables

    for root in (tables_odd, tables_01):
        t = Tables(spark, root)
        extract = queries.open_order_extract(spark, root)
        nightly = matching.nightly_availability(extract, inventory.latest_snapshot(t.inventory))
        two_inputs = Counter(matching.minimum_availability_per_order(nightly, extract).collect())
        assert Counter(queries.minimum_availability_per_order(spark, root).collect()) == two_inputs


def test_details_come_from_every_mapping_of_a_request(spark):
    snapshot = _snapshot(spark, [dict(Date=D(2026, 3, 1), Bed1=True, AvailableCount=2)])
    rows = [
        (1, T(2026, 1, 1), 1, "Resort A", 2, "V", T(2026, 3, 1), T(2026, 3, 2), "N/A", 1, "Garden", 1,
         False, True, False, False, False, "Open"),
        (1, T(2026, 1, 1), 1, "Resort A", 2, "V", T(2026, 3, 1), T(2026, 3, 2), "Condo", 1, "Ocean", 2,
         False, False, False, False, False, "Open"),
    ]
    open_orders = spark.createDataFrame(rows, OPEN_SCHEMA)
    by_night = matching.available_by_night(snapshot)
    nights = matching.match_nights_with_details(open_orders, by_night)
    got = sorted((r.BedType, r.Min_Available, r.RoomType, r.PropertyType)
                 for r in matching.minimum_availability_from_nights(nights).collect())
    assert got == [("Bed1", 2, "Garden", "None"), ("Bed1", 2, "Ocean", "Condo")]
    nightly = matching.nightly_availability(open_orders, snapshot)
    want = sorted((r.BedType, r.Min_Available, r.RoomType, r.PropertyType)
                  for r in matching.minimum_availability_per_order(nightly, open_orders).collect())
    assert got == want
