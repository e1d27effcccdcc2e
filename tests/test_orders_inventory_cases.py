"""Hand-built cases for the open-order extract and the latest snapshot. All rows are made up."""

from __future__ import annotations

import datetime as dt

from lodgeflow.plans import queries
from lodgeflow.operators import inventory, orders
from lodgeflow.schemas import CODE_NAMES, INVENTORY, LISTINGS, ORDER_BOOKINGS, RESORTS, STAY_ORDERS

T = dt.datetime
D = dt.date
DAY = T(2026, 1, 15, 3)
YESTERDAY = T(2026, 1, 14, 3)


def _inventory(spark, rows):
    out = []
    for i, (resort, run, created, deleted, count) in enumerate(rows):
        out.append((i, resort, 1, 1, False, True, False, False, False, D(2026, 3, 1), count, run, created, deleted))
    return spark.createDataFrame(out, INVENTORY)


def test_latest_snapshot_rules(spark):
    inv = _inventory(spark, [
        (1, 1, DAY, False, 5), (1, 2, DAY, False, 6), (1, 3, DAY, True, 7), (1, 9, YESTERDAY, False, 8),
        (2, 1, YESTERDAY, False, 1),
        (3, None, DAY, False, 2),
        (4, 2, DAY, False, 3), (4, 2, DAY, False, 3), (4, 1, DAY, False, 4),
        (5, 4, DAY, None, 9), (5, 1, DAY, False, 1),
    ])
    snap = inventory.latest_snapshot(inv, "2026-01-15")
    got = sorted((r.ResortId, r.RunCount, r.AvailableCount) for r in snap.collect())
    assert got == [(1, 2, 6), (4, 2, 3), (4, 2, 3), (5, 1, 1)]


def test_snapshot_history_equals_each_day(spark):
    inv = _inventory(spark, [
        (1, 1, DAY, False, 5), (1, 2, DAY, False, 6), (1, 3, YESTERDAY, False, 7), (1, 4, YESTERDAY, True, 1),
    ])
    history = sorted((r.snapshot_date, r.RunCount) for r in inventory.snapshot_history(inv).collect())
    assert history == [(D(2026, 1, 14), 3), (D(2026, 1, 15), 2)]


def _order_tables(spark):
    codes = spark.createDataFrame([
        ("vendor", 2, "Made-up Vendor"), ("vendor", 5, "Other Vendor"),
        ("property_type", 1, "Condo"), ("property_type", 3, "N/A"),
        ("room_type", 1, "Standard"), ("room_type", 9, None),
        ("status", 34, "Open"), ("status", 31, "Confirmed"),
        ("source", 1, "Web"),
    ], CODE_NAMES)
    resorts = spark.createDataFrame([
        (10, "Twin Name Resort", 2), (11, "Twin Name Resort", 2), (12, "Other Vendor Resort", 5),
    ], RESORTS)
    listings = spark.createDataFrame([
        (100, 10, 1, 1, False, True, False, False, False),
        (101, 11, 3, 9, None, None, True, False, False),
        (101, 10, 1, 1, True, False, False, False, False),
        (102, 12, 1, 1, False, True, False, False, False),
        (103, 10, None, 1, False, True, False, False, False),
    ], LISTINGS)
    a, b = T(2026, 3, 1), T(2026, 3, 3)
    stay = spark.createDataFrame([
        (1, T(2026, 1, 1), a, b, 100, 1, 34),
        (1, T(2026, 1, 1), a, b, 100, 1, 34),
        (2, T(2026, 1, 1), a, b, 101, 1, 34),
        (3, T(2026, 1, 1), a, b, 100, 99, 34),
        (4, T(2026, 1, 1), a, b, 100, None, 34),
        (5, T(2026, 1, 1), a, b, 100, 1, 31),
        (6, T(2026, 1, 1), a, b, 102, 1, 34),
        (7, T(2026, 1, 1), a, b, 103, 1, 34),
        (8, T(2026, 1, 1), a, b, 999, 1, 34),
    ], STAY_ORDERS)
    bookings = spark.createDataFrame([(1, 500), (1, 501), (1, None), (2, 502)], ORDER_BOOKINGS)
    return stay, listings, resorts, codes, bookings


def test_open_order_extract_rules(spark):
    stay, listings, resorts, codes, bookings = _order_tables(spark)
    extract = orders.open_order_extract(stay, listings, resorts, codes, bookings)
    rows = sorted((r.OrderId, r.ResortId, r.Resort, r.PropertyType, r.RoomType, r.Studio, r.Vendor, r.Status)
                  for r in extract.collect())
    assert rows == [
        (1, 10, "Twin Name Resort", "Condo", "Standard", False, "Made-up Vendor", "Open"),
        (2, 10, "Twin Name Resort", "Condo", "Standard", True, "Made-up Vendor", "Open"),
        (2, 11, "Twin Name Resort", "N/A", None, None, "Made-up Vendor", "Open"),
    ]


def test_orders_per_resort_keys_on_id_and_name(spark):
    stay, listings, resorts, codes, bookings = _order_tables(spark)
    extract = orders.open_order_extract(stay, listings, resorts, codes, bookings)
    counts = sorted(tuple(r) for r in orders.orders_per_resort(extract).collect())
    assert counts == [(10, "Twin Name Resort", 2), (11, "Twin Name Resort", 1)]


def test_status_and_vendor_are_parameters(spark):
    stay, listings, resorts, codes, bookings = _order_tables(spark)
    confirmed = orders.open_order_extract(stay, listings, resorts, codes, bookings, status_id=31)
    assert [r.OrderId for r in confirmed.collect()] == [5]
    other = orders.open_order_extract(stay, listings, resorts, codes, bookings, vendor_id=5)
    assert [(r.OrderId, r.Vendor) for r in other.collect()] == [(6, "Other Vendor")]


def test_snapshot_changes_between_consecutive_days(spark):
    def row(i, resort, night, count, created):
        return (i, resort, 1, 1, False, True, False, False, False, D(2026, 3, night), count, 1, created, False)

    inv = spark.createDataFrame([
        row(0, 1, 1, 5, YESTERDAY), row(1, 1, 3, 4, YESTERDAY),
        row(2, 1, 1, 3, DAY), row(3, 1, 2, 2, DAY),
        row(4, 2, 1, 9, DAY),
    ], INVENTORY)
    changes = inventory.snapshot_changes(inventory.snapshot_history(inv))
    got = sorted((r.ResortId, r.Date.day, r.units_before, r.units_after, r.change) for r in changes.collect())
    assert got == [(1, 1, 5, 3, -2), (1, 2, 0, 2, 2), (1, 3, 4, 0, -4)]
    assert {(r.previous_snapshot, r.snapshot_date) for r in changes.collect()} == {(D(2026, 1, 14), D(2026, 1, 15))}


def test_open_orders_start_no_job_while_being_built(spark, tables_01):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "building")
    queries.open_order_extract(spark, tables_01)
    assert not tracker.getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("tests", "tests")
