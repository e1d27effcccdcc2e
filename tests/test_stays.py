"""Questions about whole stays against plain Python that looks at every night."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators import inventory
from lodgeflow.plans import queries

DAY = dt.date(2026, 1, 15)
BEDS = ("Studio", "Bed1", "Bed2", "Bed3", "Bed4")


def _days(first, end):
    return [first + dt.timedelta(k) for k in range((end - first).days)]


def _units(rows):
    """Units of each (resort, property type, bed type, night); a flag that is null counts as set."""
    found = Counter()
    for r in rows:
        for bed in BEDS:
            if r[bed] is None or r[bed]:
                found[r.ResortId, r.PropertyTypeId, bed, r.Date] += r.AvailableCount or 0
    return found


def _lowest(units, key, first, end):
    return min(units[(*key, d)] for d in _days(first, end))


@pytest.fixture(scope="module", params=["tables_01", "tables_odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def wanted(spark, root):
    """Smallest nightly count of every request, from the nightly match."""
    nightly = queries.nightly_availability(spark, root).filter("BedType IS NOT NULL")
    rows = nightly.groupBy("OrderId", "ResortId", "PropertyTypeId", "BedType", "Arrival", "Departure").agg(
        F.min("AvailableCount").alias("units")).collect()
    return {r[:4]: r[4:] for r in map(tuple, rows)}


def test_periods_rebuild_every_snapshot(spark, root):
    history = queries.snapshot_history_backfill(spark, root)
    periods = queries.snapshot_periods(spark, root).cache()
    days = F.explode(F.sequence("first_day", "last_day"))
    rebuilt = (periods.withColumn("snapshot_date", days).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
               .select("snapshot_date", *inventory.STATE_COLUMNS))
    stored = history.select(rebuilt.columns)
    assert rebuilt.exceptAll(stored).isEmpty() and stored.exceptAll(rebuilt).isEmpty()
    touching = periods.alias("a").join(periods.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (
        *inventory.STATE_COLUMNS, "copies")]).filter("b.first_day > a.first_day AND b.first_day <= date_add(a.last_day, 1)")
    assert touching.isEmpty()
