"""Versioned inventory: the latest live scrape run per resort and its profiles.

Each scrape run of a resort on a creation day writes one row per unit line and
night; `RunCount` numbers the runs of that day. The snapshot of a day keeps,
per resort, every live row of its highest run created that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.columns import percent, pyround
from lodgeflow.schemas import SNAPSHOT_COLUMNS

DEFAULT_AS_OF = dt.date(2026, 1, 15)


def as_date(value) -> dt.date:
    """A calendar day from a date, datetime or ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def live_rows_of_day(inventory: DataFrame, as_of) -> DataFrame:
    """Live rows created on the `as_of` calendar day.

    The day is written as a half-open range of zone-less timestamps, so the
    predicate reaches the Parquet reader (and partition pruning, when the
    table is partitioned by creation day) and does not depend on the session
    time zone. A null `IsDeleted` is not live.
    """
    day = as_date(as_of)
    start = F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{(day + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return inventory.filter(
        (F.col("IsDeleted") == F.lit(False)) & (F.col("CreationDate") >= start) & (F.col("CreationDate") < end)
    )


def latest_snapshot(inventory: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every live row of each resort's highest run created on `as_of`.

    Greatest-per-group as aggregate plus join back: the per-resort maximum is
    one small row per resort (partially aggregated before its shuffle), and
    the join back needs no window that would send a large resort's rows to a
    single task. Deleted rows and rows of other days never raise the maximum;
    rows scraped twice stay twice; a resort whose live rows all lack a run
    number is absent.
    """
    live = live_rows_of_day(inventory, as_of)
    latest_run = live.groupBy("ResortId").agg(F.max("RunCount").alias("_latest_run"))
    return (
        live.join(latest_run, (live["ResortId"] == latest_run["ResortId"])
                  & (live["RunCount"] == latest_run["_latest_run"]), "left_semi")
        .select(*SNAPSHOT_COLUMNS)
    )


def snapshot_history(inventory: DataFrame) -> DataFrame:
    """The latest snapshot of every creation day at once, with `snapshot_date` in front.

    One pass for all days: the maximum run is taken per (day, resort) and
    joined back, which equals computing `latest_snapshot` day by day.
    """
    live = inventory.filter(F.col("IsDeleted") == F.lit(False)).withColumn(
        "snapshot_date", F.to_date("CreationDate")
    )
    latest_run = live.groupBy("snapshot_date", "ResortId").agg(F.max("RunCount").alias("_latest_run"))
    cond = (
        (live["snapshot_date"] == latest_run["snapshot_date"])
        & (live["ResortId"] == latest_run["ResortId"])
        & (live["RunCount"] == latest_run["_latest_run"])
    )
    return live.join(latest_run, cond, "left_semi").select("snapshot_date", *SNAPSHOT_COLUMNS)


def inventory_profile(snapshot: DataFrame) -> DataFrame:
    """Per resort: run numbers, night range, rows and available units."""
    return snapshot.groupBy("ResortId").agg(
        F.min("RunCount").alias("MinRunCount"),
        F.max("RunCount").alias("MaxRunCount"),
        F.countDistinct("RunCount").alias("UniqueRunCounts"),
        F.min("Date").alias("EarliestDate"),
        F.max("Date").alias("LatestDate"),
        F.countDistinct("Date").alias("UniqueDates"),
        F.count(F.lit(1)).alias("TotalRecords"),
        F.coalesce(F.sum("AvailableCount"), F.lit(0)).cast("bigint").alias("TotalAvailableUnits"),
    )


def inventory_totals(snapshot: DataFrame) -> DataFrame:
    """One row of snapshot totals; an empty snapshot gives zeros and nulls."""
    return snapshot.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("ResortId").alias("unique_resorts"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.coalesce(F.sum("AvailableCount"), F.lit(0)).cast("bigint").alias("total_available"),
        pyround(F.avg("AvailableCount"), 2).alias("avg_available"),
        F.count_if(F.col("AvailableCount") > 0).alias("rows_available"),
    ).select(
        "total_rows",
        "unique_resorts",
        "first_date",
        "last_date",
        "total_available",
        "avg_available",
        "rows_available",
        percent("rows_available", "total_rows").alias("pct_available"),
    )


def run_distribution(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Rows per run number, for the `k` lowest run numbers."""
    return (
        snapshot.groupBy("RunCount")
        .agg(F.count(F.lit(1)).alias("Rows"))
        .orderBy(F.asc_nulls_last("RunCount"))
        .limit(k)
    )


def top_resorts_by_records(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The `k` resorts with the most snapshot rows, ties to the smaller id."""
    return (
        snapshot.groupBy("ResortId")
        .agg(F.count(F.lit(1)).alias("Records"), F.max("RunCount").alias("MaxRunCount"))
        .orderBy(F.desc("Records"), F.asc("ResortId"))
        .limit(k)
    )


def ordered_preview(df: DataFrame, order_by, n: int) -> DataFrame:
    """First `n` rows ordered by `order_by`, then every other column, nulls last."""
    keys = list(order_by) + [c for c in df.columns if c not in order_by]
    return df.orderBy(*[F.asc_nulls_last(c) for c in keys]).limit(n)


def snapshot_preview(snapshot: DataFrame, n: int = 10) -> DataFrame:
    return ordered_preview(snapshot, ["ResortId", "PropertyTypeId", "RoomTypeId", "Date"], n)


def snapshot_changes(history: DataFrame) -> DataFrame:
    """Units gained or lost per resort, property type and night between consecutive snapshots.

    `history` is the output of `snapshot_history`. For every resort and each
    pair of consecutive scrape days on which it has a snapshot, the total
    available units per (property type, night) on both days are compared; a
    night present on only one of the two days counts 0 on the other. The
    consecutive days come from a window over each resort's few snapshot
    days (one row per day), never over its inventory rows.
    """
    units = history.groupBy("snapshot_date", "ResortId", "PropertyTypeId", "Date").agg(
        F.coalesce(F.sum("AvailableCount"), F.lit(0)).cast("bigint").alias("units")
    )
    # Derived from `units`, so every branch shares one aggregated exchange.
    days = units.select("ResortId", "snapshot_date").distinct()
    order = Window.partitionBy("ResortId").orderBy("snapshot_date")
    pairs = days.withColumn("previous_snapshot", F.lag("snapshot_date").over(order)).filter(
        F.col("previous_snapshot").isNotNull()
    )
    after = units.join(pairs, ["ResortId", "snapshot_date"]).withColumnRenamed("units", "units_after")
    before = (
        units.withColumnRenamed("snapshot_date", "previous_snapshot")
        .join(pairs, ["ResortId", "previous_snapshot"])
        .withColumnRenamed("units", "units_before")
    )
    keys = ["ResortId", "PropertyTypeId", "Date", "previous_snapshot", "snapshot_date"]
    b, a = before.alias("b"), after.alias("a")
    cond = [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys]
    both = b.join(a, cond, "full")
    out = [F.coalesce(F.col(f"b.{k}"), F.col(f"a.{k}")).alias(k) for k in keys]
    units_before = F.coalesce(F.col("b.units_before"), F.lit(0)).cast("bigint")
    units_after = F.coalesce(F.col("a.units_after"), F.lit(0)).cast("bigint")
    return both.select(*out, units_before.alias("units_before"), units_after.alias("units_after"),
                       (units_after - units_before).alias("change"))


STATE_COLUMNS = tuple(c for c in SNAPSHOT_COLUMNS if c not in ("RunCount", "CreationDate"))


def snapshot_periods(history: DataFrame) -> DataFrame:
    """The snapshot history as periods of unchanged availability, each state stored once.

    A state is a snapshot row without its run number and scrape time. Its period
    is a longest stretch of consecutive days whose snapshots hold it equally
    often (`copies`). Days without it, or with another number of copies, end it.
    """
    daily = history.groupBy(*STATE_COLUMNS, "snapshot_date").agg(F.count(F.lit(1)).alias("copies"))
    # Days in a row less their place in order give the same number; a state has one row a day.
    order = Window.partitionBy(*STATE_COLUMNS, "copies").orderBy("snapshot_date")
    return (
        daily.withColumn("_period", F.unix_date("snapshot_date") - F.row_number().over(order))
        .groupBy(*STATE_COLUMNS, "copies", "_period")
        .agg(F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"))
        .select(*STATE_COLUMNS, "first_day", "last_day", "copies")
    )
