"""Night-by-night matching of open requests against the latest snapshot.

The naive match scans the whole snapshot for every night of every request.
Here the snapshot is first reduced to one row per (resort, property type,
night) holding one sum per bed flag plus a sum over all rows; every request
night then needs a single equi-join lookup, which cannot fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.columns import bed_type, coerce_bed_flags, normalize_property_type
from lodgeflow.operators.inventory import live_rows_of_day
from lodgeflow.operators.orders import stay_is_valid
from lodgeflow.schemas import BED_FLAGS

NIGHTLY_COLUMNS = (
    "OrderId",
    "ResortId",
    "Resort",
    "PropertyTypeId",
    "RoomTypeId",
    "BedType",
    "Date",
    "Arrival",
    "Departure",
    "AvailableCount",
    "Status",
)

PER_ORDER_COLUMNS = (
    "Resort",
    "BedType",
    "Arrival",
    "Departure",
    "Min_Available",
    "RoomType",
    "PropertyType",
    "Vendor",
)

MATCH_KEYS = ("ResortId", "PropertyTypeId", "Date")
_ALL_BEDS = "_any_bed"


def stay_nights(open_orders: DataFrame) -> DataFrame:
    """One row per night of each valid stay, with dates cut to calendar days.

    Nights run from the arrival day to the day before departure; rows without
    a night are left out here and reported by `rejected_stays`. Repeated rows
    each expand.
    """
    arrival, departure = F.to_date("Arrival"), F.to_date("Departure")
    return (
        open_orders.filter(stay_is_valid())
        .withColumn("Arrival", arrival)
        .withColumn("Departure", departure)
        .withColumn("BedType", bed_type())
        .withColumn("Date", F.explode(F.sequence(F.col("Arrival"), F.date_sub(F.col("Departure"), 1))))
    )


def bed_sums(null_flag: bool = True):
    """One sum per bed flag plus the sum over all rows; a null flag counts as `null_flag`."""
    sums = [
        F.sum(F.when(F.coalesce(F.col(flag), F.lit(null_flag)), F.col("AvailableCount"))).alias(flag)
        for flag in BED_FLAGS
    ]
    return [*sums, F.sum("AvailableCount").alias(_ALL_BEDS)]


def available_by_night(snapshot: DataFrame, null_flag: bool = True) -> DataFrame:
    """Snapshot reduced to one row per (resort, property type, night).

    Holds one sum per bed flag (a null flag counts as set unless `null_flag`
    is False; a row with several flags counts for each) and `_any_bed`, the
    sum over all rows, for requests without a bed type. Room types are summed
    together.
    """
    return (
        coerce_bed_flags(snapshot, null_flag)
        .filter(F.col("ResortId").isNotNull() & F.col("PropertyTypeId").isNotNull())
        .groupBy(*MATCH_KEYS)
        .agg(*bed_sums(null_flag))
    )


def latest_available_by_night(inventory: DataFrame, as_of, null_flag: bool = True) -> DataFrame:
    """`available_by_night` of the latest snapshot, computed straight from the inventory.

    The live rows of the day are first summed per (resort, run, property type,
    night), which is partially aggregated before its shuffle. Each resort's
    highest run is then picked from those few sums, so the inventory is read
    once, its raw rows are never shuffled, and what meets in one task for a
    resort is bounded by its nights and runs of a day.
    The result equals `available_by_night(latest_snapshot(inventory, as_of))`.
    """
    per_run = live_rows_of_day(inventory, as_of).groupBy("ResortId", "RunCount", "PropertyTypeId", "Date").agg(
        *bed_sums(null_flag))
    latest = F.max("RunCount").over(Window.partitionBy("ResortId"))
    return (per_run.withColumn("_latest_run", latest)
            .filter((F.col("RunCount") == F.col("_latest_run")) & F.col("ResortId").isNotNull() & F.col("PropertyTypeId").isNotNull())
            .drop("RunCount", "_latest_run"))


def nightly_availability(open_orders: DataFrame, snapshot: DataFrame, null_flag: bool = True) -> DataFrame:
    """Units available on every night of every open request.

    A night with no matching snapshot row, or only null counts, gets 0.
    Requests do not consume units: each request sees the full count.
    """
    return match_nights(open_orders, available_by_night(snapshot, null_flag))


def match_nights(open_orders: DataFrame, by_night: DataFrame) -> DataFrame:
    """Nightly match of the requests against per-night sums (see `available_by_night`)."""
    return match_nights_with_details(open_orders, by_night, details=())


DETAIL_COLUMNS = ("RoomType", "PropertyType", "Vendor")


def match_nights_with_details(open_orders: DataFrame, by_night: DataFrame, details=DETAIL_COLUMNS) -> DataFrame:
    """`match_nights` that also carries other columns of each request, by default its type and vendor names."""
    return with_units(stay_nights(open_orders), by_night).select(*NIGHTLY_COLUMNS, *details)


def with_units(nights: DataFrame, by_night: DataFrame, name: str = "AvailableCount") -> DataFrame:
    """Add the units of each night's bed type as column `name`; 0 where `by_night` has none."""
    n, s = nights.alias("n"), by_night.alias("s")
    cond = [F.col(f"n.{k}") == F.col(f"s.{k}") for k in MATCH_KEYS]
    pick = F.col(f"s.{_ALL_BEDS}")
    for flag in BED_FLAGS:
        pick = F.when(F.col("n.BedType") == flag, F.col(f"s.{flag}")).otherwise(pick)
    return n.join(s, cond, "left").select("n.*", F.coalesce(pick, F.lit(0)).cast("bigint").alias(name))


def order_details(open_orders: DataFrame) -> DataFrame:
    """Distinct (OrderId, RoomType, PropertyType, Vendor), property type normalised first."""
    return open_orders.select(
        "OrderId", "RoomType", normalize_property_type("PropertyType").alias("PropertyType"), "Vendor"
    ).distinct()


def minimum_availability_per_order(nightly: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Smallest nightly count over each request's stay, with its details.

    Rows without a bed type are dropped first. Each per-request minimum pairs
    with every distinct detail row of its request; the request id is then
    dropped, so equal rows may repeat and all are kept.
    """
    minima = (
        nightly.filter(F.col("BedType").isNotNull())
        .groupBy("OrderId", "Resort", "BedType", "Arrival", "Departure")
        .agg(F.min("AvailableCount").alias("Min_Available"))
    )
    return minima.join(order_details(open_orders), "OrderId", "left").select(*PER_ORDER_COLUMNS)


def minimum_availability_from_nights(nights: DataFrame) -> DataFrame:
    """`minimum_availability_per_order` computed from the nights alone, in one pass.

    `nights` comes from `match_nights_with_details`. Rows of one request are
    copies in the order table, so all extract rows of a request share its
    dates and either all have nights or none do; the request's distinct
    details can therefore be collected from its nights. Each group collects
    its small set of details next to its minimum; a window over the request
    (one row per group, a handful per request) unites the sets of all its
    groups, including groups without a bed type, before those are dropped.
    This avoids building the open-order extract a second time.
    """
    detail = F.struct(
        F.col("RoomType").alias("RoomType"),
        normalize_property_type("PropertyType").alias("PropertyType"),
        F.col("Vendor").alias("Vendor"),
    )
    groups = nights.groupBy("OrderId", "Resort", "BedType", "Arrival", "Departure").agg(
        F.min("AvailableCount").alias("Min_Available"), F.collect_set(detail).alias("_details")
    )
    every = F.array_distinct(F.flatten(F.collect_list("_details").over(Window.partitionBy("OrderId"))))
    return (
        groups.withColumn("_all", every)
        .filter(F.col("BedType").isNotNull())
        .select("Resort", "BedType", "Arrival", "Departure", "Min_Available", F.inline("_all"))
        .select(*PER_ORDER_COLUMNS)
    )
