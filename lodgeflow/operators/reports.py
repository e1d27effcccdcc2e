"""Reports over the nightly match and the per-request minima.

All are hash aggregates, partially aggregated before their shuffle. Means
use `r2`; percentages use `pyround(x, 1)`. Rows with a null bed type are
dropped explicitly wherever the report groups by bed type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.columns import overall_status, percent, pyround, r2, risk_level
from lodgeflow.operators.inventory import ordered_preview
from lodgeflow.schemas import BED_FLAGS


def _rows():
    return F.count(F.lit(1))


DISPLAY_COLUMNS = (
    "Resort",
    "BedType",
    "Absolute_Min_Available",
    "Max_Available",
    "Avg_Available",
    "Unique_Orders",
    "Unique_Dates",
    "Overall_Status",
    "Risk_Level",
)


def _with_bed(nightly: DataFrame) -> DataFrame:
    return nightly.filter(F.col("BedType").isNotNull())


# Nightly-level reports.

def nightly_totals(nightly: DataFrame) -> DataFrame:
    """One row of totals over all nightly rows, null bed types included."""
    return nightly.agg(
        _rows().alias("total_rows"),
        F.countDistinct("OrderId").alias("unique_orders"),
        F.countDistinct("Resort").alias("unique_resorts"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        pyround(F.avg("AvailableCount"), 2).alias("avg_available"),
        F.coalesce(F.sum("AvailableCount"), F.lit(0)).cast("bigint").alias("total_available"),
        F.count_if(F.col("AvailableCount") == 0).alias("zero_rows"),
    )


def order_availability_summary(nightly: DataFrame) -> DataFrame:
    """Per request and bed type: total, mean, minimum, maximum and nights checked."""
    return _with_bed(nightly).groupBy("OrderId", "Resort", "BedType").agg(
        F.sum("AvailableCount").alias("Total_Available"),
        r2(F.avg("AvailableCount")).alias("Avg_Available"),
        F.min("AvailableCount").alias("Min_Available"),
        F.max("AvailableCount").alias("Max_Available"),
        _rows().alias("Days_Checked"),
    )


def resort_bedtype_summary(nightly: DataFrame) -> DataFrame:
    """Per resort name and bed type: distinct requests, rows, total and mean."""
    return _with_bed(nightly).groupBy("Resort", "BedType").agg(
        F.countDistinct("OrderId").alias("Unique_Orders"),
        _rows().alias("Total_Date_Records"),
        F.sum("AvailableCount").alias("Total_Available"),
        r2(F.avg("AvailableCount")).alias("Avg_Available"),
    )


def _resort_figures(nightly: DataFrame, *keys: str) -> DataFrame:
    """Distinct requests and bed types, rows, total and mean of each resort.

    Rows are summed for each request first, so that counting the requests needs
    no copy of the rows; the few bed types are bits of a number, which roll up.
    """
    bits = F.lit(0)
    for place, bed in enumerate(BED_FLAGS):
        bits = F.when(F.col("BedType") == bed, 1 << place).otherwise(bits)
    per_request = nightly.groupBy(*keys, "OrderId").agg(
        _rows().alias("rows"), F.sum("AvailableCount").alias("total"), F.bit_or(bits).alias("beds"))
    return per_request.groupBy(*keys).agg(
        F.count("OrderId").alias("Unique_Orders"),
        F.bit_count(F.bit_or("beds")).cast("bigint").alias("Unique_BedTypes"),
        F.sum("rows").alias("rows"),
        F.sum("total").alias("Total_Available"),
    ).withColumn("Avg_Available", r2(F.col("Total_Available") / F.col("rows")))


def resort_summary(nightly: DataFrame) -> DataFrame:
    """Per resort name over all nightly rows: distinct requests and bed types, rows, total, mean."""
    return _resort_figures(nightly, "Resort").select(
        "Resort", "Unique_Orders", "Unique_BedTypes", F.col("rows").alias("Total_Date_Records"), "Total_Available", "Avg_Available")


def resort_summary_approx(nightly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """`resort_summary` with HyperLogLog++ distinct counts.

    Avoids the row expansion that exact multi-column distinct counts need;
    totals and the mean stay exact. A non-empty set never reports below 1.
    """
    approx_orders = F.approx_count_distinct("OrderId", rsd)
    approx_beds = F.approx_count_distinct("BedType", rsd)
    return nightly.groupBy("Resort").agg(
        F.when(F.count("OrderId") > 0, F.greatest(approx_orders, F.lit(1))).otherwise(approx_orders)
        .cast("bigint").alias("Unique_Orders"),
        F.when(F.count("BedType") > 0, F.greatest(approx_beds, F.lit(1))).otherwise(approx_beds)
        .cast("bigint").alias("Unique_BedTypes"),
        _rows().alias("Total_Date_Records"),
        F.sum("AvailableCount").alias("Total_Available"),
        r2(F.avg("AvailableCount")).alias("Avg_Available"),
    )


def resort_availability_analysis(nightly: DataFrame) -> DataFrame:
    """Per resort id and name: total and mean availability, rows, distinct requests and bed types."""
    return _resort_figures(nightly, "ResortId", "Resort").select(
        "ResortId", "Resort", "Total_Available", "Avg_Available", F.col("rows").alias("Total_Days"), "Unique_Orders",
        "Unique_BedTypes")


def bed_type_analysis(nightly: DataFrame) -> DataFrame:
    """Per resort name and bed type: total availability, rows and distinct requests."""
    return _with_bed(nightly).groupBy("Resort", "BedType").agg(
        F.sum("AvailableCount").alias("Total_Available"),
        _rows().alias("Total_Records"),
        F.countDistinct("OrderId").alias("Unique_Orders"),
    )


def top_resorts_by_availability(analysis: DataFrame, k: int = 10) -> DataFrame:
    """The `k` resorts with the highest total, ties to the smaller name, then id."""
    return (
        analysis.orderBy(F.desc("Total_Available"), F.asc("Resort"), F.asc("ResortId"))
        .limit(k)
        .select("ResortId", "Resort", "Total_Available", "Avg_Available", "Unique_Orders", "Unique_BedTypes")
    )


def overall_minimum_availability(nightly: DataFrame) -> DataFrame:
    """Per resort name and bed type: the bottleneck night over all requests, status and risk."""
    agg = _with_bed(nightly).groupBy("Resort", "BedType").agg(
        F.min("AvailableCount").alias("Absolute_Min_Available"),
        F.max("AvailableCount").alias("Max_Available"),
        r2(F.avg("AvailableCount")).alias("Avg_Available"),
        _rows().alias("Total_Records"),
        F.countDistinct("OrderId").alias("Unique_Orders"),
        F.countDistinct("Date").alias("Unique_Dates"),
        F.min("Date").alias("Earliest_Date"),
        F.max("Date").alias("Latest_Date"),
    )
    return agg.withColumn("Overall_Status", overall_status("Absolute_Min_Available")).withColumn(
        "Risk_Level", risk_level("Absolute_Min_Available")
    )


def bottleneck_success_rate(overall: DataFrame) -> DataFrame:
    """Share of combinations whose bottleneck night still has a unit."""
    return overall.agg(
        _rows().alias("combinations"),
        F.count_if(F.col("Absolute_Min_Available") > 0).alias("available"),
        F.count_if(F.col("Absolute_Min_Available") == 0).alias("unavailable"),
    ).withColumn("success_pct", percent("available", "combinations"))


def risk_distribution(overall: DataFrame) -> DataFrame:
    """Rows and share per risk level, the most frequent first.

    The share's denominator is a window over the grouped result, which has
    at most four rows, so the single-partition window is harmless.
    """
    counts = overall.groupBy("Risk_Level").agg(_rows().alias("Count"))
    total = F.sum("Count").over(Window.partitionBy(F.lit(1)))
    return counts.select("Risk_Level", "Count", percent(F.col("Count"), total).alias("Percentage")).orderBy(
        F.desc("Count"), "Risk_Level")


def critical_combinations(overall: DataFrame) -> DataFrame:
    """Every combination whose bottleneck night had no unit, by resort and bed type."""
    return overall.filter(F.col("Absolute_Min_Available") == 0).select(*DISPLAY_COLUMNS).orderBy("Resort", "BedType")


def best_combinations(overall: DataFrame, k: int = 10) -> DataFrame:
    """The `k` combinations with the highest positive bottleneck."""
    return (
        overall.filter(F.col("Absolute_Min_Available") > 0)
        .orderBy(F.desc("Absolute_Min_Available"), F.asc("Resort"), F.asc("BedType"))
        .limit(k)
        .select(*DISPLAY_COLUMNS)
    )


def resort_overall_minimum_summary(overall: DataFrame) -> DataFrame:
    """Per resort name: minimum, maximum and mean of its bed-type bottlenecks."""
    return overall.groupBy("Resort").agg(
        F.min("Absolute_Min_Available").alias("Resort_Min_of_Mins"),
        F.max("Absolute_Min_Available").alias("Resort_Max_Min"),
        r2(F.avg("Absolute_Min_Available")).alias("Resort_Avg_Min"),
        _rows().alias("BedType_Count"),
        F.sum("Unique_Orders").alias("Total_Orders"),
    )


# Per-request reports.

PER_ORDER_ORDER = ("Resort", "BedType", "Min_Available")


def order_success_rate(per_order: DataFrame) -> DataFrame:
    """Share of per-request rows whose whole stay has a unit; negatives are in neither bucket."""
    return per_order.agg(
        _rows().alias("total_rows"),
        F.count_if(F.col("Min_Available") > 0).alias("available_rows"),
        F.count_if(F.col("Min_Available") == 0).alias("unavailable_rows"),
    ).withColumn("success_pct", percent("available_rows", "total_rows"))


def property_type_distribution(per_order: DataFrame) -> DataFrame:
    """Rows per property type, the most frequent first."""
    return per_order.groupBy("PropertyType").agg(_rows().alias("Orders")).orderBy(F.desc("Orders"), "PropertyType")


def vendor_distribution(per_order: DataFrame) -> DataFrame:
    """Rows per vendor, the most frequent first; rows without a vendor are left out."""
    named = per_order.filter(F.col("Vendor").isNotNull())
    return named.groupBy("Vendor").agg(_rows().alias("Orders")).orderBy(F.desc("Orders"), "Vendor")


def resort_minimum_summary(per_order: DataFrame) -> DataFrame:
    """Per resort name: rows, mean minimum and the vendor of the first row.

    "First" is by BedType, Min_Available, Vendor ascending with nulls last,
    taken with `min_by` over an explicit key rather than input order.
    """
    key = F.struct(
        F.col("BedType").isNull(), F.col("BedType"),
        F.col("Min_Available").isNull(), F.col("Min_Available"),
        F.col("Vendor").isNull(), F.col("Vendor"),
    )
    return per_order.groupBy("Resort").agg(
        _rows().alias("Orders_Count"),
        r2(F.avg("Min_Available")).alias("Avg_Min_Available"),
        F.min_by("Vendor", key).alias("Vendor"),
    )


def _per_order_rows(per_order: DataFrame, condition, k: int) -> DataFrame:
    return ordered_preview(per_order.filter(condition), list(PER_ORDER_ORDER), k)


def unavailable_orders(per_order: DataFrame, k: int = 10) -> DataFrame:
    """First `k` rows without availability, in report order."""
    return _per_order_rows(per_order, F.col("Min_Available") == 0, k)


def available_orders(per_order: DataFrame, k: int = 10) -> DataFrame:
    """First `k` rows with availability in report order; not the largest minima."""
    return _per_order_rows(per_order, F.col("Min_Available") > 0, k)


def nightly_preview(nightly: DataFrame, n: int = 15) -> DataFrame:
    return ordered_preview(nightly, ["Resort", "BedType", "Date", "OrderId"], n)


def order_summary_preview(summary: DataFrame, n: int = 15) -> DataFrame:
    return ordered_preview(summary, ["Resort", "BedType", "OrderId"], n)


def per_order_preview(per_order: DataFrame, n: int = 15) -> DataFrame:
    return ordered_preview(per_order, list(PER_ORDER_ORDER), n)
