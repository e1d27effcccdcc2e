"""Offer-lookup planning: demand, resort mapping, plan, rejects and the fetch ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.columns import parse_date, product_id

DEMAND_KEYS = ("ResortId", "Resort", "Arrival", "Departure")
SUCCESS, FAILED = "SUCCESS", "FAILED"
NO_MAPPING, BAD_DATE = "no_mapping", "bad_date"


def request_demand(demand_orders: DataFrame, min_units: int = 1) -> DataFrame:
    """Distinct stays wanting more than `min_units` units, strings compared as stored."""
    return demand_orders.filter(F.col("MinUnits") > min_units).select(*DEMAND_KEYS).distinct()


def resort_id_mapping(id_map: DataFrame, order_col: str = "row_no") -> DataFrame:
    """External resort number from each resort's first mapping row.

    The first row is the one with the smallest `order_col`; when its id is
    null the resort stays unmapped even if a later row has one. An aggregate
    (`min_by`) rather than a window, so a resort with many rows is partially
    aggregated instead of landing whole in one task.
    """
    first = id_map.filter(F.col(order_col).isNotNull()).groupBy("ResortId").agg(
        F.min_by("external_id", F.col(order_col)).alias("external_id")
    )
    return first.filter(F.col("external_id").isNotNull())


def classify_demand(demand: DataFrame, mapping: DataFrame) -> DataFrame:
    """Demand rows with their mapping, parsed dates and a reject reason (null if plannable).

    One left join feeds both the plan and the rejects, so together they
    cover the demand exactly once.
    """
    arrival, departure = parse_date("Arrival"), parse_date("Departure")
    joined = demand.join(mapping, "ResortId", "left")
    reason = (
        F.when(F.col("external_id").isNull(), F.lit(NO_MAPPING))
        .when(F.col("_in").isNull() | F.col("_out").isNull(), F.lit(BAD_DATE))
    )
    return (
        joined.withColumn("_in", arrival)
        .withColumn("_out", departure)
        .withColumn("reason", reason)
    )


def request_plan(demand: DataFrame, mapping: DataFrame) -> DataFrame:
    """Offer lookups: mapped demand with parsable dates, product id and ISO dates."""
    return classify_demand(demand, mapping).filter(F.col("reason").isNull()).select(
        "ResortId",
        "Resort",
        "external_id",
        product_id("external_id").alias("product_id"),
        F.date_format("_in", "yyyy-MM-dd").alias("check_in"),
        F.date_format("_out", "yyyy-MM-dd").alias("check_out"),
    )


def request_rejects(demand: DataFrame, mapping: DataFrame) -> DataFrame:
    """Demand rows that cannot be looked up: no mapping (tested first) or a bad date."""
    return classify_demand(demand, mapping).filter(F.col("reason").isNotNull()).select(
        *DEMAND_KEYS, "reason"
    )


def _archived(parsed: DataFrame) -> DataFrame:
    """The stay that each complete reply answers, with its path, time and whether the response has a non-null field."""
    info = F.col("info")
    reply = F.when(F.col("parses"), F.struct(
        info["resort_id"].alias("_rid"),
        info["check_in"].alias("_in"),
        info["check_out"].alias("_out"),
        F.col("file_name").alias("filepath"),
        info["fetch_timestamp"].alias("fetch_timestamp"),
        F.col("answered").alias("_ok"),
    ))
    # Unpacked as a list of one, so that no filter moves below the parse and repeats it.
    return parsed.select(F.explode_outer(F.array(reply)).alias("reply")).select("reply.*")


def fetch_ledger(plan: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per plan row and each archived reply of that stay.

    A plan row without a reply gives one row with null path and time.
    'SUCCESS' needs a reply whose response has a non-null field; an empty
    response object counts as failed.
    """
    replies = _archived(parsed)
    cond = (
        (F.col("ResortId") == F.col("_rid"))
        & (F.col("check_in") == F.col("_in"))
        & (F.col("check_out") == F.col("_out"))
    )
    return plan.join(replies, cond, "left").select(
        F.col("ResortId").alias("resort_id"),
        F.col("Resort").alias("resort_name"),
        "external_id",
        "product_id",
        "check_in",
        "check_out",
        F.when(F.coalesce(F.col("_ok"), F.lit(False)), F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        "filepath",
        "fetch_timestamp",
    )


def fetch_summary(ledger: DataFrame, rejects: DataFrame) -> DataFrame:
    """Ledger totals; the error count also includes rejected requests.

    Both inputs are tagged and unioned, then aggregated once, so no join of
    two one-row results is needed.
    """
    tagged = ledger.select(F.col("status"), F.lit(0).alias("rejected")).unionByName(
        rejects.select(F.lit(None).cast("string").alias("status"), F.lit(1).alias("rejected"))
    )
    totals = tagged.agg(
        F.count_if(F.col("rejected") == 0).alias("total_requests"),
        F.count_if(F.col("status") == SUCCESS).alias("successful"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.col("rejected") == 1).alias("_rejected"),
    )
    return totals.select(
        "total_requests", "successful", "failed", (F.col("failed") + F.col("_rejected")).alias("errors")
    )


def successful_fetch_preview(ledger: DataFrame, n: int = 3) -> DataFrame:
    """First `n` successful lookups by fetch time, then path."""
    return (
        ledger.filter(F.col("status") == SUCCESS)
        .orderBy(F.asc_nulls_last("fetch_timestamp"), F.asc_nulls_last("filepath"))
        .limit(n)
    )


def demand_coverage(demand_orders: DataFrame, mapping: DataFrame, parsed: DataFrame, min_units: int = 1) -> DataFrame:
    """Per resort and stay in demand, how many archived replies exist; never fetched are planned stays without one.

    A stay counts once however its dates or its resort's name are written;
    demand rows with an unreadable date are left out. `planned` is true when
    the lookup plan for more than `min_units` units holds the stay.
    """
    stays = (
        demand_orders.select("ResortId", "MinUnits", parse_date("Arrival").alias("_in"), parse_date("Departure").alias("_out"))
        .filter(F.col("_in").isNotNull() & F.col("_out").isNotNull())
        .groupBy("ResortId", F.date_format("_in", "yyyy-MM-dd").alias("check_in"),
                 F.date_format("_out", "yyyy-MM-dd").alias("check_out"))
        .agg(F.count(F.lit(1)).alias("demand_rows"),
             F.coalesce(F.max(F.col("MinUnits") > min_units), F.lit(False)).alias("_wanted"))
    )
    replies = _archived(parsed).groupBy(
        F.col("_rid").alias("ResortId"), F.col("_in").alias("check_in"), F.col("_out").alias("check_out")
    ).agg(F.count(F.lit(1)).alias("replies"), F.count_if("_ok").alias("successful_replies"))
    return stays.join(mapping, "ResortId", "left").join(replies, ["ResortId", "check_in", "check_out"], "left").select(
        "ResortId",
        "check_in",
        "check_out",
        "demand_rows",
        (F.col("_wanted") & F.col("external_id").isNotNull()).alias("planned"),
        F.coalesce("replies", F.lit(0).cast("bigint")).alias("replies"),
        F.coalesce("successful_replies", F.lit(0).cast("bigint")).alias("successful_replies"),
        F.col("replies").isNotNull().alias("fetched"),
    )
