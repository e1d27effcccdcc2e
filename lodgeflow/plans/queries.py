"""Named queries over a folder of input tables.

Each function takes a `SparkSession` and the folder holding the input
tables (`<name>.parquet`), and returns the lazy result `DataFrame` of one
report or extract. They compose the operators in `lodgeflow.operators`;
nothing is collected or cached here. Clocks are parameters: `as_of` picks
the inventory day, `run_ts` stamps extracts and digests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import  inventory, matching, names, offers, orders, planning, reports
from lodgeflow.operators.inventory import DEFAULT_AS_OF, as_date
from lodgeflow.sources.tables import Tables


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


# Shared building blocks.

def _open_orders(t: Tables) -> DataFrame:
    return orders.open_order_extract(t.stay_orders, t.listings, t.resorts, t.code_names, t.order_bookings)


def _snapshot(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    return inventory.latest_snapshot(t.inventory, as_of)


def _nightly(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    return matching.match_nights(_open_orders(t), matching.latest_available_by_night(t.inventory, as_of))


def _per_order(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    by_night = matching.latest_available_by_night(t.inventory, as_of)
    nights = matching.match_nights_with_details(_open_orders(t), by_night)
    return matching.minimum_availability_from_nights(nights)


def _overall(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.overall_minimum_availability(_nightly(t, as_of))


def _parsed(t: Tables) -> DataFrame:
    return offers.parse_replies(t.fetch_replies)


def _demand(t: Tables) -> DataFrame:
    return planning.request_demand(t.demand_orders)


def _mapping(t: Tables) -> DataFrame:
    return planning.resort_id_mapping(t.resort_id_map)


def _plan(t: Tables) -> DataFrame:
    return planning.request_plan(_demand(t), _mapping(t))


def _ledger(t: Tables) -> DataFrame:
    return planning.fetch_ledger(_plan(t), _parsed(t))


# Orders.

def open_order_extract(spark: SparkSession, root: str) -> DataFrame:
    return _open_orders(Tables(spark, root))


def orders_per_resort(spark: SparkSession, root: str) -> DataFrame:
    return orders.orders_per_resort(_open_orders(Tables(spark, root)))


def rejected_stays(spark: SparkSession, root: str) -> DataFrame:
    return orders.rejected_stays(_open_orders(Tables(spark, root)))


# Inventory.

def latest_inventory_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _snapshot(Tables(spark, root), as_of)


def inventory_profile(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return inventory.inventory_profile(_snapshot(Tables(spark, root), as_of))


def inventory_totals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return inventory.inventory_totals(_snapshot(Tables(spark, root), as_of))


def run_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return inventory.run_distribution(_snapshot(Tables(spark, root), as_of))


def top_resorts_by_records(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return inventory.top_resorts_by_records(_snapshot(Tables(spark, root), as_of))


def snapshot_preview(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return inventory.snapshot_preview(_snapshot(Tables(spark, root), as_of))


def snapshot_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    return inventory.snapshot_history(Tables(spark, root).inventory)


def snapshot_periods(spark: SparkSession, root: str) -> DataFrame:
    return inventory.snapshot_periods(inventory.snapshot_history(Tables(spark, root).inventory))


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return inventory.snapshot_changes(inventory.snapshot_history(Tables(spark, root).inventory))


# Matching and its reports.

def nightly_availability(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _nightly(Tables(spark, root), as_of)


def minimum_availability_per_order(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _per_order(Tables(spark, root), as_of)


def nightly_totals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.nightly_totals(_nightly(Tables(spark, root), as_of))


def order_availability_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.order_availability_summary(_nightly(Tables(spark, root), as_of))


def resort_bedtype_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.resort_bedtype_summary(_nightly(Tables(spark, root), as_of))


def resort_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.resort_summary(_nightly(Tables(spark, root), as_of))


def resort_summary_approx(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.resort_summary_approx(_nightly(Tables(spark, root), as_of))


def resort_availability_analysis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.resort_availability_analysis(_nightly(Tables(spark, root), as_of))


def bed_type_analysis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.bed_type_analysis(_nightly(Tables(spark, root), as_of))


def top_resorts_by_availability(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    analysis = reports.resort_availability_analysis(_nightly(Tables(spark, root), as_of))
    return reports.top_resorts_by_availability(analysis)


def nightly_preview(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.nightly_preview(_nightly(Tables(spark, root), as_of))


def order_summary_preview(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    summary = reports.order_availability_summary(_nightly(Tables(spark, root), as_of))
    return reports.order_summary_preview(summary)


def order_success_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.order_success_rate(_per_order(Tables(spark, root), as_of))


def property_type_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.property_type_distribution(_per_order(Tables(spark, root), as_of))


def vendor_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.vendor_distribution(_per_order(Tables(spark, root), as_of))


def resort_minimum_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.resort_minimum_summary(_per_order(Tables(spark, root), as_of))


def unavailable_orders(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.unavailable_orders(_per_order(Tables(spark, root), as_of))


def available_orders(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.available_orders(_per_order(Tables(spark, root), as_of))


def per_order_preview(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.per_order_preview(_per_order(Tables(spark, root), as_of))


def overall_minimum_availability(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _overall(Tables(spark, root), as_of)


def bottleneck_success_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.bottleneck_success_rate(_overall(Tables(spark, root), as_of))


def risk_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.risk_distribution(_overall(Tables(spark, root), as_of))


def critical_combinations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.critical_combinations(_overall(Tables(spark, root), as_of))


def best_combinations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.best_combinations(_overall(Tables(spark, root), as_of))


def resort_overall_minimum_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.resort_overall_minimum_summary(_overall(Tables(spark, root), as_of))


# Alerts.


# Offer replies.

def response_quality(spark: SparkSession, root: str) -> DataFrame:
    return offers.response_quality(_parsed(Tables(spark, root)))


def offer_details(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    return offers.offer_details(_parsed(Tables(spark, root)), run_ts or _now())


def daily_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return offers.daily_breakdown(_parsed(Tables(spark, root)))


def offer_summary(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    return offers.offer_summary(offers.offer_rows(_parsed(Tables(spark, root)), run_ts or _now()))


def current_offers(spark: SparkSession, root: str) -> DataFrame:
    parsed = _parsed(Tables(spark, root))
    return offers.current_offers(parsed, offers.offer_rows(parsed, _now()))


def top_stays(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    return offers.top_stays(offer_summary(spark, root, run_ts))


def extraction_summary(spark: SparkSession, root: str) -> DataFrame:
    return offers.extraction_summary(_parsed(Tables(spark, root)))


def reply_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    return offers.reply_archive_lines(_parsed(Tables(spark, root)))


# Planning.

def request_demand(spark: SparkSession, root: str) -> DataFrame:
    return _demand(Tables(spark, root))


def resort_id_mapping(spark: SparkSession, root: str) -> DataFrame:
    return _mapping(Tables(spark, root))


def request_plan(spark: SparkSession, root: str) -> DataFrame:
    return _plan(Tables(spark, root))


def request_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return planning.request_rejects(_demand(t), _mapping(t))


def fetch_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _ledger(Tables(spark, root))


def fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return planning.fetch_summary(_ledger(t), planning.request_rejects(_demand(t), _mapping(t)))


def successful_fetch_preview(spark: SparkSession, root: str) -> DataFrame:
    return planning.successful_fetch_preview(_ledger(Tables(spark, root)))


def demand_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return planning.demand_coverage(t.demand_orders, _mapping(t), _parsed(t))


def mapping_suggestions(spark: SparkSession, root: str, min_similarity: float = 0.6) -> DataFrame:
    return names.mapping_suggestions(request_rejects(spark, root), offer_details(spark, root), min_similarity)
