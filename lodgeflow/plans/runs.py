"""Daily entry points that build and write whole families of datasets.

Each run writes every dataset as a whole (overwrite), reads the big shared
intermediates back from what it wrote, and returns one row per dataset with
its row count. Writing and re-reading the shared intermediates (open orders,
snapshot, nightly match, per-request minima) cuts their lineage, so every
report reads a materialised table instead of recomputing the match, and a
lost executor costs one stage rather than the whole chain. A rerun for the
same day, also after a stop midway, overwrites the same outputs.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeflow.operators import alerts, forecast, fulfilment, inventory, matching, offers, orders, planning, replay, reports
from lodgeflow.operators.inventory import DEFAULT_AS_OF, as_date
from lodgeflow.schemas import BED_FLAGS
from lodgeflow.session import work_dir
from lodgeflow.sources import sinks
from lodgeflow.sources.tables import Tables, csv_source, response_source


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def default_output(spark: SparkSession, job: str, tables_root: str, *parts: str) -> str:
    """A folder under the shared work folder, keyed by the input folder."""
    key = hashlib.sha1(sinks.qualified_path(spark, tables_root).encode()).hexdigest()[:12]
    return "/".join([work_dir(spark), job, key, *parts])


class _Writer:
    """Writes datasets under one root and records their row counts.

    With `csv_reports`, each dataset is also written as a headered CSV report
    under `reports/`, copied from the written table in the same order.
    """

    def __init__(self, spark: SparkSession, root: str, csv_reports: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.csv_reports = csv_reports
        self.counts: list[tuple[str, int]] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, df: DataFrame, order_by=None) -> DataFrame:
        sinks.write_table(df, self.path(name), order_by)
        written = self.spark.read.parquet(self.path(name))
        self.counts.append((name, written.count()))
        if self.csv_reports:
            sinks.csv_report_sink(written, self.path(f"reports/{name}"), order_by)
        return written

    def result(self) -> DataFrame:
        return self.spark.createDataFrame(self.counts, "dataset string, rows bigint")


def availability_refresh_run(spark: SparkSession, tables_root: str, as_of=DEFAULT_AS_OF,
                             output_root: str | None = None, run_ts=None, csv_reports: bool = False) -> DataFrame:
    """Orders and inventory to every matching report and the alert rows, for one day.

    Writes, in dependency order: open_order_extract, latest_inventory_snapshot
    (history copy plus latest), nightly_availability (requests without nights
    go to a quarantine beside it), the nightly reports, the per-request
    minima and their reports, the overall bottleneck reports and
    alert_candidates. Sending alerts is not part of the run. With
    `csv_reports`, every dataset is also written as an ordered CSV report.
    """
    day = as_date(as_of)
    run_ts = run_ts or _now()
    out = output_root or default_output(spark, "availability", tables_root, day.isoformat())
    t = Tables(spark, tables_root)
    w = _Writer(spark, out, csv_reports)

    open_orders = w.table(
        "open_order_extract",
        orders.open_order_extract(t.stay_orders, t.listings, t.resorts, t.code_names, t.order_bookings),
        order_by=["Arrival"],
    )
    sinks.write_table(orders.rejected_stays(open_orders), w.path("quarantine/rejected_stays"))

    snapshot_root = w.path("latest_inventory_snapshot")
    if sinks.snapshot_sink(inventory.latest_snapshot(t.inventory, day), snapshot_root, run_ts):
        snapshot = spark.read.parquet(f"{snapshot_root}/latest")
    else:
        snapshot = spark.createDataFrame([], inventory.latest_snapshot(t.inventory, day).schema)
    w.counts.append(("latest_inventory_snapshot", snapshot.count()))

    nightly = w.table("nightly_availability", matching.nightly_availability(open_orders, snapshot))
    w.table("order_availability_summary", reports.order_availability_summary(nightly),
            order_by=["Resort", "BedType", "OrderId"])
    w.table("resort_bedtype_summary", reports.resort_bedtype_summary(nightly))
    w.table("resort_summary", reports.resort_summary(nightly))
    w.table("resort_availability_analysis", reports.resort_availability_analysis(nightly), order_by=["Resort"])
    w.table("bed_type_analysis", reports.bed_type_analysis(nightly))

    per_order = w.table(
        "minimum_availability_per_order",
        matching.minimum_availability_per_order(nightly, open_orders),
        order_by=["Resort", "BedType", "Min_Available"],
    )
    w.table("resort_minimum_summary", reports.resort_minimum_summary(per_order), order_by=["Resort"])
    overall = w.table(
        "overall_minimum_availability",
        reports.overall_minimum_availability(nightly),
        order_by=["Resort", "BedType", "Absolute_Min_Available"],
    )
    w.table("resort_overall_minimum_summary", reports.resort_overall_minimum_summary(overall),
            order_by=["Resort_Min_of_Mins"])
    w.table("alert_candidates", alerts.alert_candidates(per_order))
    return w.result()


def offer_refresh_run(spark: SparkSession, tables_root: str, run_ts=None,
                      output_root: str | None = None, replies_path: str | None = None,
                      json_lines: bool = False) -> DataFrame:
    """Demand to lookup plan, fetch ledger, offer tables and summaries.

    Fetching is outside the run: the archive of replies is an input, either
    the `fetch_replies` table or, with `replies_path`, a folder of reply
    files (one document per file, or JSON Lines with `json_lines`). The
    offer, daily and summary extracts are also written as CSV files named
    with the run time; the ledger is written as CSV and as JSON with its
    summary. Malformed replies are quarantined with their paths.
    """
    run_ts = run_ts or _now()
    out = output_root or default_output(spark, "offers", tables_root)
    t = Tables(spark, tables_root)
    w = _Writer(spark, out)

    demand = w.table("request_demand", planning.request_demand(t.demand_orders))
    mapping = w.table("resort_id_mapping", planning.resort_id_mapping(t.resort_id_map))
    plan = w.table("request_plan", planning.request_plan(demand, mapping))
    rejects = w.table("request_rejects", planning.request_rejects(demand, mapping))

    replies = t.fetch_replies if replies_path is None else response_source(spark, replies_path, json_lines)
    _write_offer_tables(w, plan, rejects, replies, run_ts)
    return w.result()


def _write_offer_tables(w: _Writer, plan: DataFrame, rejects: DataFrame, replies: DataFrame, run_ts) -> None:
    """Write the fetch ledger of a plan and all offer tables from an archive of replies."""
    spark = w.spark
    parsed_path = w.path("_parsed_replies")
    # Staged once for all extractors; the raw body is kept only where the quarantine needs it.
    parsed = offers.parse_replies(replies)
    body = F.when(F.col("verdict") == offers.MALFORMED, F.col("body")).alias("body")
    sinks.write_table(parsed.select("file_name", body, "doc", "parses", "info", "answered", "verdict"), parsed_path)
    parsed = spark.read.parquet(parsed_path)

    ledger = w.table("fetch_ledger", planning.fetch_ledger(plan, parsed))
    summary = w.table("fetch_summary", planning.fetch_summary(ledger, rejects))
    sinks.run_report_sink(ledger, summary, w.path("reports"), run_ts)

    w.table("response_quality", offers.response_quality(parsed))
    sinks.write_table(offers.quarantined(parsed), w.path("quarantine/malformed_replies"))
    sinks.write_table(offers.offer_rows(parsed, run_ts), w.path("_offer_rows"))
    offer_rows = spark.read.parquet(w.path("_offer_rows"))
    details = w.table("offer_details", offer_rows.select(*offers.OFFER_COLUMNS))
    daily = w.table("daily_breakdown", offers.daily_breakdown(parsed))
    summary_df = w.table("offer_summary", offers.offer_summary(offer_rows))
    w.table("top_stays", offers.top_stays(summary_df))
    w.table("extraction_summary", offers.extraction_summary(parsed))

    sinks.timestamped_extract(details, w.path("extracts"), "offers", run_ts)
    sinks.timestamped_extract(daily, w.path("extracts"), "daily", run_ts)
    sinks.timestamped_extract(summary_df, w.path("extracts"), "summary", run_ts)


def offer_replay_run(spark: SparkSession, tables_root: str, run_ts=None, output_root: str | None = None) -> DataFrame:
    """Run the whole offer flow without the live service, from demand to offers, on recorded exchanges.

    Each planned lookup takes its last good recorded answer. The answers are
    archived as reply documents, failed lookups too, and the ledger and all
    offer tables are written from that archive. Returns one row per lookup with
    its answer or the reason why it has none. A rerun replaces all outputs.
    """
    run_ts = run_ts or _now()
    t = Tables(spark, tables_root)
    w = _Writer(spark, output_root or default_output(spark, "offer_replay", tables_root))
    demand = w.table("request_demand", planning.request_demand(t.demand_orders))
    mapping = planning.resort_id_mapping(t.resort_id_map)
    plan = w.table("request_plan", planning.request_plan(demand, mapping).distinct())
    rejects = w.table("request_rejects", planning.request_rejects(demand, mapping))
    lookups = w.table("replayed_lookups", replay.replay_lookups(plan, t.offer_requests))
    archive = w.table("fetch_replies", replay.archive_documents(lookups, run_ts))
    _write_offer_tables(w, plan, rejects, archive, run_ts)
    return lookups


def snapshot_history_backfill_run(spark: SparkSession, tables_root: str,
                                  output_root: str | None = None) -> DataFrame:
    """Rebuild the snapshot history of every creation day, one partition per day.

    Only the days present in the result are replaced, so rerunning after new
    scrapes of one day rewrites that day alone.
    """
    out = output_root or default_output(spark, "snapshot_history", tables_root)
    rows = Tables(spark, tables_root).inventory
    history = inventory.snapshot_history(rows)
    sinks.partitioned_history_sink(history, out, "snapshot_date")
    # The days that have a snapshot; a day whose live rows all lack a run number has none.
    numbered = rows.filter(~F.col("IsDeleted") & F.col("ResortId").isNotNull() & F.col("RunCount").isNotNull())
    days = numbered.select(F.to_date("CreationDate").alias("snapshot_date")).distinct()
    written = spark.read.schema(history.schema).parquet(out).join(days, "snapshot_date", "left_semi")
    return written.select(*history.columns)


def snapshot_periods_run(spark: SparkSession, tables_root: str, output_root: str | None = None) -> DataFrame:
    """Write the snapshot history as periods of unchanged availability, in place of the last ones."""
    out = output_root or default_output(spark, "snapshot_periods", tables_root)
    history = inventory.snapshot_history(Tables(spark, tables_root).inventory)
    sinks.write_table(inventory.snapshot_periods(history), out)
    return spark.read.parquet(out)


def sellout_forecast_run(spark: SparkSession, tables_root: str, as_of=DEFAULT_AS_OF, output_root: str | None = None) -> DataFrame:
    """Write the sell-out forecast for `as_of` and the day after, and how far the one for `as_of` was off."""
    out = output_root or default_output(spark, "sellout_forecast", tables_root, as_date(as_of).isoformat())
    history = inventory.snapshot_history(Tables(spark, tables_root).inventory)
    sinks.write_table(forecast.sellout_forecast(history, as_of), f"{out}/forecast")
    written = spark.read.parquet(f"{out}/forecast")
    sinks.write_table(forecast.forecast_error(written, history, as_of), f"{out}/error")
    return written


def order_fill_plan_run(spark: SparkSession, tables_root: str, as_of=DEFAULT_AS_OF,
                        output_root: str | None = None) -> DataFrame:
    """Decide which open requests can be filled together, and write the plan in place of the same day's."""
    day = as_date(as_of)
    out = output_root or default_output(spark, "fill_plan", tables_root, day.isoformat())
    t = Tables(spark, tables_root)
    open_orders = orders.open_order_extract(t.stay_orders, t.listings, t.resorts, t.code_names, t.order_bookings)
    nights = matching.match_nights_with_details(
        open_orders, matching.latest_available_by_night(t.inventory, day), details=["Dated"])
    sinks.write_table(fulfilment.order_fill_plan(nights), out)
    return spark.read.parquet(out)


def alert_digest_parts_run(spark: SparkSession, tables_root: str, as_of=DEFAULT_AS_OF, output_root: str | None = None,
                           run_ts=None, max_bytes: int = 1_000_000) -> DataFrame:
    """Write the day's alert digest as numbered messages of limited size; sending them is left to their reader."""
    day = as_date(as_of)
    out = output_root or default_output(spark, "digest_parts", tables_root, day.isoformat())
    t = Tables(spark, tables_root)
    open_orders = orders.open_order_extract(t.stay_orders, t.listings, t.resorts, t.code_names, t.order_bookings)
    nights = matching.match_nights_with_details(open_orders, matching.latest_available_by_night(t.inventory, day))
    candidates = alerts.alert_candidates(matching.minimum_availability_from_nights(nights))
    sinks.write_table(alerts.alert_digest_parts(alerts.alert_lines(candidates), run_ts or _now(), max_bytes), out)
    return spark.read.parquet(out)


def alert_outbox_run(spark: SparkSession, per_order_path: str, output_root: str, sender: str, recipients,
                     subject: str | None = None, run_ts=None, default_vendor: str = alerts.DEFAULT_VENDOR,
                     by_vendor: bool = False, max_bytes: int | None = None) -> DataFrame:
    """Per-request minima (as written by the availability run) to an outbox table.

    Writes the alert lines and the outbox under `output_root` and returns the
    outbox: one message, one per vendor with `by_vendor`, or with `max_bytes` as
    many as are needed to keep each below that size, which suits alert sets of
    any size. Nothing is sent: delivery reads the outbox.
    """
    run_ts = run_ts or _now()
    w = _Writer(spark, output_root)
    per_order = spark.read.parquet(per_order_path)
    lines = w.table("alert_lines", alerts.alert_lines(alerts.alert_candidates(per_order, default_vendor)))
    if max_bytes is not None:
        digest = alerts.alert_digest_parts(lines, run_ts, max_bytes)
    else:
        digest = alerts.alert_digest_by_vendor(lines, run_ts) if by_vendor else alerts.alert_digest(lines, run_ts)
    return w.table("alert_outbox", alerts.ready_to_write(alerts.alert_outbox(digest, sender, recipients, subject)))


def reply_archive_run(spark: SparkSession, tables_root: str, output_root: str | None = None) -> DataFrame:
    """Rewrite the reply archive as JSON Lines envelopes, quarantining unparsable documents.

    Returns the envelope rows; `records/` holds one JSON document per line,
    `index/` the archive names and flags, `quarantine/` the unparsable
    documents with their paths.
    """
    out = output_root or default_output(spark, "reply_archive", tables_root)
    parsed = offers.parse_replies(Tables(spark, tables_root).fetch_replies)
    lines = offers.reply_archive_lines(parsed)
    unparsable = parsed.filter(~parsed["parses"]).select("file_name", "body")
    sinks.response_archive_sink(lines, unparsable, out)
    return lines


def _columns(df: DataFrame, *names: str) -> StructType:
    return StructType([df.schema[name] for name in names])


def file_matching_run(spark: SparkSession, tables_root: str, as_of=DEFAULT_AS_OF, output_root: str | None = None,
                      orders_files=None, inventory_files=None, nightly_files=None, per_order_files=None) -> DataFrame:
    """The matching from CSV files to alert rows, for users who keep files instead of tables.

    Each step reads only the files of the one before: orders and inventory give
    the nightly file, nightly and orders the per-order file, and that one the
    alert rows. Files of your own can take the place of any of them, as a path or
    a list of paths; what comes before is then left out. Without any, orders and
    inventory are first written from the tables.
    """
    out = output_root or default_output(spark, "file_matching", tables_root, as_date(as_of).isoformat())
    t = Tables(spark, tables_root)
    extract = orders.open_order_extract(t.stay_orders, t.listings, t.resorts, t.code_names, t.order_bookings)
    snapshot = inventory.latest_snapshot(t.inventory, as_of)
    nightly = matching.nightly_availability(extract, snapshot)
    per_order = matching.minimum_availability_per_order(nightly, extract)

    def handed_over(name: str, rows: DataFrame) -> str:
        sinks.csv_handover_sink(rows, f"{out}/{name}")
        return f"{out}/{name}"

    if per_order_files is None:
        orders_files = orders_files or handed_over("orders", extract)
        if nightly_files is None:
            wanted = _columns(extract, "OrderId", "ResortId", "Resort", "Arrival", "Departure", "PropertyTypeId", "RoomTypeId",
                              *BED_FLAGS, "Status")
            units = _columns(snapshot, "ResortId", "PropertyTypeId", *BED_FLAGS, "Date", "AvailableCount")
            nightly_files = handed_over("nightly", matching.nightly_availability(
                csv_source(spark, orders_files, wanted),
                csv_source(spark, inventory_files or handed_over("inventory", snapshot), units)))
        nights = _columns(nightly, "OrderId", "Resort", "BedType", "Arrival", "Departure", "AvailableCount")
        details = _columns(extract, "OrderId", "RoomType", "PropertyType", "Vendor")
        per_order_files = handed_over("per_order", matching.minimum_availability_per_order(
            csv_source(spark, nightly_files, nights), csv_source(spark, orders_files, details)))
    return alerts.alert_candidates(csv_source(spark, per_order_files, per_order.schema))
