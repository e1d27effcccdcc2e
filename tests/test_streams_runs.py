"""Streaming jobs (arrival order, restarts, replays) and the daily refresh runs."""

from __future__ import annotations

import contextlib
import io
import os
import random
import tempfile
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from table_rows import rows_of_spark
from lodgeflow.operators import inventory
from lodgeflow.plans import queries, runs
from lodgeflow.schemas import FETCH_REPLIES, INVENTORY
from lodgeflow.streaming import inventory_stream, offer_stream


def _split(src: str, dest_dir: str, parts: int, seed: int = 7):
    """Write the table's rows into `parts` files in shuffled order."""
    table = pq.read_table(src)
    n = table.num_rows
    order = list(range(n))
    random.Random(seed).shuffle(order)
    chunks = [sorted(order[i::parts]) for i in range(parts)]
    paths = []
    for i, idx in enumerate(chunks):
        path = os.path.join(dest_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("merge_every", [2, 10])
def test_inventory_stream_with_late_rows_and_restart(spark, tables_01, merge_every):
    scratch = tempfile.mkdtemp(prefix="inv-stream-")
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    files = _split(os.path.join(tables_01, "inventory.parquet"), staged, 6)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    state, ckpt = os.path.join(scratch, "latest"), os.path.join(scratch, "ckpt")

    def run():
        source = spark.readStream.schema(INVENTORY).option("maxFilesPerTrigger", "1").parquet(feed)
        inventory_stream.start_inventory_stream(spark, source, state, ckpt, merge_every=merge_every).awaitTermination()

    for f in files[:3]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    run()
    for f in files[3:]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    run()
    got = Counter(rows_of_spark(inventory_stream.read_latest(spark, state)))
    want = Counter(rows_of_spark(queries.latest_inventory_snapshot(spark, tables_01)))
    assert got == want
    # Of six batches, readers take the first four merged and the last two as they are.
    assert len(inventory_stream.state_folders(spark, state)) == (3 if merge_every == 2 else 6)


def test_inventory_merge_is_idempotent(spark, tables_01):
    rows = spark.read.schema(INVENTORY).parquet(os.path.join(tables_01, "inventory.parquet"))
    live = inventory.live_rows_of_day(rows, inventory.DEFAULT_AS_OF).select(*inventory_stream.STATE_COLUMNS)
    once = inventory_stream.merge_latest(live.limit(0), live)
    twice = inventory_stream.merge_latest(once, live)
    assert Counter(rows_of_spark(once)) == Counter(rows_of_spark(twice))


def test_inventory_merge_deals_rows_out_before_comparing_them(spark, tables_01):
    rows = spark.read.schema(INVENTORY).parquet(os.path.join(tables_01, "inventory.parquet")).select(*inventory_stream.STATE_COLUMNS)
    plan = inventory_stream.merge_latest(rows.limit(0), rows)._jdf.queryExecution().executedPlan().toString()
    comparing, dealt, reading = plan.partition("REPARTITION_BY_COL")
    assert dealt and "first(" in comparing and "first(" not in reading


def test_offer_stream_restart_gives_batch_result(spark, tables_01):
    scratch = tempfile.mkdtemp(prefix="offer-stream-")
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    files = _split(os.path.join(tables_01, "fetch_replies.parquet"), staged, 4)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    out = os.path.join(scratch, "out")

    def run():
        source = spark.readStream.schema(FETCH_REPLIES).option("maxFilesPerTrigger", "1").parquet(feed)
        offer_stream.start_offer_stream(source, f"{out}/offers", f"{out}/quarantine",
                                        f"{out}/ckpt").awaitTermination()

    for f in files[:2]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    run()
    for f in files[2:]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    run()

    def without_time(df):
        return Counter(tuple(v for k, v in r.asDict().items() if k != "extraction_date") for r in df.collect())

    got = offer_stream.read_offers(spark, f"{out}/offers")
    want = queries.offer_details(spark, tables_01, run_ts="2026-01-15 00:00:00")
    assert without_time(got) == without_time(want)
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    verdicts = queries.response_quality(spark, tables_01)
    assert quarantined == verdicts.filter("verdict = 'malformed'").count()


@pytest.fixture(scope="module")
def availability_run(spark, tables_01):
    out = tempfile.mkdtemp(prefix="availability-run-")
    first = {r.dataset: r.rows for r in runs.availability_refresh_run(spark, tables_01, output_root=out).collect()}
    return out, first


def test_availability_run_rerun_is_stable(spark, tables_01, availability_run):
    out, first = availability_run
    again = {r.dataset: r.rows for r in runs.availability_refresh_run(spark, tables_01, output_root=out).collect()}
    assert again == first
    per_order = spark.read.parquet(f"{out}/minimum_availability_per_order")
    want = Counter(rows_of_spark(queries.minimum_availability_per_order(spark, tables_01)))
    assert Counter(rows_of_spark(per_order)) == want


def test_offer_run_counts_equal_queries(spark, tables_01):
    out = tempfile.mkdtemp(prefix="offer-run-")
    counts = {r.dataset: r.rows for r in runs.offer_refresh_run(spark, tables_01, output_root=out).collect()}
    assert len(counts) == 12
    for name, rows in counts.items():
        assert getattr(queries, name)(spark, tables_01).count() == rows, name
    assert any(p.startswith("offers_") for p in os.listdir(f"{out}/extracts"))


def test_history_backfill_replaces_only_its_days(spark, tables_01):
    out = tempfile.mkdtemp(prefix="history-")
    runs.snapshot_history_backfill_run(spark, tables_01, output_root=out)
    days = sorted(d for d in os.listdir(out) if d.startswith("snapshot_date="))
    assert len(days) >= 3
    history = spark.read.parquet(out)
    for day in ["2026-01-15", "2026-01-14"]:
        one = history.filter(f"snapshot_date = DATE'{day}'").drop("snapshot_date")
        want = queries.latest_inventory_snapshot(spark, tables_01, as_of=day)
        assert Counter(rows_of_spark(one.select(*want.columns))) == Counter(rows_of_spark(want))


def test_history_leaves_out_days_whose_rows_lost_their_run_number(spark, tables_01):
    root, out = tempfile.mkdtemp(prefix="inventory-"), tempfile.mkdtemp(prefix="history-")
    table = pq.read_table(os.path.join(tables_01, "inventory.parquet"))
    pq.write_table(table, os.path.join(root, "inventory.parquet"))
    days = {r[0] for r in runs.snapshot_history_backfill_run(spark, root, output_root=out).select("snapshot_date").distinct().collect()}
    for day in days:
        assert len([f for f in os.listdir(f"{out}/snapshot_date={day}") if f.endswith(".parquet")]) == 1
    lost = max(days)
    rows = table.to_pandas(types_mapper=pd.ArrowDtype)
    rows.loc[pd.to_datetime(rows.CreationDate).dt.date == lost, "RunCount"] = None
    again = tempfile.mkdtemp(prefix="inventory-")
    pq.write_table(pa.Table.from_pandas(rows, schema=table.schema, preserve_index=False), os.path.join(again, "inventory.parquet"))
    kept = runs.snapshot_history_backfill_run(spark, again, output_root=out).select("snapshot_date").distinct().collect()
    assert {r[0] for r in kept} == days - {lost}


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_snapshot_filters_reach_the_scan(spark, tables_01):
    plan = _formatted(queries.latest_inventory_snapshot(spark, tables_01))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 2
    for line in pushed:
        assert "Not(EqualTo(IsDeleted,true))" in line
        assert "GreaterThanOrEqual(CreationDate,2026-01-15T00:00)" in line
        assert "LessThan(CreationDate,2026-01-16T00:00)" in line
    assert "ReadSchema: struct<ResortId:bigint,RunCount:bigint,CreationDate:timestamp_ntz,IsDeleted:boolean>" in plan


def test_reply_archive_run_quarantines_unparsable(spark, tables_01):
    out = tempfile.mkdtemp(prefix="reply-archive-")
    lines = runs.reply_archive_run(spark, tables_01, output_root=out)
    n_lines = lines.count()
    assert spark.read.text(f"{out}/records").count() == n_lines
    total = spark.read.parquet(os.path.join(tables_01, "fetch_replies.parquet")).count()
    assert spark.read.parquet(f"{out}/quarantine").count() == total - n_lines


def test_availability_run_can_write_csv_reports(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="availability-csv-")
    counts = {r.dataset: r.rows for r in
              runs.availability_refresh_run(spark, root, output_root=out, csv_reports=True).collect()}
    report = spark.read.option("header", "true").csv(f"{out}/reports/minimum_availability_per_order")
    assert report.columns[:5] == ["Resort", "BedType", "Arrival", "Departure", "Min_Available"]
    assert report.count() == counts["minimum_availability_per_order"]
    keys = [(r.Resort, r.BedType, int(r.Min_Available)) for r in report.collect()]
    assert keys == sorted(keys)
