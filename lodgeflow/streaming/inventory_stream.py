"""Today's latest live run per resort, maintained while inventory rows stream in.

Rows may arrive in any order, late ones included. Each micro-batch keeps its
live rows of the day that belong to the highest run of their resort within the
batch, and writes them to a folder of its own. Reading reduces all folders once
more. No batch touches what another one wrote: a stop at any point loses
nothing, and a replayed batch replaces only itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeflow.operators.inventory import DEFAULT_AS_OF, as_date, live_rows_of_day
from lodgeflow.plans.runs import default_output
from lodgeflow.schemas import INVENTORY, SNAPSHOT_COLUMNS
from lodgeflow.sources.sinks import folder_names, path_is_file
from lodgeflow.sources.tables import table_path

ANY_AGE = "36500d"
#: After so many batches, all rows that still count are written together, so that readers can skip older batches.
MERGE_EVERY = 10
STATE_COLUMNS = ("InventoryId", *SNAPSHOT_COLUMNS)


def merge_latest(state: DataFrame, arriving: DataFrame) -> DataFrame:
    """Latest-run rows per resort of `state` plus `arriving`, each row once.

    Rows hardly ever repeat, so they are dealt out by id before they are
    compared; a task that reads many rows doesn't have to remember them.
    """
    rows = state.unionByName(arriving)
    latest_run = rows.groupBy("ResortId").agg(F.max("RunCount").alias("_latest_run"))
    cond = (rows["ResortId"] == latest_run["ResortId"]) & (rows["RunCount"] == latest_run["_latest_run"])
    return rows.join(latest_run, cond, "left_semi").repartition("InventoryId").dropDuplicates(["InventoryId"])


def _stream_source(spark: SparkSession, tables_root: str, max_files_per_trigger):
    """Stream the inventory table, whether it is one file or a folder of files."""
    path = table_path(tables_root, "inventory")
    # Files count however old they are: a late one may be dated long before the newest.
    reader = spark.readStream.schema(INVENTORY).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def start_inventory_stream(spark: SparkSession, source: DataFrame, state_path: str, checkpoint: str,
                           as_of=DEFAULT_AS_OF, available_now: bool = True, merge_every: int = MERGE_EVERY):
    """Start the upserting stream over `source`; returns the StreamingQuery.

    Each batch has a folder of its own under `state_path`. Every `merge_every`
    batches, the latest rows of all of them are also written beside it.
    """
    day = as_date(as_of)

    def keep(batch: DataFrame, batch_id: int) -> None:
        live = live_rows_of_day(batch, day).select(*STATE_COLUMNS)
        merge_latest(live.limit(0), live).write.mode("overwrite").parquet(f"{state_path}/batch={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            rows = _read_state(spark, state_folders(spark, state_path, batch_id))
            merge_latest(rows.limit(0), rows).write.mode("overwrite").parquet(f"{_merged(state_path)}/batch={batch_id}")

    writer = source.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _merged(state_path: str) -> str:
    return f"{state_path.rstrip('/')}_merged"


def _batches(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name.removeprefix("batch=")) for name in folder_names(spark, path) if name.startswith("batch="))


def state_folders(spark: SparkSession, state_path: str, last_batch: int | None = None) -> list[str]:
    """Folders that together hold the latest rows of all batches, or of those up to `last_batch`.

    These are the last merged rows and the batches after them. Merged rows count
    from the next batch on, as only then they are sure to be complete.
    """
    batches = [b for b in _batches(spark, state_path) if last_batch is None or b <= last_batch]
    merged = [m for m in _batches(spark, _merged(state_path)) if batches and m < batches[-1]][-1:]
    return [f"{_merged(state_path)}/batch={m}" for m in merged] + [
        f"{state_path}/batch={b}" for b in batches if not merged or b > merged[0]]


def _read_state(spark: SparkSession, folders: list[str]) -> DataFrame:
    schema = StructType([INVENTORY[c] for c in STATE_COLUMNS])
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, state_path: str) -> DataFrame:
    """Latest-run rows over everything the stream has written."""
    rows = _read_state(spark, state_folders(spark, state_path))
    return merge_latest(rows.limit(0), rows).select(*SNAPSHOT_COLUMNS)


def inventory_latest_stream(spark: SparkSession, tables_root: str, as_of=DEFAULT_AS_OF,
                            output_root: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Run the stream over everything that has arrived, then return the latest table.

    State and checkpoint live under `output_root` (by default in the shared
    work folder, keyed by the input folder and day); calling again resumes
    from the checkpoint and only processes newly arrived files.
    """
    day = as_date(as_of)
    out = output_root or default_output(spark, "inventory_latest", tables_root, day.isoformat())
    state_path, checkpoint = f"{out}/latest", f"{out}/_checkpoint"
    query = start_inventory_stream(
        spark, _stream_source(spark, tables_root, max_files_per_trigger), state_path, checkpoint, day
    )
    query.awaitTermination()
    return read_latest(spark, state_path)
