"""Offer rows extracted continuously as reply documents arrive in the archive.

Each micro-batch parses its documents once, gives each a verdict, appends
the offer rows of usable documents and quarantines malformed ones with their
paths. Both outputs are partitioned by batch id and written with dynamic
partition overwrite, so a batch replayed after a stop replaces its own
partition instead of adding its rows twice. `extraction_date` is the time
of the micro-batch that read the document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import offers
from lodgeflow.plans.runs import default_output
from lodgeflow.schemas import FETCH_REPLIES
from lodgeflow.sources.sinks import path_exists, path_is_file
from lodgeflow.sources.tables import table_path


def _stream_source(spark: SparkSession, tables_root: str, max_files_per_trigger):
    path = table_path(tables_root, "fetch_replies")
    # Files count however old they are: a late one may be dated long before the newest.
    reader = spark.readStream.schema(FETCH_REPLIES).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _write_batch(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_offer_stream(source: DataFrame, offers_path: str, quarantine_path: str, checkpoint: str,
                       available_now: bool = True):
    """Start the extracting stream over `source`; returns the StreamingQuery."""

    def extract(batch: DataFrame, batch_id: int) -> None:
        parsed = offers.parse_replies(batch).persist()
        rows = offers.offer_details(parsed, F.current_timestamp())
        _write_batch(rows.withColumn("batch_id", F.lit(batch_id)), offers_path)
        _write_batch(offers.quarantined(parsed).withColumn("batch_id", F.lit(batch_id)), quarantine_path)
        parsed.unpersist()

    writer = source.writeStream.foreachBatch(extract).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_offers(spark: SparkSession, offers_path: str) -> DataFrame:
    empty = offers.offer_details(offers.parse_replies(spark.createDataFrame([], FETCH_REPLIES)), "1970-01-01")
    if not path_exists(spark, offers_path):
        return empty
    return spark.read.schema(empty.schema).parquet(offers_path).select(*offers.OFFER_COLUMNS)


def offer_stream_extraction(spark: SparkSession, tables_root: str, output_root: str | None = None,
                            max_files_per_trigger=None) -> DataFrame:
    """Process every reply document that has arrived, then return the offers table.

    State lives under `output_root` (by default in the shared work folder,
    keyed by the input folder); calling again resumes from the checkpoint.
    """
    out = output_root or default_output(spark, "offer_stream", tables_root)
    offers_path = f"{out}/offers"
    query = start_offer_stream(
        _stream_source(spark, tables_root, max_files_per_trigger),
        offers_path,
        f"{out}/quarantine",
        f"{out}/_checkpoint",
    )
    query.awaitTermination()
    return read_offers(spark, offers_path)
