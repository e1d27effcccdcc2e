"""Writers at the edges of the jobs.

Every writer overwrites its target as a whole (or, for partitioned history,
only the partitions it produces), so a job that stops midway can simply be
run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _stamp(run_ts) -> str:
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    return run_ts.strftime("%Y%m%d_%H%M%S")


def write_table(df: DataFrame, path: str, order_by=None) -> None:
    """Overwrite a Parquet table; `order_by` lays the rows out in that order."""
    if order_by:
        df = df.orderBy(*[F.asc_nulls_last(c) for c in order_by])
    df.write.mode("overwrite").parquet(path)


def csv_report_sink(df: DataFrame, path: str, order_by=None) -> None:
    """Overwrite a headered CSV report; with `order_by`, part files follow that order."""
    if order_by:
        df = df.orderBy(*[F.asc_nulls_last(c) for c in order_by])
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def csv_handover_sink(df: DataFrame, path: str) -> None:
    """Overwrite headered CSV files that `csv_source` reads back unchanged; null and empty text are an empty field."""
    texts = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    (
        texts.write.mode("overwrite")
        .options(header=True, escape='"', nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False,
                 ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def timestamped_extract(df: DataFrame, root: str, name: str, run_ts) -> str:
    """Write `df` as CSV under `<root>/<name>_<yyyyMMdd_HHmmss>` and return the path."""
    path = f"{root.rstrip('/')}/{name}_{_stamp(run_ts)}"
    csv_report_sink(df, path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def path_is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.isFile(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if there is no such folder."""
    fs, hpath = _fs(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with its scheme, the same from every working directory."""
    fs, hpath = _fs(spark, path)
    return hpath.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process has just written."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def snapshot_sink(df: DataFrame, root: str, run_ts) -> bool:
    """Write a history copy stamped with the run time, then replace `latest`.

    The history copy is written once and `latest` is copied from it, so the
    snapshot is computed a single time. An empty snapshot writes nothing (the
    empty history copy made in this call is removed) and returns False.
    """
    spark = df.sparkSession
    history = f"{root.rstrip('/')}/history/run_ts={_stamp(run_ts)}"
    df.write.mode("overwrite").parquet(history)
    written = spark.read.parquet(history)
    if written.isEmpty():
        _remove_own(spark, history)
        return False
    written.write.mode("overwrite").parquet(f"{root.rstrip('/')}/latest")
    return True


def partitioned_history_sink(df: DataFrame, path: str, partition_col: str) -> None:
    """Write one partition per value of `partition_col`, replacing only those partitions.

    Rows of one value are brought together first, so that not every task adds a
    file to every partition; adaptive execution spreads a large value over tasks.
    """
    (
        df.hint("rebalance", F.col(partition_col)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def response_archive_sink(lines: DataFrame, quarantine: DataFrame, root: str) -> None:
    """Write envelopes as JSON Lines (one record per document) and the quarantine with paths."""
    lines.select("record").write.mode("overwrite").text(f"{root.rstrip('/')}/records")
    lines.drop("record").write.mode("overwrite").parquet(f"{root.rstrip('/')}/index")
    quarantine.write.mode("overwrite").parquet(f"{root.rstrip('/')}/quarantine")


def run_report_sink(ledger: DataFrame, summary: DataFrame, root: str, run_ts) -> None:
    """Write the ledger as CSV, and as JSON with the summary and the generation time.

    The summary is one row; it is embedded in a small JSON header beside the
    ledger rows, which stay distributed.
    """
    base = f"{root.rstrip('/')}/fetch_report_{_stamp(run_ts)}"
    csv_report_sink(ledger, f"{base}/ledger_csv")
    ledger.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{base}/results")
    header = summary.select(
        F.lit(str(run_ts)).alias("generated_at"),
        F.struct(*summary.columns).alias("summary"),
    )
    header.coalesce(1).write.mode("overwrite").json(f"{base}/summary")
