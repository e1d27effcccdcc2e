"""Readers for the input tables.

Every reader declares its schema, so the scan prunes columns and pushes
filters into Parquet, and a changed upstream type fails loudly.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lodgeflow import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the named tables under `root` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: `Tables(spark, root).inventory`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def jdbc_source(spark: SparkSession, url: str, table: str, schema=None, partition_column=None,
                lower_bound=None, upper_bound=None, num_partitions=None, properties=None) -> DataFrame:
    """Read a relational table over JDBC, split into parallel range reads.

    With `partition_column` and bounds, Spark issues `num_partitions` range
    queries in parallel instead of one serial cursor.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    if schema is not None:
        df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def csv_source(spark: SparkSession, paths, schema) -> DataFrame:
    """Read headered CSV files or folders of them; columns are found by name and further ones are ignored.

    `paths` is one path or a list, whose rows are put together. An empty field
    is null; any other text is kept as written, line breaks and outer spaces
    included. A file without one of the columns raises an error, and so does a
    folder whose files order their columns differently: give such files one by one.
    """
    reader = {"header": True, "escape": '"', "multiLine": True, "nullValue": "", "enforceSchema": False}
    parts = []
    for path in [paths] if isinstance(paths, str) else paths:
        columns = spark.read.options(**reader).csv(path).columns
        missing = [f.name for f in schema.fields if f.name not in columns]
        if missing:
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        texts = StructType([StructField(c, StringType()) for c in columns])
        rows = spark.read.schema(texts).options(**reader).csv(path)
        parts.append(rows.select([F.nullif(F.col(f"`{f.name}`"), F.lit("")).cast(f.dataType).alias(f.name) for f in schema.fields]))
    return reduce(DataFrame.unionByName, parts)


def response_source(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    """Read archived reply documents from files as (`file_name`, `body`) rows.

    By default each file is one document (pretty-printed or compact JSON) and
    is read whole; with `json_lines` every line of every file is a document,
    as written by the archive sink. The path of the source file is kept (with
    the line number for JSON Lines, so names stay unique), and documents are
    parsed later by `offers.parse_replies` with the declared schema, so an
    unreadable file becomes a 'malformed' verdict instead of failing the job.
    """
    if json_lines:
        lines = spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("value").alias("body"),
            F.monotonically_increasing_id().alias("_line"),
        )
        return lines.filter(F.length(F.trim("body")) > 0).select(
            F.concat(F.col("file_path"), F.lit("#"), F.col("_line").cast("string")).alias("file_name"), "body"
        )
    docs = spark.read.text(path, wholetext=True)
    return docs.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))
