"""Word shingles as column expressions, for operators that stay inside Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def with_shingles(table: DataFrame, text: str, name: str, width: int) -> DataFrame:
    """Add the distinct 64-bit hashes of all runs of `width` words; fewer words are one run, none give an empty array.

    The words are a column of their own, so that they are split once for each
    row. To unpack the array use `explode_outer`: for `explode`, Spark adds a
    filter that would split and hash every text once more.
    """
    size, listed = F.size("_words"), F.col("_words")
    runs = F.transform(F.sequence(F.lit(0), F.greatest(size - width, F.lit(0))),
                       lambda i: F.xxhash64(*[F.get(listed, i + k) for k in range(width)]))
    return (table.withColumn("_words", words(F.col(text)))
            .withColumn(name, F.when(size > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<bigint>")))
            .drop("_words"))
