"""Sharding by sampled splitters: contiguous key ranges whose sizes come out nearly equal.

The key of a row is the hash of its text, then its id, so equal texts lie side
by side. A sample that favours large rows gives the quantiles that cut the keys
into many small ranges. Ranges that turn out overfull are cut again, and so are
all ranges, by the first digits of the hash, where there are very many rows. Within a
range, running sizes give every row its exact place in the whole, and the place
decides its shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.session import work_dir

RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 20
#: Rows that one task puts in order, about; copies of one text may be more.
ROWS_PER_RANGE = 1_000_000
#: A group of equal texts is cut only if it holds more than this share of a shard.
WHOLE_GROUP = 0.01


def _splitters(rows: DataFrame, step: float) -> list[str]:
    """Keys about `step` bytes apart, from a sample of bounded size that draws rows in proportion to their size."""
    chance = F.col("size") * SAMPLES_PER_RANGE / step
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    drawn = rows.where(draw < chance).select("key", F.greatest(chance, F.lit(1.0)).alias("weight"))
    before = F.sum("weight").over(Window.orderBy("key", "weight").rowsBetween(Window.unboundedPreceding, 0)) - F.col("weight")
    cuts = (drawn.withColumn("part", F.floor(before / SAMPLES_PER_RANGE)).where("part > 0")
            .groupBy("part").agg(F.min("key").alias("key")).orderBy("key").collect())
    keys, last = [], ""
    for key in (row.key for row in cuts):
        # A cut falls before a whole group of equal texts, unless the group spans several cuts.
        keys.append(key if key[:16] == last else key[:16])
        last = key[:16]
    return keys


def _range_of(cuts: list[str]) -> Column:
    return F.size(F.filter(F.lit(cuts).cast("array<string>"), lambda cut: cut <= F.col("key")))


def balanced_shards(docs: DataFrame, shards: int = 16, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Give every row a shard from 0 to `shards` - 1, of nearly equal sizes in bytes, and a slot in it.

    Reads `doc_id` and `text`; other columns are ignored. Returns `doc_id`,
    `size` (UTF-8 bytes of the text, 0 if null, plus 1), `text_crc32`, `shard`
    and `slot` (from 0, without gaps). Equal texts share a shard unless
    together they would overfill it. An empty table gives no rows.
    `rows_per_range` only changes how the work is dealt out, not the result.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    key = F.concat(F.lpad(F.hex(F.xxhash64(text)), 16, "0"), F.lpad(F.hex("doc_id"), 16, "0"))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), key.alias("key")).checkpoint()
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    step = max(1.0, total / shards / RANGES_PER_SHARD)

    cuts = _splitters(rows, step)
    while True:
        placed = rows.withColumn("range", _range_of(cuts))
        ranges = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        overfull = ranges.where(F.col("bytes") > 3 * step).select("range")
        more = sorted({*cuts, *_splitters(placed.join(overfull, "range", "left_semi"), step)})
        if len(more) == len(cuts):
            break
        cuts = more

    digits = math.ceil(math.log(max(1, count / rows_per_range), 16))
    placed = placed.withColumn("range", F.struct("range", F.substring("key", 1, digits).alias("digits")))
    ranges = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))
    in_range, group = Window.partitionBy("range"), Window.partitionBy("range", "group")
    within = in_range.orderBy("group", "key")
    placed = (placed.withColumn("group", F.substring("key", 1, 16)).join(starts, "range")
              .withColumn("row", F.col("rows_before") + F.row_number().over(within) - 1)
              .withColumn("at", F.col("bytes_before") - F.col("size")
                          + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("whole", F.sum("size").over(group) <= WHOLE_GROUP * total / shards)
              .withColumn("at", F.when(F.col("whole"), F.min("at").over(group)).otherwise(F.col("at")))
              .withColumn("shard", F.least(F.floor(F.col("at") * shards / max(1, total)), F.lit(shards - 1)).cast("int"))
              .select("doc_id", "size", "text_crc32", "shard", "row")).checkpoint()
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(first, "shard").select("doc_id", "size", "text_crc32", "shard",
                                              (F.col("row") - F.col("first")).alias("slot"))
