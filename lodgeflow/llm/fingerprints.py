"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

The fraction is the same for all documents, so a sketch grows with its text.
The sketch of two joined texts is the union of their sketches, and shares
between sketches estimate likeness and containment of very unequal texts. A short
text may have no hash below the threshold. Then it is compared by all its shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.shingles import with_shingles
from lodgeflow.session import work_dir

#: One in so many shingles is kept.
SCALE = 8
_HASH_RANGE = 1 << 48
#: Neighbouring ids that share a task.
GROUP_IDS = 1024


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: twelve hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 12, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard index of two texts from their sets of `with_compared_sets`; 1 for two without words."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))), F.lit(1.0))


def containment(a: Column, b: Column) -> Column:
    """Share of text a that text b holds, from their sets of `with_compared_sets`; 1 if a has no words."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(a)), F.lit(1.0))


def sketched(docs: DataFrame, width: int = 5, scale: int = SCALE, text: str = "text", name: str = "sketch") -> DataFrame:
    """Add the sketch of a text column: its sorted hashes below the threshold.

    A text with no hash there keeps its smallest one, which identifies it but
    isn't for comparison. A text without words, or a null, has an empty sketch.
    """
    low = F.transform("_shingles", lambda h: h.bitwiseAND(F.lit(_HASH_RANGE - 1)))
    return (with_shingles(docs, text, "_shingles", width)
            .withColumn("_low", low)
            .withColumn(name, F.array_sort(F.array_union(
                F.filter("_low", lambda h: h < _HASH_RANGE // scale), F.array_compact(F.array(F.array_min("_low"))))))
            .drop("_shingles", "_low"))


def with_compared_sets(rows: DataFrame, sketches: dict[str, str], width: int = 5, scale: int = SCALE) -> DataFrame:
    """Replace the sketches of a row's texts by sets that can be compared; `sketches` maps text to sketch columns.

    These are the sketches themselves if each has a hash below the threshold or
    no words at all, and else all shingles of the row's texts. The new column
    `compared_whole` tells which: it is true for all shingles.
    """
    short = F.lit(False)
    for sketch in sketches.values():
        short |= F.coalesce(F.get(sketch, F.lit(0)) >= _HASH_RANGE // scale, F.lit(False))
    rows = rows.withColumn("compared_whole", short)
    for text, sketch in sketches.items():
        rows = (with_shingles(rows.withColumn("_text", F.when(F.col("compared_whole"), F.col(text))), "_text", "_all", width)
                .withColumn(sketch, F.when(F.col("compared_whole"), F.col("_all")).otherwise(F.col(sketch))))
    return rows.drop("_text", "_all")


def _lower_neighbours(groups: DataFrame) -> DataFrame:
    """For every group of ids, the largest id below it; for the lowest group, the largest of all."""
    # Ranges of groups hold about the same number each, however far apart the ids are.
    placed = (groups.repartitionByRange("bucket").select("bucket", "high", F.spark_partition_id().alias("range"))
              .checkpoint())
    tops = placed.groupBy("range").agg(F.max("high").alias("top"))
    below = tops.select("range", F.coalesce(
        F.lag("top").over(Window.orderBy("range")),
        F.max("top").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    ).alias("below"))
    return placed.join(below, "range").select("bucket", F.coalesce(
        F.lag("high").over(Window.partitionBy("range").orderBy("bucket")), F.col("below")).alias("next_id"))


def with_borders(texts: DataFrame) -> DataFrame:
    """Put `doc_id` and `text` into buckets of neighbouring ids, and copy into each the row that follows its last.

    Documents follow each other in descending `doc_id`; after the last comes the
    first. Rows that share an id follow each other in the order of their text.
    Only the first row of each bucket is shuffled to find what to copy.
    """
    bucket = F.floor(F.col("doc_id") / GROUP_IDS)
    tops = (texts.groupBy(bucket.alias("own")).agg(F.min(F.struct(F.bitwise_not("doc_id"), "text")).alias("top"))
            .select("own", F.col("top.text").alias("text")))
    groups = texts.groupBy(bucket.alias("bucket")).agg(F.max("doc_id").alias("high"))
    below = _lower_neighbours(groups).withColumn("own", F.floor(F.col("next_id") / GROUP_IDS))
    borrowed = below.join(tops, "own").select(F.col("next_id").alias("doc_id"), "text", "bucket", F.lit(True).alias("borrowed"))
    return texts.select("doc_id", "text", bucket.alias("bucket"), F.lit(False).alias("borrowed")).union(borrowed)


def with_next_document(bordered: DataFrame, columns: list[str]) -> DataFrame:
    """Add `next_<column>` from the next document to rows of `with_borders`; a task holds a fixed number of ids."""
    order = Window.partitionBy("bucket").orderBy("borrowed", F.desc("doc_id"), "text")
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return bordered.select("*", *following).where(~F.col("borrowed")).drop("borrowed", "bucket")


def fingerprints_under_edit(docs: DataFrame, width: int = 5, scale: int = SCALE) -> DataFrame:
    """Fingerprint every text before and after half of it is replaced by the next document's start.

    Reads `doc_id` and `text` (null counts as empty). Returns `doc_id`,
    `n_chars`, `edited_sha256`, `fingerprint`, `edited_fingerprint`,
    `near_edited`, `near_next` and `compared_whole` (whether a text was too short
    for its fingerprint, so that these two compare all shingles). Equal texts
    have equal fingerprints; texts without words have an empty one.
    """
    work_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_document(sketched(with_borders(texts), width, scale), ["text", "sketch"])
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    rows = sketched(pairs.select("doc_id", "text", "next_text", "sketch", "next_sketch", size.cast("long").alias("n_chars"),
                                 edited.alias("edited")), width, scale, "edited", "edited_sketch")
    rows = (rows.withColumn("fingerprint", fingerprint(F.col("sketch")))
            .withColumn("edited_fingerprint", fingerprint(F.col("edited_sketch"))))
    rows = with_compared_sets(rows, {"text": "sketch", "next_text": "next_sketch", "edited": "edited_sketch"}, width, scale)
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"), "compared_whole")
