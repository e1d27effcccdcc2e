"""Benchmark decontamination: short test items found inside documents of any length.

The measure is containment: the share of an item's word shingles that a
document holds. It doesn't depend on the document's length. Items are
partitioned by size. In each partition an item's MinHash sketch keeps its
smallest shingle hashes, just so many that a document with enough of the item
must hold one of them. Documents that hold a sketched hash are candidates, and
exact shingle containment decides. So the search misses nothing. An item shorter
than a shingle is looked up among the documents' runs of just its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.shingles import with_shingles, words
from lodgeflow.session import work_dir

#: Words in a shingle.
WIDTH = 5


def _shingled(table: DataFrame, key: str, width: int) -> DataFrame:
    return with_shingles(table.select(key, "text"), "text", "shingles", width).drop("text")


def _short_items(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Pairs of a document and an item of fewer than `width` words that stands in it."""
    short = items.select("item_id", "text", F.size(words(F.col("text"))).alias("n_words")).where(
        F.col("n_words").between(1, width - 1))
    found = docs.select("doc_id", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id")).limit(0)
    for (length,) in sorted(short.select("n_words").distinct().collect()):
        wanted = _shingled(short.where(F.col("n_words") == length), "item_id", length).select(
            "item_id", F.explode_outer("shingles").alias("shingle"))
        runs = _shingled(docs, "doc_id", length).select("doc_id", F.explode_outer("shingles").alias("shingle"))
        found = found.union(runs.join(wanted, "shingle").select("doc_id", "item_id"))
    return found.distinct().select("doc_id", "item_id", F.lit(1).alias("item_shingles"), F.lit(1.0).alias("containment"))


def contained_items(docs: DataFrame, items: DataFrame, width: int = WIDTH, percent: int = 80) -> DataFrame:
    """Pairs of a document and an item of which it holds at least `percent` hundredths.

    `docs` has `doc_id` and `text`, `items` has `item_id` and `text`; other
    columns are ignored. Returns `doc_id`, `item_id`, `item_shingles` and
    `containment`, once for each pair, however often rows repeat. Null texts and
    texts without words match nothing. An item with fewer than `width` words is
    one shingle of its own length and matches every document that holds it.
    """
    work_dir(docs.sparkSession)
    sets = (_shingled(items.where(F.size(words(F.col("text"))) >= width), "item_id", width)
            .withColumn("item_shingles", F.size("shingles"))
            .withColumn("size_class", F.floor(F.log2("item_shingles"))))
    # Of the hashes of an item, a contained one may lack `spare`; the largest size of the class sets the sketch length.
    spare = F.floor((F.pow(F.lit(2), F.col("size_class") + 1) - 1) * (100 - percent) / 100)
    sketch = sets.select("item_id", F.explode_outer(F.slice(F.array_sort("shingles"), F.lit(1), spare.cast("int") + 1))
                         .alias("shingle"))
    candidates = (_shingled(docs, "doc_id", width).select("doc_id", F.explode_outer("shingles").alias("shingle"))
                  .join(sketch, "shingle").select("doc_id", "item_id").distinct().checkpoint())

    suspects = docs.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    held = _shingled(suspects, "doc_id", width).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    full = sets.select("item_id", "item_shingles", F.explode_outer("shingles").alias("shingle"))
    exact = (held.join(full, "shingle").groupBy("doc_id", "item_id", "item_shingles")
             .agg(F.countDistinct("shingle").alias("held")))
    long = (exact.where(F.col("held") * 100 >= F.col("item_shingles") * percent)
            .join(candidates, ["doc_id", "item_id"], "left_semi")
            .select("doc_id", "item_id", "item_shingles", (F.col("held") / F.col("item_shingles")).alias("containment")))
    return long.union(_short_items(docs, items, width))
