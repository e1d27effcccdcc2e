"""Finding the most similarly named resort without comparing every pair of names.

Names are compared by the share of three-character pieces that they have in
common. Two names that are similar enough must share one of their rarest pieces,
so only names that do are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.offers import UNKNOWN_RESORT
from lodgeflow.operators.planning import NO_MAPPING


def name_pieces(name: Column) -> Column:
    """Distinct three-character pieces of a name; case, punctuation and outer spaces don't matter."""
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    starts = F.sequence(F.lit(1), F.greatest(F.length(plain) - 2, F.lit(1)))
    pieces = F.array_distinct(F.transform(starts, lambda i: F.substring(plain, i, F.lit(3))))
    return F.when(F.length(plain) > 2, pieces).otherwise(F.array().cast("array<string>"))


def similar_names(names: DataFrame, others: DataFrame, least: float) -> DataFrame:
    """Pairs of a `name` and an `other` with a `similarity` of at least `least`, which must be above 0."""
    if not 0 < least <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    sides = [table.select(F.col(column).alias("text")).filter("text IS NOT NULL").distinct().withColumn(
        "pieces", name_pieces(F.col("text"))) for table, column in ((names, "name"), (others, "other"))]
    listed = [side.select("text", F.size("pieces").alias("n"), F.explode("pieces").alias("piece")) for side in sides]
    holders = listed[0].union(listed[1]).groupBy("piece").agg(F.count(F.lit(1)).alias("holders"))

    def rarest(side: DataFrame, name: str) -> DataFrame:
        # A similar name may lack this many pieces; one more can't all be missing.
        spare = F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1
        ordered = F.array_sort(F.collect_list(F.struct("holders", "piece")))
        return side.join(holders, "piece").groupBy("text", "n").agg(ordered.alias("all")).select(
            F.col("text").alias(name), F.explode(F.slice("all", F.lit(1), spare.cast("int"))["piece"]).alias("piece"))

    met = rarest(listed[0], "name").join(rarest(listed[1], "other"), "piece").select("name", "other").distinct()
    a, b = name_pieces(F.col("name")), name_pieces(F.col("other"))
    similarity = F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
    return met.withColumn("similarity", similarity).filter(F.col("similarity") >= least)


def mapping_suggestions(rejects: DataFrame, offers: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """For each wanted resort without a number at the offer service, the returned resort with the most similar name.

    `equally_good` counts the products that are as similar; of these the
    smallest product id is suggested. Without one, the suggestion is null.
    """
    wanted = rejects.filter(F.col("reason") == NO_MAPPING).groupBy("ResortId", "Resort").agg(F.count(F.lit(1)).alias("stays"))
    known = offers.filter((F.col("product_id") != "") & (F.col("resort_name") != UNKNOWN_RESORT)).select(
        "product_id", F.col("resort_name").alias("other")).distinct()
    pairs = similar_names(wanted.select(F.col("Resort").alias("name")), known, min_similarity).join(known, "other")
    best = pairs.groupBy("name", "similarity").agg(
        F.min(F.struct("product_id", "other")).alias("first"), F.countDistinct("product_id").alias("equally_good"),
    ).groupBy("name").agg(F.max_by(F.struct("*"), "similarity").alias("best"))
    return wanted.join(best, wanted["Resort"] == best["name"], "left").select(
        "ResortId", "Resort", "stays", "best.first.product_id", F.col("best.first.other").alias("offered_name"),
        "best.similarity", F.coalesce("best.equally_good", F.lit(0)).cast("bigint").alias("equally_good"))
