"""URL filter: rules for hosts and paths, and boosted trees on lexical features for all other URLs."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.main_text import url_host

#: Words in host names of sites that filters commonly block; they label URLs for training.
BLOCKED_WORDS = ("adult", "bets", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx")
FEATURES = ["length", "host_length", "labels", "longest_label", "hyphens", "depth", "digit_ratio", "parameters", "entropy",
            "suffix_blocked"]


def url_path(url: Column) -> Column:
    """Path of a URL, from its host up to `?`, `#` or the end; empty without `://` or for null."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the measures of `url` and `host` that need no other row; a null URL counts as empty."""
    url = F.coalesce("url", F.lit(""))
    size = F.char_length(url)
    chars = F.split(url, "")
    shares = F.transform(F.array_distinct(chars),
                         lambda c: (size - F.char_length(F.replace(url, c, F.lit("")))) / F.greatest(size, F.lit(1)))
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return (urls.withColumn("length", size).withColumn("host_length", F.char_length("host"))
            .withColumn("labels", _count(F.col("host"), r"[^.]+"))
            .withColumn("longest_label", F.array_max(F.transform(F.split("host", r"\."), F.char_length)))
            .withColumn("hyphens", _count(F.col("host"), "-"))
            .withColumn("depth", _count(F.col("path"), "/[^/]"))
            .withColumn("digit_ratio", _count(url, "[0-9]") / F.greatest(size, F.lit(1)))
            .withColumn("parameters", _count(url, r"[?&][^=&#]*="))
            .withColumn("entropy", entropy)
            .withColumn("suffix", F.substring_index("host", ".", -2)))


def suffix_rates(urls: DataFrame) -> DataFrame:
    """`host` and `suffix_blocked`: the share of blocked URLs among all others with the host's suffix.

    URLs of the host itself don't count, or a rare suffix would give their label away.
    """
    hosts = urls.groupBy("host").agg(F.first("suffix").alias("suffix"), F.sum("label").alias("blocked"), F.count("*").alias("urls"))
    totals = hosts.groupBy("suffix").agg(F.sum("blocked").alias("all_blocked"), F.sum("urls").alias("all_urls"))
    rate = (F.col("all_blocked") - F.col("blocked") + 1) / (F.col("all_urls") - F.col("urls") + 2)
    return hosts.join(totals, "suffix").select("host", rate.alias("suffix_blocked"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], blocked_words: tuple[str, ...] = BLOCKED_WORDS,
               max_rows: int = 20_000, trees: int = 15) -> DataFrame:
    """`page_id`, `host`, `path`, `rule`, `verdict` and `risk` of every URL; other columns are ignored.

    `rules` are (allow or block, host, path). A rule fits its host and all
    subdomains if the URL's path starts with its path; the longest one decides.
    Other URLs are blocked when the trees find a risk above one half. The trees
    learn from at most `max_rows` URLs, which are labelled by words in their host;
    the words themselves are no feature. Up to half of them have each label, chosen
    by a hash and weighted by how many they stand for, so rare blocked sites are
    never missed. How often other hosts with the same suffix are blocked is counted
    over all URLs. If all URLs have one label, they keep it. Null URLs count as empty.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fits = []
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True):
        on_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits.append(F.when(on_host & F.col("path").startswith(path), F.struct(
            F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict"))))
    rule = F.coalesce(*fits) if fits else F.lit(None).cast("struct<name:string,verdict:string>")

    label = F.col("host").rlike("|".join(blocked_words)).cast("double")
    described = lexical_features(parts).withColumn("label", label)
    sizes = parts.groupBy(label.alias("label")).count().collect()
    rates = suffix_rates(parts.select("host", F.substring_index("host", ".", -2).alias("suffix"), label.alias("label")))

    def assembled(rows: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.join(rates, "host"))

    if len(sizes) == 2:
        most = max_rows // 2
        one, other = (
            described.where(F.col("label") == size.label).orderBy(F.xxhash64("url"), "page_id").limit(most)
            .withColumn("weight", F.lit(max(1.0, size["count"] / most))) for size in sizes)
        learner = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=11, weightCol="weight")
        model = learner.fit(assembled(one.union(other)).select("features", "label", "weight"))
        judged = model.transform(assembled(described)).withColumn("risk", vector_to_array("probability")[1])
    else:
        judged = described.withColumn("risk", F.col("label"))
    return judged.withColumn("_rule", rule).select(
        "page_id", "host", "path", F.col("_rule.name").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("risk") > 0.5, "block").otherwise("allow")).alias("verdict"), "risk")
