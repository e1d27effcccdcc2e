"""Corpus operators applied to whole tables: each function takes a session and the folder of the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.collocations import collocations
from lodgeflow.llm.decontamination import contained_items
from lodgeflow.llm.fingerprints import fingerprints_under_edit
from lodgeflow.llm.jaccard_join import jaccard_components
from lodgeflow.llm.language import fit_languages, predict_language
from lodgeflow.llm.licenses import find_licenses
from lodgeflow.llm.pieces import encode_documents, read_model
from lodgeflow.llm.quality import fit_quality, score_quality
from lodgeflow.llm.sharding import balanced_shards
from lodgeflow.llm.token_files import document_token_counts
from lodgeflow.llm.url_filter import judge_urls

#: Verdict, host and path of the rules that come before the trained URL filter.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def ngram_jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Documents grouped by links of at least 85 % common four-word runs."""
    return jaccard_components(read(spark, tables, "documents"), width=4, percent=85)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read(spark, tables, "documents")
    labels = read(spark, tables, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, fit_quality(docs, labels)).select("doc_id", held_out().alias("held_out"), "score",
                                                                 "predicted")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the texts with a language outside the held-out fifth."""
    docs = read(spark, tables, "documents")
    return predict_language(docs, fit_languages(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it they hold."""
    return contained_items(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, and how like it stays to an edited copy and to the next document."""
    return fingerprints_under_edit(read(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes over all documents."""
    return balanced_shards(read(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, counted in flat token files of the whole corpus."""
    return document_token_counts(read(spark, tables, "documents"), read_model())


def piece_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of every document, with a tenth of the merges skipped, and whether they decode to its text."""
    return encode_documents(read(spark, tables, "documents"), read_model())


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the trained filter."""
    return judge_urls(read(spark, tables, "pages"), URL_RULES)


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return find_licenses(read(spark, tables, "documents"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best, over all documents."""
    return collocations(read(spark, tables, "documents"))
