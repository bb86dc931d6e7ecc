"""Corpus jobs of ``(spark, input folder)``: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.llm.benchmark_overlap import benchmark_leaks
from flowcase.llm.license_notices import scan_licenses
from flowcase.llm.main_text import extract_main_text
from flowcase.llm.near_duplicates import near_duplicate_groups
from flowcase.llm.quality_model import grade_documents, train_grades
from flowcase.llm.quality_rules import quality_verdicts
from flowcase.llm.repeated_passages import remove_repeats
from flowcase.llm.shards import shard_documents
from flowcase.llm.site_lines import drop_boilerplate
from flowcase.llm.token_alignment import align_corpus, aligned_documents
from flowcase.llm.tokenizer import token_digests
from flowcase.llm.url_filter import LABELLED_URLS, filter_urls
from flowcase.sources.tables import read_table

# Host and path rules that come before the url model.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Documents that break the base rules or are outliers of their language and source."""
    return quality_verdicts(read_table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document as tokens and back: counts and digests."""
    return token_digests(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that stand elsewhere too."""
    return remove_repeats(read_table(spark, root, "documents")).drop("kept")


def graded_labels(spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    """Rated documents: grade 0 is toxic, 1 is of low quality, 2 is good."""
    labels = read_table(spark, root, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return docs.select("doc_id", "text").join(labels.select("doc_id", grade.alias("grade")), "doc_id")


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Every document's expected grade and whether it is good enough to keep."""
    docs = read_table(spark, root, "documents")
    return grade_documents(docs, train_grades(graded_labels(spark, root, docs)))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark, also with changed numbers, names or units."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict by its address."""
    labelled = spark.createDataFrame([(f"https://{u}", y) for u, y in LABELLED_URLS], "url string, label int")
    return filter_urls(read_table(spark, root, "pages"), labelled, URL_RULES)


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, with bytes, tokens and rows balanced."""
    placed = shard_documents(read_table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its site's boilerplate lines."""
    return drop_boilerplate(read_table(spark, root, "documents")).select("doc_id", "source", "text", "n_dropped")


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices of all documents with coverage and place."""
    return scan_licenses(read_table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up, and how common its links are."""
    return aligned_documents(align_corpus(read_table(spark, root, "documents")))


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))
