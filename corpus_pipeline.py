"""Cleans a corpus and turns it into tokens, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps, with the
columns of ``documents``; the last returns the tokens.  Between stages the
documents are written as Parquet and read again.  Stages pass on null texts
and repeated rows as their operators define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.llm.benchmark_overlap import benchmark_leaks
from flowcase.llm.jobs import graded_labels
from flowcase.llm.near_duplicates import near_duplicate_groups
from flowcase.llm.quality_model import grade_documents, train_grades
from flowcase.llm.site_lines import drop_boilerplate
from flowcase.llm.text_batches import without_ids
from flowcase.llm.tokenizer import encode_documents
from flowcase.session import land
from flowcase.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = train_grades(graded_labels(spark, sf_dir, read_table(spark, sf_dir, "documents")))
    return without_ids(docs, grade_documents(docs, model).where("not kept").select("doc_id"))


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take boilerplate lines out of the texts."""
    return drop_boilerplate(docs).drop("n_dropped").withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without_ids(docs, near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_ids(docs, benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the remaining texts into tokens."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_site_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
