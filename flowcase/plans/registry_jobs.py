"""Registry, payload-store and reconciliation jobs over one input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.operators import case_updates as U
from flowcase.operators import registry as G
from flowcase.plans.grid_jobs import model
from flowcase.plans.landing import current_with_members
from flowcase.session import land, run_dir
from flowcase.sources.tables import read_table

REGISTRY_COLUMNS = ["seq", "url", "filename", "issue_key", "path", "tree"]


def search_result_urls(spark: SparkSession, root: str) -> DataFrame:
    return G.search_result_urls(read_table(spark, root, "catalog_pages"))


def process_page_fields(spark: SparkSession, root: str) -> DataFrame:
    return G.process_page_fields(read_table(spark, root, "catalog_pages"))


def catalog_processes(spark: SparkSession, root: str) -> DataFrame:
    """New registry rows from stored portal pages; the appended registry is written as a new version."""
    registry = read_table(spark, root, "process_registry")
    new_rows = G.new_registry_rows(read_table(spark, root, "catalog_pages"), registry)
    out = run_dir(spark, "registry")
    new_path, version_path = f"{out}/new_rows", f"{out}/registry"
    new_rows.write.parquet(new_path)
    stored_new = spark.read.parquet(new_path)
    G.registry_append(registry, stored_new).write.parquet(version_path)
    return stored_new.select(*REGISTRY_COLUMNS)


def register_issue_keys(spark: SparkSession, root: str) -> DataFrame:
    """The registry with created test keys recorded, written as a new version and read back."""
    registry = read_table(spark, root, "process_registry")
    pairs = G.created_pairs(registry, current_with_members(spark, root))
    path = f"{run_dir(spark, 'registry')}/registry"
    G.register_issue_keys(registry, pairs).write.parquet(path)
    return spark.read.parquet(path).select(*REGISTRY_COLUMNS)


def creation_backlog(spark: SparkSession, root: str) -> DataFrame:
    return G.creation_backlog(read_table(spark, root, "process_registry"))


def registry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return G.registry_duplicates(read_table(spark, root, "process_registry"))


# --------------------------------------------------------------------------- outgoing requests
