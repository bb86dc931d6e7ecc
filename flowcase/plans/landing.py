"""The current issues of an input folder, landed once and then kept up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcase.functions.issue import MEMBERS
from flowcase.session import run_dir
from flowcase.sources.issue_store import ISSUES, IssueStore
from flowcase.versions import Version

_STORES: dict[tuple[str, str], str] = {}


def use_store(spark: SparkSession, root: str, folder: str) -> None:
    """Keep the issues of ``root`` in ``folder``, so that later sessions merge new files only."""
    _STORES[spark.sparkContext.applicationId, root.rstrip("/")] = folder


def landed(spark: SparkSession, root: str) -> tuple[IssueStore, Version]:
    """The store of ``root``'s issues, with all fetches that now lie there merged in.

    Without :func:`use_store`, a session has a store of its own in the shared
    working folder.
    """
    key = spark.sparkContext.applicationId, root.rstrip("/")
    if key not in _STORES:
        _STORES[key] = run_dir(spark, "issue_store")
    store = IssueStore(spark, _STORES[key])
    return store, store.update(f"{key[1]}/issue_fetches.parquet")


def _issues(spark: SparkSession, root: str) -> DataFrame:
    store, version = landed(spark, root)
    return store.read(ISSUES, version).drop("source")


def current(spark: SparkSession, root: str) -> DataFrame:
    """Current issues as landed: issue_key, fetch_id, fetched_at, fields, n_fetches, first_fetched_at."""
    return _issues(spark, root).drop(MEMBERS)


def current_with_members(spark: SparkSession, root: str) -> DataFrame:
    """Current issues with their members, of which a plan reads those it uses."""
    return _issues(spark, root).select("issue_key", "fetch_id", "fetched_at", "fields", MEMBERS)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    store, version = landed(spark, root)
    return store.quarantine(version)
