"""Reading the named input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "issue_fetches",
    "watcher_lists",
    "sheet_cells",
    "process_registry",
    "owner_accounts",
    "catalog_pages",
    "payload_saves",
    "step_snapshots",
    "search_pages",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def input_state(spark: SparkSession, root: str, *names: str) -> tuple:
    """A key for results kept in a session: it changes when the files of the named tables do."""
    files = []
    for name in names:
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/{name}.parquet")
        listed = found.select("path", "length", "modificationTime").agg(
            F.count(F.lit(1)), F.sum("length"), F.max("modificationTime"), F.sum(F.xxhash64("path", "length").cast("decimal(38,0)"))
        )
        files.append(tuple(listed.first()))
    return (spark.sparkContext.applicationId, root.rstrip("/"), *files)
