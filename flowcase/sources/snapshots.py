"""Daily extracts of tracker issues, reused when name, day and arguments match.

An extract is stored under ``<store>/name=<name>/day=<yyyy-mm-dd>/args=<hash>``;
a lookup is a check for that folder's success marker, and reading the store
with a filter on the partition columns prunes to the one folder.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.sources.issues import current_issues


def argument_hash(source: str, projects: Sequence[str]) -> str:
    """Stable hash of the query arguments (the source and the sorted project list)."""
    text = json.dumps({"source": source, "projects": sorted(projects)}, sort_keys=True)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")))


def extract(fetches: DataFrame, day: date, projects: Sequence[str]) -> DataFrame:
    """Current issue per key as of the end of ``day`` (UTC), for keys of the listed projects."""
    end = datetime.combine(day + timedelta(days=1), time(0), tzinfo=timezone.utc)
    # key prefixes reach the Parquet scan as StringStartsWith filters
    in_projects = F.lit(False)
    for p in projects:
        in_projects = in_projects | F.col("issue_key").startswith(f"{p}-")
    scoped = fetches.where((F.col("fetched_at") < F.lit(end)) & in_projects)
    return current_issues(scoped).select(
        F.lit(day).cast("date").alias("day"), "issue_key", "fetch_id", "fields"
    )


def daily_snapshot(
    spark: SparkSession,
    store: str,
    name: str,
    day: date,
    projects: Sequence[str],
    source: str,
    build,
) -> DataFrame:
    """Return the stored extract for ``(name, day, arguments)``, building and storing it when absent.

    ``build()`` returns the fetch table the extract is computed from; it is
    only called on a miss.
    """
    args = argument_hash(source, projects)
    path = f"{store.rstrip('/')}/name={name}/day={day.isoformat()}/args={args}"
    if not _exists(spark, path):
        extract(build(), day, projects).drop("day").write.mode("overwrite").parquet(path)
    stored = spark.read.option("basePath", store).parquet(f"{store.rstrip('/')}/name={name}")
    return stored.where((F.col("day") == F.lit(day)) & (F.col("args") == args)).select(
        F.col("day").cast("date").alias("day"), "issue_key", "fetch_id", "fields"
    )
