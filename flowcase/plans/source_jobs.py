"""Jobs around stored extracts and scans of one input folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flowcase.session import shared_dir
from flowcase.sources.snapshots import daily_snapshot as _daily_snapshot
from flowcase.sources.tables import read_table


def daily_snapshot(
    spark: SparkSession,
    root: str,
    name: str = "issue_log",
    day: date = date(2026, 6, 30),
    projects=("PAY",),
) -> DataFrame:
    """Today's extract of the listed projects, reused from the store when already built."""
    store = f"{shared_dir(spark)}/daily_snapshots"
    return _daily_snapshot(
        spark, store, name, day, projects, root.rstrip("/"), lambda: read_table(spark, root, "issue_fetches")
    )
