"""The streaming current-issue job over one input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcase.session import run_dir
from flowcase.streaming.issue_state import current_state, run_issue_state


def issue_stream_state(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``issue_fetches`` into the per-issue state, run once more to show the restart, and read it."""
    out = run_dir(spark, "issue_stream")
    source = f"{root.rstrip('/')}/issue_fetches*.parquet"
    for _ in range(2):
        run_issue_state(spark, source, f"{out}/changelog", f"{out}/checkpoint")
    return current_state(spark, f"{out}/changelog")
