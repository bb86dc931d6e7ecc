"""Storing finished reports under their name and run time, one part per sheet, with their row counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHEET = "sheet"
NULL_SHEET = "null"
INDEX = "stored_reports"


def report_path(root: str, name: str, run_ts: datetime) -> str:
    return f"{root.rstrip('/')}/{name}/run_ts={run_ts.strftime('%Y%m%dT%H%M%S%f')}"


def report_sink(report: DataFrame, root: str, name: str, run_ts: datetime, sheet_col: str | None = None) -> DataFrame:
    """Write ``report`` as Parquet under ``<root>/<name>/run_ts=...``, one folder per sheet.

    Rows whose sheet value is null are written under the sheet ``null``.  The
    returned rows ``name, run_ts, sheet, row_count`` are counted from the
    stored files, and :func:`stored_reports` finds them later.  A report
    without rows has no sheets.
    """
    spark = report.sparkSession
    path = report_path(root, name, run_ts)
    if sheet_col is None:
        staged = report.withColumn(SHEET, F.lit(name))
    else:
        staged = report.withColumn(SHEET, F.coalesce(F.col(sheet_col).cast("string"), F.lit(NULL_SHEET)))
    staged.write.mode("errorifexists").partitionBy(SHEET).parquet(path)
    counts = spark.read.schema(staged.schema).parquet(path).groupBy(SHEET).agg(F.count(F.lit(1)).alias("row_count"))
    run = [F.lit(name).alias("name"), F.lit(run_ts).cast("timestamp").alias("run_ts")]
    counts.select(*run, F.col(SHEET).cast("string").alias(SHEET), "row_count").write.mode("append").parquet(f"{root.rstrip('/')}/{INDEX}")
    return stored_reports(spark, root).where((F.col("name") == name) & (F.col("run_ts") == F.lit(run_ts)))


def stored_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every report stored under ``root``: ``name, run_ts, sheet, row_count``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{INDEX}")


def read_report(spark: SparkSession, root: str, name: str, run_ts: datetime, schema: StructType) -> DataFrame:
    """Read a stored report back with its original columns."""
    return spark.read.schema(schema).parquet(report_path(root, name, run_ts)).select(*schema.names)
