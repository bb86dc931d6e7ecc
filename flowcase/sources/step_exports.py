"""Reading before and after exports of test steps from delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header of an export file, and the snapshot column each header fills.
EXPORT_HEADERS = (
    ("Row id", "snap_row_id"),
    ("Process", "process_id"),
    ("Step id", "step_id"),
    ("Test Step", "test_step"),
    ("Expected result", "expected_result"),
    ("Test Data", "test_data"),
    ("Trigger order", "trigger_order"),
    ("Parent", "parent"),
)
EXPORT_SCHEMA = ", ".join(f"`{h}` string" for h, _ in EXPORT_HEADERS)

SNAPSHOT_COLUMNS = [
    "snap_row_id", "process_id", "snapshot", "step_id", "test_step", "expected_result", "test_data",
    "trigger_order", "parent",
]


def step_csv_scan(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Step exports under ``path`` in the snapshot schema.

    The snapshot (``before`` or ``after``) is the last folder or file name in
    a file's path that starts with one of those words.  Files without a
    ``Row id`` column get a row id hashed from file, process and step.
    """
    raw = (
        spark.read.schema(EXPORT_SCHEMA)
        .options(header="true", sep=sep, quote='"', escape='"', multiLine="true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("recursiveFileLookup", "true")
        .csv(path)
        .withColumn("_file", F.col("_metadata.file_path"))
    )
    renamed = raw.select(*[F.col(f"`{h}`").alias(c) for h, c in EXPORT_HEADERS], "_file")
    snapshot = F.regexp_extract("_file", r".*/(?:snapshot=)?(before|after)[^/]*", 1)
    row_id = F.coalesce(
        F.col("snap_row_id").try_cast("long"), F.xxhash64("_file", "process_id", "step_id")
    )
    return renamed.select(
        row_id.alias("snap_row_id"),
        "process_id",
        snapshot.alias("snapshot"),
        F.col("step_id").try_cast("int").alias("step_id"),
        "test_step",
        "expected_result",
        "test_data",
        "trigger_order",
        "parent",
    )


def write_step_export(snapshots: DataFrame, path: str, sep: str = ";") -> None:
    """Write snapshots as export files, one folder per snapshot (``before/``, ``after/``)."""
    out = snapshots.select(
        *[F.col(c).cast("string").alias(h) for h, c in EXPORT_HEADERS], F.col("snapshot")
    )
    (
        out.write.partitionBy("snapshot")
        .options(header="true", sep=sep, quote='"', escape='"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .csv(path)
    )
