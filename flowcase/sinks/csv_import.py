"""Writing test-case import rows as a semicolon-separated file for the tracker's importer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column headers of the importer, in order; label columns follow as Label1..N.
IMPORT_HEADERS = (
    ("tcid", "TCID"),
    ("status", "Status"),
    ("assignee", "Assignee"),
    ("reporter", "Reporter"),
    ("summary", "Summary"),
    ("description", "Description"),
    ("responsible", "Responsible"),
    ("applications", "Affected Application/s"),
    ("priority", "Priority"),
    ("test_step", "Test Step"),
    ("expected_result", "Expected result"),
    ("location", "Location"),
)

# Writer options: keep values exactly (no trimming), quote with doubled quotes,
# and write empty strings as empty fields.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "encoding": "UTF-8",
}


def label_width(rows: DataFrame) -> int:
    """The number of label columns a batch needs (its longest label list)."""
    return int(rows.agg(F.coalesce(F.max(F.size("labels")), F.lit(0))).first()[0] or 0)


def export_layout(rows: DataFrame, n_labels: int) -> DataFrame:
    """Import rows with the importer's headers and ``Label1..N`` columns; ``step_no`` kept for ordering."""
    cols = [F.col(src).cast("string").alias(dst) for src, dst in IMPORT_HEADERS]
    labels = [F.try_element_at("labels", F.lit(i + 1)).alias(f"Label{i + 1}") for i in range(n_labels)]
    return rows.select(*cols, *labels, F.col("step_no"))


def import_csv_sink(rows: DataFrame, path: str, n_labels: int | None = None) -> str:
    """Write import rows to ``path``: one case never spans files, steps in order.

    Rows are hash-partitioned by case id and sorted by step inside each
    partition, so a case's rows are contiguous and ordered in one part file.
    """
    width = label_width(rows) if n_labels is None else n_labels
    laid = export_layout(rows, width)
    (
        laid.repartition("TCID")
        .sortWithinPartitions(F.col("TCID").cast("int"), "step_no")
        .drop("step_no")
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .csv(path)
    )
    return path


def read_import_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an import file back, every column as text."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k in ("sep", "header", "quote", "escape", "encoding")}
    return (
        spark.read.options(**opts)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true")
        .csv(path)
    )
