"""Test-case generation from the older export layout.

An older workbook has two sheets: general data with the process owner, and the
objects.  An object's name and type share the row above its ``Group`` marker,
and roles are objects of their own.  The registry knows these processes by
file name only.  Their cases are in use at once, are filed in a folder of the
day, and carry no labels.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.functions.text import file_name, file_stem
from flowcase.operators import cases as C
from flowcase.operators.grid import SheetLayout
from flowcase.plans.case_jobs import CaseModel, write_run
from flowcase.plans.grid_jobs import GridModel
from flowcase.session import land
from flowcase.sources.tables import read_table

GENERAL_SHEET = "Table 1"
OBJECT_SHEET = "Table 2"

# The row of the general sheet that names the owner; its indentation sets it apart from a heading.
OWNER_ROW = "     Responsible"

LAYOUT = SheetLayout(name_offset=1, type_offset=1, intro_type_col="c1", intro_name_col="c0")

STATUS = "IN USE"


def named_owners(cells: DataFrame, default: str = C.DEFAULT_ACCOUNT) -> DataFrame:
    """Each process's owner as written in its first owner row, or the default where that is missing or blank."""
    is_owner = F.try_element_at("cells", F.lit(1)) == OWNER_ROW
    owner = F.when((F.col("sheet") == GENERAL_SHEET) & is_owner, F.struct("row_no", F.try_element_at("cells", F.lit(2)).alias("name")))
    first = cells.groupBy("process_id").agg(F.min(owner).alias("o"))
    name = F.when(F.trim("o.name") != "", F.col("o.name"))
    return first.select("process_id", F.coalesce(name, F.lit(default)).alias("responsible"))


def registered_files(processes: DataFrame, registry: DataFrame) -> DataFrame:
    """``process_id, url, issue_key`` of the first registry row with the process's file name, null without one."""
    rows = C.first_registry_row(registry, "filename", ["url", "issue_key"])
    return processes.select("process_id", file_name("process_id").alias("filename")).join(rows, "filename", "left").drop("filename")


def build_older_cases(
    cells: DataFrame, registry: DataFrame, day: date | None = None, account: str = C.DEFAULT_ACCOUNT,
    project: str = C.DEFAULT_PROJECT, test_root: str = C.TEST_ROOT,
) -> CaseModel:
    """Processes whose file name has no test case yet become numbered cases.

    ``account`` is assignee and reporter of every case; the owner is only
    named as responsible, without an account lookup.  ``day`` dates the
    folder, today by default.  The description is the registry's address as it
    stands there.  Processes without steps give no case.
    """
    files = land(registered_files(C.process_ids(cells), registry), "registered_files")
    pending = files.where(F.coalesce("issue_key", F.lit("")) == "")
    objects = cells.where(F.col("sheet") == OBJECT_SHEET).join(pending.select("process_id"), "process_id", "left_semi")
    steps = GridModel(objects, LAYOUT).steps
    cases = C.case_ids(pending, steps)
    folder = f"{test_root}_{day or date.today():%Y%m%d}/"
    header = (
        cases.join(files, "process_id")
        .join(named_owners(cells), "process_id")
        .join(C.case_applications(steps), "process_id")
        .select(
            "process_id", "tcid", file_stem("process_id").alias("summary"),
            F.coalesce("url", F.lit(C.NO_URL)).alias("description"), F.lit(account).alias("account"), "responsible",
            F.concat(F.lit(folder), file_stem("process_id")).alias("location"), "applications", "applications_text",
        )
    )
    header = land(header, "older_case_header")
    rows = C.import_rows(steps, header, STATUS).withColumn("labels", F.lit(None).cast("array<string>"))
    return CaseModel(steps, cases, header, rows, C.case_payloads(steps, header, project))


def generate_older_test_cases(spark: SparkSession, root: str) -> DataFrame:
    """A generation run over the older exports: import file, stored payloads and the returned creation outbox."""
    model = build_older_cases(read_table(spark, root, "legacy_sheet_cells"), read_table(spark, root, "process_registry"))
    return write_run(spark, model)
