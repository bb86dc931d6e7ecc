"""Test-case generation jobs: from unregistered process grids to import rows, payloads and requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.operators import cases as C
from flowcase.plans.grid_jobs import GridModel
from flowcase.session import run_dir, shuffled
from flowcase.sinks.csv_import import export_layout, import_csv_sink, label_width, read_import_csv
from flowcase.sinks.requests import creation_requests
from flowcase.sources.tables import input_state, read_table


@dataclass
class CaseModel:
    """The intermediate tables of one generation run."""

    steps: DataFrame
    cases: DataFrame
    header: DataFrame
    rows: DataFrame
    payloads: DataFrame


def build_cases(
    cells: DataFrame,
    registry: DataFrame,
    accounts: DataFrame,
    project: str = C.DEFAULT_PROJECT,
    test_root: str = C.TEST_ROOT,
    created: DataFrame | None = None,
) -> CaseModel:
    """Pending processes with steps become numbered cases with header values.

    The registry gate runs before the graph work: processes that already have
    a test case never reach the walk.  ``created`` names further processes
    that have one, though no registry row took its key.
    """
    processes = C.process_ids(cells)
    pending = C.pending_processes(processes, registry)
    if created is not None:
        pending = pending.join(shuffled(created).select("process_id"), "process_id", "left_anti")
    grid = GridModel(cells.join(shuffled(pending).select("process_id"), "process_id", "left_semi"))
    steps = grid.steps
    cases = C.case_ids(pending, steps)
    header = C.case_header(
        cases,
        C.process_owner_account(grid.rows, accounts),
        C.process_location(processes, registry, test_root),
        C.process_url(processes, registry),
        C.case_applications(steps),
    )
    steps = steps.join(shuffled(cases).select("process_id"), "process_id", "left_semi")
    return CaseModel(steps, cases, header, C.import_rows(steps, header), C.case_payloads(steps, header, project))


_CASES: dict[tuple, CaseModel] = {}


def case_model(spark: SparkSession, root: str) -> CaseModel:
    """The generation run of ``root``, built once per session while the folder's files stay the same."""
    key = input_state(spark, root, "sheet_cells", "process_registry", "owner_accounts")
    if key not in _CASES:
        _CASES[key] = build_cases(
            read_table(spark, root, "sheet_cells"),
            read_table(spark, root, "process_registry"),
            read_table(spark, root, "owner_accounts"),
        )
    return _CASES[key]


def case_ids(spark: SparkSession, root: str) -> DataFrame:
    return case_model(spark, root).cases.select("process_id", "tcid")


def import_rows(spark: SparkSession, root: str) -> DataFrame:
    return case_model(spark, root).rows


def case_payloads(spark: SparkSession, root: str) -> DataFrame:
    return case_model(spark, root).payloads.select("process_id", "tcid", "description", "payload")


def consolidate(spark: SparkSession, root: str) -> DataFrame:
    """Import batches of two runs, catalogued processes and the rest, united by column name.

    Each batch is laid out with as many label columns as it needs, so the
    union fills the missing label columns with nulls.
    """
    cells = read_table(spark, root, "sheet_cells")
    registry, accounts = read_table(spark, root, "process_registry"), read_table(spark, root, "owner_accounts")
    known = registry.where("path is not null").select(F.col("path").alias("process_id")).distinct()
    batches = []
    for name, kind in (("catalogued", "left_semi"), ("uncatalogued", "left_anti")):
        rows = build_cases(cells.join(known, "process_id", kind), registry, accounts).rows
        batches.append(export_layout(rows, label_width(rows)).withColumn("batch", F.lit(name)))
    return C.consolidate(*batches)


def import_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the current run's import file and read it back as text."""
    path = f"{run_dir(spark, 'imports')}/import.csv"
    import_csv_sink(case_model(spark, root).rows, path)
    return read_import_csv(spark, path)


def write_run(spark: SparkSession, model: CaseModel) -> DataFrame:
    """Write a run's import file, payloads and creation outbox into a new run folder; returns the outbox."""
    out = run_dir(spark, "generation")
    import_csv_sink(model.rows, f"{out}/import.csv")
    store = f"{out}/payload_store"
    model.payloads.select("description", F.col("payload"), F.col("tcid").cast("long").alias("save_id"),
                          F.col("fields.summary").alias("summary")).write.parquet(store)
    outbox = creation_requests(model.payloads)
    outbox.write.parquet(f"{out}/outbox")
    return spark.read.parquet(f"{out}/outbox")


def generate_test_cases(spark: SparkSession, root: str) -> DataFrame:
    """The full generation run: import file, stored payloads and the creation outbox.

    The outbox holds one idempotent creation request per new case.  Runs that
    build on each other are made by :class:`flowcase.plans.case_runs.CaseRuns`.
    """
    return write_run(spark, case_model(spark, root))
