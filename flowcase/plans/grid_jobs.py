"""Process-model jobs: from sheet rows to objects, graphs, ordered steps and cases.

A :class:`GridModel` holds the tables of one folder's process grids.  The
tables that fan out to several later steps (de-duplicated rows, the unique
objects, the object graph before and after rewiring, the ordered steps) are
landed once as Parquet tables in the shared working folder, so no step
recomputes another's lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.operators import cases as C
from flowcase.operators import graph as G
from flowcase.operators import grid as R
from flowcase.operators.sheets import sheet_table as _sheet_table
from flowcase.session import land, shuffled
from flowcase.sources.tables import input_state, read_table


class GridModel:
    """Lazily built, landed tables of the process grids in ``cells``."""

    def __init__(self, cells: DataFrame, layout: R.SheetLayout = R.CURRENT_LAYOUT, marker: str = G.START_MARKER):
        self.sheet_cells = cells
        self.layout = layout
        self.marker = marker

    @cached_property
    def rows(self) -> DataFrame:
        distinct = land(R.leading_cells(self.sheet_cells), "distinct_rows")
        return shuffled(land(R.with_row_counts(distinct), "sheet_rows"))

    @cached_property
    def blocks(self) -> DataFrame:
        return R.segment_blocks(self.rows)

    @cached_property
    def headers(self) -> DataFrame:
        """Block headers, landed because making objects unique reads them several times."""
        return shuffled(land(R.block_headers(self.rows, self.layout), "block_headers"))

    @cached_property
    def objects(self) -> DataFrame:
        """Unique objects, landed because the adjacency and the steps both read them."""
        return shuffled(land(R.unique_objects(self.headers), "unique_objects"))

    @cached_property
    def owners(self) -> DataFrame:
        return R.role_owners(self.rows, self.layout)

    @cached_property
    def relations(self) -> DataFrame:
        return R.object_relations(self.blocks)

    @cached_property
    def role_app(self) -> DataFrame:
        return R.object_role_app(self.blocks, self.owners, self.layout)

    @cached_property
    def adjacency(self) -> DataFrame:
        return shuffled(land(G.object_adjacency(self.objects, self.relations), "object_adjacency"))

    @cached_property
    def rewired(self) -> DataFrame:
        return shuffled(land(G.rewire_rules(self.adjacency), "rewired_objects"))

    @cached_property
    def order(self) -> DataFrame:
        """Walk positions, landed so that each graph is walked once."""
        return shuffled(land(G.process_order(self.rewired, self.marker), "process_order"))

    @cached_property
    def steps(self) -> DataFrame:
        """Ordered steps (with their application), landed because cases, labels and payloads all read them."""
        carried = self.objects.select("process_id", "ord", "block_no", "object_id", "name", "type")
        return shuffled(land(C.process_steps(carried, self.role_app, self.order), "process_steps"))


_MODELS: dict[tuple, GridModel] = {}


def model(spark: SparkSession, root: str) -> GridModel:
    """The grid model of ``root``'s sheets, built once per session while the folder's files stay the same.

    Its landed tables (rows, object graph, ordered steps) are then shared by
    every job of the run instead of being rebuilt per report.
    """
    key = input_state(spark, root, "sheet_cells")
    if key not in _MODELS:
        _MODELS[key] = GridModel(read_table(spark, root, "sheet_cells"))
    return _MODELS[key]


def segment_blocks(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).blocks


def block_headers(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).headers


def unique_objects(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).objects


def role_owners(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).owners


def object_relations(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).relations


def object_role_app(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).role_app


def object_adjacency(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).adjacency


def rewire_rules(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).rewired


def start_nodes(spark: SparkSession, root: str, marker: str = G.START_MARKER) -> DataFrame:
    return G.start_nodes(model(spark, root).rewired, marker)


def process_order(spark: SparkSession, root: str) -> DataFrame:
    """Objects with their walk position, names and types attached."""
    m = model(spark, root)
    return m.rewired.join(m.order, ["process_id", "ord"]).select(
        "process_id", "object_id", "ord", "name", "type", "walk_pos"
    )


def process_walk_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every object's place in its process, counted from 1, so that steps follow the order in which the process runs."""
    ordered = process_order(spark, root)
    return ordered.select("process_id", "ord", "object_id", "name", (F.col("walk_pos") + 1).alias("position"))


def process_reachability(spark: SparkSession, root: str, marker: str = G.START_MARKER) -> DataFrame:
    return G.process_reachability(model(spark, root).rewired, marker)


def process_cycles(spark: SparkSession, root: str) -> DataFrame:
    return G.process_cycles(model(spark, root).rewired)


def process_steps(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).steps.select("process_id", "object_id", "step", "role", "step_no")


def case_applications(spark: SparkSession, root: str) -> DataFrame:
    return C.case_applications(model(spark, root).steps)


def application_coverage(spark: SparkSession, root: str) -> DataFrame:
    return C.application_coverage(model(spark, root).steps)


def process_owner_account(spark: SparkSession, root: str) -> DataFrame:
    return C.process_owner_account(model(spark, root).rows, read_table(spark, root, "owner_accounts"))


def owner_mapping_gaps(spark: SparkSession, root: str) -> DataFrame:
    return C.owner_mapping_gaps(model(spark, root).rows, read_table(spark, root, "owner_accounts"))


def _process_ids(spark: SparkSession, root: str) -> DataFrame:
    return C.process_ids(read_table(spark, root, "sheet_cells"))


def process_location(spark: SparkSession, root: str, test_root: str = C.TEST_ROOT) -> DataFrame:
    return C.process_location(_process_ids(spark, root), read_table(spark, root, "process_registry"), test_root)


def process_url(spark: SparkSession, root: str) -> DataFrame:
    return C.process_url(_process_ids(spark, root), read_table(spark, root, "process_registry"))


def pending_processes(spark: SparkSession, root: str) -> DataFrame:
    return C.pending_processes(_process_ids(spark, root), read_table(spark, root, "process_registry"))


def sheet_table(spark: SparkSession, root: str) -> DataFrame:
    return _sheet_table(R.distinct_rows(read_table(spark, root, "sheet_cells")))


def case_generation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size of the next generation run per tree group, before any request is sent."""
    return C.case_generation_summary(
        _process_ids(spark, root), read_table(spark, root, "process_registry"), model(spark, root).steps
    )
