"""From decoded sheet rows to process objects.

A process-model export is one sheet per process, addressed by position:
column 0 names an attribute or relation, column 1 holds its value and column
2 the target's type.  Row order carries meaning, so every step here orders by
``row_no`` inside a window partitioned by ``process_id``.  All windows and
per-block aggregates share the one exchange on ``process_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.operators.ordered import running_counts

# Marker that opens an object block, and the offsets of the header cells
# relative to the marker row: name 4 rows above, type 1 above, id 1 below.
GROUP_MARKER = "Group"
NAME_OFFSET = 4
TYPE_OFFSET = 1
ID_OFFSET = 1

# Objects with this name are review steps, not process steps.
FOUR_EYE = "4-eye principle"

# Suffix given to the second object that shares an identifier.
REPEAT_SUFFIX = "bis"

# Target type that marks a role row, and the attribute holding a role's owner.
ROLE_TYPE = "Role"
OWNER_ATTR = "Remark/Example"

# Relation that names the application supporting a function.
SUPPORTED_BY = "is supported by"

# Relation kinds collected per block, in output column order.
RELATIONS = (
    "activates",
    "is predecessor of",
    "follows",
    "creates",
    "evaluates",
    "leads to",
    "is assigned to",
    "is activated by",
    "is created by",
)

# Minimum sheet width for a sheet to hold object blocks.
MIN_WIDTH = 3


@dataclass(frozen=True)
class SheetLayout:
    """Where an export layout puts an object's header cells and its role rows.

    ``name_offset`` and ``type_offset`` count rows above the marker; a role
    row is one whose ``role_type_col`` equals ``Role``, naming the role in
    ``role_name_col``.  A role's owner stands below the row that introduces
    the role, which has its type and name in the ``intro_`` columns.
    """

    name_offset: int = NAME_OFFSET
    type_offset: int = TYPE_OFFSET
    id_offset: int = ID_OFFSET
    role_type_col: str = "c2"
    role_name_col: str = "c1"
    intro_type_col: str = "c2"
    intro_name_col: str = "c1"


CURRENT_LAYOUT = SheetLayout()


def relation_column(relation: str) -> str:
    return relation.replace(" ", "_")


def distinct_rows(sheet_cells: DataFrame) -> DataFrame:
    """One whole row per (process_id, row_no), repeated copies dropped."""
    return sheet_cells.dropDuplicates(["process_id", "row_no"]).select("process_id", "sheet", "row_no", "cells")


def leading_cells(sheet_cells: DataFrame) -> DataFrame:
    """One row per (process_id, row_no) with c0..c2 and the cell count, all that objects are read from.

    The cells are taken out before repeated copies are dropped, so that the
    rest of a row is never moved.
    """
    return sheet_cells.select(
        "process_id",
        "row_no",
        F.try_element_at("cells", F.lit(1)).alias("c0"),
        F.try_element_at("cells", F.lit(2)).alias("c1"),
        F.try_element_at("cells", F.lit(3)).alias("c2"),
        F.size("cells").alias("n_cells"),
    ).dropDuplicates(["process_id", "row_no"])


def with_row_counts(rows: DataFrame) -> DataFrame:
    """Add the sheet's width and running counts to :func:`leading_cells` output.

    ``width`` is the widest row of the process (the width of its padded
    sheet); ``marks`` counts the Group marker rows at or before the row and
    ``remarks`` the owner rows, both computed without a per-process window
    (see :mod:`flowcase.operators.ordered`).
    """
    return running_counts(
        rows,
        "process_id",
        "row_no",
        {"marks": F.col("c0") == GROUP_MARKER, "remarks": F.col("c0") == OWNER_ATTR},
        maxima={"width": F.col("n_cells"), "last_row": F.col("row_no")},
    ).drop("n_cells")


def cell_rows(sheet_cells: DataFrame) -> DataFrame:
    """One row per (process_id, row_no), with c0..c2, the sheet's width and running counts."""
    return with_row_counts(leading_cells(sheet_cells))


def _is_marker() -> F.Column:
    return F.coalesce(F.col("c0") == GROUP_MARKER, F.lit(False))


def segment_blocks(rows: DataFrame) -> DataFrame:
    """Assign each row at or after the first marker to its block (``block_no`` from 1).

    Rows before the first marker and sheets narrower than three cells give nothing.
    """
    blocks = rows.where((F.col("width") >= MIN_WIDTH) & (F.col("marks") >= 1))
    return blocks.select("process_id", "row_no", F.col("marks").alias("block_no"), "c0", "c1", "c2")


def block_headers(rows: DataFrame, layout: SheetLayout = CURRENT_LAYOUT) -> DataFrame:
    """Per marker row: group, name, type, identifier and the block's row span.

    The header cells sit at fixed offsets from the marker, so they are an
    equi-join of the markers' target rows to the rows on ``(process_id,
    row_no)`` (a unique key: no skew); the span ends at the block's last row.
    """
    wide = rows.where(F.col("width") >= MIN_WIDTH)
    markers = wide.where(_is_marker()).select(
        "process_id", F.col("row_no").alias("start_row"), F.col("marks").alias("block_no"),
        F.col("c1").alias("group_name"),
    )
    wanted = markers.select(
        "process_id", "start_row",
        F.explode(F.array(
            F.struct(F.lit("name").alias("kind"), (F.col("start_row") - layout.name_offset).alias("row_no")),
            F.struct(F.lit("type").alias("kind"), (F.col("start_row") - layout.type_offset).alias("row_no")),
            F.struct(F.lit("object_id").alias("kind"), (F.col("start_row") + layout.id_offset).alias("row_no")),
        )).alias("t"),
    ).select("process_id", "start_row", "t.kind", "t.row_no")
    cells = wanted.join(wide.select("process_id", "row_no", "c0", "c1"), ["process_id", "row_no"]).groupBy(
        "process_id", "start_row"
    ).agg(
        F.max(F.when(F.col("kind") == "name", F.col("c0"))).alias("name"),
        F.max(F.when(F.col("kind") == "type", F.col("c1"))).alias("type"),
        F.max(F.when(F.col("kind") == "object_id", F.col("c1"))).alias("object_id"),
    )
    ends = segment_blocks(rows).groupBy("process_id", "block_no").agg(F.max("row_no").cast("int").alias("end_row"))
    return markers.join(cells, ["process_id", "start_row"], "left").join(ends, ["process_id", "block_no"]).select(
        "process_id", F.col("block_no").cast("int").alias("block_no"), "group_name", "name", "type", "object_id",
        "start_row", "end_row",
    )


def unique_objects(headers: DataFrame, exclude: str = FOUR_EYE) -> DataFrame:
    """Objects with unique identifiers, in placement order ``ord`` (0-based).

    The first block with an identifier keeps it; when an identifier repeats,
    one more object ``<id>bis`` takes the place of the second block and the
    values of the last one.  First block, last block and count are partial
    aggregates per identifier; the second block is the least later block,
    found by joining the blocks back to their identifier's first one.  So a
    repeated identifier, however often it repeats, is never one task's group.
    """
    kept = headers.where(~F.coalesce(F.col("name") == exclude, F.lit(False))).select(
        "process_id", "object_id", "block_no", "name", "type"
    )
    block = F.struct("block_no", "name", "type")
    stats = kept.groupBy("process_id", "object_id").agg(
        F.min_by(block, F.col("block_no")).alias("first"),
        F.max_by(block, F.col("block_no")).alias("last"),
        F.count(F.lit(1)).alias("m"),
    )
    firsts = stats.select(
        "process_id", "object_id", F.col("first.block_no").alias("place"), F.col("first.block_no").alias("block_no"),
        F.col("first.name").alias("name"), F.col("first.type").alias("type"),
    )
    repeated = stats.where(F.col("m") >= 2).select(
        F.col("process_id").alias("r_process"), F.col("object_id").alias("r_object"),
        F.col("first.block_no").alias("first_block"), "last",
    )
    later = kept.join(
        repeated,
        (kept["process_id"] == repeated["r_process"])
        & kept["object_id"].eqNullSafe(repeated["r_object"])
        & (kept["block_no"] > repeated["first_block"]),
    )
    repeats = later.groupBy("r_process", "r_object").agg(
        F.min("block_no").alias("place"), F.first("last").alias("last")
    ).select(
        F.col("r_process").alias("process_id"),
        F.concat(F.col("r_object"), F.lit(REPEAT_SUFFIX)).alias("object_id"),
        "place",
        F.col("last.block_no").alias("block_no"),
        F.col("last.name").alias("name"),
        F.col("last.type").alias("type"),
    )
    objects = running_counts(firsts.unionByName(repeats), "process_id", "place", {"n": F.lit(True)})
    return objects.select(
        "process_id",
        "object_id",
        (F.col("n") - 1).cast("int").alias("ord"),
        "block_no",
        "name",
        "type",
    )


def role_owners(rows: DataFrame, layout: SheetLayout = CURRENT_LAYOUT) -> DataFrame:
    """Per process and role: c1 of the first owner row after the role's last mention, else ''.

    ``remarks`` counts owner rows up to each row, so the owner row after the
    last mention is the owner row with the next ordinal: an equi-join.
    """
    mentions = rows.where((F.col(layout.intro_type_col) == ROLE_TYPE) & F.col(layout.intro_name_col).isNotNull())
    last = mentions.groupBy("process_id", F.col(layout.intro_name_col).alias("role")).agg(
        F.max_by("remarks", "row_no").alias("seen")
    )
    owners = rows.where(F.col("c0") == OWNER_ATTR).select(
        "process_id", F.col("remarks").alias("nth"), F.col("c1").alias("owner")
    )
    return last.join(owners, (last["process_id"] == owners["process_id"]) & (owners["nth"] == last["seen"] + 1), "left").select(
        last["process_id"], "role", F.coalesce(F.col("owner"), F.lit("")).alias("owner")
    )


def _relation_is(relation: str):
    return lambda x: x.getField("c0") == relation


def object_relations(blocks: DataFrame, relations=RELATIONS) -> DataFrame:
    """Per block, the target names of each relation kind in row order, duplicates and nulls kept."""
    rel = F.when(F.col("c0").isin(*relations), F.struct("row_no", "c0", "c1"))
    grouped = blocks.groupBy("process_id", "block_no").agg(F.array_sort(F.collect_list(rel)).alias("rel"))
    cols = [
        F.transform(F.filter("rel", _relation_is(r)), lambda x: x.getField("c1")).alias(relation_column(r))
        for r in relations
    ]
    return grouped.select("process_id", "block_no", *cols)


def object_role_app(blocks: DataFrame, owners: DataFrame, layout: SheetLayout = CURRENT_LAYOUT) -> DataFrame:
    """Per block: the first role as ``<role> - <owner>`` and the first supporting application."""
    is_role = F.col(layout.role_type_col) == ROLE_TYPE
    firsts = blocks.groupBy("process_id", "block_no").agg(
        F.min_by(layout.role_name_col, F.when(is_role, F.col("row_no"))).alias("role_name"),
        F.min(F.when(is_role, F.col("row_no"))).alias("role_row"),
        F.min_by("c1", F.when(F.col("c0") == SUPPORTED_BY, F.col("row_no"))).alias("application"),
    )
    joined = firsts.join(
        owners.withColumnRenamed("role", "role_name"), ["process_id", "role_name"], "left"
    )
    role = F.when(
        F.col("role_row").isNotNull(),
        F.concat(F.col("role_name"), F.lit(" - "), F.coalesce(F.col("owner"), F.lit(""))),
    )
    return joined.select("process_id", "block_no", role.alias("role"), "application")
