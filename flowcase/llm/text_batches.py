"""Running a Python function over whole texts in bounded Arrow slices, and joining small tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowcase.session import land

# Texts turned into Python objects at a time; one slice's results are held, never a partition's.
SLICE_ROWS = 256

# Largest lookup table, in rows, that is sent to every executor.
BROADCAST_ROWS = 20_000

# Most plain ids sent to every executor, eight megabytes.
BROADCAST_IDS = 1_000_000

SALTS = 64

# A key with over one in so many rows is joined without moving its rows; there are never more such keys than this.
LARGE_KEYS = 10_000


def map_texts(docs: DataFrame, work: Callable[[list[list]], list[list]], schema: str) -> DataFrame:
    """Apply ``work`` to the columns of ``docs``, slice by slice; it returns the columns of ``schema``."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                out = work([c.to_pylist() for c in part.columns])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, f.type) for v, f in zip(out, arrow, strict=True)], schema=arrow
                )

    return docs.mapInArrow(run, schema)


def utf8(column: str = "text") -> Column:
    """The whole text as UTF-8 bytes, none for null."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def attach(rows: DataFrame, lookup: DataFrame, keys: list[str], salt_by: Column) -> DataFrame:
    """Left-join a table with one row per key, without moving ``rows`` where the table is small.

    The landed lookup is counted.  Up to ``BROADCAST_ROWS`` rows it is sent to
    every executor.  Beyond that both sides are dealt by key and salt, so a
    key that holds much of the rows is spread over ``SALTS`` tasks.  Keys
    match null-safely.
    """
    lookup = land(lookup, "lookup")
    small = lookup.count() <= BROADCAST_ROWS
    named = lookup.withColumnsRenamed({k: f"_on_{k}" for k in keys})
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_on_{k}"))
    drop = [f"_on_{k}" for k in keys]
    if small:
        return rows.join(F.broadcast(named), cond, "left").drop(*drop)
    salted = named.withColumn("_salt_r", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = rows.withColumn("_salt_l", F.pmod(F.xxhash64(salt_by), F.lit(SALTS)).cast("int"))
    return rows.join(salted, cond & (F.col("_salt_l") == F.col("_salt_r")), "left").drop(*drop, "_salt_l", "_salt_r")


def join_counted(rows: DataFrame, lookup: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Join landed rows with a table of one row per key, whose column ``count`` says how many rows the key has.

    Keys with more than one in ``LARGE_KEYS`` rows are sent to every executor,
    so a key that holds much of the table is no single task's work.  All
    others meet in a plain join, and neither side is copied.
    """
    lookup = land(lookup, "lookup")
    total = lookup.agg(F.sum(count)).first()[0] or 0
    large = F.col(count) > total / LARGE_KEYS
    sent = F.broadcast(lookup.where(large).drop(count))
    rest = rows.join(F.broadcast(lookup.where(large).select(*keys)), keys, "left_anti")
    return rows.join(sent, keys).unionByName(rest.join(lookup.where(~large).drop(count), keys))


def without_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop the rows with the given ids; texts stay where they are if the landed ids are few enough to send around."""
    ids = land(ids.distinct(), "dropped_ids")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_anti").select(docs.columns)
