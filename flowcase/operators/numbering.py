"""Gapless global numbering without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned on the ordering key, sorted inside
each partition and numbered there, then shifted by the row counts of the
partitions before them; the per-partition counts are a table with one row
per partition.  The number inside a partition is the low 33 bits of
``monotonically_increasing_id`` (its documented layout), so numbering adds
no shuffle after the range exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowcase.session import land

# Mask of the row-in-partition bits of monotonically_increasing_id.
ROW_BITS = (1 << 33) - 1


def number_rows(
    df: DataFrame, order_cols: str | list[str], out_col: str, partitions: int | None = None, kind: str = "int"
) -> DataFrame:
    """Add ``out_col`` = 1..n following ascending ``order_cols`` (a unique key; nulls sort first).

    The range-partitioned, locally numbered rows are landed in the shared
    working folder with their partition id, so that the count pass and the
    numbering pass see the same split, also after a lost executor.
    """
    spark = df.sparkSession
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in cols]).sortWithinPartitions(*cols)
    local = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        ((F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_BITS)) + 1)).alias("_local"),
    )
    local = land(local, "numbered")
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast(kind))
        .drop("_part", "_local", "_off")
    )


def rank_within(df: DataFrame, keys: list[str], order_cols: list[str], out_col: str) -> DataFrame:
    """Add ``out_col`` = 1..n inside each ``keys`` group following ascending ``order_cols``.

    Equal to ``row_number()`` over a window partitioned by ``keys``, but a
    key holding most of the rows is not one task: the rows are numbered
    globally by ``keys + order_cols`` (range partitions split a large key),
    and each row subtracts its key's first number, a partial aggregate.
    ``keys + order_cols`` must be unique.
    """
    numbered = number_rows(df, keys + order_cols, "_g", kind="long")
    firsts = numbered.groupBy(*keys).agg(F.min("_g").alias("_g0"))
    renamed = firsts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_g0")
    cond = None
    for k in keys:
        c = numbered[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = numbered.join(renamed, cond)
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("_g") - F.col("_g0") + 1).alias(out_col)
    )
