"""Running counts along an ordering inside a key, without one task per key.

A window ``PARTITION BY key ORDER BY pos`` puts every row of a key into one
task, so a key holding a large share of the rows (one huge process sheet)
becomes one huge task.  Here the ordering column is cut into fixed-size
chunks: counts run inside each ``(key, chunk)`` group, and each chunk adds the
totals of the chunks before it, taken from a small per-chunk aggregate.  The
chunk totals are summed the same way in blocks of chunks, so no window ever
holds more than one block of a key, and per-key maxima are partial
aggregates.  The result equals the window's, and a hot key spreads over as
many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowcase.session import shuffled

CHUNK = 4096
# Levels of blocks over the chunk totals before a plain per-key window takes over.
LEVELS = 1


def running_counts(
    df: DataFrame,
    key: str,
    pos: str,
    flags: Mapping[str, Column],
    chunk: int | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add, for each ``name -> flag``, the number of rows of the same ``key`` with ``pos`` at or
    before this row's whose flag is true; ``maxima`` adds per-key maxima the same way.

    ``pos`` must be an integer column with unique values within a key.
    """
    maxima = dict(maxima or {})
    size = chunk or CHUNK
    staged = shuffled(df).withColumn("_chunk", F.floor(F.col(pos) / F.lit(size)))
    for name, flag in flags.items():
        staged = staged.withColumn(f"_f_{name}", F.coalesce(flag, F.lit(False)).cast("long"))
    for name, expr in maxima.items():
        staged = staged.withColumn(f"_m_{name}", expr)
    inside = Window.partitionBy(key, "_chunk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.select(
        "*", *[F.sum(f"_f_{n}").over(inside).alias(f"_l_{n}") for n in flags]
    )
    totals = staged.groupBy(key, "_chunk").agg(
        *[F.sum(f"_f_{n}").alias(f"_t_{n}") for n in flags],
        *[F.max(f"_m_{n}").alias(f"_tm_{n}") for n in maxima],
    )
    offsets = _sums_before(totals, key, "_chunk", [f"_t_{n}" for n in flags], size, LEVELS)
    for n in flags:
        offsets = offsets.withColumnRenamed(f"_t_{n}", f"_o_{n}")
    if maxima:
        tops = totals.groupBy(key).agg(*[F.max(f"_tm_{n}").alias(n) for n in maxima])
        offsets = offsets.join(tops, key)
    out = local.join(offsets, [key, "_chunk"])
    for n in flags:
        out = out.withColumn(n, (F.col(f"_o_{n}") + F.col(f"_l_{n}")).cast("int"))
    drop = ["_chunk"] + [c for n in flags for c in (f"_f_{n}", f"_l_{n}", f"_o_{n}")] + [f"_m_{n}" for n in maxima]
    return out.drop(*drop)


def _sums_before(df: DataFrame, key: str, pos: str, sums: list[str], size: int, depth: int) -> DataFrame:
    """For each row, the sums of ``sums`` over the rows of its ``key`` with a smaller ``pos``.

    Returns ``key``, ``pos`` and one column per name.  Each level sums inside blocks of ``size``
    positions and adds the totals of earlier blocks, found by the next level, so the final per-key
    window sees ``size ** depth`` times fewer rows than ``df``.
    """
    if depth == 0:
        w = Window.partitionBy(key).orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
        return df.select(key, pos, *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(c) for c in sums])
    block = f"_block{depth}"
    staged = df.withColumn(block, F.floor(F.col(pos) / F.lit(size)))
    inside = Window.partitionBy(key, block).orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.select(
        key, pos, block, *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_in_{c}") for c in sums]
    )
    totals = staged.groupBy(key, block).agg(*[F.sum(c).alias(c) for c in sums])
    earlier = _sums_before(totals, key, block, sums, size, depth - 1)
    out = local.join(earlier, [key, block])
    return out.select(key, pos, *[(F.col(c) + F.col(f"_in_{c}")).alias(c) for c in sums])
