"""Comparing the rows that share a key, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.text_batches import attach

# Rows of one key that are compared in one block; larger keys are dealt into several.
BLOCK_ROWS = 2_000


def deal_blocks(rows: DataFrame, keys: list[str], by: list[str], limit: int = BLOCK_ROWS) -> DataFrame:
    """Add ``block`` so that any two rows of a key meet in a block of about ``limit`` rows at most.

    A key with more rows is cut into chunks by a hash of the ``by`` columns,
    and each pair of chunks is one block, in which both chunks take part.
    """
    half = limit // 2
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
    large = sizes.select(*keys, F.ceil(F.col("_n") / half).cast("int").alias("_chunks"))
    dealt = attach(rows, large, keys, F.xxhash64(*by))
    own = F.pmod(F.xxhash64(*by), F.col("_chunks"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("_chunks") - 1), lambda k: F.least(own, k) * F.col("_chunks") + F.greatest(own, k)
    )
    single = F.array(F.lit(0).cast("long"))
    return dealt.withColumn("block", F.explode(F.when(F.col("_chunks").isNull(), single).otherwise(pairs))).drop("_chunks")


def whole_keys(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of about ``rows`` rows from sorted batches, never cutting a key, each with the key number of its rows."""
    held: list[pa.RecordBatch] = []

    def numbered(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        for k in keys:
            column = table[k].to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return np.cumsum(new)

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            number = numbered(table)
            cut = int(np.searchsorted(number, number[-1]))  # the last key may go on
            if cut:
                yield table.slice(0, cut), number[:cut]
            held = table.slice(cut).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, numbered(table)
