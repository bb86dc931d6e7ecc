"""Treating a sheet's first row as a header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX_HEADER = "url"


def sheet_table(rows: DataFrame) -> DataFrame:
    """Long form of a headed sheet: one row per cell of every row after row 0.

    ``column`` is the header at the cell's position (null past the header's
    end); a blank first header names the URL index column ``url``.
    """
    first = F.try_element_at("cells", F.lit(1))
    header = rows.where(F.col("row_no") == 0).select(
        "process_id",
        F.when(F.size("cells") > 0, F.concat(
            F.array(F.when(F.coalesce(F.trim(first), F.lit("")) == "", F.lit(INDEX_HEADER)).otherwise(first)),
            F.slice("cells", 2, F.greatest(F.size("cells") - 1, F.lit(0))),
        )).otherwise(F.col("cells")).alias("header"),
    )
    body = rows.where(F.col("row_no") > 0).select(
        "process_id", "row_no", F.posexplode("cells").alias("p", "value")
    )
    return body.join(header, "process_id").select(
        "process_id",
        "row_no",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.try_element_at("header", (F.col("p") + 1).cast("int")).alias("column"),
        "value",
    )
