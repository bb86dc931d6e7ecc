"""Parquet folders whose files are bucketed by a key, so that joins and groupings on it need no shuffle.

Spark keeps the number of buckets in its catalog, not in the files.  Here it is
part of the folder's name, and a session that doesn't know the folder yet
enters it in its catalog when it first reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_buckets(rows: DataFrame, parent: str, key: str, count: int) -> str:
    """Write ``rows``, partitioned by ``key`` into ``count`` parts, below ``parent`` and return the folder.

    Values are written without dictionaries, which cost more time than they
    save room where most values are texts of their own.
    """
    name = f"bucketed_{uuid.uuid4().hex}_{count}"
    rows.write.bucketBy(count, key).options(path=f"{parent}/{name}", **{"parquet.enable.dictionary": "false"}).saveAsTable(name)
    return f"{parent}/{name}"


def read_buckets(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Read a folder of :func:`write_buckets`, also one that another session wrote."""
    name = folder.rsplit("/", 1)[1]
    if not spark.catalog.tableExists(name):
        schema, count = spark.read.parquet(folder).schema, name.rsplit("_", 1)[1]
        spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet CLUSTERED BY (`{key}`) INTO {count} BUCKETS LOCATION '{folder}'")
    return spark.table(name)
