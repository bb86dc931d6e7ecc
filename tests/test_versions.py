"""Versioned tables: readers keep their version, and writers that meet lose nothing."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor

from flowcase.versions import Change, VersionedTables


def numbers(df):
    return sorted(r.n for r in df.collect())


def test_versions_share_and_replace_folders(spark):
    tables = VersionedTables(spark, tempfile.mkdtemp(prefix="flowcase-test-"))
    assert tables.latest().number == 0 and tables.read("a") is None
    first = tables.publish(lambda v: Change(replace={"a": spark.range(3).toDF("n")}, append={"b": spark.range(2).toDF("n")}))
    second = tables.publish(lambda v: Change(replace={"a": spark.range(1).toDF("n")}, append={"b": spark.range(5, 6).toDF("n")}))
    assert (first.number, second.number) == (1, 2)
    assert numbers(tables.read("a")) == [0] and numbers(tables.read("a", first)) == [0, 1, 2]
    assert numbers(tables.read("b")) == [0, 1, 5] and second.folders["b"][0] == first.folders["b"][0]


def test_writers_that_publish_at_once_lose_no_row(spark):
    tables = VersionedTables(spark, tempfile.mkdtemp(prefix="flowcase-test-"))

    def add(n: int) -> int:
        def change(base):
            known = tables.read("keys", base)
            row = spark.createDataFrame([(n,)], "n long")
            return Change(replace={"keys": row if known is None else known.union(row)})

        return tables.publish(change).number

    with ThreadPoolExecutor(4) as pool:
        assert sorted(pool.map(add, range(8))) == list(range(1, 9))
    assert numbers(tables.read("keys")) == list(range(8))
