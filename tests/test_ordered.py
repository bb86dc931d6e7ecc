"""Chunked running counts equal a per-key window, also across chunk boundaries and for a hot key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowcase.operators import ordered


def test_running_counts_match_window(spark):
    rnd = random.Random(3)
    rows = [("hot", i, rnd.random() < 0.3, rnd.randint(0, 9)) for i in range(0, 3000, 2)]
    rows += [(f"k{k}", i, rnd.random() < 0.5, rnd.randint(0, 9)) for k in range(40) for i in range(rnd.randint(1, 30))]
    df = spark.createDataFrame(rows, "key string, pos int, flag boolean, v int")
    got = ordered.running_counts(df, "key", "pos", {"c": F.col("flag")}, chunk=7, maxima={"top": F.col("v")})
    w = Window.partitionBy("key").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "key", "pos", F.sum(F.col("flag").cast("int")).over(w).cast("int").alias("c"),
        F.max("v").over(Window.partitionBy("key")).alias("top"),
    )
    a = {(r.key, r.pos): (r.c, r.top) for r in got.collect()}
    b = {(r.key, r.pos): (r.c, r.top) for r in want.collect()}
    assert a == b



@pytest.mark.parametrize("depth", [0, 1, 2, 3])
def test_sums_before_match_window_at_every_depth(spark, depth):
    rnd = random.Random(11)
    # One hot key over many blocks, small keys, negative positions and gaps between positions.
    rows = [("hot", i, rnd.randint(0, 5)) for i in range(-200, 1200, 3)]
    rows += [(f"k{k}", rnd.randint(-50, 50) * 10 + k, rnd.randint(0, 5)) for k in range(30)]
    df = spark.createDataFrame(rows, "key string, pos int, v long").dropDuplicates(["key", "pos"])
    got = ordered._sums_before(df, "key", "pos", ["v"], 4, depth)
    w = Window.partitionBy("key").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("key", "pos", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("v"))
    assert sorted(got.collect()) == sorted(want.collect())

TABLES = {
    "segment_blocks": "blocks",
    "block_headers": "headers",
    "unique_objects": "objects",
    "role_owners": "owners",
    "object_role_app": "role_app",
    "rewire_rules": "rewired",
}


def test_rank_within_matches_row_number_with_a_hot_key(spark):
    from flowcase.operators.numbering import rank_within

    rnd = random.Random(5)
    # Key "hot" holds most rows; one key is null; order values repeat, row ids break ties.
    rows = [("hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None]), rnd.randint(0, 9), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, rid int")
    got = rank_within(df, ["k"], ["v", "rid"], "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("v", "rid")))
    assert got.columns == ["k", "v", "rid", "r"]
    assert sorted((r.rid, r.r) for r in got.collect()) == sorted((r.rid, r.r) for r in want.collect())
