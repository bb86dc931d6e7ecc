"""Connected components of a large table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.session import land


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: ``node, component``.

    ``links`` has the columns ``a`` and ``b``.  Each pass hangs a node's larger
    neighbours, then its smaller ones, on the least of them, until every
    component is a star around its least node.  Paths shrink by about half
    with each pass.  A node with very many links costs one partial minimum per
    task; its links stay spread over the joins.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = land(edges, "links"), None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = seen
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        far = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        far = land(far, "links")
        least = far.groupBy("a").agg(F.min("b").alias("m"))
        near = far.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = land(near.union(least.select("a", "m")).distinct(), "links")
