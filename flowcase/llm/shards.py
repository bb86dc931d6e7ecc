"""Sharding by vector bin packing: bytes, tokens and rows balanced together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.text_batches import attach
from flowcase.llm.tokenizer import with_token_counts
from flowcase.operators.numbering import rank_within
from flowcase.session import land

SHARDS = 24

# Small groups are packed in bundles, so many for each shard.
BUNDLES = 256

# Times that every unit is taken out and placed again once all others have their place.
REVISIONS = 4


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each row of ``sizes``, one column for each dimension.

    The largest go first, each to the shard whose residual capacity has the
    highest dot product with it.  Then each is placed again by the same rule,
    which evens out what the last, smallest rows could not.
    """
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    room = np.ones((shards, sizes.shape[1]))
    out = np.zeros(len(sizes), int)
    order = np.argsort(-share.max(axis=1), kind="stable")
    for revision in range(REVISIONS + 1):
        for i in order:
            if revision:
                room[out[i]] += share[i]
            out[i] = np.argmax(room @ share[i])
            room[out[i]] -= share[i]
    return out


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, bundles: int = BUNDLES, ranks_path: str | None = None
) -> DataFrame:
    """Put every document into a shard: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 8, and ``slot`` counts from 0
    within the shard.  Tokens are those of the byte-level tokenizer.  Equal texts form a group and stay together, unless the
    group is larger than a fair shard: then it is cut into parts of a bundle's size.  Groups
    below a bundle's size are packed by bundle, chosen by a hash of the text,
    so the packing sees a few thousand vectors at any size of the corpus.
    Null texts count as empty; repeated rows are placed like other copies;
    other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text.cast("binary"))).alias("copy"),
        text.alias("tokens"),
    )
    schema = "doc_id long, size long, text_crc32 long, copy binary, tokens long"
    rows = land(with_token_counts(texts, schema, ranks_path), "sizes")
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.sum("n").alias("n")]
    groups = land(rows.withColumn("n", F.lit(1)).groupBy("copy").agg(*sums), "groups")
    total = groups.agg(*sums).first()
    part = F.greatest(*[F.col(c) / F.lit(max(total[c] or 0, 1)) for c in ("size", "tokens", "n")]) * shards
    # At most 3 * shards * bundles groups are above a bundle's size.
    large = groups.select("copy", part.alias("part")).where(F.col("part") > 1 / bundles)
    large = large.select("copy", F.when(F.col("part") > 1, F.ceil(F.col("part") * bundles)).otherwise(1).cast("int").alias("parts"))
    placed = attach(rows, large, ["copy"], F.col("doc_id"))
    # A unit is a bundle of small groups, a large group or a part of one.
    bundle = F.pmod(F.xxhash64("copy"), F.lit(shards * bundles))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts").cast("long"))
    unit = F.struct(F.coalesce(own, bundle).alias("number"), F.when(F.col("parts").isNotNull(), F.col("copy")).alias("group"))
    placed = placed.select("doc_id", "size", "text_crc32", "tokens", unit.alias("unit"))
    units = placed.withColumn("n", F.lit(1)).groupBy("unit").agg(*sums).orderBy("unit").toArrow()
    chosen = pack(np.column_stack([units[c].to_numpy() for c in ("size", "tokens", "n")]).astype(float), shards)
    units = units.select(["unit"]).append_column("shard", [chosen.astype(np.int32)])
    placed = attach(placed, docs.sparkSession.createDataFrame(units), ["unit"], F.col("doc_id")).drop("unit", "tokens")
    ranked = rank_within(placed, ["shard"], ["doc_id"], "slot")
    return ranked.withColumn("slot", F.col("slot") - 1)
