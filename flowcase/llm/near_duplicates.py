"""Near duplicates by SimHash, found through signatures with one bit left out.

Two fingerprints that differ in at most ``2 s - 1`` bits, cut into ``s``
segments, have a segment in which they differ by one bit at most.  Each
fingerprint is therefore indexed under every segment with each of its bits
left out in turn; fingerprints that share such a variant are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.blocks import BLOCK_ROWS, deal_blocks, whole_keys
from flowcase.llm.components import connected_components
from flowcase.llm.text_batches import join_counted, map_texts, utf8
from flowcase.session import land

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Shingle hashes whose bits are counted at a time.
HASHES = 1 << 16


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as an unsigned number: a bit is set where over half the shingle hashes have it."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts, ends[min(size, len(words)) - 1 :], strict=False)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES):
        part = np.array(hashes[i : i + HASHES], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<u8")[0])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def variant_masks(max_bits: int) -> list[int]:
    """For each bit, the other bits of its segment."""
    segments = max_bits // 2 + 1
    edges = [64 * k // segments for k in range(segments + 1)]
    return [
        _signed(sum(1 << b for b in range(low, high) if b != left_out))
        for low, high in zip(edges, edges[1:], strict=False)
        for left_out in range(low, high)
    ]


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Of the given links, those that are needed to hold their groups together."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = find(x), find(y)
        if p != q:
            root[q] = p
            kept.append((x, y))
    return kept


def close_pairs(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each block, as a forest instead of all pairs."""
    for table, number in whole_keys(batches, ["variant", "key", "block"], 200_000):
        prints, nodes = table["fingerprint"].to_numpy().view(np.uint64), table["node"].to_numpy()
        left, right = [], []
        alive, gap = np.arange(len(nodes)), 0
        while len(alive):
            gap += 1
            alive = alive[alive + gap < len(nodes)]
            alive = alive[number[alive] == number[alive + gap]]
            close = alive[np.bitwise_count(prints[alive] ^ prints[alive + gap]) <= max_bits]
            left.append(close)
            right.append(close + gap)
        order = np.argsort(left := np.concatenate(left), kind="stable")
        kept = _forest(left[order], np.concatenate(right)[order])
        ends = nodes[np.array(kept, int).reshape(-1, 2)]
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Group all documents by their fingerprints: ``doc_id, fingerprint, component_id``.

    Fingerprints link at ``max_bits`` or fewer differing bits, and
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Equal
    texts share one fingerprint, so copies cost one row each.  Null texts
    have no words, and texts without words have fingerprint zero, which links
    like any other.  Repeated rows get equal results, other columns are
    ignored, and an empty table gives an empty result.
    """

    def prints(columns: list[list]) -> list[list]:
        return [columns[0], [_signed(fingerprint(t, shingle_words)) for t in columns[1]]]

    rows = land(map_texts(docs.select("doc_id", utf8()), prints, "doc_id long, fingerprint long"), "fingerprints")
    nodes = land(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies")), "fingerprints")
    variants = nodes.where(F.col("node").isNotNull()).select(
        "fingerprint", "node",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in variant_masks(max_bits)])).alias(
            "variant", "key"
        ),
    )
    keys = ["variant", "key", "block"]
    dealt = deal_blocks(variants, ["variant", "key"], ["fingerprint"], block_rows)
    links = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lambda b: close_pairs(b, max_bits), "a long, b long")
    groups = connected_components(links)
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"), "copies")
    return join_counted(rows, named, ["fingerprint"], "copies").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
