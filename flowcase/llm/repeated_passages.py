"""Passages that repeat within or across documents, found in suffix order.

A passage of ``length`` bytes is found through its anchor: the least hash of
its ``GRAM``-byte strings.  Equal passages have equal anchors, so a text is cut
into runs of passages that share an anchor, and only runs with an equal anchor
need a comparison.  Equal runs are settled by their hashes.  Different runs
around one anchor are put into suffix order.  There the previous and the next
smaller position give the longest previous factor of each passage; one of
``length`` bytes makes it a later copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.blocks import BLOCK_ROWS, deal_blocks, whole_keys
from flowcase.llm.text_batches import join_counted, utf8
from flowcase.session import land

LENGTH = 200
GRAM = 40

# Passages of a text that are hashed at a time.
PIECE = 1 << 18

# Runs handed back to Spark at a time.
OUT_ROWS = 50_000

# Run texts put into one suffix order, about this many rows.
ORDER_ROWS = 2_000


def _mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PassageHasher:
    """Cuts texts into runs of passages with one anchor."""

    def __init__(self, length: int = LENGTH, gram: int = GRAM):
        self.length, self.gram = length, min(gram, length)
        base = 0x9E3779B97F4A7C15
        size = PIECE + length
        self.letters = _mix(np.arange(256, dtype=np.uint64) + np.uint64(base))
        self.up = np.cumprod(np.full(size, base, np.uint64), dtype=np.uint64)
        self.down = np.cumprod(np.full(size, pow(base, -1, 1 << 64), np.uint64), dtype=np.uint64)

    def runs(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Start, number of passages, anchor and content hash of each run."""
        for offset in range(0, len(text) - self.length + 1, PIECE):
            part = text[offset : offset + PIECE + self.length - 1]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self.letters[part] * self.up[: len(part)], out=sums[1:])
            grams = _mix((sums[self.gram :] - sums[: -self.gram]) * self.down[: len(part) - self.gram + 1])
            least, width, span = grams, 1, self.length - self.gram + 1
            while 2 * width <= span:
                least, width = np.minimum(least[:-width], least[width:]), 2 * width
            count = len(part) - self.length + 1
            least = np.minimum(least[:count], least[span - width : span - width + count])
            # A run ends where its anchor stands first in the passage: no two passages of a run can then be equal.
            last = np.flatnonzero(np.append((least[1:] != least[:-1]) | (grams[: count - 1] == least[:-1]), True))
            first = np.append(0, last[:-1] + 1)
            content = (sums[last + self.length] - sums[first]) * self.down[first]
            yield first + offset, last - first + 1, least[first], _mix(content) + (last - first).astype(np.uint64)


def _bytes_of(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
    for value in batch.column(column):
        yield np.frombuffer(value.as_buffer(), np.uint8)


class SuffixOrder:
    """The suffixes that begin at ``starts``, ordered by their first ``length`` bytes; equal bytes share a place.

    Places by twice as many bytes are the places of pairs, as in prefix
    doubling.  All of them are kept to measure common prefixes.
    """

    def __init__(self, text: np.ndarray, starts: np.ndarray, length: int):
        self.starts, self.length, self.size = starts, length, min(8, length)
        padded = np.concatenate([text, np.zeros(length + 8, np.uint8)])
        self.words = np.zeros(len(text) + length, np.uint64)
        for i in range(self.size):
            self.words = (self.words << np.uint64(8)) | padded[i : i + len(self.words)]
        place, size = np.unique(self.words, return_inverse=True)[1], self.size
        self.levels = [(size, place)]
        while 2 * size < length:
            ahead = np.concatenate([place[size:], np.zeros(size, place.dtype)])
            place, size = np.unique(place * len(place) + ahead, return_inverse=True)[1], 2 * size
            self.levels.append((size, place))
        self.place = np.unique(place[starts] * len(place) + place[starts + length - size], return_inverse=True)[1]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes ``a`` and ``b``, at most ``length``."""
        a, b = self.starts[a], self.starts[b]
        same = np.zeros(len(a), np.int64)
        for size, place in reversed(self.levels):
            same += size * (place[a + same] == place[b + same])
        differ = self.words[a + same] ^ self.words[b + same]
        for k in range(self.size):
            same += differ >> np.uint64(8 * k) == 0
        return np.minimum(same, self.length)


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each value, the index of the nearest smaller one before it, or -1."""
    near = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero((near >= 0) & (values[near] > values))
    while len(open_):
        near[open_] = near[near[open_]]  # all between a value and its nearest smaller one are larger
        open_ = open_[(near[open_] >= 0) & (values[near[open_]] > values[open_])]
    return near


def previous_factors(order: SuffixOrder, group: np.ndarray) -> np.ndarray:
    """For each start, the longest prefix that also begins at an earlier start of its group, up to the order's length.

    The longest earlier match stands at the previous or the next smaller
    position in suffix order.  Of starts that share a place, all but the first
    match in full, so only the first ones are looked up.  ``group`` ascends.
    """
    _, first, number = np.unique(group * (len(order.place) + 1) + order.place, return_index=True, return_inverse=True)
    longest = np.zeros(len(first), np.int64)
    before = smaller_before(first)
    after = len(first) - 1 - smaller_before(first[::-1])[::-1]
    for near in (before, after):
        at = np.flatnonzero((near >= 0) & (near < len(first)))
        at = at[group[first[at]] == group[first[near[at]]]]
        longest[at] = np.maximum(longest[at], order.common(first[at], first[near[at]]))
    return np.where(first[number] == np.arange(len(number)), longest[number], order.length)


def matched_passages(text: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """The starts with a match of ``length`` bytes at an earlier start of their group, or without ``keep_first`` at any other.

    A start that is matched by a later one only is the first of its place.
    """
    order = SuffixOrder(text, starts, length)
    earlier = previous_factors(order, group) == length
    if keep_first:
        return np.flatnonzero(earlier)
    key = group * (len(order.place) + 1) + order.place
    return np.flatnonzero(earlier | np.isin(key, key[earlier]))


def _compare(batches: Iterator[pa.RecordBatch], length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Byte spans covered by passages that other runs of the same block hold too."""
    for table, number in whole_keys(batches, ["anchor", "block"], ORDER_ROWS):
        sizes = table["n"].to_numpy()
        text = np.frombuffer(b"".join(table["body"].to_pylist()), np.uint8)
        run = np.repeat(np.arange(len(sizes)), sizes)
        within = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        begins = np.cumsum(sizes + length - 1) - (sizes + length - 1)
        hit = matched_passages(text, begins[run] + within, number[run], length, keep_first)
        new = np.ones(len(hit), bool)
        new[1:] = (hit[1:] != hit[:-1] + 1) | (run[hit[1:]] != run[hit[:-1]])
        low, high = hit[new], hit[np.append(new[1:], True)[: len(hit)]]
        at = table["start"].to_numpy()[run[low]]
        yield pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks().take(pa.array(run[low])), pa.array(at + within[low]), pa.array(at + within[high] + length)],
            ["doc_id", "low", "high"],
        )


def passage_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of all texts: ``doc_id, start, n, anchor, content``."""

    def joined(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        kinds = (np.int64, np.int64, np.int32, np.int64, np.int64)
        columns = [pa.array(np.concatenate(c).astype(k)) for c, k in zip(zip(*parts, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n", "anchor", "content"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts, rows = PassageHasher(length), [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for doc, text in zip(ids, _bytes_of(batch, "text"), strict=True):
                for start, n, anchor, content in hasher.runs(text):
                    parts.append((np.full(len(start), doc), start, n, anchor.view(np.int64), content.view(np.int64)))
                    rows += len(start)
                    if rows >= OUT_ROWS:
                        yield joined(parts)
                        parts, rows = [], 0
        if parts:
            yield joined(parts)

    texts = docs.where("doc_id is not null").select("doc_id", utf8().alias("text")).where(F.length("text") >= length)
    return texts.mapInArrow(cut, "doc_id long, start long, n int, anchor long, content long")


def repeated_spans(
    docs: DataFrame, length: int = LENGTH, keep_first: bool = False, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Byte spans of repeated passages, not yet merged: ``doc_id, low, high``."""
    runs = land(passage_runs(docs, length), "runs")
    anchors = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n"), (F.min("content") != F.max("content")).alias("mixed"))
    found = land(join_counted(runs, anchors.where("_n > 1"), ["anchor"], "_n"), "runs")

    place = F.struct("doc_id", "start", "n")
    contents = found.groupBy("anchor", "content", "mixed").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"))
    contents = land(contents, "contents")
    copied = contents.where("copies > 1").select("anchor", "content", "first", "copies")
    copies = join_counted(found, copied, ["anchor", "content"], "copies")
    if keep_first:
        copies = copies.where(place != F.col("first"))
    copies = copies.select("doc_id", F.col("start").alias("low"), (F.col("start") + F.col("n") + length - 1).alias("high"))

    # Copies settled above need no comparison, but the rest of their anchor is compared with them.
    wanted = contents.where("mixed").select("anchor", "first.*")
    pieces = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("pieces"))
    texts = docs.select("doc_id", utf8().alias("text"))
    bodies = texts.join(pieces, "doc_id").select("doc_id", "text", F.explode("pieces").alias("p"))
    bodies = bodies.select(
        "doc_id", "p.*", F.substring("text", F.col("p.start").cast("int") + 1, F.col("p.n") + length - 1).alias("body")
    )
    keys = ["anchor", "block"]
    dealt = deal_blocks(bodies, ["anchor"], ["doc_id", "start"], block_rows).repartition(*keys)
    ordered = dealt.sortWithinPartitions(*keys, "doc_id", "start")
    partly = ordered.mapInArrow(lambda b: _compare(b, length, keep_first), "doc_id long, low long, high long")
    return copies.union(partly)


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The text without the spans, the bytes removed and the number of separate spans."""
    kept, removed, count, at = [], 0, 0, 0
    end = -1
    for low, high in sorted(spans):
        if low > end:
            count += 1
            kept.append(text[at:low])
        removed += max(0, high - max(low, end))
        at = end = max(end, high)
    return b"".join([*kept, text[at:]]), removed, count


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Take repeated passages out of every document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    anywhere else, in the same document or another; with ``keep_first`` only
    if it also starts earlier, by ``doc_id`` and position.  ``kept`` holds the
    remaining UTF-8 bytes.  Null texts count as empty.  A repeated row is a
    copy of the text like any other.  Rows without an id are returned whole.
    Other columns are ignored; an empty table gives an empty result.
    """
    spans = repeated_spans(docs, length, keep_first, block_rows)
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                raw = text.as_py()
                rest, removed, count = remove_spans(raw, [(s["low"], s["high"]) for s in found.as_py() or []])
                for column, value in zip(out, (len(raw), removed, count, hashlib.sha256(rest).hexdigest(), rest), strict=True):
                    column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v, k) for v, k in zip(out, kinds, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    joined = docs.select("doc_id", utf8().alias("text")).join(spans, "doc_id", "left")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
