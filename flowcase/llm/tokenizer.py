"""Byte-level BPE for whole texts, by reduction over a tree of text halves.

A text is halved down to leaves, which are encoded on their own.  Two
neighbours are joined by re-encoding a window around their border that grows
until both of its ends are fixed points: places where a non-blank character
meets white space.  No match of the split pattern runs over such a place, and
none looks past it, so the tokens outside the window are those of the whole
text.  Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.llm.text_batches import map_texts

# How a text is cut before merging; merges never cross a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 4096

# First window, in characters on either side of a border; it doubles until it ends at fixed points.
WINDOW_CHARS = 64

# A run of white space too long for the pattern matcher, whose stack grows with it.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{4097,}")

_FIXED = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \t\n\r])")


class TreeTokenizer:
    """Encodes and decodes with the given byte ranks."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF_CHARS, window: int = WINDOW_CHARS):
        self.leaf, self.window = leaf, window
        self.codec = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.sizes = np.array([len(t) for t in self.bytes_of])
        self.ranks, self.single = ranks, np.array([ranks.get(bytes([b]), 0) for b in range(256)])

    def _pieces(self, text: str) -> np.ndarray:
        """Tokens of a text that is cut as a whole; very long white space is merged here."""
        found, at = [], 0
        for run in _LONG_BLANK.finditer(text) if len(text) > self.leaf else ():
            end = run.end() - (run.end() < len(text))  # the last blank belongs to what follows
            found += [self.codec.encode_ordinary(text[at : run.start()]), self._merge(text[run.start() : end].encode())]
            at = end
        return np.concatenate([*found, self.codec.encode_ordinary(text[at:])]).astype("<u4")

    def _merge(self, piece: bytes) -> np.ndarray:
        """Tokens of one piece: the pair of the lowest rank is merged wherever it stands, until none is left."""
        ids = self.single[np.frombuffer(piece, np.uint8)]
        while True:
            pairs = ids[:-1] << 32 | ids[1:]
            ranks = {self.ranks.get(self.bytes_of[p >> 32] + self.bytes_of[p & 0xFFFFFFFF]): p for p in np.unique(pairs).tolist()}
            ranks.pop(None, None)
            if not ranks:
                return ids
            best = min(ranks)
            at = np.flatnonzero(pairs == ranks[best])
            # Of pairs that overlap, every second one counts, from the left.
            run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            ids[at] = best
            ids = np.delete(ids, at + 1)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        if len(text) <= self.leaf:
            return self._pieces(text)
        middle = len(text) // 2
        return self.join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Tokens of ``text`` from those of its two parts: only a window around ``middle`` is encoded again."""
        size = self.window
        while True:
            low, high = max(0, middle - size), min(len(text), middle + size)
            starts = [0] if low == 0 else [m.start() for m in _FIXED.finditer(text, low, middle)][:1]
            ends = [len(text)] if high == len(text) else [m.start() for m in _FIXED.finditer(text, middle, high)][-1:]
            if starts and ends:
                break
            size *= 2
        again = self._pieces(text[starts[0] : ends[0]])
        return np.concatenate([
            left[: self._tokens(left, len(text[starts[0] : middle].encode()), True)],
            again,
            right[self._tokens(right, len(text[middle : ends[0]].encode()), False) :],
        ])

    def _tokens(self, ids: np.ndarray, size: int, from_end: bool) -> int:
        """Index of the token that begins ``size`` bytes from the start or the end of ``ids``."""
        near = 64
        while True:
            part = self.sizes[ids[-near:][::-1] if from_end else ids[:near]]
            sums = np.concatenate([[0], np.cumsum(part)])
            if sums[-1] >= size:
                at = int(np.searchsorted(sums, size))
                return len(ids) - at if from_end else at
            near *= 2

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of token ids, joined up the tree."""
        if len(ids) <= self.leaf:
            return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _worker_tokenizer(spark: SparkSession, ranks_path: str | None):
    """A function that gives each task its tokenizer; the ranks, under a megabyte, are sent once."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))
    made: list[TreeTokenizer] = []

    def get() -> TreeTokenizer:
        if not made:
            made.append(TreeTokenizer(ranks.value))
        return made[0]

    return get


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The first digest is over the ids as little-endian unsigned 32-bit
    integers, the second over the decoded bytes.  Null texts count as empty;
    repeated rows get equal results; other columns are ignored; an empty
    table gives an empty result.
    """
    tokenizer = _worker_tokenizer(docs.sparkSession, ranks_path)

    def digest(columns: list[list]) -> list[list]:
        out: list[list] = [columns[0], [], [], []]
        for text in columns[1]:
            ids = tokenizer().encode(text)
            out[1].append(len(ids))
            out[2].append(hashlib.sha256(ids.tobytes()).hexdigest())
            out[3].append(hashlib.sha256(tokenizer().decode(ids)).hexdigest())
        return out

    return map_texts(
        docs.select("doc_id", F.coalesce("text", F.lit(""))), digest,
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def with_token_counts(rows: DataFrame, schema: str, ranks_path: str | None = None) -> DataFrame:
    """Replace the last column, a text, by its number of tokens; ``schema`` names the result's columns."""
    tokenizer = _worker_tokenizer(rows.sparkSession, ranks_path)
    return map_texts(rows, lambda columns: [*columns[:-1], [len(tokenizer().encode(t)) for t in columns[-1]]], schema)


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Every document as tokens: ``doc_id, lang, source, n_tokens, token_ids, round_trip``.

    ``token_ids`` holds little-endian unsigned 32-bit integers;
    ``round_trip`` says whether decoding gives the text back.  Nulls, repeats
    and empty tables are treated as in :func:`token_digests`.
    """
    tokenizer = _worker_tokenizer(docs.sparkSession, ranks_path)

    def encode(columns: list[list]) -> list[list]:
        ids = [tokenizer().encode(t) for t in columns[3]]
        same = [tokenizer().decode(i) == t.encode() for i, t in zip(ids, columns[3], strict=True)]
        return [*columns[:3], [len(i) for i in ids], [i.tobytes() for i in ids], same]

    return map_texts(
        docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit(""))), encode,
        "doc_id long, lang string, source string, n_tokens long, token_ids binary, round_trip boolean",
    )
