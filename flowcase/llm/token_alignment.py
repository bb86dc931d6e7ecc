"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at one offset,
a group ends, and the two tokens ending there are linked.  A table made once
from the vocabularies names, for each id of the first, the id of the second
with the same bytes.  Groups of one such pair are counted in a vector as long
as the first vocabulary.  Only the pairs of all other groups are shuffled.

Of two tokens that end together, one ends with the bytes of the other.  So
there can be no more different pairs than both vocabularies have bytes, under
a million for usual ones, however large the corpus: the table of counts may be
sent to every task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.text_batches import map_texts
from flowcase.llm.tokenizer import TreeTokenizer
from flowcase.session import land

SPACE_MARK = "▁"

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, same binary, other binary"


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def read_byte_vocabulary(path: str) -> dict[bytes, int]:
    """Ids by bytes from a byte-level ``tokenizer.json``, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special, letters = {t["content"] for t in content["added_tokens"]}, byte_letters()
    return {bytes(map(letters.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of every piece, its space marks as spaces and its byte pieces as that byte."""
    names = map(pieces.id_to_piece, range(pieces.piece_size()))
    return [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace(SPACE_MARK, " ").encode() for i, n in enumerate(names)]


class Aligner:
    """Cuts texts with both tokenizers and groups their tokens."""

    def __init__(self, vocabulary: dict[bytes, int], model: bytes):
        self.first = TreeTokenizer(vocabulary)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.piece_bytes = piece_bytes(self.pieces)
        self.piece_sizes = np.array([len(b) for b in self.piece_bytes])
        ids = {b: i for i, b in reversed(list(enumerate(self.piece_bytes)))}
        self.same = np.array([ids.get(b, -1) if b else -1 for b in self.first.bytes_of])
        # An id written as text with the sign behind it, inside a group and at the end of its side.
        self.names = [
            [np.array([f"{i}{sign}" for i in range(size)], object) for sign in signs]
            for size, signs in ((len(self.same), ",|"), (len(self.piece_bytes), ",;"))
        ]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers, or none where either does not give the text back."""
        spaced = f" {text}"
        a, b = self.first.encode(spaced), np.array(self.pieces.encode(text, num_threads=1), np.int64)
        whole = spaced.encode()
        if self.first.decode(a) != whole or b"".join(map(self.piece_bytes.__getitem__, b.tolist())) != whole:
            return None
        return a.astype(np.int64), b

    def align(self, text: str) -> tuple[int, int, int, str, bytes, bytes]:
        """Token and group counts, the digest of the groups, and the links: pairs of equal bytes by first id, others by both."""
        found = self.tokens(text) if text else None
        if found is None:
            return 0, 0, 0, "", b"", b""
        a, b = found
        a_ends, b_ends = np.cumsum(self.first.sizes[a]), np.cumsum(self.piece_sizes[b])
        ends = np.zeros((2, int(a_ends[-1]) + 1), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        a_last, b_last = np.flatnonzero(ends[1, a_ends]), np.flatnonzero(ends[0, b_ends])
        single = (np.diff(a_last, prepend=-1) == 1) & (np.diff(b_last, prepend=-1) == 1)
        x, y = a[a_last], b[b_last]
        single &= self.same[x] == y
        pairs = x[~single] * len(self.piece_bytes) + y[~single]
        return (
            len(a), len(b), len(a_last), self._digest(a, b, a_last, b_last),
            x[single].astype("<i4").tobytes(), pairs.astype("<i8").tobytes(),
        )

    def _digest(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """Digest of all groups as ``a1,a2|b1;a3|b2,b3``."""
        written = np.empty(len(a) + len(b), object)
        before, own = np.concatenate([[0], b_last + 1]), a_last + 1
        a_at = np.arange(len(a)) + before[np.searchsorted(a_last, np.arange(len(a)))]
        b_at = np.arange(len(b)) + own[np.searchsorted(b_last, np.arange(len(b)))]
        written[a_at], written[b_at] = self.names[0][0][a], self.names[1][0][b]
        written[a_at[a_last]], written[b_at[b_last]] = self.names[0][1][a[a_last]], self.names[1][1][b[b_last]]
        return hashlib.sha256("".join(written.tolist())[:-1].encode()).hexdigest()


@dataclass
class Alignment:
    """``documents``: the aligned texts with their links; ``pairs``: ``a_id, b_id, n_links`` over the corpus."""

    documents: DataFrame
    pairs: DataFrame
    same: np.ndarray
    b_size: int


def align_corpus(docs: DataFrame, byte_vocabulary: str | None = None, piece_model: str | None = None) -> Alignment:
    """Align all texts and count how often each pair of ids is linked.

    The paths name a byte-level ``tokenizer.json`` and a sentencepiece model,
    by default those in the folder ``TOKENIZER_DIR``.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    vocabulary = read_byte_vocabulary(byte_vocabulary or os.path.join(folder, "byte_bpe_50k.json"))
    with open(piece_model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    same, b_size = (made := Aligner(vocabulary, model)).same, len(made.piece_bytes)
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    kept: list[Aligner] = []

    def align(columns: list[list]) -> list[list]:
        if not kept:
            kept.append(Aligner(*sent.value))
        return [columns[0], *map(list, zip(*map(kept[0].align, columns[1]), strict=True))]

    aligned = land(map_texts(docs.select("doc_id", F.coalesce("text", F.lit(""))), align, ALIGNED), "aligned_texts")

    schema = pa.schema([("a_id", pa.int32()), ("b_id", pa.int32()), ("n_links", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(n)], schema=schema)

        totals = np.zeros(len(same), np.int64)
        for batch in batches:
            totals += np.bincount(np.frombuffer(b"".join(batch["same"].to_pylist()), "<i4"), minlength=len(same))
            pairs, n = np.unique(np.frombuffer(b"".join(batch["other"].to_pylist()), "<i8"), return_counts=True)
            yield counted(pairs // b_size, pairs % b_size, n)
        seen = np.flatnonzero(totals)
        yield counted(seen, same[seen], totals[seen])

    rows = aligned.select("same", "other").mapInArrow(count, "a_id int, b_id int, n_links long")
    return Alignment(aligned, land(rows.groupBy("a_id", "b_id").agg(F.sum("n_links").alias("n_links")), "linked_ids"), same, b_size)


def aligned_documents(found: Alignment) -> DataFrame:
    """How each text's links fare over the corpus: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    A link's count is how many links of the corpus join its two ids.
    ``n_best`` counts the links whose count is the highest of their second id,
    ties included; ``count_sum`` adds up the counts.  Texts that are null or
    empty, or that a tokenizer does not give back, have no tokens: all numbers
    are 0 and the digest is empty.  Repeated rows count each time; other
    columns are ignored; an empty table gives an empty result.
    """
    pairs = found.pairs.toArrow()
    a, b, n = (pairs[c].to_numpy() for c in ("a_id", "b_id", "n_links"))
    best = np.zeros(found.b_size, np.int64)
    np.maximum.at(best, b, n)
    code = a.astype(np.int64) * found.b_size + b
    order = np.argsort(code)
    sent = found.documents.sparkSession.sparkContext.broadcast((code[order], n[order], (n == best[b])[order]))
    same, b_size = found.same, found.b_size

    def rate(columns: list[list]) -> list[list]:
        codes, counts, is_best = sent.value
        sums, bests = [], []
        for equal, other in zip(columns[5], columns[6], strict=True):
            ids = np.frombuffer(equal, "<i4")
            at = np.searchsorted(codes, np.concatenate([ids * np.int64(b_size) + same[ids], np.frombuffer(other, "<i8")]))
            sums.append(int(counts[at].sum()))
            bests.append(int(is_best[at].sum()))
        return [*columns[:4], columns[3], bests, sums, columns[4]]

    return map_texts(
        found.documents, rate,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )
