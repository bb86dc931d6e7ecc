from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from flowcase.llm.tokenizer import TreeTokenizer, encode_documents, read_ranks, token_digests
from tests.llm.texts import documents, prose, with_clashing

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a rank file")


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def texts() -> list[str | None]:
    rng = random.Random(6)
    pieces = ["don't", " ", "  ", "\n", "\n\n ", " ", " ", "\x1c", "\x85", "été", "數據", "👩‍🔬", "123", "!?", "\t", "I'll", "a", "…"]
    odd = ["".join(rng.choices(pieces, k=rng.randint(1, 400))) for _ in range(60)]
    return [*odd, prose(rng, 3000), " " * 3000, "a" * 3000, "", None, "\n".join(odd), "<|endoftext|>"]


def test_tree_encoding_equals_the_whole_encoding(ranks):
    for leaf, window in ((16, 2), (300, 8)):
        tree = TreeTokenizer(ranks, leaf, window)
        for text in texts():
            ids = tree.encode(text or "")
            assert ids.tolist() == tree.codec.encode_ordinary(text or "")
            assert tree.decode(ids) == (text or "").encode()


def test_documents(spark, ranks):
    rows = texts()
    codec = TreeTokenizer(ranks).codec
    docs = with_clashing(documents(spark, rows))
    got = {r.doc_id: r for r in token_digests(docs).collect()}
    for i, text in enumerate(rows):
        ids = codec.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    encoded = encode_documents(docs.union(docs)).collect()
    assert len(encoded) == 2 * len(rows) and all(r.round_trip for r in encoded)
    assert token_digests(docs.limit(0)).count() == 0


def test_white_space_of_any_length(ranks):
    rng = random.Random(9)
    tree = TreeTokenizer(ranks)
    for kinds in (" ", "\n", " \n", "\n\t \u3000", "\r\n"):
        for size in (2, 3, 4, 5000):
            blank = "".join(rng.choices(kinds, k=size))
            assert tree._merge(blank.encode()).tolist() == tree.codec.encode_ordinary(blank)
        mixed = "start" + "".join(rng.choices(kinds, k=20_000)) + "the middle" + kinds * 10_000 + " end"
        assert tree.encode(mixed).tolist() == tree.codec.encode_ordinary(mixed)
    for text in (" " * 2_000_000, "a" + "\n" * 2_000_000 + " b"):
        ids = tree.encode(text)
        assert tree.decode(ids) == text.encode() and len(ids) <= len(text)
