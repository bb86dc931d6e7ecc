from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from flowcase.llm.repeated_passages import SuffixOrder, previous_factors, remove_repeats
from tests.llm.texts import documents, prose, with_clashing


def slow(texts: list[str | None], length: int, keep_first: bool) -> dict[int, tuple]:
    places = defaultdict(list)
    raws = [(t or "").encode() for t in texts]
    for d, raw in enumerate(raws):
        for i in range(len(raw) - length + 1):
            places[raw[i : i + length]].append((d, i))
    gone = [bytearray(len(r)) for r in raws]
    for found in places.values():
        for d, i in found[1:] if keep_first else found if len(found) > 1 else []:
            gone[d][i : i + length] = b"\1" * length
    out = {}
    for d, (raw, mark) in enumerate(zip(raws, gone, strict=True)):
        rest = bytes(b for b, m in zip(raw, mark, strict=True) if not m)
        out[d] = (len(raw), sum(mark), bytes(mark).replace(b"\0", b" ").decode().split().__len__(), hashlib.sha256(rest).hexdigest())
    return out


def made_up() -> list[str | None]:
    rng = random.Random(4)
    shared = [prose(rng, n) for n in (30, 35, 60, 90)]
    texts: list[str | None] = [prose(rng, 50) + rng.choice(shared) + prose(rng, 40) for _ in range(25)]
    texts += [texts[0], texts[0], None, "", "x" * 900, "ab" * 300, "short", shared[2][:200], shared[2][:199], "ü" * 250]
    cut = shared[3]
    texts += [cut[i : i + 260] + prose(rng, 5) for i in range(0, 200, 9)]
    return [*texts, texts[1] + texts[2] + texts[1]]


def test_matches_brute_force(spark):
    texts = made_up()
    docs = with_clashing(documents(spark, texts))
    for keep_first in (False, True):
        expected = slow(texts, 200, keep_first)
        for limit in (2_000, 6):  # the small one deals shared anchors into several blocks
            got = remove_repeats(docs, keep_first=keep_first, block_rows=limit).collect()
            assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected


def test_empty_table_and_repeated_rows(spark):
    docs = documents(spark, [prose(random.Random(1), 60)])
    assert remove_repeats(docs.limit(0)).count() == 0
    assert [r.kept for r in remove_repeats(docs.union(docs)).collect()] == [b"", b""]


def test_previous_factors_match_brute_force():
    rng = np.random.default_rng(6)
    for length in (5, 8, 16, 21, 40):
        text = rng.integers(97, 99, 160 + length).astype(np.uint8)
        text[60:110] = text[10:60]
        group = np.repeat([0, 1, 2], [70, 1, 89])
        starts = np.arange(len(group))
        raw = text.tobytes()

        def common(a: int, b: int, raw=raw, length=length) -> int:
            return next((k for k in range(length) if raw[a + k] != raw[b + k]), length)

        expected = [max((common(i, j) for j in range(i) if group[j] == group[i]), default=0) for i in starts]
        assert previous_factors(SuffixOrder(text, starts, length), group).tolist() == expected
