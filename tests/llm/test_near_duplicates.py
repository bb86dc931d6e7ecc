from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from flowcase.llm import text_batches
from flowcase.llm.near_duplicates import fingerprint, near_duplicate_groups, variant_masks
from tests.llm.texts import documents, prose, with_clashing


def slow_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: list[int], bits: int) -> list[int]:
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= bits)
    return group


def made_up(rng):
    texts = []
    for _ in range(12):
        words = prose(rng, 150).split()
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "other"
    return [*texts, texts[0], "", None, " \t ", "one two", "ONE  two", "ünï one two three four"]


def test_fingerprint_matches_its_definition():
    for text in made_up(random.Random(1)):
        assert fingerprint((text or "").encode()) == slow_fingerprint(text or "")


def test_groups_match_brute_force(spark):
    texts = made_up(random.Random(2))
    expected = slow_groups([slow_fingerprint(t or "") for t in texts], 4)
    for limit in (2_000, 4):  # the small one deals shared variants into several blocks
        got = near_duplicate_groups(with_clashing(documents(spark, texts)), block_rows=limit).collect()
        assert {r.doc_id: r.component_id for r in got} == dict(enumerate(expected))
        assert {r.doc_id: int(r.fingerprint, 16) for r in got} == {i: slow_fingerprint(t or "") for i, t in enumerate(texts)}


def test_fingerprints_a_few_bits_apart_share_a_variant():
    rng = np.random.default_rng(3)
    for bits in (0, 1, 4, 5):
        for _ in range(200):
            flips = sum(1 << int(b) for b in rng.choice(64, bits, replace=False))
            assert any(flips & (m % (1 << 64)) == 0 for m in variant_masks(bits))


def test_empty_and_repeated(spark):
    docs = documents(spark, ["a b c d e"])
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert [r.component_id for r in near_duplicate_groups(docs.union(docs)).collect()] == [0, 0]


def test_large_keys_are_joined_like_small_ones(spark, monkeypatch):
    monkeypatch.setattr(text_batches, "LARGE_KEYS", 4)
    rows = spark.createDataFrame([(i, 7 if i < 60 else i) for i in range(100)], "doc_id int, key int")
    lookup = rows.groupBy("key").count().withColumn("twice", F.col("key") * 2)
    got = text_batches.join_counted(rows, lookup.where("key <> 99"), ["key"], "count").collect()
    assert sorted((r.doc_id, r.twice) for r in got) == [(i, 14 if i < 60 else 2 * i) for i in range(99)]
