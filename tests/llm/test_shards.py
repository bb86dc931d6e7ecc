from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from flowcase.llm.shards import pack, shard_documents
from tests.llm.texts import documents, prose, with_clashing


def test_packing_balances_every_dimension():
    sizes = np.random.default_rng(1).lognormal(size=(4000, 3))
    placed = pack(sizes, 7)
    loads = np.stack([sizes[placed == s].sum(axis=0) for s in range(7)])
    assert (loads.max(axis=0) / loads.min(axis=0) < 1.03).all()
    assert len(pack(np.zeros((0, 3)), 5)) == 0


def test_documents(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(600)]
    texts += [texts[0]] * 20 + ["copied " * 30] * 700 + ["", None, "é"]  # the copies outweigh a shard
    got = shard_documents(with_clashing(documents(spark, texts)), shards=6).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    slots, load = defaultdict(list), Counter()
    for r in got:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
        load[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 6
    assert max(load.values()) < 1.05 * min(load.values())
    shard_of = {r.doc_id: r.shard for r in got}
    assert len({shard_of[i] for i in [0, *range(600, 620)]}) == 1


def test_empty_and_repeated(spark):
    docs = documents(spark, ["a", "b"])
    assert shard_documents(docs.limit(0)).count() == 0
    assert shard_documents(docs.union(docs)).count() == 4
