"""Hard negatives against scoring every pair, and the score intervals on their own."""

from __future__ import annotations

import numpy as np
import pytest

from flowcase.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, size string"


def by_all_pairs(rows, every=10):
    """The same result from the full score table; of rows with one id the least counts."""
    least: dict = {}
    for i, v, label, _ in rows:
        if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            whole = np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)
            least.setdefault(i, (label, whole))
    ids = sorted(least)
    width = max(len(least[i][1]) for i in ids)
    vectors = np.array([np.pad(least[i][1], (0, width - len(least[i][1]))) for i in ids])
    found = set()
    for a, anchor in enumerate(ids):
        if anchor % every:
            continue
        scores = vectors @ vectors[a]
        ranked = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in ranked if least[ids[j]][0] == least[anchor][0] and j != a][:5]:
            fits = [j for j in ranked if least[ids[j]][0] != least[anchor][0] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found |= {(anchor, ids[p], k + 1, ids[n], int(scores[p]), int(scores[n])) for k, n in enumerate(fits[:5])}
    return found


@pytest.mark.parametrize("width", [3, 70])
def test_equals_all_pairs_over_many_blocks(spark, monkeypatch, width):
    monkeypatch.setattr(H, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(width)
    centres = rng.standard_normal((6, width))
    rows = [(i, (centres[i % 6] + 0.2 * rng.standard_normal(width)).tolist(), int(rng.integers(3)), "x") for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 3, "x") for i in range(20)]  # copies, whose scores tie
    rows += [(400, None, 1, "x"), (410, rows[0][1], None, "x"), (420, [None] * width, 1, "x"), (430, [float("nan")] * width, 1, "x")]
    rows += [(440, [1.0], 2, "x"), (450, [], 1, "x"), rows[10], rows[11]]
    got = [tuple(r) for r in H.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), every=10).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == by_all_pairs(rows)


def test_intervals_hold_the_score_and_rule_out_far_rows():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-300, 300, (400, 128))
    vectors[:50] = vectors[0] + rng.integers(-9, 9, (50, 128))
    low, high = H.score_intervals(vectors[:20], *H.encode_vectors(vectors))
    scores = vectors[:20] @ vectors.T
    assert ((low <= scores) & (scores <= high)).all()
    assert (high[0, 50:] < scores[0, :50].min()).mean() > 0.9


def test_empty_and_without_anchors(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert H.hard_negatives(spark.createDataFrame([(1, [0.5], 1, "x"), (2, [0.5], 1, "x")], SCHEMA)).count() == 0
