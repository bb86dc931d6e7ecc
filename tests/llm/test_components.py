from __future__ import annotations

import random

from flowcase.llm.components import connected_components


def test_components_of_random_graphs_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2001 + i) for i in range(80)] + [(7, 7)]
    least: dict[int, int] = {x: x for e in links for x in e}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got.get(x, x) == low for x, low in least.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
