"""Properties of the per-graph algorithms and of relational rule rewiring."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from flowcase.operators import graph as G

NAMES = ["A", "B", "C", "D", "E", "MCO s", "XOR"]

graphs = st.integers(min_value=1, max_value=9).flatmap(
    lambda n: st.tuples(
        st.lists(st.sampled_from(NAMES), min_size=n, max_size=n),
        st.lists(st.lists(st.sampled_from(NAMES), max_size=3), min_size=n, max_size=n),
        st.lists(st.lists(st.sampled_from(NAMES), max_size=3), min_size=n, max_size=n),
        st.lists(st.booleans(), min_size=n, max_size=n),
    )
)


@settings(max_examples=300, deadline=None)
@given(graphs)
def test_walk_is_a_permutation_and_ends_on_cycles(g):
    names, prevs, nexts, starts = g
    start_idx = [i for i, s in enumerate(starts) if s]
    order = G.walk_order(names, prevs, nexts, start_idx)
    assert sorted(order) == list(range(len(names)))
    assert order[: len(start_idx)] == start_idx


def slow_walk(names, prevs, nexts, starts):
    order = list(starts)
    here = starts[0] if starts else None
    while here is not None:
        found = []
        for name in nexts[here]:
            found += [i for i, n in enumerate(names) if n == name and i not in order + found]
        for back in [] if found else reversed(order):
            found = [i for i, p in enumerate(prevs) if p == [names[back]] and i not in order]
            if found:
                break
        order += found
        here = found[-1] if found else None
    return order + [i for i in range(len(names)) if i not in order]


@settings(max_examples=500, deadline=None)
@given(graphs)
def test_walk_matches_its_definition(g):
    names, prevs, nexts, starts = g
    start_idx = [i for i, s in enumerate(starts) if s]
    assert G.walk_order(names, prevs, nexts, start_idx) == slow_walk(names, prevs, nexts, start_idx)


def test_walk_of_known_shapes():
    # A chain stored in reverse, a cycle, dead ends at one hub, and no start.
    assert G.walk_order(["c", "b", "a"], [["b"], ["a"], []], [[], ["c"], ["b"]], [2]) == [2, 1, 0]
    assert G.walk_order(["a", "b"], [["b"], ["a"]], [["b"], ["a"]], [0]) == [0, 1]
    assert G.walk_order(["hub", "x", "y", "end"], [[], ["hub"], ["hub"], ["x"]], [["x"], [], [], []], [0]) == [0, 1, 3, 2]
    assert G.walk_order(["b", "a"], [["a"], []], [[], ["b"]], []) == [0, 1]


def test_walk_of_large_graphs_is_fast():
    n = 150_000
    chain = [str(i) for i in range(n)]
    before = [[], *([x] for x in chain[:-1])]
    assert G.walk_order(chain, before, [*([x] for x in chain[1:]), []], [0]) == list(range(n))
    # A chain of waiting objects, each a dead end of its own.
    assert G.walk_order(chain, before, [[] for _ in chain], [0]) == list(range(n))
    hub = [[], *(["0"] for _ in chain[1:])]
    assert G.walk_order(chain, hub, [[] for _ in chain], [0]) == list(range(n))


@settings(max_examples=300, deadline=None)
@given(graphs)
def test_reachability_is_closed_under_successors(g):
    names, _prevs, nexts, starts = g
    start_idx = [i for i, s in enumerate(starts) if s]
    seen = G.reachable_from(names, nexts, start_idx)
    for i in range(len(names)):
        if seen[i]:
            for j, nm in enumerate(names):
                if nm in nexts[i]:
                    assert seen[j]
    assert all(seen[i] for i in start_idx)


def _self_reaching(names, nexts):
    n = len(names)
    succ = [{j for j in range(n) if names[j] in nexts[i]} for i in range(n)]
    count = 0
    for s in range(n):
        stack, seen = list(succ[s]), set()
        while stack:
            v = stack.pop()
            if v in seen:
                continue
            seen.add(v)
            stack.extend(succ[v])
        count += s in seen
    return count


@settings(max_examples=300, deadline=None)
@given(graphs)
def test_cycle_count_matches_brute_force(g):
    names, _prevs, nexts, _starts = g
    assert G.objects_on_cycles(names, nexts) == _self_reaching(names, nexts)


def sequential_rewire(objs):
    """The rewiring rules applied one write at a time, reading original lists."""
    first = {}
    for o in objs:
        first.setdefault(o["name"], o["ord"])
    prev = {o["ord"]: list(o["prev"]) for o in objs}
    nxt = {o["ord"]: list(o["next"]) for o in objs}
    orig_prev = {o["ord"]: list(o["prev"]) for o in objs}
    default = set()
    wrote_prev, wrote_next = set(), set()

    def resolves(lst):
        return len(lst) == 1 and lst[0] in first

    for rule in sorted((o for o in objs if o["type"] == "Rule" and o["prev"] and o["next"]), key=lambda o: o["ord"]):
        P, N = list(rule["prev"]), list(rule["next"])
        if not resolves(N):
            for n in N:
                if n in first:
                    prev[first[n]] = P
                    wrote_prev.add(first[n])
                if resolves(P):
                    nxt[first[P[0]]] = [n]
                    wrote_next.add(first[P[0]])
        elif not orig_prev[first[N[0]]]:
            default.add(first[N[0]])
        if not resolves(P):
            for p in P:
                if p in first:
                    nxt[first[p]] = N
                    wrote_next.add(first[p])
                if resolves(N):
                    prev[first[N[0]]] = [p]
                    wrote_prev.add(first[N[0]])
    for o in default - wrote_prev:
        prev[o] = ["%"]
    return prev, nxt


def test_relational_rewire_equals_sequential_model(spark):
    rnd = random.Random(7)
    rows, graphs_by_id = [], {}
    for g in range(60):
        n = rnd.randint(1, 8)
        objs = []
        for i in range(n):
            objs.append({
                "ord": i,
                "name": rnd.choice(NAMES),
                "type": rnd.choice(["Rule", "Function", "Event"]),
                "prev": [rnd.choice([*NAMES, "absent"]) for _ in range(rnd.randint(0, 3))],
                "next": [rnd.choice([*NAMES, "absent"]) for _ in range(rnd.randint(0, 3))],
            })
        graphs_by_id[f"g{g}"] = objs
        rows += [(f"g{g}", f"o{o['ord']}", o["ord"], o["name"], o["type"], o["prev"], o["next"]) for o in objs]
    df = spark.createDataFrame(
        rows, "process_id string, object_id string, ord int, name string, type string, prev array<string>, next array<string>"
    )
    got: dict = {}
    for r in G.rewire_rules(df).collect():
        got.setdefault(r.process_id, {})[r.ord] = (r.prev, r.next)
    for pid, objs in graphs_by_id.items():
        prev, nxt = sequential_rewire(objs)
        assert got[pid] == {o: (prev[o], nxt[o]) for o in prev}, pid
