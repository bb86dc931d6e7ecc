"""Process graphs: adjacency, gateway rewiring, start objects and the step walk.

Many small graphs live in one DataFrame keyed by ``process_id``.  Edges point
at object *names*, which may repeat and may form cycles.  Adjacency and
rewiring are joins and aggregates; the walk, reachability and cycle search are
sequential per graph and run over the few narrow columns a graph needs (names
and neighbour lists), never over the cell rows.  A task goes through its
graphs one after the other (see :func:`search_graphs`).  A graph comes from one sheet, whose format ends at about a
million rows, and each search takes linear time.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.operators.grid import relation_column
from flowcase.session import shuffled

# Relation kinds whose targets follow an object, and those that precede it,
# in the order their lists are concatenated.
NEXT_RELATIONS = ("is predecessor of", "creates", "activates", "leads to")
PREV_RELATIONS = ("is created by", "is activated by", "follows", "evaluates", "is assigned to")

# Placeholder predecessor that keeps a rule's single successor from being a start.
NO_START = "%"

START_MARKER = "MCO"

START_TYPES = ("Function", "Event")

# The per-graph functions below run in Python workers; shipping them by value
# means executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def object_adjacency(objects: DataFrame, relations: DataFrame) -> DataFrame:
    """Each unique object with the ordered ``prev`` and ``next`` name lists of the block it carries."""
    nxt = F.concat(*[F.col(relation_column(r)) for r in NEXT_RELATIONS])
    prv = F.concat(*[F.col(relation_column(r)) for r in PREV_RELATIONS])
    joined = objects.join(relations, ["process_id", "block_no"], "left")
    return joined.select(
        "process_id",
        "object_id",
        "ord",
        "name",
        "type",
        F.coalesce(prv, F.array().cast("array<string>")).alias("prev"),
        F.coalesce(nxt, F.array().cast("array<string>")).alias("next"),
    )


def rewire_rules(objects: DataFrame) -> DataFrame:
    """Link the neighbours of split and join rules to each other.

    Rules with non-empty original ``prev`` (P) and ``next`` (N) are taken in
    ``ord`` order.  A list resolves when it has one element naming an object;
    a name stands for the first object (by ``ord``) bearing it.

    1. N does not resolve: each n in N naming an object gets ``prev := P``,
       and if P resolves, P's object gets ``next := [n]`` for any n.
    2. N resolves and its object's original ``prev`` is empty: it defaults to ``['%']``.
    3. P does not resolve: each p in P naming an object gets ``next := N``,
       and if N resolves, N's object gets ``prev := [p]`` for any p.

    Every write reads original lists, so the result is the last write by
    ``(rule ord, step, position)``, else the default, else the original:
    a table of writes reduced with ``max_by``, then joined back.
    """
    first_by_name = objects.groupBy("process_id", "name").agg(
        F.min_by(F.struct("ord", "prev"), F.col("ord")).alias("t")
    ).select("process_id", "name", F.col("t.ord").alias("t_ord"), F.col("t.prev").alias("t_prev"))
    rules = objects.where(
        (F.col("type") == "Rule") & (F.size("prev") > 0) & (F.size("next") > 0)
    ).select("process_id", F.col("ord").alias("rule_ord"), F.col("prev").alias("P"), F.col("next").alias("N"))

    def resolve(df: DataFrame, lst: str, prefix: str) -> DataFrame:
        names = first_by_name.select(
            "process_id",
            F.col("name").alias(f"{prefix}_name"),
            F.col("t_ord").alias(f"{prefix}_ord"),
            F.col("t_prev").alias(f"{prefix}_prev"),
        )
        keyed = df.withColumn(f"{prefix}_name", F.when(F.size(lst) == 1, F.col(lst)[0]))
        return keyed.join(names, ["process_id", f"{prefix}_name"], "left").drop(f"{prefix}_name")

    rules = resolve(resolve(rules, "P", "p"), "N", "n")
    names = first_by_name.select("process_id", F.col("name").alias("elem"), F.col("t_ord").alias("e_ord"))

    def write(process, target, lst, value, step, pos):
        return F.struct(
            process.alias("process_id"), target.alias("target"), F.lit(lst).alias("lst"), value.alias("value"),
            F.col("rule_ord").alias("k1"), F.lit(step).alias("k2"), pos.alias("k3"),
        )

    split = rules.where(F.col("n_ord").isNull()).select(
        "process_id", "rule_ord", "P", "p_ord", F.posexplode("N").alias("j", "elem")
    ).join(names, ["process_id", "elem"], "left")
    join = rules.where(F.col("p_ord").isNull()).select(
        "process_id", "rule_ord", "N", "n_ord", F.posexplode("P").alias("j", "elem")
    ).join(names, ["process_id", "elem"], "left")
    writes = (
        split.select(F.explode(F.array(
            F.when(F.col("e_ord").isNotNull(), write(F.col("process_id"), F.col("e_ord"), "prev", F.col("P"), 1, F.col("j"))),
            F.when(F.col("p_ord").isNotNull(),
                   write(F.col("process_id"), F.col("p_ord"), "next", F.array(F.col("elem")), 1, F.col("j"))),
        )).alias("w"))
        .unionByName(join.select(F.explode(F.array(
            F.when(F.col("e_ord").isNotNull(), write(F.col("process_id"), F.col("e_ord"), "next", F.col("N"), 3, F.col("j"))),
            F.when(F.col("n_ord").isNotNull(),
                   write(F.col("process_id"), F.col("n_ord"), "prev", F.array(F.col("elem")), 3, F.col("j"))),
        )).alias("w")))
        .where(F.col("w").isNotNull())
        .select("w.*")
    )
    last = writes.groupBy("process_id", "target").agg(
        F.max_by("value", F.when(F.col("lst") == "prev", F.struct("k1", "k2", "k3"))).alias("w_prev"),
        F.max_by("value", F.when(F.col("lst") == "next", F.struct("k1", "k2", "k3"))).alias("w_next"),
        F.max(F.when(F.col("lst") == "prev", F.lit(True))).alias("has_prev"),
        F.max(F.when(F.col("lst") == "next", F.lit(True))).alias("has_next"),
    )
    defaults = rules.where(F.col("n_ord").isNotNull() & (F.size("n_prev") == 0)).select(
        "process_id", F.col("n_ord").alias("target"), F.lit(True).alias("no_start")
    ).distinct()
    out = (
        objects.join(last.withColumnRenamed("target", "ord"), ["process_id", "ord"], "left")
        .join(shuffled(defaults).withColumnRenamed("target", "ord"), ["process_id", "ord"], "left")
    )
    prev = (
        F.when(F.col("has_prev"), F.col("w_prev"))
        .when(F.col("no_start"), F.array(F.lit(NO_START)))
        .otherwise(F.col("prev"))
    )
    nxt = F.when(F.col("has_next"), F.col("w_next")).otherwise(F.col("next"))
    return out.select("process_id", "object_id", "ord", "name", "type", prev.alias("prev"), nxt.alias("next"))


def start_flag(marker: str = START_MARKER) -> F.Column:
    return (
        F.col("type").isin(*START_TYPES)
        & (F.size("prev") == 0)
        & (F.size("next") > 0)
        & F.coalesce(F.col("name").contains(marker), F.lit(False))
    )


def start_nodes(rewired: DataFrame, marker: str = START_MARKER) -> DataFrame:
    """Functions or events with no predecessor, some successor and the marker in the name."""
    starts = rewired.where(start_flag(marker))
    counts = starts.groupBy("process_id").agg(F.count(F.lit(1)).alias("_starts"))
    return starts.join(counts, "process_id").select(
        "process_id", "object_id", "ord", "name", (F.col("_starts") > 1).alias("multiple_starts")
    )


# --------------------------------------------------------------------------- per-graph algorithms

# Rows in one batch of results.
BATCH_ROWS = 10_000


def graphs_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Each graph as its process and one tuple per further column.

    The rows come sorted by process, the first column, and a batch may end inside a graph.
    """
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for process, objects in groupby(rows, key=itemgetter(0)):
        yield process, *list(zip(*objects, strict=True))[1:]


def search_graphs(objects: DataFrame, search: Callable[..., Iterable[tuple]], schema: pa.Schema) -> DataFrame:
    """The rows that ``search`` finds in each graph of ``objects``, whose first two columns are process_id and ord.

    ``search`` gets the process and one tuple per further column, in ``ord``
    order.  Most graphs are small, so a call of Spark's for each would cost
    more than the search; here a task streams its graphs through one call.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for graph in graphs_of(batches) for row in search(*graph))
        for part in batched(rows, BATCH_ROWS):
            columns = zip(zip(*part, strict=True), schema, strict=True)
            yield pa.record_batch([pa.array(values, f.type) for values, f in columns], schema=schema)

    types = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'int' if f.type == pa.int32() else 'long'}" for f in schema)
    return objects.repartition("process_id").sortWithinPartitions("process_id", "ord").mapInArrow(found, types)


def walk_order(names: list, prevs: list, nexts: list, starts: list[int]) -> list[int]:
    """Objects of one graph in the order in which the process runs, as positions in ``ord`` order.

    From the start objects the walk follows successor names.  At a dead end it
    returns to the latest object that others wait for, because its name is all
    their predecessor list holds.  Objects that no step leads to come last.
    Every name is followed once and every object returned to once, so the time
    is linear.
    """
    bearers: dict[str, list[int]] = defaultdict(list)
    waiting: dict[str, list[int]] = defaultdict(list)
    for i, (name, prev) in enumerate(zip(names, prevs, strict=True)):
        if name is not None:
            bearers[name].append(i)
        if len(prev) == 1 and prev[0] is not None:
            waiting[prev[0]].append(i)
    placed = dict.fromkeys(starts)
    trail = list(starts)
    here = starts[0] if starts else None
    while here is not None:
        found = [i for name in dict.fromkeys(nexts[here]) for i in bearers.pop(name, ()) if i not in placed]
        while trail and not found:
            found = [i for i in waiting.pop(names[trail[-1]], ()) if i not in placed]
            if not found:
                trail.pop()
        placed.update(dict.fromkeys(found))
        trail += found
        here = found[-1] if found else None
    return [*placed, *(i for i in range(len(names)) if i not in placed)]


def _walk(process: str, ords: tuple, names: tuple, prevs: tuple, nexts: tuple, is_start: tuple) -> Iterator[tuple]:
    order = walk_order(names, prevs, nexts, [i for i, s in enumerate(is_start) if s])
    return ((process, ords[i], at) for at, i in enumerate(order))


WALK_SCHEMA = pa.schema([("process_id", pa.string()), ("ord", pa.int32()), ("walk_pos", pa.int32())])


def process_order(rewired: DataFrame, marker: str = START_MARKER) -> DataFrame:
    """``(process_id, ord, walk_pos)``: each object's 0-based position in its graph's walk."""
    graph = rewired.select("process_id", "ord", "name", "prev", "next", start_flag(marker).alias("is_start"))
    return search_graphs(graph, _walk, WALK_SCHEMA)


def reachable_from(names: list, nexts: list, starts: list[int]) -> list[bool]:
    """Objects reachable from ``starts`` by following successor names to every bearer."""
    by_name: dict = defaultdict(list)
    for idx, nm in enumerate(names):
        if nm is not None:
            by_name[nm].append(idx)
    seen = [False] * len(names)
    done_names: set = set()
    stack = list(starts)
    for s in starts:
        seen[s] = True
    while stack:
        cur = stack.pop()
        for nm in nexts[cur]:
            if nm in done_names:
                continue
            done_names.add(nm)
            for idx in by_name.get(nm, ()):
                if not seen[idx]:
                    seen[idx] = True
                    stack.append(idx)
    return seen


def _unreachable(process: str, _ords: tuple, ids: tuple, names: tuple, types: tuple, nexts: tuple, is_start: tuple) -> Iterator[tuple]:
    starts = [i for i, s in enumerate(is_start) if s]
    seen = reachable_from(names, nexts, starts) if starts else [True] * len(names)
    return ((process, ids[i], names[i], types[i]) for i, reached in enumerate(seen) if not reached)


UNREACHABLE_SCHEMA = pa.schema([(name, pa.string()) for name in ("process_id", "object_id", "name", "type")])


def process_reachability(rewired: DataFrame, marker: str = START_MARKER) -> DataFrame:
    """Objects no start object reaches, for processes that have a start object."""
    graph = rewired.select(
        "process_id", "ord", "object_id", "name", "type", "next", start_flag(marker).alias("is_start")
    )
    return search_graphs(graph, _unreachable, UNREACHABLE_SCHEMA)


def objects_on_cycles(names: list, nexts: list) -> int:
    """Count objects lying on a directed cycle (self-loops count).

    The graph is made bipartite (object -> name -> every bearer of the name)
    so repeated names add no quadratic edge set; an object is on a cycle when
    its strongly connected component has more than one node.  Tarjan's
    algorithm runs iteratively, so deep chains do not hit the recursion limit.
    """
    n = len(names)
    name_ids: dict = {}
    for nm in names:
        if nm is not None and nm not in name_ids:
            name_ids[nm] = n + len(name_ids)
    total = n + len(name_ids)
    adj: list[list[int]] = [[] for _ in range(total)]
    for idx in range(n):
        for nm in nexts[idx]:
            if nm in name_ids:
                adj[idx].append(name_ids[nm])
    for idx, nm in enumerate(names):
        if nm is not None:
            adj[name_ids[nm]].append(idx)
    index = [-1] * total
    low = [0] * total
    on_stack = [False] * total
    stack: list[int] = []
    counter = 0
    on_cycle = 0
    for root in range(total):
        if index[root] != -1:
            continue
        work = [(root, 0)]
        while work:
            v, pi = work.pop()
            if pi == 0:
                index[v] = low[v] = counter
                counter += 1
                stack.append(v)
                on_stack[v] = True
            recurse = False
            for k in range(pi, len(adj[v])):
                w = adj[v][k]
                if index[w] == -1:
                    work.append((v, k + 1))
                    work.append((w, 0))
                    recurse = True
                    break
                if on_stack[w]:
                    low[v] = min(low[v], index[w])
            if recurse:
                continue
            if low[v] == index[v]:
                comp = []
                while True:
                    w = stack.pop()
                    on_stack[w] = False
                    comp.append(w)
                    if w == v:
                        break
                if len(comp) > 1:
                    on_cycle += sum(1 for x in comp if x < n)
            if work:
                parent = work[-1][0]
                low[parent] = min(low[parent], low[v])
    return on_cycle


def _cycles(process: str, _ords: tuple, names: tuple, nexts: tuple) -> list[tuple]:
    count = objects_on_cycles(names, nexts)
    return [(process, count)] if count else []


CYCLES_SCHEMA = pa.schema([("process_id", pa.string()), ("cycle_objects", pa.int64())])


def process_cycles(rewired: DataFrame) -> DataFrame:
    """Processes whose successor graph has a directed cycle, with the objects on cycles."""
    return search_graphs(rewired.select("process_id", "ord", "name", "next"), _cycles, CYCLES_SCHEMA)
