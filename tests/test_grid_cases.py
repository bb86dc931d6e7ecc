"""Process grids to ordered test cases, on small hand-built sheets."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowcase.operators import cases as C
from flowcase.operators import graph as G
from flowcase.operators import grid as R
from flowcase.plans.case_jobs import build_cases
from flowcase.plans.grid_jobs import GridModel

CELL_SCHEMA = "process_id string, sheet string, row_no int, cells array<string>"
PATH = "D:/models/x/A. Onboarding/Open account.xls"

# A process with an event, a function, a four-eye review and a repeated id.
OPEN_ACCOUNT = {
    0: ["Model report"],
    1: ["Process Owner", "Doe, Sam"],
    2: ["MCO request in"],
    5: ["Type", "Event"],
    6: ["Group", "G"],
    7: ["Identifier", "ev1"],
    8: ["activates", "Check", "Function"],
    9: ["Check"],
    12: ["Type", "Function"],
    13: ["Group", "G"],
    14: ["Identifier", "fn1"],
    15: ["is activated by", "MCO request in", "Event"],
    16: ["is predecessor of", "Book", "Function"],
    17: ["is supported by", "Front Desk", "Application"],
    18: ["is supported by", "Mail", "Application"],
    19: ["is carried out by", "Clerk", "Role"],
    20: ["Remark/Example", "Ops"],
    21: ["4-eye principle"],
    24: ["Type", "Function"],
    25: ["Group", "G"],
    26: ["Identifier", "fn9"],
    27: ["Book"],
    30: ["Type", "Function"],
    31: ["Group", "G"],
    32: ["Identifier", "fn1"],
    33: ["follows", "Check", "Function"],
    34: ["is supported by", "Ledger", "Application"],
    35: ["is carried out by", "Auditor", "Role"],
}


def sheet(spark, rows: dict, path: str = PATH, width: int = 3):
    last = max(rows)
    data = []
    for r in range(last + 1):
        cells = list(rows.get(r, [])) + [None] * width
        data.append((path, "Sheet1", r, cells[:width]))
    # a repeated copy of one row, as exports sometimes hold
    data.append(data[-1])
    return spark.createDataFrame(data, CELL_SCHEMA)


def test_objects_walk_and_steps(spark):
    grid = GridModel(sheet(spark, OPEN_ACCOUNT))
    objs = {r.object_id: r for r in grid.rewired.collect()}
    assert set(objs) == {"ev1", "fn1", "fn1bis"}
    assert objs["ev1"].prev == [] and objs["ev1"].next == ["Check"]
    assert objs["fn1"].name == "Check" and objs["fn1"].prev == ["MCO request in"] and objs["fn1"].next == ["Book"]
    assert objs["fn1bis"].name == "Book" and objs["fn1bis"].prev == ["Check"] and objs["fn1bis"].next == []
    roles = {r.block_no: (r.role, r.application) for r in grid.role_app.collect()}
    assert roles[2] == ("Clerk - Ops", "Front Desk")
    assert roles[4] == ("Auditor - ", "Ledger")
    steps = sorted((r.step_no, r.step) for r in grid.steps.collect())
    assert steps == [(1, "Check on Front Desk"), (2, "Book on Ledger")]


def test_case_header_payload_and_labels(spark):
    cells = sheet(spark, OPEN_ACCOUNT)
    registry = spark.createDataFrame(
        [(1, "http://example.com/p 1", "Open account.xls", None, PATH, "A. Onboarding")],
        "seq long, url string, filename string, issue_key string, path string, tree string",
    )
    accounts = spark.createDataFrame([("Doe, Sam", "acct1")], "owner_name string, account string")
    model = build_cases(cells, registry, accounts)
    rows = sorted(model.rows.collect(), key=lambda r: r.step_no)
    assert [r.tcid for r in rows] == [1, 1]
    first = rows[0]
    assert (first.status, first.summary, first.assignee, first.reporter, first.responsible) == (
        "DRAFT", "Open account", "acct1", "acct1", "acct1")
    assert first.description == "http://example.com/p%201"
    assert first.location == "/Tests/A. Onboarding/Open account"
    assert first.labels == ["FrontDesk", "Ledger"]
    assert rows[1].status is None and rows[1].labels is None and rows[1].test_step == "Book on Ledger"
    payload = model.payloads.collect()[0]
    assert payload.fields.customfield_16181 == ["Front Desk, Ledger"]
    assert [s.step for s in payload.fields.customfield_17284.steps] == ["Check on Front Desk", "Book on Ledger"]


def test_registered_process_is_not_generated(spark):
    cells = sheet(spark, OPEN_ACCOUNT)
    registry = spark.createDataFrame(
        [(1, "u", "Open account.xls", "PAY-1", PATH, "A. Onboarding"), (2, "u", "Open account.xls", None, PATH, "A")],
        "seq long, url string, filename string, issue_key string, path string, tree string",
    )
    accounts = spark.createDataFrame([], "owner_name string, account string")
    assert build_cases(cells, registry, accounts).rows.count() == 0


def test_owner_accounts_default_and_unmapped(spark):
    a = sheet(spark, {0: ["Model report"], 1: ["Process Owner", "Doe, Sam "]}, "p/a.xls")
    b = sheet(spark, {0: ["Process Owner", "Row zero is not searched"]}, "p/b.xls")
    c = sheet(spark, {0: ["Model report"], 2: ["Process Owner", None]}, "p/c.xls")
    cells = R.cell_rows(a.unionByName(b).unionByName(c))
    accounts = spark.createDataFrame([("Doe, Sam", "acct1")], "owner_name string, account string")
    got = {r.process_id: (r.account, r.owner_mapped) for r in C.process_owner_account(cells, accounts).collect()}
    assert got["p/a.xls"] == ("No mapping id for user: 'Doe, Sam '", False)
    assert got["p/b.xls"] == ("u100000", True)
    assert got["p/c.xls"] == ("No mapping id for user: 'None'", False)


def test_narrow_sheet_gives_no_blocks(spark):
    cells = R.cell_rows(sheet(spark, {0: ["Group", "G"], 1: ["Identifier", "x"]}, "p/n.xls", width=2))
    assert R.segment_blocks(cells).count() == 0
    assert R.block_headers(cells).count() == 0


OBJ = "process_id string, object_id string, ord int, name string, type string, prev array<string>, next array<string>"

# The split-and-join example: a rule splits A into B and C, another joins them into D.
DIAMOND = [
    ("d1", "s", 0, "MCO start", "Event", [], ["A"]),
    ("d1", "d", 1, "D", "Function", ["XOR"], []),
    ("d1", "a", 2, "A", "Function", ["MCO start"], ["XOR"]),
    ("d1", "r1", 3, "XOR", "Rule", ["A"], ["B", "C"]),
    ("d1", "b", 4, "B", "Function", ["XOR"], ["XOR"]),
    ("d1", "c", 5, "C", "Function", ["XOR"], ["XOR"]),
    ("d1", "r2", 6, "XOR", "Rule", ["B", "C"], ["D"]),
]


def test_rewire_split_and_join(spark):
    out = {r.object_id: (r.prev, r.next) for r in G.rewire_rules(spark.createDataFrame(DIAMOND, OBJ)).collect()}
    assert out == {
        "s": ([], ["A"]), "d": (["C"], []), "a": (["MCO start"], ["C"]), "r1": (["A"], ["B", "C"]),
        "b": (["A"], ["D"]), "c": (["A"], ["D"]), "r2": (["B", "C"], ["D"]),
    }


def test_walk_of_split_and_join_is_not_topological(spark):
    rewired = G.rewire_rules(spark.createDataFrame(DIAMOND, OBJ))
    order = G.process_order(rewired).join(rewired, ["process_id", "ord"]).orderBy("walk_pos")
    assert [r.object_id for r in order.collect()] == ["s", "a", "c", "d", "r1", "b", "r2"]


def test_one_to_one_rule_marks_successor_as_no_start(spark):
    rows = [
        ("p", "e", 0, "MCO go", "Event", [], ["R"]),
        ("p", "r", 1, "R", "Rule", ["MCO go"], ["F"]),
        ("p", "f", 2, "F", "Function", [], ["G"]),
    ]
    out = {r.object_id: r.prev for r in G.rewire_rules(spark.createDataFrame(rows, OBJ)).collect()}
    assert out["f"] == ["%"]
    starts = [r.object_id for r in G.start_nodes(G.rewire_rules(spark.createDataFrame(rows, OBJ))).collect()]
    assert starts == ["e"]


def test_no_start_keeps_ord_order_and_cycles_are_found(spark):
    rows = [
        ("q", "x", 0, "X", "Function", ["Z"], ["Y"]),
        ("q", "y", 1, "Y", "Function", ["X"], ["Z"]),
        ("q", "z", 2, "Z", "Function", ["Y"], ["X"]),
        ("q", "w", 3, "W", "Function", [], ["W"]),
    ]
    df = spark.createDataFrame(rows, OBJ)
    order = [r.ord for r in G.process_order(df).orderBy("walk_pos").collect()]
    assert order == [0, 1, 2, 3]
    assert [(r.process_id, r.cycle_objects) for r in G.process_cycles(df).collect()] == [("q", 4)]


def test_graphs_cut_by_batches_are_searched_whole(spark):
    chain = [(f"p{k}", f"o{i}", i, f"{'MCO ' if i == 2 else ''}{i}", "Function", [] if i == 2 else ["x"], [["1"], [], ["MCO 2", "0"]][i])
             for k in range(5) for i in range(3)]
    df = spark.createDataFrame([*chain, ("p4", "far", 3, "Far", "Event", ["x"], [])], OBJ)
    key, was = "spark.sql.execution.arrow.maxRecordsPerBatch", spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set(key, "2")
    try:
        walks = G.process_order(df)
        found = {r.process_id: r.o for r in walks.orderBy("walk_pos").groupBy("process_id").agg(
            F.array_sort(F.collect_list(F.struct("walk_pos", "ord"))).getField("ord").alias("o")).collect()}
        assert found == {"p4": [2, 0, 1, 3]} | {f"p{k}": [2, 0, 1] for k in range(4)}
        assert [tuple(r) for r in G.process_reachability(df).collect()] == [("p4", "far", "Far", "Event")]
        assert {(r.process_id, r.cycle_objects) for r in G.process_cycles(df).collect()} == {(f"p{k}", 1) for k in range(5)}
    finally:
        spark.conf.set(key, was)
    plan = walks._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan  # one call for a task's graphs, not one for each


def test_steps_are_numbered_without_gaps_per_process(spark, sf001):
    from flowcase.plans import grid_jobs

    steps = grid_jobs.process_steps(spark, sf001)
    bad = steps.groupBy("process_id").agg(
        F.min("step_no").alias("lo"), F.max("step_no").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.count_distinct("step_no").alias("d"),
    ).where("lo <> 1 OR hi <> n OR d <> n")
    assert bad.count() == 0


def test_case_applications_are_the_distinct_step_applications(spark, sf001):
    from flowcase.plans import grid_jobs

    apps = {r.process_id: r for r in grid_jobs.case_applications(spark, sf001).collect()}
    model = grid_jobs.model(spark, sf001)
    expected: dict = {}
    for r in model.steps.collect():
        expected.setdefault(r.process_id, set()).add(r.application)
    assert set(apps) == set(expected)
    for pid, r in apps.items():
        assert set(r.applications) == expected[pid] and r.n_applications == len(expected[pid])
        assert r.applications_text == ", ".join(r.applications)
