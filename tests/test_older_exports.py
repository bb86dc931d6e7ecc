"""Test cases from older exports, on small hand-built workbooks."""

from __future__ import annotations

from datetime import date

from flowcase.plans.older_exports import build_older_cases, generate_older_test_cases

OBJECTS = [
    ["Objects"], [],
    ["MCO request in", "Event"], ["Group", "G"], ["Identifier", "e1"], ["activates", "Check", "Function"], [],
    ["Check", "Function"], ["Group", "G"], ["Identifier", "f1"], ["is activated by", "MCO request in", "Event"],
    ["is predecessor of", "Book", "Function"], ["is supported by", "Front Desk", "Application"],
    ["is carried out by", "Clerk", "Role"], [],
    ["4-eye principle", "Function"], ["Group", "G"], ["Identifier", "f8"], ["is supported by", "Mail", "Application"], [],
    ["Book", "Function"], ["Group", "G"], ["Identifier", "f1"], ["follows", "Check", "Function"],
    ["is supported by", "Ledger", "Application"], ["is carried out by", "Auditor", "Role"], [],
    ["Clerk", "Role"], ["Group", "Roles"], ["Identifier", "p1"], ["Remark/Example", "Ops"], [],
    ["Auditor", "Role"], ["Group", "Roles"], ["Identifier", "p2"], ["Remark/Example"],
]


def workbook(path: str, general: list[list], objects: list[list] = OBJECTS) -> list[tuple]:
    sheets = (("Table 1", general, 2), ("Table 2", objects, 3))
    rows = [(path, s, i, (row + [None] * width)[:width]) for s, found, width in sheets for i, row in enumerate(found)]
    return [*rows, rows[0]]  # a repeated copy of one row, as exports sometimes hold


def test_cases_of_older_exports(spark):
    owner = "     Responsible"
    cells = [
        *workbook("E:/x/Open account.xls", [["General"], [owner, "Sam"], [owner, "Kim"]]),
        *workbook("E:\\x\\Close account.xls", [["General"], ["Responsible", "Sam"]]),
        *workbook("E:/x/Blank owner.xls", [["General"], [owner, " "]]),
        *workbook("E:/x/Known.xls", [["General"]]),
        *workbook("E:/x/No steps.xls", [["General"]], OBJECTS[:6]),
    ]
    cells = spark.createDataFrame(cells, "process_id string, sheet string, row_no int, cells array<string>")
    registry = spark.createDataFrame(
        [(1, "http://example.com/p 1", "Open account.xls", None), (2, "other", "Open account.xls", "PAY-2"),
         (3, "u", "Known.xls", "PAY-1"), (4, "v", "Blank owner.xls", "")],
        "seq long, url string, filename string, issue_key string",
    )
    model = build_older_cases(cells, registry, date(2024, 3, 9), account="robot")
    rows = {(r.summary, r.responsible, r.description, r.location, r.status, r.assignee) for r in model.rows.where("step_no = 1").collect()}
    assert rows == {
        ("Open account", "Sam", "http://example.com/p 1", "/Tests_20240309/Open account", "IN USE", "robot"),
        ("Close account", "u100000", "could not retrieve url", "/Tests_20240309/Close account", "IN USE", "robot"),
        ("Blank owner", "u100000", "v", "/Tests_20240309/Blank owner", "IN USE", "robot"),
    }
    steps = model.steps.where("process_id = 'E:/x/Open account.xls'").orderBy("step_no").collect()
    assert [(s.step, s.role) for s in steps] == [("Check on Front Desk", "Clerk - Ops"), ("Book on Ledger", "Auditor - ")]
    assert sorted(r.tcid for r in model.cases.collect()) == [1, 2, 3]
    payload = model.payloads.where("fields.summary = 'Open account'").first().fields
    assert (payload.assignee.name, payload.customfield_15380.name) == ("robot", "Sam")


def test_every_new_case_gets_a_request(spark, odd):
    requests = generate_older_test_cases(spark, odd)
    assert requests.count() == requests.select("request_key").distinct().count() > 0
