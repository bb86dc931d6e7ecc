"""Connectors and sinks against small inputs the tests build: round trips, replays and reruns."""

from __future__ import annotations

import io
import json
import os
import tempfile
import zipfile
from datetime import date, datetime
from xml.sax.saxutils import escape

from pyspark.sql import functions as F
from flowcase.plans import issue_jobs
from flowcase.sinks.csv_import import import_csv_sink, read_import_csv
from flowcase.sinks.reports import read_report, report_sink, stored_reports
from flowcase.sources.snapshots import daily_snapshot
from flowcase.sources.step_exports import step_csv_scan, write_step_export
from flowcase.sources.workbooks import decode_xlsx, workbook_cells
from flowcase.streaming.issue_state import current_state, run_issue_state, state_updates


def scratch() -> str:
    return tempfile.mkdtemp(prefix="flowcase-test-")


def tiny_xlsx(rows, sheet="Sheet1", shared=False) -> bytes:
    """A one-sheet workbook; with ``shared`` the texts go to the shared-string table."""
    strings: list[str] = []
    body = []
    for r, row in enumerate(rows):
        cells = []
        for c, v in enumerate(row):
            if v is None:
                continue
            ref = f"{chr(65 + c)}{r + 1}"
            if shared:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
        body.append(f'<row r="{r + 1}">{"".join(cells)}</row>')
    m = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{m}" xmlns:r="{rel}"><sheets>'
                    f'<sheet name="Other" sheetId="1" r:id="rId2"/><sheet name="{sheet}" sheetId="2" r:id="rId1"/>'
                    "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                    f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
                    "</Relationships>")
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{m}"><sheetData>{"".join(body)}</sheetData></worksheet>')
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{m}"><sheetData></sheetData></worksheet>')
        if shared:
            sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{m}">{sst}</sst>')
    return buf.getvalue()


ROWS = [["Model report", None, None], [None, None, None], ["Group", "G <1>", "x & y"], [None, "b", None]]


def test_decode_xlsx_keeps_blank_rows_and_names(spark):
    for shared in (False, True):
        name, rows = decode_xlsx(tiny_xlsx(ROWS, shared=shared), "Sheet1")
        assert name == "Sheet1" and rows == ROWS
    name, rows = decode_xlsx(tiny_xlsx(ROWS), 0)
    assert name == "Other" and rows == []


def test_workbook_scan_skips_small_files(spark):
    folder = scratch()
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(tiny_xlsx(ROWS))
    with open(os.path.join(folder, "tiny.xlsx"), "wb") as fh:
        fh.write(b"PK")
    whole = tiny_xlsx(ROWS)
    for name, content in (("cut.xlsx", whole[: len(whole) // 2]), ("text.xlsx", b"no workbook " * 20), ("other.xlsx", tiny_xlsx(ROWS, sheet="Else"))):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    cells = workbook_cells(spark, folder, sheet="Sheet1")
    broken = cells.where("error is not null").collect()
    assert sorted(os.path.basename(r.process_id) for r in broken) == ["cut.xlsx", "other.xlsx", "text.xlsx"]
    assert all(r.row_no is None and r.cells is None for r in broken)
    got = cells.where("error is null").orderBy("row_no").collect()
    assert [r.row_no for r in got] == [0, 1, 2, 3]
    assert got[0].process_id.endswith("/a.xlsx") and got[2].cells == ["Group", "G <1>", "x & y"]


def test_step_export_round_trip(spark):
    rows = [
        (1, "p", "before", 1, " padded ", None, "x;y", " 1", "2"),
        (2, "p", "after", 1, 'say "hi"', "line\nbreak", "", None, "3"),
    ]
    df = spark.createDataFrame(rows, "snap_row_id long, process_id string, snapshot string, step_id int, test_step string, "
                                     "expected_result string, test_data string, trigger_order string, parent string")
    folder = os.path.join(scratch(), "exports")
    write_step_export(df, folder)
    back = {r.snap_row_id: tuple(r) for r in step_csv_scan(spark, folder).collect()}
    assert back[1] == rows[0] and back[2][:6] == rows[1][:6]


class Recorder:
    def __init__(self, folder):
        self.folder = folder

    def send(self, method, resource, body, request_key):
        with open(os.path.join(self.folder, request_key.replace(":", "_")), "a") as fh:
            fh.write(body + "\n")
        return {"status": "created", "issue_key": "NEW-" + request_key[-1]}


FETCH = "fetch_id long, issue_key string, page_start int, fetched_at timestamp, fields string"


def test_stream_state_is_order_free_and_survives_restart(spark):
    rows = [
        (1, "S-1", 0, datetime(2025, 1, 2), '{"v": "new"}'),
        (2, "S-1", 0, datetime(2025, 1, 1), '{"v": "late"}'),
        (3, "S-1", 0, datetime(2025, 1, 2), '{"v": "new"}'),
        (4, "S-2", 0, datetime(2025, 1, 1), '{"v": '),
        (5, "S-2", 0, datetime(2025, 1, 3), '{"v": "ok"}'),
    ]
    src, out = os.path.join(scratch(), "in"), scratch()
    for i, batch in enumerate(([rows[0], rows[3]], [rows[1]], [rows[2], rows[4]])):
        spark.createDataFrame(batch, FETCH).coalesce(1).write.mode("append").parquet(src)
        run_issue_state(spark, src, f"{out}/log", f"{out}/ckpt", max_files_per_trigger=1)
    run_issue_state(spark, src, f"{out}/log", f"{out}/ckpt")
    got = {r.issue_key: (r.fetch_id, r.n_fetches) for r in current_state(spark, f"{out}/log").collect()}
    assert got == {"S-1": (3, 3), "S-2": (5, 1)}
    batch = {r.issue_key: (r.fetch_id, r.n_fetches) for r in state_updates(spark.createDataFrame(rows, FETCH)).collect()}
    assert batch == got


def test_daily_snapshot_is_reused(spark):
    rows = [(1, "PAY-1", 0, datetime(2025, 1, 1, 23, 0), '{"a":1}'), (2, "PAY-1", 0, datetime(2025, 1, 2, 1, 0), '{"a":2}'),
            (3, "OPS-1", 0, datetime(2025, 1, 1), '{"a":3}')]
    fetches = spark.createDataFrame(rows, FETCH)
    store, calls = scratch(), []

    def build():
        calls.append(1)
        return fetches

    a = daily_snapshot(spark, store, "log", date(2025, 1, 1), ["PAY"], "src", build).collect()
    b = daily_snapshot(spark, store, "log", date(2025, 1, 1), ["PAY"], "src", build).collect()
    assert [(r.issue_key, r.fetch_id) for r in a] == [("PAY-1", 1)] and a == b and len(calls) == 1
    c = daily_snapshot(spark, store, "log", date(2025, 1, 2), ["PAY"], "src", build).collect()
    assert [(r.issue_key, r.fetch_id) for r in c] == [("PAY-1", 2)] and len(calls) == 2


def test_report_sink_counts_sheets_and_reads_back(spark):
    report = spark.createDataFrame([("a", "PASS"), ("b", "FAIL"), ("c", None), ("d", "PASS")], "k string, status string")
    root, ts = scratch(), datetime(2025, 3, 1, 12, 0)
    counts = {r.sheet: r.row_count for r in report_sink(report, root, "rep", ts, "status").collect()}
    assert counts == {"PASS": 2, "FAIL": 1, "null": 1}
    back = read_report(spark, root, "rep", ts, report.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)
    later = datetime(2025, 3, 2)
    report_sink(report.where("k = 'a'"), root, "rep", later)
    report_sink(report.where("false"), root, "none", later)
    assert read_report(spark, root, "none", later, report.schema).count() == 0
    kept = {(r.name, r.run_ts, r.sheet, r.row_count) for r in stored_reports(spark, root).collect()}
    assert kept == {("rep", ts, "PASS", 2), ("rep", ts, "FAIL", 1), ("rep", ts, "null", 1), ("rep", later, "rep", 1)}


def test_reports_are_stored_with_their_real_run_time(spark, sf0001):
    folder, start = scratch(), datetime.now()
    rows = issue_jobs.issue_log(spark, sf0001, folder).count()
    (stored,) = stored_reports(spark, folder).collect()
    assert (stored.name, stored.row_count) == ("issue_log", rows) and start <= stored.run_ts <= datetime.now()


def test_import_csv_round_trip_keeps_spaces_and_order(spark):
    rows = spark.createDataFrame(
        [(2, 1, "DRAFT", " lead space", ["A", "B"]), (1, 2, None, "b; c", None), (1, 1, "DRAFT", 'q"uote', ["X"])],
        "tcid int, step_no int, status string, test_step string, labels array<string>",
    )
    for c in ("assignee", "reporter", "summary", "description", "responsible", "applications", "priority",
              "expected_result", "location"):
        rows = rows.withColumn(c, F.lit(None).cast("string"))
    path = os.path.join(scratch(), "import.csv")
    import_csv_sink(rows, path)
    back = read_import_csv(spark, path)
    assert back.columns[-2:] == ["Label1", "Label2"]
    got = [(r.TCID, r["Test Step"], r.Label1) for r in back.collect()]
    assert sorted(got) == [("1", "b; c", None), ("1", 'q"uote', "X"), ("2", " lead space", "A")]
    by_case = [r for r in got if r[0] == "1"]
    assert [r[1] for r in by_case] == ['q"uote', "b; c"]
