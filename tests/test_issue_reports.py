"""Tracker reports on small hand-built fetches, and the approximate aggregates against exact answers."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from flowcase.functions.text import file_stem, strip_markup, title_filename, tree_group
from flowcase.functions.timestamps import iso_or_date_utc, iso_offset_utc, local_time
from flowcase.operators import issue_metrics as M
from flowcase.operators import reports as R
from flowcase.operators.registry import process_page_fields
from flowcase.sources.issues import current_issues, current_members, quarantine

FETCH = "fetch_id long, issue_key string, page_start int, fetched_at timestamp, fields string"


def fetches(spark, issues):
    """Fetch rows from ``(key, fields dict or raw text, fetched_at)``; ids follow list order."""
    rows = []
    for i, (key, fields, at) in enumerate(issues, start=1):
        text = fields if isinstance(fields, str) else json.dumps(fields)
        rows.append((i, key, 0, at, text))
    return spark.createDataFrame(rows, FETCH)


T0 = datetime(2025, 1, 1, 10, 0)
T1 = datetime(2025, 1, 2, 10, 0)


def test_markup_filename_stem_tree(spark):
    df = spark.createDataFrame(
        [("{color}alert{color}", "Café / Pay-out 2", "C:\\a\\b\\Open account.xls")], "d string, t string, p string"
    )
    texts = ["{color}alert{color}", "{color}x{color}", "{code}x{code}", "{color:red}hi{color}"]
    got = [spark.createDataFrame([(t,)], "d string").select(strip_markup("d")).first()[0] for t in texts]
    assert got == ["alert", "", "{code}x{code}", "{color:red}hi"]
    row = df.select(title_filename("t"), file_stem("p")).first()
    assert row[0] == "Caf  Payout 2.xls" and row[1] == "Open account"
    spans = spark.createDataFrame([(["1.1 Root", "A. Sales", "B. In/Out"],), (["Root"],)], "s array<string>")
    assert [r[0] for r in spans.select(tree_group("s")).collect()] == ["B. InOut", "other"]


def test_times_are_utc_and_local_wall_times(spark):
    df = spark.createDataFrame(
        [("2019-07-20T22:30:00.000+0000",), ("2019-01-20T22:30:00.000+0000",), ("2024-03-01T10:00:00.000+0200",),
         ("2024-01-31",), ("31.02.2025",), ("n/a",), ("",)],
        "s string",
    )
    rows = df.select(iso_or_date_utc("s").alias("u"), local_time(iso_offset_utc("s")).alias("l")).collect()
    assert rows[0].l == datetime(2019, 7, 21, 0, 30) and rows[1].l == datetime(2019, 1, 20, 23, 30)
    assert rows[2].u == datetime(2024, 3, 1, 8, 0)
    assert rows[3].u == datetime(2024, 1, 31) and rows[3].l is None
    assert all(r.u is None for r in rows[4:])


def test_current_issue_ignores_late_and_invalid_fetches(spark):
    f = fetches(spark, [
        ("A-1", {"summary": "new", "status": {"name": "Done"}}, T1),
        ("A-1", {"summary": "old"}, T0),
        ("A-1", '{"summary": "trunc', T1),
        ("A-1", {"summary": "new", "status": {"name": "Done"}}, T1),
        ("A-2", "[1, 2]", T0),
    ])
    cur = {r.issue_key: r for r in current_issues(f).collect()}
    assert set(cur) == {"A-1"}
    assert json.loads(cur["A-1"].fields)["summary"] == "new" and cur["A-1"].fetch_id == 4
    assert cur["A-1"].n_fetches == 3 and cur["A-1"].first_fetched_at == T0
    q = {r.fetch_id: r.later_valid for r in quarantine(f).collect()}
    assert q == {3: True, 5: False}


def test_execution_report_decodes_outcomes_and_slots(spark):
    def test(key, latest, status="Open", links=()):
        return (key, {"issuetype": {"name": "Test"}, "status": {"name": status}, "summary": key,
                      "customfield_17290": {"statuses": [{"statusResults": [{"latest": latest}]}]},
                      "customfield_17284": {"steps": [{"index": 1, "result": "only result"}]},
                      "issuelinks": list(links)}, T0)
    rows = [
        test("T-1", 1000), test("T-2", 0), test("T-3", 2), test("T-4", 3),
        test("T-5", 1, "Open"),
        test("T-6", 0, links=[{"outwardIssue": {"key": "X-1"}}, {"inwardIssue": {"key": "B-1"}},
                              {"inwardIssue": {"key": "B-2"}, "outwardIssue": {"key": "B-3"}}]),
        ("X-1", {"issuetype": {"name": "Task"}, "summary": "task"}, T0),
        ("B-1", {"issuetype": {"name": "Bug"}, "summary": "bug one"}, T0),
        ("B-2", {"issuetype": {"name": "Bug"}, "summary": "bug two"}, T0),
        ("B-3", {"issuetype": {"name": "Bug"}, "summary": "bug three"}, T0),
    ]
    rep = {r.issue_key: r for r in R.execution_report(current_members(fetches(spark, rows))).collect()}
    assert {k: r.status for k, r in rep.items()} == {
        "T-1": "BLOCKED", "T-2": "PASS", "T-3": "EXECUTING", "T-4": "FAIL", "T-6": "PASS"}
    t6 = rep["T-6"]
    assert t6.bug_1_summary is None and t6.bug_1_url is None
    assert (t6.bug_2_summary, t6.bug_3_summary, t6.bug_4_summary) == ("bug one", "bug two", "bug three")
    assert t6.bug_2_url == "https://tracker.portal.example/browse/B-1"
    assert rep["T-1"].result == "only result" and rep["T-1"].step is None


def test_deployment_dates_last_write_and_notes(spark):
    def dep(key, env, t, links=()):
        return (key, {"issuetype": {"name": "Deployment"}, "customfield_11880": [{"value": env}],
                      "customfield_10091": t, "issuelinks": list(links)}, T0)
    rows = [
        dep("D-1", "UAT", "2024-07-01T10:00:00.000+0000"),
        dep("D-2", "PRD", "2024-07-01T10:00:00.000+0000"),
        dep("D-3", "TEST", "2024-01-01T10:00:00.000+0000", [
            {"outwardIssue": {"key": "C-1"}}, {"inwardIssue": {"key": "D-1"}}, {"outwardIssue": {"key": "C-2"}}]),
        ("C-1", {"issuetype": {"name": "Normal Change"}, "customfield_11483": "2024-02-01T10:00:00.000+0100"}, T0),
        ("C-2", {"issuetype": {"name": "Standard Change"}, "customfield_11483": None}, T0),
    ]
    log = {r.issue_key: r for r in R.deployment_log(current_members(fetches(spark, rows))).collect()}
    assert log["D-1"].test_note == "Missing link to the UAT deployment ticket" and log["D-1"].uat_note is None
    assert log["D-2"].test_note == "Missing link to the UAT deployment ticket"
    assert log["D-2"].uat_note == "Missing link to the PRD deployment ticket"
    d3 = log["D-3"]
    assert d3.test_date == datetime(2024, 1, 1, 11, 0) and d3.uat_date == datetime(2024, 7, 1, 12, 0)
    assert d3.prd_date is None, "the later null change start overwrites the earlier one"
    assert d3.test_note is None and d3.uat_note is None


def test_deployment_chain_gaps_list_backward_dates_per_release(spark):
    def dep(key, env, t, links=(), versions=None):
        f = {"issuetype": {"name": "Deployment"}, "customfield_11880": [{"value": env}],
             "customfield_10091": t, "issuelinks": list(links)}
        if versions is not None:
            f["fixVersions"] = [{"name": v} for v in versions]
        return (key, f, T0)
    late, early = "2024-07-01T10:00:00.000+0000", "2024-03-01T10:00:00.000+0000"
    rows = [
        # TEST after UAT and after PRD, planned for two releases.
        dep("D-1", "TEST", late, [{"outwardIssue": {"key": "U-1"}}, {"outwardIssue": {"key": "C-1"}}], ["R1", "R2"]),
        dep("U-1", "UAT", early),
        ("C-1", {"issuetype": {"name": "Normal Change"}, "customfield_11483": early}, T0),
        # Equal TEST and UAT dates are in order; no release gives a null release.
        dep("D-2", "TEST", early, [{"outwardIssue": {"key": "U-2"}}]),
        dep("U-2", "UAT", early),
        # UAT after PRD, with no TEST date at all.
        dep("D-3", "UAT", late, [{"inwardIssue": {"key": "C-2"}}], []),
        ("C-2", {"issuetype": {"name": "Standard Change"}, "customfield_11483": early}, T0),
        # Unparsable date: nothing to compare.
        dep("D-4", "TEST", "soon", [{"outwardIssue": {"key": "U-1"}}]),
    ]
    current = current_members(fetches(spark, rows))
    got = sorted(
        ((r.release, r.issue_key, r.inversions)
         for r in M.deployment_chain_gaps(current, R.deployment_log(current)).collect()),
        key=lambda t: (t[0] or "", t[1]),
    )
    assert got == [
        (None, "D-3", "UAT after PRD"),
        ("R1", "D-1", "TEST after UAT, TEST after PRD"),
        ("R2", "D-1", "TEST after UAT, TEST after PRD"),
    ]


def test_prune_keeps_nulls_and_standard_fields(spark):
    f = fetches(spark, [("P-1", {"summary": None, "customfield_10091": None, "customfield_11483": None,
                                 "customfield_99999": None, "customfield_12706": None}, T0)])
    r = R.prune_custom_fields(f, ["10091", "12706"]).first()
    assert r.kept_names == ["customfield_10091", "customfield_12706", "summary"]
    assert r.dropped == ["customfield_11483", "customfield_99999"]
    assert R.prune_custom_fields(f, []).first().kept_names == ["summary"]


def test_issue_log_tolerates_missing_and_malformed_members(spark):
    f = fetches(spark, [("L-1", {"versions": [{"id": "1"}], "subtasks": [{"id": "x"}], "lastViewed": None,
                                 "watches": {"watchCount": 2}, "description": "{color:red}hot{color}"}, T0)])
    watchers = spark.createDataFrame(
        [("L-1", T0, [("a@x", "A", True), ("", "B", True), (None, "C", True)])],
        "issue_key string, fetched_at timestamp, watchers array<struct<emailAddress:string,displayName:string,active:boolean>>",
    )
    r = R.issue_log(current_members(f), watchers).first()
    assert r.version is None and r.related_keys is None and r.lastviewed is None
    assert r.watchers == ["a@x"] and r.description == "{color:red}hot"


def test_release_digest_escapes_text(spark):
    f = fetches(spark, [
        ("R-1", {"issuetype": {"name": "Bug"}, "summary": "<b>x</b> & y", "description": None,
                 "fixVersions": [{"name": "R1"}, {"name": "R1"}]}, T0),
        ("R-2", {"issuetype": {"name": "Other"}, "summary": "s", "description": "{color}t{color}",
                 "fixVersions": [{"name": "R1"}]}, T0),
    ])
    d = R.release_digest(current_members(f), "Sys", "2025-01-31", "2025-02-03").first()
    assert d.release == "R1" and d.ticket_count == 2
    assert "&lt;b&gt;x&lt;/b&gt; &amp; y" in d.html and "<b>x</b>" not in d.html
    assert "03.02.2025" in d.html and "February 2025" in d.html
    assert d.html.index("R-1") < d.html.index("R-2")


def test_link_targets_are_estimated_in_one_pass(spark):
    def links(*keys):
        return [{"outwardIssue": {"key": k}} for k in keys]

    current = current_members(fetches(spark, [
        ("A-1", {"project": {"key": "A"}, "issuelinks": links("B-1", "B-2")}, T0),
        ("A-2", {"project": {"key": "A"}, "issuelinks": links("B-2"), "subtasks": [{"key": "A-3"}]}, T0),
        ("A-3", {"project": {"key": "A"}}, T0),
        ("C-1", {"project": {"key": "C"}, "issuelinks": []}, T0),
        ("D-1", {"issuelinks": links("B-1")}, T0),
    ]))
    found = M.approx_link_targets(current)
    assert {tuple(r) for r in found.collect()} == {("A", 3, 3), ("C", 1, 0), (None, 1, 1)}
    assert "Join" not in found._jdf.queryExecution().toString()


def test_approximate_aggregates_are_within_bounds(spark, sf001):
    from flowcase.plans import issue_jobs

    cur = current_members(spark.read.parquet(f"{sf001}/issue_fetches.parquet"))
    from flowcase.functions import issue as I

    exact_targets = {r.project: r.n for r in cur.groupBy(I.project_key().alias("project")).agg(F.count("*").alias("n")).collect()}
    approx = {r.project: r for r in issue_jobs.approx_link_targets(spark, sf001).collect()}
    assert {k: r.n_issues for k, r in approx.items()} == exact_targets
    exact = {
        r.project: r.d for r in cur.select(I.project_key().alias("project"), F.explode(I.all_related_keys()).alias("k"))
        .groupBy("project").agg(F.count_distinct("k").alias("d")).collect()
    }
    for p, r in approx.items():
        assert abs(r.distinct_targets - exact.get(p, 0)) <= 0.05 * max(exact.get(p, 0), 1)
    hours = M.resolution_hours(cur).where("hours IS NOT NULL").toPandas()
    for r in issue_jobs.approx_resolution_percentiles(spark, sf001).collect():
        h = sorted(hours[hours.project.eq(r.project) if r.project is not None else hours.project.isna()].hours)
        n = len(h)
        assert n == r.n_resolved
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            lo = sum(1 for x in h if x < v)
            hi = sum(1 for x in h if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_only_whole_json_objects_are_valid(spark):
    good = ['{"a":1}', "{}", ' {"a":{"b":[1,2]}} ', '{"a":"it\'s, [x]"}']
    # Made-up damaged payloads.
    bad = ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"a":1}]', '[{"a":1}]', "3", "", '{"a":1', "null", None]
    f = spark.createDataFrame([(i, f"K-{i}", 0, T0, text) for i, text in enumerate(good + bad)], FETCH)
    assert {r.fetch_id for r in current_issues(f).collect()} == set(range(len(good)))
    assert quarantine(f).count() == len(bad)


def test_only_whole_objects_are_pruned(spark):
    f = fetches(spark, [
        ("A-1", {"summary": None, "customfield_10091": 1, "customfield_5": 2}, T0), ("A-2", '{"a":1} x', T0), ("A-3", '{"a":1}{"b":2}', T0),
        ("A-4", "[1]", T0), ("A-5", "", T0),
    ])
    assert [tuple(r)[1:] for r in R.prune_custom_fields(f).collect()] == [("A-1", ["customfield_10091", "summary"], ["customfield_5"])]


def test_digest_parts_of_bounded_size_make_the_same_document(spark, sf0001, tmp_path):
    current = current_members(spark.read.parquet(f"{sf0001}/issue_fetches.parquet"))
    given = ("Sys", "2025-01-31", "2025-02-03")
    parts = R.digest_parts(current, *given, issues=3)
    assert max(r.html.count('class="issue"') for r in parts.collect()) == 3
    whole = {r.release: r.html for r in R.release_digest(current, *given).collect()}
    R.write_digests(parts, str(tmp_path / "digests"))
    written = {
        folder.name.removeprefix("release="): "".join(f.read_text().replace("</div>\n", "</div>") for f in sorted(folder.glob("part-*")))
        for folder in (tmp_path / "digests").glob("release=*")
    }
    assert len(whole) > 2 and {r: t.replace("\n", "") for r, t in written.items()} == {r: t.replace("\n", "") for r, t in whole.items()}


def test_entities_in_titles_and_breadcrumbs_are_decoded(spark):
    page = '<h1 class="pageTitle">Q &amp; A</h1><span class="active">1.1 Root</span><span class="x active">A. R&amp;D <b>&#38;</b> more</span>'
    pages = spark.createDataFrame([(1, "u", page), (2, "v", "<p>no title</p>")], "page_id long, url string, html string")
    assert [tuple(r) for r in process_page_fields(pages).collect()] == [(1, "u", "Q & A", "Q  A.xls", "A. R&D & more")]
