"""Linked issues, backlogs and search pages with stated answers."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from flowcase.operators.issue_links import release_blockers, requirement_coverage
from flowcase.operators.issue_metrics import backlog_trend
from flowcase.sources.issues import current_members


def issues(spark, fields: dict):
    rows = [(i, key, json.dumps(f)) for i, (key, f) in enumerate(fields.items())]
    df = spark.createDataFrame(rows, "fetch_id long, issue_key string, fields string")
    return current_members(df.withColumn("fetched_at", F.lit(0).cast("timestamp")))


def issue(kind: str, status: str | None = "Open", inward=(), outward=()):
    links = [{"inwardIssue": {"key": k}} for k in inward] + [{"outwardIssue": {"key": k}} for k in outward]
    return {"summary": kind, "issuetype": {"name": kind}, "status": status and {"name": status}, "issuelinks": links}


def test_requirement_coverage_counts_each_linked_issue_once(spark):
    current = issues(spark, {
        "R-1": issue("Requirement", inward=["T-1", "T-1", "B-1", "GONE-1", "R-1"]),
        "R-2": issue("Story"),
        "T-1": issue("Test", "PASS", outward=["R-1", "B-1", "B-2"]),  # both sides hold the link to R-1
        "T-2": issue("Test", "Draft", outward=["R-1"]),  # only this side holds it
        "T-3": issue("Test", "FAIL", inward=["T-1"]),  # linked to a test only
        "B-1": issue("Bug", None), "B-2": issue("Bug", "Done"), "B-3": issue("Bug", inward=["T-2"]), "B-4": issue("Bug", inward=["T-3"]),
    })
    got = {r.issue_key: tuple(r)[2:] for r in requirement_coverage(current).collect()}
    assert got == {"R-1": (2, 1, 0, 0, 0, 1, 2), "R-2": (0, 0, 0, 0, 0, 0, 0)}


def test_backlog_goes_on_over_days_without_events(spark):
    def dated(project, created, resolved=None):
        return {"project": project and {"key": project}, "created": created, "resolutiondate": resolved}

    current = issues(spark, {
        "A-1": dated("A", "2025-01-01T23:30:00.000-0200", "2025-01-04"), "A-2": dated("A", "2025-01-02"),
        "A-3": dated("A", "2025-01-03", "2024-12-01"), "A-4": dated("A", "n/a", "2025-03-01"), "B-1": dated(None, "2025-01-05"),
    })
    got = sorted(((r.project, r.day.day, r.created, r.resolved, r.open_issues) for r in backlog_trend(current).collect()), key=str)
    assert got == [("A", 2, 2, 0, 2), ("A", 3, 1, 1, 2), ("A", 4, 0, 1, 1), ("A", 5, 0, 0, 1), (None, 5, 1, 0, 1)]


def test_release_blockers_follow_open_chains_and_end_in_cycles(spark):
    def blocked(status="Open", by=(), blocks=(), release=None, kind="Blocks"):
        links = [{"type": {"name": kind}, "inwardIssue": {"key": k}} for k in by]
        links += [{"type": {"name": kind}, "outwardIssue": {"key": k}} for k in blocks]
        return {"summary": "s", "status": {"name": status}, "issuelinks": links, "fixVersions": [{"name": release}]}

    current = issues(spark, {
        "A": blocked(by=["B", "D"], release="R1"), "B": blocked(by=["C"], blocks=["A"]), "C": blocked(),
        "D": blocked("Done", by=["E"]), "E": blocked(), "F": blocked(blocks=["A"], kind="Relates"),
        "X": blocked(by=["Y"], release="R2"), "Y": blocked(by=["X", "GONE"]), "Z": blocked("Done", by=["C"], release="R3"),
    })
    got = {(r.release, r.issue_key, r.distance, r.startable) for r in release_blockers(current).collect()}
    assert got == {("R1", "B", 1, False), ("R1", "C", 2, True), ("R2", "Y", 1, False), ("R2", "X", 2, False)}
