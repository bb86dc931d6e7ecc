"""Tracker jobs over one input folder: landing, reports and issue metrics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from flowcase.operators import issue_links as L
from flowcase.operators import issue_metrics as M
from flowcase.operators import reports as R
from flowcase.plans.landing import current, current_with_members, quarantined
from flowcase.session import run_dir
from flowcase.sinks.reports import read_report, report_sink
from flowcase.sources.issues import valid_fetches
from flowcase.sources.tables import read_table
from flowcase.sources.tracker import search_gaps as gaps_of

# Run time of the report summary when none is given.
GIVEN_RUN_TS = datetime(2026, 7, 1, tzinfo=timezone.utc)


def issue_latest(spark: SparkSession, root: str) -> DataFrame:
    """The landed current-issue table: newest valid fetch per key."""
    return current(spark, root).select(
        "issue_key", "fetch_id", "fetched_at", "fields", "n_fetches", "first_fetched_at"
    )


def issue_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Fetches kept out of reports because their payload is not a JSON object."""
    return quarantined(spark, root).select("fetch_id", "issue_key", "fetched_at", "reason", "later_valid")


def _stored(report: DataFrame, name: str, folder: str | None, sheet_col: str | None = None) -> DataFrame:
    """Store a report under the time at which it ran, and read it back."""
    spark, run_ts = report.sparkSession, datetime.now(timezone.utc)
    folder = folder or run_dir(spark, "reports")
    report_sink(report, folder, name, run_ts, sheet_col)
    return read_report(spark, folder, name, run_ts, report.schema)


def issue_log(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Flat log of all current issues, stored in ``folder`` with its run time and row count."""
    log = R.issue_log(current_with_members(spark, root), read_table(spark, root, "watcher_lists"))
    return _stored(log, "issue_log", folder)


def execution_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Tests by outcome with linked bugs, stored with one sheet per outcome."""
    return _stored(R.execution_report(current_with_members(spark, root)), "execution_report", folder, "status")


def deployment_log(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Deployment dates per environment with gap notes, stored as a report."""
    return _stored(R.deployment_log(current_with_members(spark, root)), "deployment_log", folder)


def release_notes(spark: SparkSession, root: str, release: str = "R2025.03") -> DataFrame:
    return R.release_notes(current_with_members(spark, root), release)


def release_digest(
    spark: SparkSession,
    root: str,
    system: str = "Payments platform",
    deploy_date: str = "2026-07-01",
    as_of: str = "2026-07-01",
) -> DataFrame:
    return R.release_digest(current_with_members(spark, root), system, deploy_date, as_of)


def issue_scope(spark: SparkSession, root: str, projects=("PAY",), psp=(), release=None) -> DataFrame:
    return R.issue_scope(current_with_members(spark, root), projects, psp, release)


def prune_custom_fields(spark: SparkSession, root: str, keep=R.DEFAULT_KEEP) -> DataFrame:
    return R.prune_custom_fields(read_table(spark, root, "issue_fetches"), keep)


def report_sink_summary(spark: SparkSession, root: str, run_ts: datetime = GIVEN_RUN_TS) -> DataFrame:
    """Store the execution report with one part per outcome and return the per-sheet counts."""
    report = R.execution_report(current_with_members(spark, root))
    return report_sink(report, run_dir(spark, "reports"), "execution_report", run_ts, "status")


def test_outcome_by_release(spark: SparkSession, root: str) -> DataFrame:
    return M.test_outcome_by_release(current_with_members(spark, root))


def deployment_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return M.deployment_lead_time(R.deployment_log(current_with_members(spark, root)))


def deployment_chain_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Deployments whose TEST, UAT and PRD dates are out of order, per release."""
    current = current_with_members(spark, root)
    return M.deployment_chain_gaps(current, R.deployment_log(current))


def project_issue_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.project_issue_summary(current_with_members(spark, root))


def approx_resolution_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_resolution_percentiles(current_with_members(spark, root))


def approx_link_targets(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_link_targets(current_with_members(spark, root))


def watcher_load(spark: SparkSession, root: str) -> DataFrame:
    return M.watcher_load(current_with_members(spark, root), read_table(spark, root, "watcher_lists"))


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    return M.dangling_links(current_with_members(spark, root))


def status_changes(spark: SparkSession, root: str) -> DataFrame:
    return M.status_changes(valid_fetches(read_table(spark, root, "issue_fetches")))


def stale_registry_keys(spark: SparkSession, root: str) -> DataFrame:
    return M.stale_registry_keys(read_table(spark, root, "process_registry"), current_with_members(spark, root))


def backlog_trend(spark: SparkSession, root: str) -> DataFrame:
    """How each project's open issues grow and shrink from day to day."""
    return M.backlog_trend(current_with_members(spark, root))


def requirement_coverage(spark: SparkSession, root: str, types=("Requirement", "Story")) -> DataFrame:
    """Requirements with their tests by outcome and open bugs, to find untested and failing ones."""
    return L.requirement_coverage(current_with_members(spark, root), types)


def release_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Open issues that hold up each release, and which of them can be worked on now."""
    return L.release_blockers(current_with_members(spark, root))


def search_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Offsets of stored searches to fetch again before a report uses them."""
    return gaps_of(read_table(spark, root, "search_pages"))
