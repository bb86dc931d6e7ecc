"""Aggregate views over the current tracker issues.

All of these are grouped aggregations with map-side partial aggregation, or
anti/semi joins on the issue key; none collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowcase.functions import issue as I
from flowcase.functions.timestamps import hours_between, iso_or_date_utc
from flowcase.operators.reports import latest_watchers
from flowcase.operators.numbering import rank_within

# Workflow statuses of a bug that count as closed.
CLOSED_STATUSES = ("Done", "Closed", "Resolved")

OTHER_OUTCOME = "OTHER"


def resolution_hours(current: DataFrame) -> DataFrame:
    """Per issue: project key, type and hours from creation to resolution (null unless both parse)."""
    created = iso_or_date_utc(I.text("created"))
    resolved = iso_or_date_utc(I.text("resolutiondate"))
    return current.select(
        "issue_key",
        I.project_key().alias("project"),
        I.issue_type().alias("issuetype"),
        hours_between(created, resolved).alias("hours"),
    )


def project_issue_summary(current: DataFrame) -> DataFrame:
    """Per project and type: issues, resolved issues and their mean resolution hours."""
    return (
        resolution_hours(current)
        .groupBy("project", "issuetype")
        .agg(
            F.count(F.lit(1)).alias("n_issues"),
            F.count("hours").alias("n_resolved"),
            F.avg("hours").alias("mean_resolution_hours"),
        )
    )


def approx_resolution_percentiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per project: resolved count and approximate median and 90th percentile hours.

    ``percentile_approx`` keeps a bounded sketch per group, so its rank error
    is at most ``n / accuracy``.
    """
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (
        resolution_hours(current)
        .where(F.col("hours").isNotNull())
        .groupBy("project")
        .agg(F.count(F.lit(1)).alias("n_resolved"), q.alias("q"))
        .select("project", "n_resolved", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))
    )


def approx_link_targets(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per project: issue count and an HyperLogLog++ estimate of distinct related keys.

    An issue without related keys keeps one row, with no position, so both
    figures come from one pass in which each payload's links are read once.
    """
    targets = current.select(I.project_key().alias("project"), F.posexplode_outer(I.all_related_keys()).alias("pos", "target"))
    first_of_issue = F.coalesce("pos", F.lit(0)) == 0
    return targets.groupBy("project").agg(
        F.count(F.when(first_of_issue, 1)).alias("n_issues"), F.approx_count_distinct("target", rsd).alias("distinct_targets")
    )


def dangling_links(current: DataFrame) -> DataFrame:
    """Related keys (both link sides, then subtasks) that name no current issue."""
    related = current.select("issue_key", F.posexplode(I.all_related_keys()).alias("pos", "target_key"))
    known = current.select(F.col("issue_key").alias("target_key"))
    return related.join(known, "target_key", "left_anti").select(
        "issue_key", (F.col("pos") + 1).cast("int").alias("pos"), "target_key"
    )


def status_changes(valid: DataFrame) -> DataFrame:
    """Fetches whose status differs from the previous valid fetch of the same key.

    Each fetch is ranked within its key (skew-safe, see ``rank_within``) and
    joined to the fetch ranked one before it, an equi-join on a unique key.
    """
    status = F.from_json(F.get_json_object("fields", "$.status"), I.NAMED).getField("name")
    s = valid.select("issue_key", "fetch_id", "fetched_at", status.alias("to_status"))
    ranked = rank_within(s, ["issue_key"], ["fetched_at", "fetch_id"], "n")
    previous = ranked.select(
        F.col("issue_key").alias("p_key"), (F.col("n") + 1).alias("p_next"), F.col("to_status").alias("from_status")
    )
    paired = ranked.join(
        previous, (ranked["issue_key"] == previous["p_key"]) & (ranked["n"] == previous["p_next"])
    )
    return paired.where(~F.col("from_status").eqNullSafe(F.col("to_status"))).select(
        "issue_key", "fetch_id", "fetched_at", "from_status", "to_status"
    )


def watcher_load(current: DataFrame, watcher_lists: DataFrame) -> DataFrame:
    """Per watcher address, the number of distinct current issues listing it."""
    count = I.member("watches", I.WATCHES).getField("watchCount")
    watched = current.where(count > 0).select("issue_key")
    return (
        watched.join(latest_watchers(watcher_lists), "issue_key")
        .select("issue_key", F.explode(F.array_distinct("watcher_emails")).alias("email"))
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("n_issues"))
    )


def test_outcome_by_release(current: DataFrame) -> DataFrame:
    """Per release of current tests: outcome counts and distinct open bugs linked to them."""
    outcome = I.execution_outcome()
    tests = current.where(I.issue_type() == "Test").select(
        "issue_key",
        F.when(outcome.isin(*I.OUTCOMES), outcome).otherwise(F.lit(OTHER_OUTCOME)).alias("outcome"),
        F.explode(F.array_distinct(F.array_compact(I.fix_version_names()))).alias("release"),
        I.link_keys_both_sides().alias("links"),
    )
    counts = tests.groupBy("release").agg(
        F.count(F.lit(1)).alias("tests"),
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o.lower()) for o in ("PASS", "FAIL", "BLOCKED", "EXECUTING")],
        F.count(F.when(F.col("outcome") == OTHER_OUTCOME, 1)).alias("other"),
    )
    open_bugs = current.where((I.issue_type() == "Bug") & ~F.coalesce(I.status_name().isin(*CLOSED_STATUSES), F.lit(False)))
    open_keys = open_bugs.select(F.col("issue_key").alias("bug_key"))
    linked = (
        tests.select("release", F.explode("links").alias("bug_key"))
        .join(open_keys, "bug_key", "left_semi")
        .groupBy("release")
        .agg(F.count_distinct("bug_key").alias("open_bugs"))
    )
    return counts.join(linked, "release", "left").select(
        "release", "tests", "pass", "fail", "blocked", "executing", "other",
        F.coalesce("open_bugs", F.lit(0)).alias("open_bugs"),
    )


def deployment_lead_time(log: DataFrame) -> DataFrame:
    """Hours from the UAT to the PRD deployment date, for deployments with both."""
    return log.where(F.col("uat_date").isNotNull() & F.col("prd_date").isNotNull()).select(
        "issue_key", "uat_date", "prd_date", hours_between("uat_date", "prd_date").alias("lead_hours")
    )


def stale_registry_keys(registry: DataFrame, current: DataFrame) -> DataFrame:
    """Registry issue keys with no current issue ('missing') or whose issue is not a Test."""
    keys = (
        registry.where(F.col("issue_key").isNotNull() & (F.col("issue_key") != ""))
        .groupBy("issue_key")
        .agg(F.min("seq").alias("first_seq"))
    )
    types = current.select("issue_key", F.lit(True).alias("present"), I.issue_type().alias("t"))
    return keys.join(types, "issue_key", "left").where(
        F.col("present").isNull() | ~F.coalesce(F.col("t") == "Test", F.lit(False))
    ).select(
        "issue_key",
        "first_seq",
        F.when(F.col("present").isNull(), F.lit("missing")).otherwise(F.lit("not_test")).alias("reason"),
    )


# Environments in deployment order, and the labels of a pair that runs backwards.
CHAIN_INVERSIONS = (
    ("test_date", "uat_date", "TEST after UAT"),
    ("uat_date", "prd_date", "UAT after PRD"),
    ("test_date", "prd_date", "TEST after PRD"),
)


def deployment_chain_gaps(current: DataFrame, log: DataFrame) -> DataFrame:
    """Per release, the deployment issues whose environment dates run backwards.

    ``log`` is the deployment log (one row per deployment issue with its
    TEST, UAT and PRD dates).  A pair is inverted when both dates are set and
    the later environment's date is earlier; ``inversions`` lists the
    inverted pairs in environment order.  An issue is listed once under each
    release it is planned for (its fix version names), or under a null
    release when it has none.  The release lookup is a join on the issue key,
    so no release's issues are gathered into one task.
    """
    flags = [F.when(F.col(a) > F.col(b), F.lit(label)) for a, b, label in CHAIN_INVERSIONS]
    inverted = log.select(
        "issue_key", "environment", "test_date", "uat_date", "prd_date",
        F.array_compact(F.array(*flags)).alias("_inv"),
    ).where(F.size("_inv") > 0)
    releases = current.select("issue_key", F.explode_outer(F.array_distinct(F.array_compact(I.fix_version_names()))).alias("release"))
    return inverted.join(releases, "issue_key").select(
        "release", "issue_key", "environment", "test_date", "uat_date", "prd_date",
        F.array_join("_inv", ", ").alias("inversions"),
    )


def backlog_trend(current: DataFrame) -> DataFrame:
    """Per project and day: issues created, resolved and still open at its end.

    A project's days run from its first creation to the last event of all
    projects, days without events included.  Issues are first counted per day,
    so the running balance goes over a project's calendar, not its issues.
    """
    created = iso_or_date_utc(I.text("created")).cast("date")
    resolved = iso_or_date_utc(I.text("resolutiondate")).cast("date")
    issues = current.select(I.project_key().alias("project"), created.alias("created"), resolved.alias("resolved")).where("created is not null")
    events = issues.select("project", F.explode(F.array(
        F.struct(F.col("created").alias("day"), F.lit(1).alias("created"), F.lit(0).alias("resolved")),
        F.struct(F.greatest("created", "resolved").alias("day"), F.lit(0).alias("created"), F.lit(1).alias("resolved")),
    )).alias("e"), "resolved").where("e.created = 1 or resolved is not null")
    daily = events.groupBy("project", "e.day").agg(F.sum("e.created").alias("created"), F.sum("e.resolved").alias("resolved"))
    last = daily.agg(F.max("day")).first()[0]
    firsts = daily.groupBy("project").agg(F.min("day").alias("first"))
    calendar = firsts.select("project", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("day"))
    quiet = calendar.select("project", "day", F.lit(0).alias("created"), F.lit(0).alias("resolved"))
    days = daily.unionByName(quiet).groupBy("project", "day").agg(F.sum("created").alias("created"), F.sum("resolved").alias("resolved"))
    so_far = Window.partitionBy("project").orderBy("day")
    return days.withColumn("open_issues", F.sum(F.col("created") - F.col("resolved")).over(so_far))
