"""Questions that follow the links between current issues.

A link is stored on either of its issues, or on both.  The link table holds
every linked pair in both directions and once each, so a lookup by either end
is one equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcase.functions import issue as I
from flowcase.session import land

CLOSED_STATUSES = ("Done", "Closed", "Resolved")
OTHER_OUTCOME = "OTHER"


def is_open() -> Column:
    """True unless the status says that the issue is finished; a missing status is open."""
    return ~F.coalesce(I.status_name().isin(*CLOSED_STATUSES), F.lit(False))


def issue_links(current: DataFrame) -> DataFrame:
    """``issue_key, linked_key``: each linked pair of issues in both directions, without repeats."""
    stored = current.select("issue_key", F.explode(F.array_distinct(I.link_keys_both_sides())).alias("linked_key"))
    turned = stored.select(F.col("linked_key").alias("issue_key"), F.col("issue_key").alias("linked_key"))
    return stored.unionByName(turned).where("issue_key <> linked_key").distinct()


def requirement_coverage(current: DataFrame, types: Sequence[str] = ("Requirement", "Story")) -> DataFrame:
    """Per requirement: its linked tests by outcome, and the open bugs linked to it or to one of those tests.

    Bugs are followed over at most two links and counted once.  Requirements
    without tests have a row too.
    """
    links = issue_links(current)
    wanted = current.where(I.issue_type().isin(*types)).select("issue_key", I.text("summary").alias("summary"))
    outcome = I.execution_outcome()
    tests = current.where(I.issue_type() == "Test").select(
        F.col("issue_key").alias("linked_key"), F.when(outcome.isin(*I.OUTCOMES), outcome).otherwise(OTHER_OUTCOME).alias("outcome")
    )
    bugs = current.where((I.issue_type() == "Bug") & is_open()).select(F.col("issue_key").alias("linked_key"))
    own = links.join(wanted.select("issue_key"), "issue_key", "left_semi")
    tested = own.join(tests, "linked_key")
    names = {"passed": "PASS", "failed": "FAIL", "blocked": "BLOCKED", "executing": "EXECUTING", "other": OTHER_OUTCOME}
    counts = tested.groupBy("issue_key").agg(
        F.count(F.lit(1)).alias("tests"), *[F.count_if(F.col("outcome") == code).alias(name) for name, code in names.items()]
    )
    through_tests = tested.select(F.col("issue_key").alias("wanted"), F.col("linked_key").alias("issue_key")).join(links, "issue_key")
    reached = own.unionByName(through_tests.select(F.col("wanted").alias("issue_key"), "linked_key")).distinct()
    open_bugs = reached.join(bugs, "linked_key", "left_semi").groupBy("issue_key").agg(F.count(F.lit(1)).alias("open_bugs"))
    joined = wanted.join(counts, "issue_key", "left").join(open_bugs, "issue_key", "left")
    return joined.select("issue_key", "summary", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("tests", *names, "open_bugs")])


BLOCKS = "Blocks"


def blocking_links(current: DataFrame) -> DataFrame:
    """``blocker, blocked``: pairs of open current issues, whichever of them holds the link."""
    opened = current.where(is_open())
    entries = opened.select("issue_key", F.explode(I.link_entries()).alias("e")).where(F.col("e.type.name") == BLOCKS)
    ends = F.array(
        F.struct(F.col("e.inwardIssue.key").alias("blocker"), F.col("issue_key").alias("blocked")),
        F.struct(F.col("issue_key").alias("blocker"), F.col("e.outwardIssue.key").alias("blocked")),
    )
    pairs = entries.select(F.explode(ends).alias("p")).select("p.*").distinct()
    for end in ("blocker", "blocked"):
        pairs = pairs.join(opened.select(F.col("issue_key").alias(end)), end, "left_semi")
    return pairs


def release_blockers(current: DataFrame) -> DataFrame:
    """Per release, the open issues that block it directly or through other open issues.

    The search goes back from the release's open issues one link at a time and
    keeps each issue at its least distance, so cycles end.  A step is a join of
    the issues found last with the links, whatever the number of releases.
    """
    links = land(blocking_links(current), "blocking_links")
    names = F.array_distinct(F.array_compact(I.fix_version_names()))
    last = current.where(is_open()).select(F.explode(names).alias("release"), F.col("issue_key").alias("blocked"))
    found, distance = None, 0
    while found is None or not last.isEmpty():
        distance += 1
        reached = last.join(links, "blocked").select("release", F.col("blocker").alias("issue_key")).distinct()
        if found is not None:
            reached = reached.join(found, ["release", "issue_key"], "left_anti")
        step = land(reached.withColumn("distance", F.lit(distance)), "release_blockers")
        found = step if found is None else found.unionByName(step)
        last = step.select("release", F.col("issue_key").alias("blocked"))
    waiting = links.select(F.col("blocked").alias("issue_key"), F.lit(False).alias("free")).distinct()
    summaries = current.select("issue_key", I.text("summary").alias("summary"))
    joined = found.join(summaries, "issue_key").join(waiting, "issue_key", "left")
    return joined.select("release", "issue_key", "summary", "distance", F.coalesce("free", F.lit(True)).alias("startable"))
