"""Tracker reports: the issue log, the execution report, the deployment log and release notes.

Each report starts from the current issues (one row per key, members
parsed once) and is one declarative plan.  Lookups of linked issues are
equi-joins on the linked key against the current issues narrowed to the few
columns the lookup needs; adaptive execution splits a hot linked key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcase.functions import issue as I
from flowcase.functions.text import strip_markup
from flowcase.functions.timestamps import iso_offset_utc, iso_or_date_utc, local_time
from flowcase.operators.numbering import rank_within

# Default custom fields a report keeps when it prunes payloads.
DEFAULT_KEEP = ("10091", "11483", "11880", "12705", "12706", "13180", "16880")

# Deployment environments reported, in column order.
ENVIRONMENTS = ("TEST", "UAT", "PRD")

# Issue types whose change start is the production date of a linked deployment.
CHANGE_TYPES = ("Normal Change", "Standard Change")

# Notes for gaps in a deployment chain.
MISSING_UAT_LINK = "Missing link to the UAT deployment ticket"
MISSING_PRD_LINK = "Missing link to the PRD deployment ticket"

# Number of linked-bug slots in the execution report.
BUG_SLOTS = 10


# --------------------------------------------------------------------------- pruning


def kept_member_names(names: Column, keep: Sequence[str] = DEFAULT_KEEP) -> Column:
    """Names that are standard (no ``customfield``) or contain a kept id as a substring."""
    def keeps(n: Column) -> Column:
        cond = ~n.contains("customfield")
        for k in keep:
            cond = cond | n.contains(k)
        return cond

    return F.filter(names, keeps)


def prune_custom_fields(fetches: DataFrame, keep: Sequence[str] = DEFAULT_KEEP) -> DataFrame:
    """Per valid fetch, the sorted member names kept, and the custom fields dropped."""
    names = F.json_object_keys("fields")
    kept = F.array_sort(kept_member_names(F.col("_names"), keep))
    kept_set = kept_member_names(F.col("_names"), keep)
    dropped = F.filter(F.col("_names"), lambda n: ~F.array_contains(kept_set, n))
    return (
        fetches.where(I.is_json_object("fields"))
        .select("fetch_id", "issue_key", names.alias("_names"))
        .select("fetch_id", "issue_key", kept.alias("kept_names"), F.array_sort(dropped).alias("dropped"))
    )


# --------------------------------------------------------------------------- scope


def issue_scope(
    current: DataFrame,
    projects: Sequence[str] = ("PAY",),
    psp: Sequence[str] = (),
    release: str | None = None,
) -> DataFrame:
    """Current issues in one of ``projects``, carrying a PSP code in ``psp``, or planned for ``release``."""
    cond = F.lit(False)
    if projects:
        cond = cond | I.project_key().isin(list(projects))
    if psp:
        codes = F.coalesce(I.psp_codes(), F.array())
        cond = cond | F.exists(codes, lambda c: c.isin(list(psp)))
    if release is not None:
        cond = cond | F.array_contains(I.fix_version_names(), F.lit(release))
    return current.where(F.coalesce(cond, F.lit(False))).select(
        "issue_key", I.project_key().alias("project"), "fetch_id"
    )


# --------------------------------------------------------------------------- issue log


def latest_watchers(watcher_lists: DataFrame) -> DataFrame:
    """Per key, the non-empty addresses of the latest watcher response, in response order."""
    latest = watcher_lists.groupBy("issue_key").agg(
        F.max(F.struct("fetched_at", "watchers")).getField("watchers").alias("watchers")
    )
    emails = F.transform("watchers", lambda w: w.getField("emailAddress"))
    return latest.select(
        "issue_key",
        F.filter(emails, lambda e: e.isNotNull() & (e != "")).alias("watcher_emails"),
    )


def issue_watchers(current: DataFrame, watcher_lists: DataFrame) -> DataFrame:
    """Add ``watchers`` for issues whose watch count is positive (null when none)."""
    count = I.member("watches", I.WATCHES).getField("watchCount")
    return (
        current.join(latest_watchers(watcher_lists), "issue_key", "left")
        .withColumn("watchers", F.when(count > 0, I.null_if_empty(F.col("watcher_emails"))))
        .drop("watcher_emails")
    )


def issue_log_fields(current: DataFrame) -> DataFrame:
    """Flatten current issues into the issue-log columns (``watchers`` must already be present)."""
    first_version = I.first(I.member("versions", I.VERSIONS))
    first_fix = I.first(I.member("fixVersions", I.VERSIONS))
    return current.select(
        "issue_key",
        I.text("summary").alias("summary"),
        strip_markup(I.text("description")).alias("description"),
        I.text("environment").alias("environment"),
        I.name_of("issuetype").alias("issuetype"),
        I.member("project", I.PROJECT).getField("name").alias("project"),
        I.name_of("status").alias("status"),
        I.name_of("priority").alias("priority"),
        I.name_of("resolution").alias("resolution"),
        I.display_name("assignee").alias("assignee"),
        I.display_name("reporter").alias("reporter"),
        I.display_name("creator").alias("creator"),
        iso_or_date_utc(I.text("created")).alias("created"),
        iso_or_date_utc(I.text("updated")).alias("updated"),
        iso_or_date_utc(I.text("resolutiondate")).alias("resolutiondate"),
        iso_or_date_utc(I.text("duedate")).alias("duedate"),
        iso_or_date_utc(I.text("lastViewed")).alias("lastviewed"),
        I.number("timeoriginalestimate").alias("timeoriginalestimate"),
        I.number("aggregatetimeoriginalestimate").alias("aggregatetimeoriginalestimate"),
        I.number("timeestimate").alias("timeestimate"),
        I.number("aggregatetimeestimate").alias("aggregatetimeestimate"),
        I.number("timespent").alias("timespent"),
        I.number("aggregatetimespent").alias("aggregatetimespent"),
        I.number("workratio").alias("workratio"),
        I.member("progress", I.PERCENT).getField("percent").alias("progress"),
        I.member("aggregateprogress", I.PERCENT).getField("percent").alias("aggregateprogress"),
        I.member("parent", I.KEYED).getField("key").alias("parent"),
        I.member("votes", I.VOTES).getField("votes").alias("votes"),
        first_version.getField("name").alias("version"),
        first_fix.getField("name").alias("fix_version"),
        I.first(I.psp_codes()).alias("psp"),
        I.member(I.BUSINESS_REPRESENTATIVE, I.EMAIL).getField("emailAddress").alias("business_representative"),
        I.first(I.member(I.BUSINESS_ANALYSTS, I.EMAILS)).getField("emailAddress").alias("business_analyst"),
        I.null_if_empty(I.member("labels", I.STRINGS)).alias("labels"),
        "watchers",
        I.null_if_empty(I.related_keys()).alias("related_keys"),
    )


def issue_log(current: DataFrame, watcher_lists: DataFrame) -> DataFrame:
    """The flat log of every current issue."""
    return issue_log_fields(issue_watchers(current, watcher_lists))


# --------------------------------------------------------------------------- execution report


def execution_fields(current: DataFrame) -> DataFrame:
    """Test issues with their outcome and the fields of their first step."""
    step = I.first(I.member(I.TEST_STEPS, I.STEPS).getField("steps"))
    return current.where(I.issue_type() == "Test").select(
        "issue_key",
        "members",
        I.text("summary").alias("summary"),
        I.display_name("reporter").alias("reporter"),
        I.issue_type().alias("issuetype"),
        I.execution_outcome().alias("status"),
        I.display_name("assignee").alias("assignee"),
        I.name_of("priority").alias("priority"),
        step.getField("step").alias("step"),
        step.getField("result").alias("result"),
        step.getField("data").alias("data"),
    )


def link_slots(issues: DataFrame, slots: int = BUG_SLOTS) -> DataFrame:
    """``(issue_key, slot, linked_key)``: both sides of each link in order, slot from 1, capped."""
    return (
        issues.select("issue_key", F.posexplode(I.link_keys_both_sides()).alias("pos", "linked_key"))
        .where(F.col("pos") < slots)
        .select("issue_key", (F.col("pos") + 1).cast("int").alias("slot"), "linked_key")
    )


def linked_bugs(issues: DataFrame, targets: DataFrame, slots: int = BUG_SLOTS) -> DataFrame:
    """Per issue and slot, the linked Bug's summary and browse URL; non-bug slots are absent."""
    bugs = targets.where(I.issue_type() == "Bug").select(
        F.col("issue_key").alias("linked_key"), I.text("summary").alias("bug_summary")
    )
    return link_slots(issues, slots).join(bugs, "linked_key").select(
        "issue_key", "slot", "bug_summary", I.browse_url("linked_key").alias("bug_url")
    )


def bug_columns(bugs: DataFrame, slots: int = BUG_SLOTS) -> DataFrame:
    """Pivot linked bugs to ``bug_N_summary`` / ``bug_N_url`` for N = 1..slots, gaps kept."""
    aggs = []
    for n in range(1, slots + 1):
        hit = F.col("slot") == n
        aggs.append(F.max(F.when(hit, F.col("bug_summary"))).alias(f"bug_{n}_summary"))
        aggs.append(F.max(F.when(hit, F.col("bug_url"))).alias(f"bug_{n}_url"))
    return bugs.groupBy("issue_key").agg(*aggs)


def bug_column_names(slots: int = BUG_SLOTS) -> list[str]:
    return [f"bug_{n}_{part}" for n in range(1, slots + 1) for part in ("summary", "url")]


def status_split(report: DataFrame, outcomes: Sequence[str] = I.OUTCOMES) -> DataFrame:
    """Keep rows whose outcome is one of ``outcomes``; any other status is dropped."""
    return report.where(F.col("status").isin(list(outcomes)))


def execution_report(current: DataFrame, slots: int = BUG_SLOTS) -> DataFrame:
    """Tests by outcome with their first step and linked bugs in link slots."""
    tests = status_split(execution_fields(current))
    bugs = bug_columns(linked_bugs(tests, current, slots), slots)
    base = ["issue_key", "summary", "reporter", "issuetype", "status", "assignee", "priority", "step", "result", "data"]
    return tests.drop("members").join(bugs, "issue_key", "left").select(*base, *bug_column_names(slots))


# --------------------------------------------------------------------------- deployment log


def deployment_fields(current: DataFrame) -> DataFrame:
    """Deployment issues with their environment, people, duration and codes."""
    return current.where(I.issue_type() == "Deployment").select(
        "issue_key",
        "members",
        I.first(I.member(I.TARGET_ENVIRONMENT, I.VALUES)).getField("value").alias("environment"),
        I.text("summary").alias("summary"),
        I.display_name("reporter").alias("reporter"),
        I.display_name("assignee").alias("assignee"),
        I.name_of("status").alias("status"),
        I.number(I.DURATION, kind="double").alias("duration"),
        I.first(I.member(I.APPLICATIONS, I.STRINGS)).alias("application"),
        I.member(I.DEPLOYMENT_TYPE, I.VALUE).getField("value").alias("deployment_type"),
        I.first(I.psp_codes()).alias("psp"),
        I.text(I.DEPLOYMENT_TIME).alias("own_time"),
    )


def deployment_dates(deployments: DataFrame, targets: DataFrame, envs: Sequence[str] = ENVIRONMENTS) -> DataFrame:
    """Per deployment issue and environment, the last written date text.

    Writes come in order: the issue's own deployment time to its own
    environment (position -1), then each linked key in link order.  A linked
    change writes its change start to PRD; a linked deployment writes its own
    time to its environment.  ``max_by`` over the position keeps the last
    write, null values included.
    """
    own = deployments.select(
        "issue_key", F.lit(-1).alias("pos"), F.col("environment").alias("env"), F.col("own_time").alias("value")
    )
    target_cols = targets.select(
        F.col("issue_key").alias("linked_key"),
        I.issue_type().alias("t_type"),
        I.first(I.member(I.TARGET_ENVIRONMENT, I.VALUES)).getField("value").alias("t_env"),
        I.text(I.DEPLOYMENT_TIME).alias("t_time"),
        I.text(I.CHANGE_START).alias("t_change"),
    ).where(F.col("t_type").isin("Deployment", *CHANGE_TYPES))
    links = deployments.select(
        "issue_key", F.posexplode(I.link_keys_both_sides()).alias("pos", "linked_key")
    ).join(target_cols, "linked_key")
    linked = links.select(
        "issue_key",
        "pos",
        F.when(F.col("t_type") == "Deployment", F.col("t_env")).otherwise(F.lit("PRD")).alias("env"),
        F.when(F.col("t_type") == "Deployment", F.col("t_time")).otherwise(F.col("t_change")).alias("value"),
    )
    writes = own.unionByName(linked).where(F.col("env").isin(list(envs)))
    aggs = [
        F.max_by(F.col("value"), F.when(F.col("env") == e, F.col("pos"))).alias(f"{e.lower()}_text") for e in envs
    ]
    return writes.groupBy("issue_key").agg(*aggs)


def deployment_matrix(dates: DataFrame, envs: Sequence[str] = ENVIRONMENTS, zone: str = "Europe/Luxembourg") -> DataFrame:
    """One ``<env>_date`` column per environment: the last written text as local wall time."""
    return dates.select(
        "issue_key",
        *[local_time(iso_offset_utc(F.col(f"{e.lower()}_text")), zone).alias(f"{e.lower()}_date") for e in envs],
    )


def missing_deployment_links(matrix: DataFrame) -> DataFrame:
    """Notes for gaps: TEST missing while UAT or PRD is set; UAT missing while PRD is set."""
    for c in ("test_date", "uat_date", "prd_date"):
        if c not in matrix.columns:
            raise ValueError(f"deployment matrix lacks column {c}")
    test_note = F.when(
        F.col("test_date").isNull() & (F.col("uat_date").isNotNull() | F.col("prd_date").isNotNull()),
        F.lit(MISSING_UAT_LINK),
    )
    uat_note = F.when(F.col("uat_date").isNull() & F.col("prd_date").isNotNull(), F.lit(MISSING_PRD_LINK))
    return matrix.withColumn("test_note", test_note).withColumn("uat_note", uat_note)


def deployment_log(current: DataFrame, zone: str = "Europe/Luxembourg") -> DataFrame:
    """Per deployment issue: local TEST, UAT and PRD dates from its own and linked tickets."""
    deployments = deployment_fields(current)
    dates = deployment_matrix(deployment_dates(deployments, current), ENVIRONMENTS, zone)
    matrix = deployments.drop("members", "own_time").join(dates, "issue_key", "left").select(
        "issue_key",
        "environment",
        "summary",
        "reporter",
        "assignee",
        "status",
        "duration",
        "application",
        "deployment_type",
        "psp",
        "test_date",
        "uat_date",
        "prd_date",
    )
    return missing_deployment_links(matrix)


# --------------------------------------------------------------------------- release notes


def release_fields(current: DataFrame) -> DataFrame:
    return current.select(
        "issue_key",
        I.issue_type().alias("issuetype"),
        I.text("summary").alias("summary"),
        I.status_name().alias("status"),
        I.text("description").alias("description"),
        I.display_name("reporter").alias("reporter"),
        I.display_name("assignee").alias("assignee"),
        I.first(I.psp_codes()).alias("psp"),
    )


def release_notes(current: DataFrame, release: str = "R2025.03") -> DataFrame:
    """Current issues planned for ``release`` (one row each, however often it is listed)."""
    planned = current.where(F.array_contains(I.fix_version_names(), F.lit(release)))
    return release_fields(planned)


# --------------------------------------------------------------------------- release digest

# Headings of the digest sections, in the order the sections appear; any other
# issue type is listed under the last heading.
DIGEST_TYPES = ("Bug", "New Feature", "Task", "Change Request", "Story", "Requirement", "Epic")
DIGEST_OTHER = "Other"


def html_escape(col: Column) -> Column:
    """Escape text for HTML element content and attribute values."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def digest_fragment(current: DataFrame) -> DataFrame:
    """Per current issue: its releases and one HTML fragment with heading, link, key, summary, text."""
    kind = I.issue_type()
    pos = F.array_position(F.array(*[F.lit(t) for t in DIGEST_TYPES]), kind)
    rank = F.when(pos > 0, pos).otherwise(F.lit(len(DIGEST_TYPES) + 1))
    heading = F.when(kind.isin(*DIGEST_TYPES), kind).otherwise(F.lit(DIGEST_OTHER))
    body = F.coalesce(html_escape(strip_markup(I.text("description"))), F.lit(""))
    key = html_escape(F.col("issue_key"))
    fragment = F.concat(
        F.lit('<div class="issue"><h3>'), html_escape(heading), F.lit('</h3><p><a href="'),
        html_escape(I.browse_url("issue_key")), F.lit('">'), key, F.lit("</a> "),
        F.coalesce(html_escape(I.text("summary")), F.lit("")), F.lit("</p><p>"), body, F.lit("</p></div>"),
    )
    return current.select(
        "issue_key",
        F.array_distinct(F.array_compact(I.fix_version_names())).alias("releases"),
        rank.alias("rank"),
        fragment.alias("fragment"),
    )


def _digest_header(system: str, deploy_date: str, as_of: str) -> Column:
    day = F.to_date(F.lit(as_of))
    return F.concat(
        F.lit("<html><body><h1>Release "), html_escape(F.col("release")), F.lit(" of "),
        html_escape(F.lit(system)), F.lit("</h1><p>Status of "), F.date_format(day, "dd.MM.yyyy"),
        F.lit(" ("), F.date_format(day, "MMMM yyyy"), F.lit("), deployment on "),
        html_escape(F.lit(deploy_date)), F.lit(": "), F.col("ticket_count").cast("string"),
        F.lit(" tickets.</p>"),
    )


DIGEST_END = "</body></html>"


def digest_parts(current: DataFrame, system: str, deploy_date: str, as_of: str, issues: int = 1000) -> DataFrame:
    """The release announcements cut into parts: ``release, part, html``.

    Part 0 opens a document, each further part holds up to ``issues`` issues in
    heading order then key order, and the last one closes it.  So a release of
    any size is never in one row, and its parts joined in order are the
    document of :func:`release_digest`.
    """
    listed = digest_fragment(current).select(F.explode("releases").alias("release"), "rank", "issue_key", "fragment")
    ranked = rank_within(listed, ["release"], ["rank", "issue_key"], "at")
    place = F.floor((F.col("at") - 1) / issues).cast("int") + 1
    fragments = F.array_sort(F.collect_list(F.struct("at", "fragment"))).getField("fragment")
    bodies = ranked.groupBy("release", place.alias("part")).agg(F.array_join(fragments, "").alias("html"))
    sizes = ranked.groupBy("release").agg(F.count(F.lit(1)).cast("int").alias("ticket_count"))
    last = F.ceil(F.col("ticket_count") / issues).cast("int") + 1
    frames = sizes.select("release", F.explode(F.array(
        F.struct(F.lit(0).alias("part"), _digest_header(system, deploy_date, as_of).alias("html")),
        F.struct(last.alias("part"), F.lit(DIGEST_END).alias("html")),
    )).alias("f"))
    return frames.select("release", "f.*").unionByName(bodies)


def write_digests(parts: DataFrame, folder: str) -> None:
    """Write each release's parts as text files below its own folder; read in name order they are its document."""
    ordered = parts.repartitionByRange("release", "part").sortWithinPartitions("release", "part")
    ordered.select("release", "html").write.option("lineSep", "\n").partitionBy("release").text(folder)


def release_digest(current: DataFrame, system: str, deploy_date: str, as_of: str) -> DataFrame:
    """One HTML announcement per release carried by any current issue.

    The document is the release's issues in heading order then key order.  It
    is one value; :func:`digest_parts` has no such limit.
    """
    per_release = digest_fragment(current).select(
        "issue_key", F.explode("releases").alias("release"), "rank", "fragment"
    )
    grouped = per_release.groupBy("release").agg(
        F.count(F.lit(1)).cast("int").alias("ticket_count"),
        F.array_sort(F.collect_list(F.struct("rank", "issue_key", "fragment"))).alias("items"),
    )
    body = F.array_join(F.transform("items", lambda x: x.getField("fragment")), "")
    html = F.concat(_digest_header(system, deploy_date, as_of), body, F.lit(DIGEST_END))
    return grouped.select("release", "ticket_count", html.alias("html"))
