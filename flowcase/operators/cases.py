"""Test cases from ordered process steps: owners, locations, numbering, import rows, payloads.

The registry is the catalogue of processes (``seq`` gives write order, so a
"first" registry row is the one with the least ``seq``).  Registry lookups are
``min_by`` aggregates followed by equi-joins, which Catalyst broadcasts only
when the registry's measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.functions.text import file_name, file_stem
from flowcase.operators.numbering import number_rows
from flowcase.operators.ordered import running_counts
from flowcase.session import shuffled

OWNER_ATTR = "Process Owner"
DEFAULT_ACCOUNT = "u100000"
UNMAPPED_PREFIX = "No mapping id for user: '"
NO_URL = "could not retrieve url"
TEST_ROOT = "/Tests"
DRAFT = "DRAFT"
DEFAULT_PRIORITY = "Major"
DEFAULT_PROJECT = "PAY"
TEST_TYPE = "Test"


def process_ids(rows: DataFrame) -> DataFrame:
    return rows.select("process_id").distinct()


def process_steps(objects: DataFrame, role_app: DataFrame, order: DataFrame) -> DataFrame:
    """Functions with an application, as ``<name> on <application>`` steps in walk order; a nameless one is its application."""
    carried = objects.join(role_app, ["process_id", "block_no"], "left")
    steps = carried.where((F.col("type") == "Function") & F.col("application").isNotNull()).join(
        order, ["process_id", "ord"]
    )
    numbered = running_counts(steps, "process_id", "walk_pos", {"step_no": F.lit(True)})
    return numbered.select(
        "process_id",
        "object_id",
        F.concat(F.coalesce(F.concat("name", F.lit(" on ")), F.lit("")), F.col("application")).alias("step"),
        "role",
        "application",
        "step_no",
    )


def case_applications(steps: DataFrame) -> DataFrame:
    """Distinct applications per process in first-use order, as a list and as text."""
    firsts = steps.groupBy("process_id", "application").agg(F.min("step_no").alias("first"))
    apps = firsts.groupBy("process_id").agg(F.array_sort(F.collect_list(F.struct("first", "application"))).alias("a"))
    ordered = F.transform("a", lambda x: x.getField("application"))
    return apps.select(
        "process_id",
        F.size(ordered).cast("int").alias("n_applications"),
        ordered.alias("applications"),
        F.array_join(ordered, ", ").alias("applications_text"),
    )


def application_coverage(steps: DataFrame) -> DataFrame:
    """Per application: processes and steps that use it."""
    return steps.groupBy("application").agg(
        F.count_distinct("process_id").alias("n_processes"), F.count(F.lit(1)).alias("n_steps")
    )


def process_owners(rows: DataFrame, owner_attr: str = OWNER_ATTR) -> DataFrame:
    """Per process with an owner row (row 0 excluded): the owner name of the lowest such row."""
    return (
        rows.where((F.col("row_no") > 0) & (F.col("c0") == owner_attr))
        .groupBy("process_id")
        .agg(F.min_by("c1", "row_no").alias("owner_name"))
    )


def process_owner_account(
    rows: DataFrame, accounts: DataFrame, owner_attr: str = OWNER_ATTR, default: str = DEFAULT_ACCOUNT
) -> DataFrame:
    """Each process's owner account; the default without an owner row, an error text when unmapped."""
    owners = process_owners(rows, owner_attr).withColumn("has_owner", F.lit(True))
    joined = (
        process_ids(rows)
        .join(owners, "process_id", "left")
        .join(accounts.select("owner_name", "account"), "owner_name", "left")
    )
    mapped = F.col("account").isNotNull()
    error = F.concat(F.lit(UNMAPPED_PREFIX), F.coalesce(F.col("owner_name"), F.lit("None")), F.lit("'"))
    return joined.select(
        "process_id",
        "owner_name",
        F.when(F.col("has_owner").isNull(), F.lit(default)).when(mapped, F.col("account")).otherwise(error).alias("account"),
        (F.col("has_owner").isNull() | mapped).alias("owner_mapped"),
    )


def owner_mapping_gaps(rows: DataFrame, accounts: DataFrame, owner_attr: str = OWNER_ATTR) -> DataFrame:
    """Per unmapped owner name (null included): how many processes would get the error text."""
    owners = process_owners(rows, owner_attr)
    unmapped = owners.join(accounts.select("owner_name"), owners["owner_name"] == accounts["owner_name"], "left_anti")
    return unmapped.groupBy("owner_name").agg(F.count(F.lit(1)).alias("n_processes"))


def first_registry_row(registry: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per value of ``key``: the listed columns of the row with the least ``seq``."""
    return (
        shuffled(registry).where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*cols), F.col("seq")).alias("r"))
        .select(key, *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def process_location(processes: DataFrame, registry: DataFrame, root: str = TEST_ROOT) -> DataFrame:
    """``<root>/<tree>/<stem>`` with the tree of the first registry row of the file name."""
    trees = first_registry_row(registry, "filename", ["tree"])
    keyed = processes.select("process_id", file_name("process_id").alias("filename"), file_stem("process_id").alias("stem"))
    joined = keyed.join(trees, "filename", "left")
    location = F.when(
        F.col("tree").isNotNull(), F.concat(F.lit(root), F.lit("/"), F.col("tree"), F.lit("/"), F.col("stem"))
    )
    return joined.select("process_id", "stem", location.alias("location"))


def process_url(processes: DataFrame, registry: DataFrame) -> DataFrame:
    """The first registry URL of the process path with spaces as ``%20``, or a fallback text."""
    urls = first_registry_row(registry, "path", ["url"]).withColumnRenamed("path", "process_id")
    joined = processes.select("process_id").join(urls.withColumn("found", F.lit(True)), "process_id", "left")
    desc = F.when(F.col("found"), F.replace(F.col("url"), F.lit(" "), F.lit("%20"))).otherwise(F.lit(NO_URL))
    return joined.select("process_id", desc.alias("description"))


def pending_processes(processes: DataFrame, registry: DataFrame) -> DataFrame:
    """Processes whose first registry row has no issue key (or that have no registry row)."""
    firsts = first_registry_row(registry, "path", ["issue_key"]).withColumnRenamed("path", "process_id")
    joined = processes.select("process_id").join(firsts.withColumn("found", F.lit(True)), "process_id", "left")
    registered = F.col("issue_key").isNotNull() & (F.col("issue_key") != "")
    return joined.where(~F.coalesce(registered, F.lit(False))).select(
        "process_id", F.coalesce(F.col("found"), F.lit(False)).alias("has_registry_row")
    )


def creation_outcomes(cases: DataFrame, created: DataFrame, registry: DataFrame, stored: DataFrame) -> DataFrame:
    """What a finished generation run changes, one row per case.

    ``cases`` has process_id, tcid, description and applications, ``created``
    the new ``issue_key`` per process, and ``stored`` the descriptions of the
    payload store.  ``seq`` is the registry row that takes the key.
    ``payload_added`` holds for the first case of a description that the store
    lacks; ``retry`` for cases without a key, which the next run offers again.
    """
    rows = shuffled(registry).where(F.col("path").isNotNull()).groupBy(F.col("path").alias("process_id")).agg(F.min("seq").alias("first_seq"))
    firsts = shuffled(cases).groupBy("description").agg(F.min("tcid").alias("first_tcid"))
    new = firsts.join(stored.select("description").distinct(), "description", "left_anti")
    joined = cases.join(shuffled(created), "process_id", "left").join(rows, "process_id", "left").join(shuffled(new), "description", "left")
    ok = F.col("issue_key").isNotNull()
    labels = F.array_sort(F.array_distinct(F.transform("applications", lambda a: F.replace(a, F.lit(" "), F.lit("")))))
    return joined.select(
        "process_id", "tcid", "issue_key", F.when(ok, F.col("first_seq")).alias("seq"),
        F.when(ok, labels).otherwise(F.array().cast("array<string>")).alias("labels"),
        F.coalesce(F.col("tcid") == F.col("first_tcid"), F.lit(False)).alias("payload_added"), (~ok).alias("retry"),
    )


def case_ids(pending: DataFrame, steps: DataFrame) -> DataFrame:
    """Number pending processes that have steps 1..n in process id order, without gaps."""
    cases = pending.select("process_id").join(shuffled(steps).select("process_id").distinct(), "process_id", "left_semi")
    return number_rows(cases, "process_id", "tcid")


def case_header(
    cases: DataFrame,
    owners: DataFrame,
    locations: DataFrame,
    urls: DataFrame,
    applications: DataFrame,
) -> DataFrame:
    """Per case: the header values that go on its first import row and into its payload."""
    return (
        cases.join(shuffled(owners).select("process_id", "account"), "process_id", "left")
        .join(shuffled(locations), "process_id", "left")
        .join(shuffled(urls), "process_id", "left")
        .join(shuffled(applications).select("process_id", "applications", "applications_text"), "process_id", "left")
        .select(
            "process_id",
            "tcid",
            F.col("stem").alias("summary"),
            "description",
            "account",
            F.col("account").alias("responsible"),
            "location",
            "applications",
            "applications_text",
        )
    )


def import_rows(steps: DataFrame, header: DataFrame, status: str = DRAFT) -> DataFrame:
    """One import row per step; the case's header values only on its first step.

    ``labels`` is the case's application list with spaces removed, kept as
    an array until a sink lays it out as ``Label1..N``.
    """
    first = F.col("step_no") == 1
    joined = steps.join(shuffled(header), "process_id")

    def on_first(c):
        return F.when(first, c)

    labels = F.transform("applications", lambda a: F.replace(a, F.lit(" "), F.lit("")))
    return joined.select(
        "tcid",
        "step_no",
        "process_id",
        on_first(F.lit(status)).alias("status"),
        on_first(F.col("account")).alias("assignee"),
        on_first(F.col("account")).alias("reporter"),
        on_first(F.col("summary")).alias("summary"),
        on_first(F.col("description")).alias("description"),
        on_first(F.col("responsible")).alias("responsible"),
        on_first(F.col("applications_text")).alias("applications"),
        on_first(F.lit(DEFAULT_PRIORITY)).alias("priority"),
        F.col("step").alias("test_step"),
        F.lit(None).cast("string").alias("expected_result"),
        on_first(F.col("location")).alias("location"),
        on_first(labels).alias("labels"),
    )


def case_payloads(steps: DataFrame, header: DataFrame, project: str = DEFAULT_PROJECT) -> DataFrame:
    """One creation payload per case (``payload`` as JSON text and ``fields`` as a struct)."""
    ordered = steps.groupBy("process_id").agg(
        F.array_sort(F.collect_list(F.struct("step_no", "step"))).alias("s")
    )
    step_list = F.transform("s", lambda x: F.struct(x.getField("step_no").alias("index"), x.getField("step").alias("step")))
    person = F.struct(F.col("account").alias("name"))
    fields = F.struct(
        F.struct(F.lit(project).alias("key")).alias("project"),
        F.col("summary").alias("summary"),
        person.alias("assignee"),
        person.alias("reporter"),
        F.struct(F.lit(DEFAULT_PRIORITY).alias("name")).alias("priority"),
        F.col("location").alias("customfield_17291"),
        F.col("description").alias("description"),
        F.struct(F.col("responsible").alias("name")).alias("customfield_15380"),
        F.struct(F.lit(TEST_TYPE).alias("name")).alias("issuetype"),
        F.struct(step_list.alias("steps")).alias("customfield_17284"),
        F.array(F.col("applications_text")).alias("customfield_16181"),
    )
    return header.join(shuffled(ordered), "process_id").select(
        "process_id",
        "tcid",
        "description",
        fields.alias("fields"),
        F.to_json(F.struct(fields.alias("fields")), {"ignoreNullFields": "false"}).alias("payload"),
    )


def consolidate(*batches: DataFrame) -> DataFrame:
    """Union import batches by column name; columns a batch lacks (such as LabelN) are null."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


UNREGISTERED = "unregistered"


def case_generation_summary(processes: DataFrame, registry: DataFrame, steps: DataFrame) -> DataFrame:
    """Per registry tree group: processes, pending ones, cases a run would create, and their steps.

    A process's group is the tree of the first registry row of its file name
    (``unregistered`` without one); a case is a pending process with a step.
    """
    trees = first_registry_row(registry, "filename", ["tree"])
    pending = pending_processes(processes, registry).select("process_id", F.lit(True).alias("pending"))
    per_process = steps.groupBy("process_id").agg(F.count(F.lit(1)).alias("n_steps"))
    joined = (
        processes.select("process_id", file_name("process_id").alias("filename"))
        .join(trees, "filename", "left")
        .join(pending, "process_id", "left")
        .join(per_process, "process_id", "left")
    )
    is_case = F.col("pending").isNotNull() & F.col("n_steps").isNotNull()
    return joined.groupBy(F.coalesce(F.col("tree"), F.lit(UNREGISTERED)).alias("tree")).agg(
        F.count(F.lit(1)).alias("n_processes"),
        F.count(F.col("pending")).alias("n_pending"),
        F.count(F.when(is_case, 1)).alias("n_cases"),
        F.coalesce(F.sum(F.when(is_case, F.col("n_steps"))), F.lit(0)).cast("long").alias("n_steps"),
    )
