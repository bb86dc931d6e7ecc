"""Created test cases against the process models they came from.

A case remembers what was generated as its stored payload.  The model may have
changed since, and so may the live case, by a tester's hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcase.functions import issue as I
from flowcase.operators.cases import case_applications, first_registry_row, process_location
from flowcase.operators.reconcile import PAYLOAD_FIELDS
from flowcase.session import shuffled
from flowcase.sinks.requests import issue_resource

MERGED_FIELDS = ("summary", "location", "applications", "steps")


def created_cases(registry: DataFrame, stored: DataFrame) -> DataFrame:
    """``process_id, issue_key, payload, stored_steps`` of processes with a test case and a stored payload."""
    firsts = first_registry_row(registry, "path", ["issue_key", "url"]).where(F.coalesce(F.col("issue_key"), F.lit("")) != "")
    keyed = firsts.select(F.col("path").alias("process_id"), "issue_key", F.replace("url", F.lit(" "), F.lit("%20")).alias("description"))
    return keyed.join(stored.select("description", "payload", F.col("steps").alias("stored_steps")), "description").drop("description")


def model_steps(steps: DataFrame) -> DataFrame:
    """The step texts of each process in walk order."""
    listed = F.array_sort(F.collect_list(F.struct("step_no", "step")))
    return shuffled(steps).where("step is not null").groupBy("process_id").agg(listed.getField("step").alias("model_steps"))


def outdated_cases(registry: DataFrame, stored: DataFrame, steps: DataFrame) -> DataFrame:
    """Created cases whose process model now gives other steps than were stored.

    ``added`` and ``removed`` list texts that stand on one side only.  If there
    are none, the steps were only put into another order or repeated, and
    ``reordered`` is true.
    """
    joined = created_cases(registry, stored).join(model_steps(steps), "process_id", "left")
    none = F.array().cast("array<string>")
    old, new = F.array_compact(F.coalesce("stored_steps", none)), F.coalesce("model_steps", none)
    compared = joined.where(old != new).select(
        "process_id", "issue_key", F.array_sort(F.array_except(new, old)).alias("added"), F.array_sort(F.array_except(old, new)).alias("removed")
    )
    return compared.withColumn("reordered", (F.size("added") == 0) & (F.size("removed") == 0))


def _without_last_space(text: Column) -> Column:
    return F.regexp_replace(text, r" $", "")


def merge_case_changes(registry: DataFrame, stored: DataFrame, steps: DataFrame, current: DataFrame) -> DataFrame:
    """What to do about each field in which a live case differs from its changed model.

    A field that nobody edited since it was generated is updated; one that only
    a tester edited is kept; one that both changed is a conflict.  Cases
    without a payload, a live issue or model steps are left out, and one
    trailing space of a location is no difference.
    """
    def lines(texts: Column) -> Column:
        return F.array_join(F.transform(texts, lambda s: s.getField("step")), "\n")

    cases = created_cases(registry, stored)
    payload = F.from_json("payload", PAYLOAD_FIELDS).getField("fields")
    live = current.select(
        "issue_key", I.text("summary").alias("summary"), I.text(I.LOCATION).alias("location"),
        F.array_join(I.member(I.CASE_APPLICATIONS, I.STRINGS), ", ").alias("applications"),
        lines(I.member(I.TEST_STEPS, I.STEPS).getField("steps")).alias("steps"),
    )
    places = process_location(cases.select("process_id").distinct(), registry).select("process_id", "stem", "location")
    model = (
        model_steps(steps)
        .join(case_applications(steps).select("process_id", "applications_text"), "process_id")
        .join(shuffled(places), "process_id")
        .select(
            "process_id", F.col("stem").alias("summary"), "location", F.col("applications_text").alias("applications"),
            F.array_join("model_steps", "\n").alias("steps"),
        )
    )
    was = F.struct(
        payload.getField("summary").alias("summary"), payload.getField("customfield_17291").alias("location"),
        F.array_join(payload.getField("customfield_16181"), ", ").alias("applications"),
        lines(payload.getField("customfield_17284").getField("steps")).alias("steps"),
    )
    joined = (
        cases.select("process_id", "issue_key", was.alias("was"))
        .join(shuffled(live).select("issue_key", F.struct(*MERGED_FIELDS).alias("live")), "issue_key")
        .join(shuffled(model).select("process_id", F.struct(*MERGED_FIELDS).alias("now")), "process_id")
    )

    def entry(name: str) -> Column:
        old, own, new = (F.col(side).getField(name) for side in ("was", "live", "now"))
        if name == "location":
            old, own, new = map(_without_last_space, (old, own, new))
        action = F.when(own.eqNullSafe(old), "update").when(new.eqNullSafe(old), "keep").otherwise("conflict")
        columns = F.struct(F.lit(name).alias("field"), action.alias("action"), old.alias("stored"), own.alias("live"), new.alias("model"))
        return F.when(new.isNotNull() & ~new.eqNullSafe(own), columns)

    found = joined.select("process_id", "issue_key", F.explode(F.array_compact(F.array(*map(entry, MERGED_FIELDS)))).alias("e"))
    return found.select("process_id", "issue_key", "e.*")


def case_update_requests(changes: DataFrame) -> DataFrame:
    """One request for each case with updates, setting all its fields at once."""
    def value(name: str) -> Column:
        return F.max(F.when(F.col("field") == name, F.col("model")))

    updates = changes.where("action = 'update'").groupBy("issue_key").agg(*[value(name).alias(name) for name in MERGED_FIELDS])
    steps = F.transform(F.split("steps", "\n"), lambda s, at: F.struct((at + 1).alias("index"), s.alias("step")))
    fields = F.struct(
        F.col("summary"), F.col("location").alias(I.LOCATION),
        F.when(F.col("applications").isNotNull(), F.array("applications")).alias(I.CASE_APPLICATIONS),
        F.when(F.col("steps").isNotNull(), F.struct(steps.alias("steps"))).alias(I.TEST_STEPS),
    )
    body = F.to_json(F.struct(fields.alias("fields")))
    return updates.select(
        F.concat_ws(":", F.col("issue_key"), F.lit("update"), F.sha2(body, 256)).alias("request_key"), F.lit("PUT").alias("method"),
        issue_resource(F.col("issue_key")).alias("resource"), body.alias("body"),
    )
