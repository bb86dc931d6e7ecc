"""Closing a generation run: keys, labels, payloads, and what the next run offers."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from flowcase.operators import cases as C
from flowcase.session import land
from flowcase.sources.tables import read_table


def test_outcomes_of_a_small_run(spark):
    cases = spark.createDataFrame(
        [("a", 1, "d1", ["My App", "Z"]), ("b", 2, "d1", ["Z"]), ("c", 3, "d2", ["Z"]), ("e", 4, "d3", ["B", "A", "B"])],
        "process_id string, tcid int, description string, applications array<string>",
    )
    created = spark.createDataFrame([("a", "N-1"), ("b", "N-2"), ("e", "N-4")], "process_id string, issue_key string")
    registry = spark.createDataFrame([(5, "a"), (3, "a"), (9, "c"), (8, "e"), (1, None)], "seq long, path string")
    stored = spark.createDataFrame([("d3",)], "description string")
    got = {r.process_id: tuple(r)[2:] for r in C.creation_outcomes(cases, created, registry, stored).collect()}
    assert got == {
        "a": ("N-1", 3, ["MyApp", "Z"], True, False), "b": ("N-2", None, ["Z"], False, False),
        "c": (None, None, [], True, True), "e": ("N-4", 8, ["A", "B"], False, False),
    }


def stored_tables(spark, *schemas):
    return [land(spark.createDataFrame([], schema)) for schema in schemas]


def test_outcomes_are_joined_without_sending_a_table_through_the_driver(spark):
    tables = stored_tables(
        spark, "process_id string, tcid int, description string, applications array<string>",
        "process_id string, issue_key string", "seq long, path string", "description string",
    )
    plan = C.creation_outcomes(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_cases_are_built_without_sending_a_table_through_the_driver(spark):
    header = "process_id string, tcid int, summary string, description string, account string, responsible string, location string, applications array<string>, applications_text string"
    steps, cases = stored_tables(spark, "process_id string, step_no int, step string", header)
    for built in (C.case_payloads(steps, cases), C.import_rows(steps, cases)):
        plan = built._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def failing(requests, run, share=3):
    """Made-up receipts: every third request of a run fails."""
    key = F.when(F.col("tcid") % share != 0, F.concat_ws("-", F.lit("NEW"), F.lit(run), F.col("tcid")))
    return requests.select("process_id", key.alias("issue_key"))


def store() -> str:
    return tempfile.mkdtemp(prefix="flowcase-test-") + "/store"


def ids(df) -> set[str]:
    return {r.process_id for r in df.collect()}


def test_new_files_are_seen_in_the_same_session(spark, sf0001):
    from flowcase.plans import issue_jobs

    folder = tempfile.mkdtemp(prefix="flowcase-test-")
    fetches = read_table(spark, sf0001, "issue_fetches")
    fetches.limit(3).write.parquet(f"{folder}/issue_fetches.parquet")
    before = issue_jobs.issue_latest(spark, folder).count()
    fetches.limit(1).withColumn("issue_key", F.lit("NEW-1")).withColumn("fields", F.lit("{}")).write.mode("append").parquet(
        f"{folder}/issue_fetches.parquet"
    )
    assert issue_jobs.issue_latest(spark, folder).count() == before + 1
