"""The issue store: new files are merged, changed ones start it anew, and joins on the key move no issues."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from flowcase.functions.issue import is_json_object, with_members
from flowcase.operators import reports as R
from flowcase.sources.issue_store import ISSUES, IssueStore
from flowcase.sources.issues import current_issues, quarantine
from flowcase.sources.tables import read_table

ISSUE_COLUMNS = ["issue_key", "fetch_id", "fetched_at", "fields", "n_fetches", "first_fetched_at"]


def rows(df, columns=None):
    return sorted((tuple(r) for r in df.select(columns or df.columns).collect()), key=repr)


@pytest.fixture
def folder() -> str:
    return tempfile.mkdtemp(prefix="flowcase-test-") + "/fetches"


def test_a_rerun_reads_new_files_only_and_equals_a_full_run(spark, sf0001, folder):
    fetches = read_table(spark, sf0001, "issue_fetches")
    fetches.where("fetch_id % 3 > 0").write.parquet(folder)
    store = IssueStore(spark, folder + "-store")
    first = store.update(folder)
    assert store.update(folder) == first
    fetches.where("fetch_id % 3 = 0").write.mode("append").parquet(folder)
    second = store.update(folder)
    assert second.number == 2
    assert second.folders["files"][0] == first.folders["files"][0] and len(second.folders["files"]) == 2
    added = spark.read.parquet(second.folders["files"][1]).count()
    assert 0 < added < store.read("files", second).count()
    assert rows(store.read(ISSUES, second), ISSUE_COLUMNS) == rows(current_issues(fetches), ISSUE_COLUMNS)
    assert rows(store.quarantine(second)) == rows(quarantine(fetches))
    assert rows(store.read(ISSUES, first), ["issue_key"])  # earlier readers keep their version


def test_only_whole_json_objects_are_valid(spark):
    # Texts made up for the test, most of them broken on purpose.
    valid = ['{}', ' {"a": 1}\n', '{"a": {"b": [1, {}]}, "": "x"}', '{"a": "😀"}']
    broken = ['{"a": 1},0]', '{"a": 1}]', '{},{}', '{} x', '{"a": 1', "{'a': 1}", '{"a": NaN}', '[{}]', 'null', 'null,{}', '5', '', None]
    texts = spark.createDataFrame([(t,) for t in valid + broken], "fields string")
    assert [r.fields for r in texts.where(is_json_object()).collect()] == valid


def test_a_replaced_file_starts_anew(spark, folder):
    def fetched(key: str, times: int):
        one = spark.range(times).select(
            F.col("id").alias("fetch_id"), F.lit(key).alias("issue_key"), F.lit(0).cast("timestamp").alias("fetched_at"), F.lit("{}").alias("fields")
        )
        one.write.mode("overwrite").parquet(folder)

    store = IssueStore(spark, folder + "-store")
    fetched("A-1", 2)
    assert rows(store.read(ISSUES, store.update(folder)), ["issue_key", "fetch_id", "n_fetches"]) == [("A-1", 1, 2)]
    fetched("A-2", 3)
    assert rows(store.read(ISSUES, store.update(folder)), ["issue_key", "fetch_id", "n_fetches"]) == [("A-2", 2, 3)]


def test_a_payload_is_parsed_once_for_all_its_members(spark):
    issue = spark.createDataFrame([('{"summary": "A", "issuetype": {"name": "Test"}}',)], "fields string")
    parsed = with_members(issue)
    assert parsed.select("members.summary", "members.type_name", "members.status").first() == ("A", "Test", None)
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)
    assert plan.count("from_json") == 2  # the payload and the issue type


@pytest.mark.parametrize("report", [R.execution_report, R.deployment_log])
def test_linked_issues_are_looked_up_without_moving_the_issue_table(spark, sf0001, folder, report):
    store = IssueStore(spark, folder + "-store")
    issues = store.read(ISSUES, store.update(f"{sf0001}/issue_fetches.parquet"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send around
    try:
        plan = report(issues)._jdf.queryExecution().executedPlan()
        text = plan.toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Bucketed: true" in text
    # The links are dealt by the key they point at; no other exchange is left on the way to the lookup.
    assert text.count("Exchange hashpartitioning") <= 2
