"""The current state per issue, maintained from tracker fetches that arrive as a stream.

Fetches arrive in any order and batch split, late and repeated.  A streaming
aggregation keyed by ``issue_key`` keeps, in the fault-tolerant state store,
the fetch with the greatest ``(fetched_at, fetch_id)`` and the number of valid
fetches; ``max_by`` and ``count`` are order-independent, so a late fetch never
replaces a newer one and a repeated row only raises the count.

Each micro-batch's updated keys are appended to a change log partitioned by
batch id.  A batch that is re-run after a failure rewrites its own partition,
and the checkpoint's offset and commit logs make a restart resume after the
last committed batch, so no row is lost or counted twice.  The current table
is the latest change-log row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.functions.issue import is_json_object

FETCH_SCHEMA = "fetch_id bigint, issue_key string, page_start int, fetched_at timestamp, fields string"
STATE_COLUMNS = ["issue_key", "fetch_id", "fetched_at", "fields", "n_fetches"]


def state_updates(fetches: DataFrame) -> DataFrame:
    """Per key: the newest valid fetch and the count of valid fetches (works on streams and batches)."""
    valid = fetches.where(is_json_object("fields"))
    return valid.groupBy("issue_key").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "fields"), F.struct("fetched_at", "fetch_id")).alias("w"),
        F.count(F.lit(1)).cast("int").alias("n_fetches"),
    ).select("issue_key", "w.fetch_id", "w.fetched_at", "w.fields", "n_fetches")


def _append_batch(changelog: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .parquet(f"{changelog}/batch_id={batch_id}")
        )

    return write


def run_issue_state(
    spark: SparkSession,
    source: str,
    changelog: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every fetch file available under ``source`` and stop (``availableNow``).

    Re-running with the same ``checkpoint`` picks up only files that arrived
    since the last committed batch.
    """
    reader = spark.readStream.schema(FETCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = state_updates(reader.parquet(source))
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(_append_batch(changelog))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_state(spark: SparkSession, changelog: str) -> DataFrame:
    """The latest change-log row per key: the state after every committed batch."""
    log = spark.read.parquet(changelog)
    return log.groupBy("issue_key").agg(
        F.max_by(F.struct(*STATE_COLUMNS[1:]), F.col("batch_id")).alias("s")
    ).select("issue_key", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]])
