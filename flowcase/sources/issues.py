"""Landing tracker fetches: validation, quarantine and the current issue per key.

A fetch row is one issue as a search page or a linked-issue fetch returned it.
Rows may repeat, arrive late or carry truncated JSON.  The current issue of a
key is its valid fetch with the greatest ``fetched_at``, ties broken by the
greatest ``fetch_id``; that choice is an associative ``max_by`` so the result
does not depend on how the input is split or ordered, and Spark aggregates it
partially on the map side before the shuffle on ``issue_key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.functions.issue import is_json_object, with_members

INVALID_JSON = "invalid_json"


def flag_valid(fetches: DataFrame) -> DataFrame:
    """Add ``valid``: the ``fields`` text parses as a JSON object."""
    return fetches.withColumn("valid", is_json_object("fields"))


def valid_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.where(is_json_object("fields"))


def current_issues(fetches: DataFrame) -> DataFrame:
    """One row per issue key with at least one valid fetch.

    Columns: issue_key, fetch_id, fetched_at, fields (winner's text unchanged),
    n_fetches (valid fetches of the key, repeats included), first_fetched_at.
    """
    order = F.struct("fetched_at", "fetch_id")
    return (
        valid_fetches(fetches.select("issue_key", "fetch_id", "fetched_at", "fields"))
        .groupBy("issue_key")
        .agg(
            F.max_by(F.struct("fetch_id", "fetched_at", "fields"), order).alias("w"),
            F.count(F.lit(1)).cast("int").alias("n_fetches"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
        .select(
            "issue_key",
            F.col("w.fetch_id").alias("fetch_id"),
            F.col("w.fetched_at").alias("fetched_at"),
            F.col("w.fields").alias("fields"),
            "n_fetches",
            "first_fetched_at",
        )
    )


def current_members(fetches: DataFrame) -> DataFrame:
    """Current issues with their members: the common start of every report."""
    return with_members(current_issues(fetches).select("issue_key", "fetch_id", "fetched_at", "fields"))


def quarantine(fetches: DataFrame) -> DataFrame:
    """Fetches whose payload is not a JSON object, with whether a valid fetch caught up.

    ``later_valid`` is true when the same key has a valid fetch with a greater
    or equal ``fetched_at``: the greatest valid ``fetched_at`` per key is an
    aggregate joined back, never a pairwise comparison.
    """
    flagged = flag_valid(fetches.select("fetch_id", "issue_key", "fetched_at", "fields")).drop("fields")
    latest_valid = (
        flagged.where("valid").groupBy("issue_key").agg(F.max("fetched_at").alias("latest_valid_at"))
    )
    bad = flagged.where(~F.col("valid"))
    return bad.join(latest_valid, "issue_key", "left").select(
        "fetch_id",
        "issue_key",
        "fetched_at",
        F.lit(INVALID_JSON).alias("reason"),
        F.coalesce(F.col("latest_valid_at") >= F.col("fetched_at"), F.lit(False)).alias("later_valid"),
    )

