"""The current issues of a tracker, kept up to date from files of fetches.

Only files that the store has not seen are read.  Each payload in them is
checked once, in a pass that keeps nothing but keys and times; the newest
fetch per issue is chosen from those narrow rows and the stored ones.  The
payloads of the winners are then parsed and written, in buckets by issue key,
so that joins on the key need not move them again.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.buckets import read_buckets, write_buckets
from flowcase.functions.issue import MEMBERS, is_json_object, with_members
from flowcase.session import land
from flowcase.sources.issues import INVALID_JSON
from flowcase.versions import Change, Version, VersionedTables

ISSUES, BAD_FETCHES, FILES = "issues", "bad_fetches", "files"

# Input bytes for each bucket.
BUCKET_BYTES = 64 << 20

COLUMNS = ["issue_key", "fetch_id", "fetched_at", "fields", "n_fetches", "first_fetched_at", "source", MEMBERS]


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length, changed`` of the Parquet files under ``folder``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "length", F.unix_micros("modificationTime").alias("changed"))


class IssueStore(VersionedTables):
    """Current issues, unreadable fetches and the files that both come from."""

    buckets = 1

    def update(self, folder: str) -> Version:
        """Merge the fetches of new files under ``folder``; files that changed or went make a store from all of them."""
        base = self.latest()
        found = {tuple(r) for r in listed_files(self.spark, folder).collect()}
        if found == self._known(base):
            return base
        size = sum(length for _, length, _ in found)
        self.buckets = max(self.spark.sparkContext.defaultParallelism, math.ceil(size / BUCKET_BYTES))
        return self.publish(lambda version: self._merged(version, found))

    def _known(self, version: Version) -> set[tuple]:
        files = self.read(FILES, version)
        return set() if files is None else {tuple(r) for r in files.collect()}

    def _merged(self, base: Version, found: set[tuple]) -> Change:
        known = self._known(base)
        goes_on = bool(known) and known <= found
        fresh = sorted(found - known if goes_on else found)
        # A row's place tells equal fetches apart.
        rows = self.spark.read.parquet(*[path for path, _, _ in fresh]).select(
            "issue_key", "fetch_id", "fetched_at", "fields", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("source")
        )
        checked = land(rows.withColumn("valid", is_json_object("fields")).drop("fields"), "checked_fetches")
        entries = checked.where("valid").withColumns({"n": F.lit(1), "first": F.col("fetched_at")}).drop("valid")
        stored = self.read(ISSUES, base) if goes_on else None
        if stored is not None:
            entries = entries.unionByName(stored.select(
                "issue_key", "fetch_id", "fetched_at", "source", F.col("n_fetches").alias("n"), F.col("first_fetched_at").alias("first")
            ))
        newest = entries.groupBy("issue_key").agg(
            F.max(F.struct("fetched_at", "fetch_id", "source")).getField("source").alias("source"),
            F.sum("n").cast("int").alias("n_fetches"), F.min("first").alias("first_fetched_at"),
        )
        newest = land(newest, "newest_fetches")
        winners = rows.join(newest, ["issue_key", "source"]).repartition(self.buckets, "issue_key")
        issues = with_members(winners).select(COLUMNS)
        if stored is not None:
            kept = stored.drop("n_fetches", "first_fetched_at").join(newest, ["issue_key", "source"])
            issues = issues.unionByName(kept.select(COLUMNS)).repartition(self.buckets, "issue_key")
        bad = {BAD_FETCHES: checked.where("not valid").select("fetch_id", "issue_key", "fetched_at")}
        columns = zip(("path", "length", "changed"), zip(*fresh, strict=True), strict=True)
        files = {FILES: self.spark.createDataFrame(pa.table({name: list(values) for name, values in columns}))}
        return Change({ISSUES: issues}, bad | files) if goes_on else Change({ISSUES: issues} | bad | files)

    def _write(self, name: str, rows: DataFrame) -> str:
        if name != ISSUES:
            return super()._write(name, rows)
        return write_buckets(rows, f"{self.folder}/data/{name}", "issue_key", self.buckets)

    def read(self, name: str, version: Version | None = None) -> DataFrame | None:
        if name != ISSUES:
            return super().read(name, version)
        folders = (version or self.latest()).folders.get(name)
        return read_buckets(self.spark, folders[0], "issue_key") if folders else None

    def quarantine(self, version: Version) -> DataFrame:
        """Fetches without a JSON object, each with whether a valid fetch of its issue is as new."""
        latest = self.read(ISSUES, version).select("issue_key", F.col("fetched_at").alias("latest_at"))
        return self.read(BAD_FETCHES, version).join(latest, "issue_key", "left").select(
            "fetch_id", "issue_key", "fetched_at", F.lit(INVALID_JSON).alias("reason"),
            F.coalesce(F.col("latest_at") >= F.col("fetched_at"), F.lit(False)).alias("later_valid"),
        )
