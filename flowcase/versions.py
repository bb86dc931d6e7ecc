"""Tables that several runs and writers change, kept as numbered versions.

A version is a small document that names the Parquet folders of each table.
Folders are never changed once written, so a reader keeps what it reads, and a
version can share the folders of the one before.  A writer computes its change
from the latest version, writes the new folders and then claims the next
number.  Only one writer can claim a number.  The other computes its change
again, now from the version it has met, so neither change is lost.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Version:
    """One published state: its number, 0 before the first, and the folders of each table."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)


@dataclass
class Change:
    """Tables to write anew, and rows to add to tables."""

    replace: dict[str, DataFrame] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)


class VersionedTables:
    """The tables under ``folder``, which all writers and readers must be able to reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def versions(self) -> list[Version]:
        """All published versions, oldest first."""
        try:
            documents = self.spark.read.text(f"{self.folder}/versions", wholetext=True, pathGlobFilter="*.json").collect()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return sorted((Version(**json.loads(d.value)) for d in documents), key=lambda v: v.number)

    def latest(self) -> Version:
        return max(self.versions(), key=lambda v: v.number, default=Version())

    def read(self, name: str, version: Version | None = None) -> DataFrame | None:
        """A table as of a version, by default the latest; none if the version has no such table."""
        folders = (version or self.latest()).folders.get(name)
        return self.spark.read.parquet(*folders) if folders else None

    def publish(self, change: Callable[[Version], Change]) -> Version:
        """Write what ``change`` makes of the latest version as the next one.

        ``change`` runs again if another writer publishes first, so it must
        depend on nothing but the version it is given and its own fixed input.
        """
        while True:
            base = self.latest()
            wanted = change(base)
            folders = dict(base.folders)
            for name, rows in wanted.replace.items():
                folders[name] = [self._write(name, rows)]
            for name, rows in wanted.append.items():
                folders[name] = [*folders.get(name, []), self._write(name, rows)]
            version = Version(base.number + 1, folders)
            if self._claim(version):
                return version

    def _write(self, name: str, rows: DataFrame) -> str:
        path = f"{self.folder}/data/{name}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        return path

    def _claim(self, version: Version) -> bool:
        """Put the version's document under its number, whole and only if the number is free."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        target = hadoop.Path(f"{self.folder}/versions/{version.number:08d}.json")
        draft = hadoop.Path(f"{self.folder}/drafts/{uuid.uuid4().hex}")
        files = target.getFileSystem(self.spark._jsc.hadoopConfiguration())
        files.mkdirs(target.getParent())
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps({"number": version.number, "folders": version.folders}).encode()))
        stream.close()
        if files.getScheme() != "file":
            return files.rename(draft, target)  # fails if the target exists
        try:  # a local rename would replace the target, a link does not
            os.link(draft.toUri().getPath(), target.toUri().getPath())
        except FileExistsError:
            return False
        return True

