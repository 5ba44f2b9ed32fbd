"""Tables kept as numbered folders that are never changed once written.

A file store without transactions can lose rows when files are replaced in
place.  Here every write goes to a new folder, which counts only once Spark
has marked it complete, so a run that stops halfway leaves the table as it
was and can simply be repeated.  A ``whole`` folder holds everything up to its
number; ``part`` folders add to the one before them.

Folders that a later ``whole`` one covers are no longer read and may be
deleted by whoever looks after the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# Parts that are read together before they are worth folding into one.
FOLD_AFTER = 16


class FolderTable:
    """The folders of one table under ``path``.

    ``schema`` is needed if a write may hold no rows and is partitioned, as
    Spark then leaves no file to take it from.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.schema = schema
        self.path = path.rstrip("/")

    def _complete(self) -> list[tuple[int, str, str]]:
        """Number, kind and path of every complete folder; a missing table has none."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.path)
        store = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not store.exists(root):
            return []
        found = []
        for status in store.listStatus(root):
            kind, _, rest = status.getPath().getName().partition("-")
            if kind in ("part", "whole") and store.exists(hadoop.Path(status.getPath(), "_SUCCESS")):
                found.append((int(rest.partition("-")[0]), kind, f"{self.path}/{status.getPath().getName()}"))
        return sorted(found)

    def current(self, before: int | None = None) -> list[str]:
        """The folders to read: the last whole one and one part for each number after it.

        ``before`` leaves out that number and later ones.
        """
        folders = [f for f in self._complete() if before is None or f[0] < before]
        start = max((f for f in folders if f[1] == "whole"), default=None)
        parts = {number: path for number, kind, path in folders if kind == "part" and (not start or number > start[0])}
        return ([start[2]] if start else []) + [parts[n] for n in sorted(parts)]

    def last_number(self) -> int:
        return max((f[0] for f in self._complete()), default=-1)

    def new_folder(self, kind: str, number: int | None = None) -> str:
        """A path for the next write; repeated writes of one number never share a folder."""
        number = self.last_number() + 1 if number is None else number
        return f"{self.path}/{kind}-{number:012d}-{uuid.uuid4().hex[:8]}"

    def read(self, before: int | None = None) -> DataFrame | None:
        """All rows of the current folders, or None for a table without any."""
        folders = self.current(before)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        # One read each: partition folders of several roots can't be read together.
        return reduce(DataFrame.unionByName, map(reader.parquet, folders)) if folders else None

    def latest(self) -> str:
        """The newest complete folder.  Raises for a table without any."""
        folders = self._complete()
        if not folders:
            raise FileNotFoundError(f"nothing complete under {self.path}")
        return folders[-1][2]

    def write(self, rows: DataFrame, kind: str, number: int | None = None, partition_by: str | None = None) -> None:
        writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
        writer.parquet(self.new_folder(kind, number))

    def fold(self, merge: Callable[[DataFrame], DataFrame], partition_by: str | None = None) -> None:
        """Write ``merge`` of all rows as one whole folder once there are many parts."""
        if len(self.current()) > FOLD_AFTER:
            self.write(merge(self.read()), "whole", self.last_number(), partition_by)
