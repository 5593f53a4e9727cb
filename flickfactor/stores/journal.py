"""Atomic commits to a directory of Parquet data, without a table format.

Data is written to a uniquely named directory. It becomes visible only once a small, atomically created log entry
references it. Nothing is overwritten, so every earlier version stays readable after a crash at any point.
"""

import bisect
import json
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flickfactor.sources.files import Location, unique_name


class VersionLog:
    """Commit log for one stored object, with versions numbered from 1. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._known_version = 0

    @property
    def version(self) -> int:
        """The latest version, or 0 if none. Uses exponential search, as a stream writes too many entries to list."""
        lower_bound, step = self._known_version, 1
        while self._entry_file(lower_bound + step).exists():
            lower_bound, step = lower_bound + step, 2 * step
        candidates = range(lower_bound + 1, lower_bound + step)
        self._known_version = lower_bound + bisect.bisect_left(
            candidates, True, key=lambda n: not self._entry_file(n).exists()
        )
        return self._known_version

    def entry(self, version: int | None = None) -> dict:
        """Return the log entry for a version, by default the latest. The entry for version 0 is empty."""
        version = self.version if version is None else version
        return json.loads(self._entry_file(version).read_text()) if version else {}

    def record(self, version: int, entry: dict) -> None:
        """Commit the next version. Fails if another writer has already committed it."""
        self._entry_file(version).create_with_text(json.dumps(entry, indent=1))

    def write(self, df: DataFrame, label: str) -> str:
        """Write data for an uncommitted version and return the directory to reference in its log entry."""
        directory = posixpath.join("data", unique_name(label))
        df.write.parquet(posixpath.join(self.root, directory))
        return directory

    def read(self, directories: Sequence[str], schema: str | StructType) -> DataFrame:
        """Read the data in directories returned by :meth:`write`."""
        if not directories:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(posixpath.join(self.root, directory) for directory in directories)
        )

    def size_of(self, directory: str) -> int:
        """Return the size in bytes of a directory returned by :meth:`write`."""
        return Location(self.spark, posixpath.join(self.root, directory)).size()

    def _entry_file(self, version: int) -> Location:
        return Location(
            self.spark, posixpath.join(self.root, "versions", f"{version:010d}.json")
        )
