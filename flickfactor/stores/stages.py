"""Checkpoint completed stages so that a long-running job can resume after an interruption."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from flickfactor.stores.journal import VersionLog


class StageRunner:
    """Runs each named stage once. A stage is complete only when its result has been committed.

    ``run_id`` identifies the inputs and settings. Checkpoints written under a different id are ignored.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self._journal = VersionLog(spark, root)
        self._run_id = run_id
        latest_entry = self._journal.entry()
        self._finished = (
            latest_entry["finished"] if latest_entry.get("run_id") == run_id else {}
        )

    def value(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return the stage's JSON-serializable result, computing and checkpointing it if needed."""
        if name not in self._finished:
            result = compute()
            self._finished = {**self._finished, name: result}
            self._journal.record(
                self._journal.version + 1,
                {"run_id": self._run_id, "finished": self._finished},
            )
        return self._finished[name]

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's DataFrame, computing and checkpointing it if needed."""

        def compute_and_write() -> dict:
            df = compute()
            return {
                "folder": self._journal.write(df, name),
                "schema": df.schema.jsonValue(),
            }

        metadata = self.value(name, compute_and_write)
        return self._journal.read(
            [metadata["folder"]], StructType.fromJson(metadata["schema"])
        )


def fingerprint(df: DataFrame) -> str:
    """Return a short, order-independent fingerprint that changes when the distinct rows change."""
    n_rows, digest = df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first()
    return f"{n_rows}:{digest}"


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint the files at ``path`` by name, size and modification time, without reading their contents."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return fingerprint(files.select("path", "length", "modificationTime"))
