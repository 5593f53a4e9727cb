"""Intermediate tables stored in the cluster's shared checkpoint directory.

Results that are read more than once or have a long lineage are materialized there as Parquet. Unlike cached data, they
survive executor loss and give downstream steps column pruning and accurate size statistics.
"""

import posixpath
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flickfactor.functions.sizes import row_bytes
from flickfactor.session import is_local_mode
from flickfactor.sources.files import Location, ManagedFolder, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_BYTES_METRIC = "_bytes"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], ManagedFolder] = {}
# Metrics observed while writing each table, keyed by parent directory name and then by table directory name.
_observations: dict[str, dict[str, Observation]] = {}
_scope_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)
# Per session: the reference count of active short_lived_shuffles blocks and the original config value to restore.
_cleanups: dict[SparkSession, tuple[int, str]] = {}
_cleanups_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the application or the enclosing :func:`scratch_scope` exits."""
    return posixpath.join(_current_folder(spark).uri, unique_name(label))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit, so they do not accumulate in loops and streaming queries."""
    scope_dir = ManagedFolder(_current_folder(spark), "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _observations.pop(posixpath.basename(scope_dir.uri), None)
        scope_dir.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. Otherwise, loops accumulate files until garbage collection."""
    with _cleanups_lock:
        ref_count, original_value = _cleanups.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP),
        )
        _cleanups[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanups_lock:
            ref_count, original_value = _cleanups.pop(spark)
            if ref_count > 1:
                _cleanups[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it."""
    return _write_scratch_table(df, label, {})[0]


def materialize_observed(
    df: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return global aggregates observed during the write."""
    table, observation = _write_scratch_table(df, label, aggregates)
    return table, {
        name: value for name, value in observation.get.items() if name in aggregates
    }


def materialize_counted(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    table, metrics = materialize_observed(df, label, n=count("*"))
    return table, metrics["n"]


def recorded_bytes(df: DataFrame) -> int | None:
    """Return the uncompressed size of the scratch tables ``df`` reads, or None if it reads other files or no files."""
    table_dirs = {tuple(file.split("/")[-3:-1]) for file in df.inputFiles()}
    observations = [
        _observations.get(parent, {}).get(name) for parent, name in table_dirs
    ]
    if not observations or None in observations:
        return None
    return sum(observation.get[_BYTES_METRIC] or 0 for observation in observations)


def _write_scratch_table(
    df: DataFrame, label: str, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    path = scratch_path(df.sparkSession, label)
    observation = Observation()
    aggregates = {**aggregates, _BYTES_METRIC: F.sum(row_bytes(df.schema))}
    df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    ).write.parquet(path)
    parent, name = path.split("/")[-2:]
    _observations.setdefault(parent, {})[name] = observation
    return df.sparkSession.read.schema(df.schema).parquet(path), observation


def _current_folder(spark: SparkSession) -> ManagedFolder:
    return _scope_folder.get() or _run_folder(spark)


def _run_folder(spark: SparkSession) -> ManagedFolder:
    root = get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _run_folders:
        _run_folders[key] = ManagedFolder(Location(spark, root), "flickfactor")
        _run_folders[key].remove_at_exit()
    return _run_folders[key]
