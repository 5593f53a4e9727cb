"""Test helpers for building small tables, running DuckDB queries, and comparing results."""

import io
import itertools
import math
import os
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flickfactor import limits
from flickfactor.sources import schemas
from flickfactor.stores.journal import VersionLog

# These limits let a few hundred rows exercise the large-scale code paths: salted joins, frequent terms, cells and shards.
TINY_LIMITS = {
    limits.MAX_BROADCAST_BYTES.key: 0,
    limits.MAX_ROWS_PER_KEY.key: 40,
    limits.PAIRS_PER_TASK.key: 20_000,
    limits.MAX_RARE_TERM_MOVIES.key: 4,
    limits.MAX_MOVIES_PER_USER.key: 20,
    limits.COPIES_PER_GROUP.key: 12,
    limits.MAX_BROADCAST_VECTORS.key: 16,
    limits.VECTORS_PER_BLOCK.key: 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_output_capture_lock = threading.Lock()


def sample_data_dir(scale: str) -> str:
    """Return the directory of generated tables for a scale factor such as 'sf0.001'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def configured(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped(
    before_record: int | None = None, after_record: int | None = None
) -> Iterator[None]:
    """Inject a failure just before or just after the block's n-th version commit, counted across all stores."""
    original_record = VersionLog.record
    counter = itertools.count(1)

    def record_with_failure(*args) -> None:
        call_number = next(counter)
        if call_number != before_record:
            original_record(*args)
        if call_number in (before_record, after_record):
            raise RuntimeError("stopped by the test")

    with mock.patch.object(VersionLog, "record", record_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the source tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with _output_capture_lock, redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within `tolerance`."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, column types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert [_type_name(dtype) for dtype in actual.schema.types] == [
        _type_name(dtype) for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def _type_name(column_type: pa.DataType) -> str:
    return (
        f"list of {column_type.value_type}"
        if pa.types.is_list(column_type)
        else str(column_type)
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 5) for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    return actual == expected
