"""Small helpers for assembling reports from aggregates."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row with all of their columns."""
    unioned = union_by_name(aggregates)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def explode_literals(values: Iterable) -> Column:
    """Return a generator column that explodes a short list of literals into one row per value."""
    return explode(lit(list(values)))


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns, preserving their names."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def fill_missing_keys(
    counts: DataFrame, key: str, expected_keys: Sequence
) -> DataFrame:
    """Add a row of zeros for each expected key that is missing from ``counts``."""
    zeros = counts.sparkSession.range(1, numPartitions=1).select(
        explode_literals(expected_keys).alias(key),
        *(lit(0).alias(name) for name in counts.columns if name != key)
    )
    return sum_by(counts.unionByName(zeros), [key])


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow so that reading it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def bigint_lit(value: int | None) -> Column:
    """Return ``value`` as a bigint literal column."""
    return lit(value).cast("long")


def double_lit(value: float | None) -> Column:
    """Return ``value`` as a literal column, typed as double even when null."""
    return lit(value).cast("double")
