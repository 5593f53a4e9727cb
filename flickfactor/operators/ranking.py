"""Skew-resistant ranking and running totals that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from flickfactor.functions.numeric import round_score
from flickfactor.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def score_desc_order(score_col: str, tie_break_col: str) -> SortOrder:
    """Return the standard sort order: score descending (rounded to nine decimals), then id ascending."""
    return [round_score(col(score_col)).desc(), tie_break_col]


def top_k(rows: DataFrame, by: Sequence[str], order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def with_running_total(
    rows: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the inclusive running total of the integer ``amount`` within each group.

    A plain window would sort each group in one task. Instead, rows are range-partitioned, running totals are computed
    within each partition, and a group that spans partitions is offset by its total from the preceding ones.
    """
    partitioned = rows.repartitionByRange(*by, *order).withColumns(
        {
            "_group": struct(*by) if by else lit(0),
            "_slice": spark_partition_id(),
            "_amount": amount,
        }
    )
    partitioned = materialize(partitioned, "slices")
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            "_group", "_slice", F.sum("_amount").over(offset_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    local_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a partition's first group can have an offset, so the broadcast has at most one row per partition.
    return (
        partitioned.join(broadcast(offsets), ["_group", "_slice"], "left")
        .withColumn(
            output_col,
            F.sum("_amount").over(local_window) + coalesce("_carried", lit(0)),
        )
        .select(*rows.columns, output_col)
    )


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group, at any group size. If ``by`` is empty, number rows globally."""
    return with_running_total(rows, by, order, lit(1), output_col)


def assign_global_top_k(
    users: DataFrame, movies: DataFrame, order: SortOrder, k: int
) -> DataFrame:
    """Pair every row of ``users`` with the top ``k`` ``movies`` and their ``rank`` by exploding an array literal."""
    top_movies = movies.orderBy(*order).take(k)
    entries = array(
        *(
            struct(lit(rank), *map(lit, movie))
            for rank, movie in enumerate(top_movies, 1)
        )
    )
    entry_type = StructType(
        [StructField("rank", IntegerType()), *movies.schema.toNullable()]
    )
    return users.select("*", inline(entries.cast(ArrayType(entry_type))))
