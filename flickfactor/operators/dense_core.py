"""K-core filtering: the largest subset of ratings in which every user and movie meets a minimum rating count."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, least

from flickfactor import limits
from flickfactor.functions.ratings import RATING_KEY_COLUMNS
from flickfactor.operators.joins import join_lookup, join_lookups
from flickfactor.sources.scratch import materialize, materialize_observed

_COUNT_COLUMNS = {"user_id": "n_user_ratings", "movie_id": "n_movie_ratings"}


def compute_k_core(ratings: DataFrame, min_ratings: int = 20) -> DataFrame:
    """Return the k-core of the cleaned ratings, with ``n_user_ratings`` and ``n_movie_ratings`` counted within it.

    Each pass drops the ratings of ids with fewer than ``min_ratings``. One removal can cascade through many ids near
    the threshold, so each task propagates removals within its partition during the same pass.
    """
    is_below_min = least(*_COUNT_COLUMNS.values()) < min_ratings
    is_at_risk = least(*_COUNT_COLUMNS.values()) < min_ratings + max(
        min_ratings // 2, 1
    )
    while True:
        counts = {
            key: materialize(
                ratings.groupBy(key).count().toDF(key, count_col), "counts"
            )
            for key, count_col in _COUNT_COLUMNS.items()
        }
        metric_exprs = {
            "n_short": count_if(is_below_min),
            "n_fragile": count_if(is_at_risk),
        }
        with_counts, metrics = materialize_observed(
            join_lookups(ratings, counts), "core", **metric_exprs
        )
        if not metrics["n_short"]:
            return with_counts.select(*ratings.columns, *_COUNT_COLUMNS.values())
        at_risk = with_counts.filter(is_at_risk).select(
            *RATING_KEY_COLUMNS, *_COUNT_COLUMNS.values()
        )
        partitioned = at_risk.repartition(
            math.ceil(metrics["n_fragile"] / limits.MAX_ROWS_PER_KEY.of(ratings)),
            *RATING_KEY_COLUMNS,
        )
        pruned = partitioned.mapInArrow(
            partial(_find_pruned_ratings, min_ratings=min_ratings),
            "user_id bigint, movie_id bigint",
        )
        ratings = join_lookup(
            with_counts, materialize(pruned, "lost"), RATING_KEY_COLUMNS, "left_anti"
        ).select(*ratings.columns)


def _find_pruned_ratings(
    batches: Iterator[pa.RecordBatch], min_ratings: int
) -> Iterator[pa.RecordBatch]:
    """Yield the keys of ratings in one partition that must be pruned even if all ratings outside it are kept."""
    if not (batches := list(batches)):
        return
    partition = pa.concat_batches(batches)
    sides = [
        (
            np.unique(partition[key], return_inverse=True)[1],
            np.asarray(partition[count_col]),
        )
        for key, count_col in _COUNT_COLUMNS.items()
    ]
    is_pruned = np.zeros(len(partition), bool)
    n_pruned = -1
    while n_pruned < (n_pruned := is_pruned.sum()):
        for ids, counts in sides:
            is_pruned |= (
                counts - np.bincount(ids[is_pruned], minlength=len(ids))[ids]
                < min_ratings
            )
    yield partition.select(list(RATING_KEY_COLUMNS)).filter(is_pruned)
