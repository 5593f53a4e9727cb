"""Prediction error and ranking metrics for any recommender's output.

Predictions have ``rating`` and ``prediction`` columns. Recommendations are rows of (user_id, rank, movie_id), and
relevant pairs are rows of (user_id, movie_id); both must be free of duplicates.
"""

import itertools
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    inline,
    least,
    length,
    lit,
    log2,
    size,
    sort_array,
    struct,
    when,
)

from flickfactor.functions.numeric import safe_divide, root_mean_square
from flickfactor.functions.ratings import RATING_KEY_COLUMNS, is_liked
from flickfactor.operators.frames import (
    explode_literals,
    combine_aggregates,
    union_by_name,
    fill_missing_keys,
)
from flickfactor.operators.joins import (
    broadcast_if_small,
    join_few_movies,
    join_lookup,
    join_lookups,
)
from flickfactor.operators.model import FactorModel
from flickfactor.sources.scratch import materialize, materialize_observed

COLD_START_SEGMENTS = ("warm", "new_user", "new_movie", "both_new")

# Performance chart bars as (chart, label, position, metric column, axis maximum).
CHART_BARS = (
    ("ranking", "Precision", 1, "precision", 1),
    ("ranking", "Recall", 2, "recall", 1),
    ("ranking", "F1 Score", 3, "f1", 1),
    ("error", "RMSE", 1, "rmse", None),
)


def prediction_error() -> Column:
    """Return the signed error, ``prediction - rating``."""
    return col("prediction") - col("rating")


def compute_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with ``n_scored`` and ``rmse``. RMSE is null if there are no predictions."""
    return predictions.agg(
        count("prediction").alias("n_scored"),
        root_mean_square(prediction_error()).alias("rmse"),
    )


def find_hits(recs: DataFrame, relevant: DataFrame) -> DataFrame:
    """Return the recommendations that match a relevant pair."""
    return join_few_movies(recs, relevant, RATING_KEY_COLUMNS, "left_semi").select(
        *recs.columns
    )


def with_precision_recall_f1(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1, computed from ``n_recommended``, ``n_relevant`` and ``hits``."""
    n_hits = col("hits")
    n_recommended = col("n_recommended")
    n_relevant = col("n_relevant")
    return counts.withColumns(
        {
            "precision": safe_divide(n_hits, n_recommended),
            "recall": safe_divide(n_hits, n_relevant),
            "f1": safe_divide(2 * n_hits, n_recommended + n_relevant),
        }
    )


def compute_ranking_metrics(recs: DataFrame, relevant: DataFrame) -> DataFrame:
    """Return one row of counts and micro-averaged precision, recall and F1.

    ``n_movies`` is the number of distinct movies recommended.
    """
    counts = _build_pair_outcomes(recs, relevant).agg(
        count("rank").alias("n_recommended"),
        count("relevant").alias("n_relevant"),
        count_distinct(when(col("rank").isNotNull(), col("movie_id"))).alias(
            "n_movies"
        ),
        count_if(_is_hit()).alias("hits"),
    )
    return with_precision_recall_f1(counts)


def compare_recommenders(
    recs_by_name: Mapping[str, DataFrame], relevant: DataFrame, label: str
) -> DataFrame:
    """Run :func:`compute_ranking_metrics` for each recommender, with its name in the column ``label``."""
    metric_dfs = (
        compute_ranking_metrics(recs, relevant).select(lit(name).alias(label), "*")
        for name, recs in recs_by_name.items()
    )
    return union_by_name(metric_dfs)


def evaluate(predictions: DataFrame, recs: DataFrame, relevant: DataFrame) -> DataFrame:
    """Combine :func:`compute_rmse` and :func:`compute_ranking_metrics` into one row."""
    metrics = combine_aggregates(
        compute_rmse(predictions), compute_ranking_metrics(recs, relevant)
    )
    return metrics.select(
        "n_scored",
        "n_recommended",
        "n_relevant",
        "hits",
        "rmse",
        "precision",
        "recall",
        "f1",
    )


def compute_metrics_per_user(
    recs: DataFrame, relevant: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute hits, precision and recall per user, including ``users`` with no recommendations."""
    recs = materialize(recs.select(*RATING_KEY_COLUMNS, "rank"), "entries")
    hits = join_few_movies(
        recs.dropna(subset=["rank"]),
        relevant.select(*RATING_KEY_COLUMNS),
        RATING_KEY_COLUMNS,
        is_stored=True,
    )
    # collect_list makes Spark sort all its input, so collect only the hits and count the other rows separately.
    hit_movies = hits.groupBy("user_id").agg(
        sort_array(collect_list("movie_id")).alias("hit_movies")
    )
    per_user = (
        union_by_name(
            [
                recs,
                relevant.select("user_id", lit(True).alias("relevant")),
                users.select("user_id"),
            ]
        )
        .groupBy("user_id")
        .agg(
            count("rank").alias("n_recommended"), count("relevant").alias("n_relevant")
        )
        .join(
            broadcast_if_small(materialize(hit_movies, "hit-movies")), "user_id", "left"
        )
        .withColumn("hit_movies", coalesce("hit_movies", array()))
    )
    n_hits = size("hit_movies")
    return per_user.withColumns(
        {
            "precision": safe_divide(n_hits, col("n_recommended")),
            "recall": safe_divide(n_hits, col("n_relevant")),
        }
    )


def compute_metrics_at_k(recs: DataFrame, relevant: DataFrame, max_k: int) -> DataFrame:
    """Compute precision, recall, F1 and NDCG at each cutoff ``k`` from 1 to ``max_k``.

    A hit's contribution to NDCG depends only on its rank and its user's relevant movie count, capped at ``max_k``.
    Rows are pre-aggregated to those few combinations before being exploded over the cutoffs.
    """
    depth = least(count("*"), lit(max_k)).cast("int").alias("depth")
    users = relevant.groupBy("user_id").agg(count("*").alias("n_relevant"), depth)
    users = materialize(users, "depths")
    relevant_with_depth = materialize(
        join_lookup(relevant, users.select("user_id", "depth"), "user_id"), "relevant"
    )
    entries = join_few_movies(
        recs.select(*RATING_KEY_COLUMNS, "rank"),
        relevant_with_depth,
        RATING_KEY_COLUMNS,
        "left",
    )
    entries = entries.groupBy("rank", "depth").agg(count("*").alias("n"))
    totals = users.agg(
        F.sum("n_relevant").alias("n_relevant"), count("*").alias("n_users")
    )

    ideal_dcg = lit(
        list(
            itertools.accumulate(
                1 / math.log2(rank + 1) for rank in range(1, max_k + 1)
            )
        )
    )
    n_recommended = when(col("rank") <= col("k"), col("n")).otherwise(0)
    n_hits = when(col("depth").isNotNull(), n_recommended).otherwise(0)
    normalized_gain = (
        n_hits / log2(col("rank") + 1) / element_at(ideal_dcg, least("k", "depth"))
    )
    curve = (
        union_by_name([entries, totals])
        .withColumn("k", explode_literals(range(1, max_k + 1)))
        .groupBy("k")
        .agg(
            F.sum(n_recommended).alias("n_recommended"),
            coalesce(F.max("n_relevant"), lit(0)).alias("n_relevant"),
            F.sum(n_hits).alias("hits"),
            safe_divide(F.sum(normalized_gain), F.max("n_users")).alias("ndcg"),
        )
    )
    return with_precision_recall_f1(curve).select(
        "k", "n_recommended", "n_relevant", "hits", "precision", "recall", "f1", "ndcg"
    )


def compute_error_by_activity(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute prediction errors by user and by movie training rating count, in power-of-two buckets."""
    scored = model.with_both_sides(ratings).withColumns(
        {"user": col("user.n_train"), "movie": col("movie.n_train")}
    )
    unpivoted = scored.unpivot(
        ["rating", "prediction"], ["user", "movie"], "side", "n_train"
    )
    bucket = F.pow(2, length(F.bin("n_train")) - 1).cast("long")
    return unpivoted.groupBy("side", bucket.alias("band")).agg(
        count("*").alias("n_scored"),
        avg("rating").alias("mean_rating"),
        avg(prediction_error()).alias("bias"),
        avg(F.abs(prediction_error())).alias("mae"),
        root_mean_square(prediction_error()).alias("rmse"),
    )


def compute_exposure(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each movie's share of all recommendations and of the training ratings (``n_train``)."""
    rec_stats = recs.groupBy("movie_id").agg(
        count("*").alias("n_lists"), avg("rank").alias("mean_rank")
    )
    exposure = (
        movies.select("movie_id", "n_train")
        .join(rec_stats, "movie_id", "left")
        .fillna({"n_lists": 0})
    )
    exposure, totals = materialize_observed(
        exposure, "exposure", n_train=F.sum("n_train"), n_lists=F.sum("n_lists")
    )
    return exposure.select(
        "movie_id",
        "n_train",
        safe_divide(col("n_train"), lit(totals["n_train"] or 0)).alias("rating_share"),
        "n_lists",
        safe_divide(col("n_lists"), lit(totals["n_lists"] or 0)).alias("list_share"),
        "mean_rank",
    )


def summarize_cold_start(train: DataFrame, test: DataFrame) -> DataFrame:
    """Summarize test ratings by whether their user and movie appear in the training set."""
    flags = {"movie_id": "known_movie", "user_id": "known_user"}
    lookups = {
        key: train.select(key).distinct().withColumn(flag, lit(True))
        for key, flag in flags.items()
    }
    test = join_lookups(test, lookups, "left")
    known_user = col("known_user").isNotNull()
    known_movie = col("known_movie").isNotNull()
    warm, new_user, new_movie, both_new = COLD_START_SEGMENTS
    segment = (
        when(known_user & known_movie, warm)
        .when(known_movie, new_user)
        .when(known_user, new_movie)
    )
    counts = test.groupBy(segment.otherwise(both_new).alias("segment")).agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        count_if(is_liked()).alias("n_relevant"),
    )
    return fill_missing_keys(counts, "segment", COLD_START_SEGMENTS)


def build_chart_table(metrics: DataFrame) -> DataFrame:
    """Reshape the :func:`evaluate` row to long format: three ranking chart bars and one error chart bar."""
    bars = (
        struct(
            lit(chart).alias("chart"),
            lit(label).alias("metric"),
            lit(position).alias("position"),
            col(metric_col).alias("value"),
            lit(axis_max).cast("int").alias("axis_max"),
        )
        for chart, label, position, metric_col, axis_max in CHART_BARS
    )
    return metrics.select(inline(array(*bars)))


def _build_pair_outcomes(recs: DataFrame, relevant: DataFrame) -> DataFrame:
    """Full outer join the recommended and relevant pairs, so that ``recs`` is evaluated only once."""
    return recs.select(*RATING_KEY_COLUMNS, "rank").join(
        relevant.withColumn("relevant", lit(True)), RATING_KEY_COLUMNS, "full"
    )


def _is_hit() -> Column:
    return col("rank").isNotNull() & col("relevant").isNotNull()
