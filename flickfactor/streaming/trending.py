"""Rank the most-rated movies in each 24-hour sliding window."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, lit, try_multiply

from flickfactor.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_number
from flickfactor.operators.changes import greatest_per_key
from flickfactor.operators.frames import explode_literals
from flickfactor.operators.ranking import top_k
from flickfactor.stores.merge_table import MergeTable
from flickfactor.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_rating_stream,
    run_stream,
)

WINDOW = SECONDS_PER_DAY
SLIDE = 6 * SECONDS_PER_HOUR
N_TRENDING = 10


def rankings_table(spark: SparkSession, store_dir: str) -> MergeTable:
    """Return the rankings table. Counts never decrease, so reranking needs only the old ranking and updated counts."""

    def rerank(df: DataFrame) -> DataFrame:
        latest_counts = greatest_per_key(
            df, ["window_start", "movie_id"], ["n_ratings", "mean_rating"]
        )
        ranked = top_k(
            latest_counts, ["window_start"], [desc("n_ratings"), "movie_id"], N_TRENDING
        )
        return ranked.select(
            "window_start", "rank", "movie_id", "n_ratings", "mean_rating"
        )

    schema = "window_start bigint, rank int, movie_id bigint, n_ratings bigint, mean_rating double"
    return MergeTable(
        spark, posixpath.join(store_dir, "trending"), schema, ["window_start"], rerank
    )


def run(
    spark: SparkSession,
    events_path: str,
    store_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Count incoming ratings per window and movie, however late they arrive, and return the stored rankings."""
    rankings = rankings_table(spark, store_dir)
    counts = count_ratings_by_window(read_rating_stream(spark, events_path, options))
    run_stream(
        counts, "trending", store_dir, rankings.merge, options, output_mode="update"
    )
    return rankings.read()


def count_ratings_by_window(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per sliding window and movie. Windows are integers, as device times may be out of range."""
    window_start = try_multiply(
        period_number(col("rated_at"), SLIDE) - col("slides_ago"), lit(SLIDE)
    )
    return (
        ratings.withColumn("slides_ago", explode_literals(range(WINDOW // SLIDE)))
        .withColumn("window_start", window_start)
        .filter(col("window_start").isNotNull())
        .groupBy("window_start", "movie_id")
        .agg(count("*").alias("n_ratings"), avg("rating").alias("mean_rating"))
    )
