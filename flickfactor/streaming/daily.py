"""Daily aggregates of the rating stream: volume per genre and the saved model's prediction error.

Both tables store running sums, so batches can be merged in any order. Means are computed at read time.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, sqrt, try_divide, when

from flickfactor.functions.ratings import is_liked
from flickfactor.functions.times import SECONDS_PER_HOUR, epoch_seconds, utc_date
from flickfactor.jobs.inputs import load_catalog
from flickfactor.operators import genres, metrics
from flickfactor.operators.model import FactorModel
from flickfactor.sources.scratch import materialize
from flickfactor.stores.merge_table import MergeTable, Token
from flickfactor.stores.model_store import ModelStore
from flickfactor.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_rating_stream,
    run_stream,
)

LATENESS_THRESHOLD = SECONDS_PER_HOUR


def genre_volume(
    spark: SparkSession,
    events_path: str,
    movies_path: str,
    store_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain total, liked and late rating counts and the mean rating per day and genre."""
    schema = "day date, genre string, n_ratings bigint, n_liked bigint, n_late bigint, total double"
    table = MergeTable.of_sums(
        spark, posixpath.join(store_dir, "genre_volume"), schema, ["day", "genre"]
    )
    genre_lists = genres.build_genre_lists(load_catalog(spark, movies_path))

    def process_batch(ratings: DataFrame, token: Token) -> None:
        per_movie = ratings.groupBy(_received_date(), "movie_id").agg(
            count("*").alias("n_ratings"),
            count_if(is_liked()).alias("n_liked"),
            count_if(
                col("rated_at") < epoch_seconds(col("received_at")) - LATENESS_THRESHOLD
            ).alias("n_late"),
            F.sum("rating").alias("total"),
        )
        per_genre = genres.with_genres(per_movie, genre_lists).withColumn(
            "genre", explode("genres")
        )
        table.merge(per_genre.drop("movie_id", "genres"), token)

    run_stream(
        read_rating_stream(spark, events_path, options),
        "genre_volume",
        store_dir,
        process_batch,
        options,
    )
    return (
        table.read()
        .withColumn("mean_rating", col("total") / col("n_ratings"))
        .drop("total")
    )


def model_error(
    spark: SparkSession,
    events_path: str,
    model_dir: str,
    store_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track the saved model's daily prediction error and number of scored ratings, to monitor model drift.

    The model is pinned when the stream first starts, so the sums never mix versions. A new model requires a new store.
    """
    schema = "day date, n_events bigint, n_scored bigint, total double, error double, squared_error double"
    table = MergeTable.of_sums(
        spark, posixpath.join(store_dir, "model_error"), schema, ["day"]
    )
    model = ModelStore(spark, model_dir).pinned(
        posixpath.join(store_dir, "watched_model")
    )

    def snapshot_factors(name: str, factors: DataFrame, key: str) -> MergeTable:
        snapshot = MergeTable(
            spark,
            posixpath.join(store_dir, name),
            factors.schema.toDDL(),
            laid_out_by=key,
        )
        return snapshot.filled_once(lambda: factors)

    user_factors = snapshot_factors("watched_users", model.users, "user_id")
    movie_factors = snapshot_factors("watched_movies", model.movies, "movie_id")

    def process_batch(ratings: DataFrame, token: Token) -> None:
        def lookup_factors(factors: MergeTable, key: str) -> DataFrame:
            return materialize(
                factors.read_matching(ratings.select(key).distinct()), "needed-factors"
            )

        error = metrics.prediction_error()
        batch_model = FactorModel(
            lookup_factors(user_factors, "user_id"),
            lookup_factors(movie_factors, "movie_id"),
            model.settings,
        )
        predictions = batch_model.predict(ratings, keep_unknown=True)
        daily_sums = predictions.groupBy(_received_date()).agg(
            count("*").alias("n_events"),
            count(error).alias("n_scored"),
            F.sum(when(error.isNotNull(), col("rating"))).alias("total"),
            F.sum(error).alias("error"),
            F.sum(error * error).alias("squared_error"),
        )
        table.merge(daily_sums, token)

    run_stream(
        read_rating_stream(spark, events_path, options),
        "model_error",
        store_dir,
        process_batch,
        options,
    )
    return table.read().select(
        "day",
        "n_events",
        "n_scored",
        try_divide("total", "n_scored").alias("mean_rating"),
        try_divide("error", "n_scored").alias("bias"),
        sqrt(try_divide("squared_error", "n_scored")).alias("rmse"),
    )


def _received_date() -> Column:
    return utc_date(epoch_seconds(col("received_at"))).alias("day")
