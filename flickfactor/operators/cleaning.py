"""Deduplicate to one valid row per key. Rows are selected by value, independent of row order and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from flickfactor.functions.ratings import is_usable_rating
from flickfactor.functions.text import CREDIT_COLUMNS


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Return each user's latest rating of each movie, breaking timestamp ties by the higher rating.

    Invalid rows are dropped first, so a newer row without a rating never overrides a valid one.
    """
    return (
        ratings.filter(is_usable_rating())
        .groupBy("user_id", "movie_id")
        .agg(F.max(struct("rated_at", "rating")).alias("latest"))
        .select("user_id", "movie_id", "latest.rating", "latest.rated_at")
    )


def fill_missing_credits(movies: DataFrame) -> DataFrame:
    """Replace null genres, directors and actors with empty strings."""
    return movies.fillna("", subset=list(CREDIT_COLUMNS))


def clean_movies(movies: DataFrame) -> DataFrame:
    """Deduplicate the catalog by ``movie_id``, preferring rows with a title and then the bytewise smallest row."""
    candidate = struct(
        col("title").isNull().alias("untitled"), "title", *CREDIT_COLUMNS
    )
    return (
        fill_missing_credits(movies.filter(col("movie_id").isNotNull()))
        .groupBy("movie_id")
        .agg(F.min(candidate).alias("kept"))
        .select("movie_id", "kept.*")
        .drop("untitled")
    )
