"""Segmentation job: cluster users by the genres they rate."""

from pyspark.sql import DataFrame, SparkSession

from flickfactor.operators import genres
from flickfactor.operators.cleaning import clean_movies, clean_ratings
from flickfactor.sources import schemas
from flickfactor.sources.scratch import materialize
from flickfactor.sources.tables import read_input, write_table


def run(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str,
    n_segments: int = 8,
) -> DataFrame:
    """Save each segment's size and mean genre shares as ``segments``, and each user's segment as ``user_segments``."""
    ratings = materialize(
        clean_ratings(read_input(spark, ratings_path, schemas.RATINGS)), "ratings"
    )
    preferences = genres.compute_genre_preferences(
        ratings, clean_movies(read_input(spark, movies_path, schemas.MOVIES))
    )
    user_segments, segment_profiles = genres.cluster_users(preferences, n_segments)
    write_table(segment_profiles, output_dir, "segments")
    return write_table(user_segments, output_dir, "user_segments")
