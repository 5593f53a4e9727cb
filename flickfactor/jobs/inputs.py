"""Shared helpers for loading and preparing job inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from flickfactor.operators import hashed
from flickfactor.operators.cleaning import clean_movies, clean_ratings
from flickfactor.operators.joins import join_few_movies, join_lookup
from flickfactor.operators.splitting import DEFAULT_SPLIT, Split, SplitRule
from flickfactor.sources import schemas
from flickfactor.sources.scratch import materialize
from flickfactor.sources.tables import read_input


def load_split(
    spark: SparkSession, ratings_path: str, rule: SplitRule = DEFAULT_SPLIT
) -> Split:
    """Load and clean the raw ratings, then split them into training and test sets (80/20 by default)."""
    return Split.store(
        rule.label(clean_ratings(read_input(spark, ratings_path, schemas.RATINGS)))
    )


def load_train(
    spark: SparkSession, ratings_path: str, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Materialize the training set of :func:`load_split` as a scratch table, with only the columns needed to fit."""
    labelled = rule.label(
        clean_ratings(read_input(spark, ratings_path, schemas.RATINGS))
    )
    return materialize(
        labelled.filter(col("split") == "train").select(
            "user_id", "movie_id", "rating"
        ),
        "train",
    )


def load_catalog(spark: SparkSession, movies_path: str) -> DataFrame:
    """Load and clean the raw movies, then materialize them as a scratch table."""
    return materialize(
        clean_movies(read_input(spark, movies_path, schemas.MOVIES)), "catalog"
    )


def load_vectors(
    spark: SparkSession,
    movies_path: str,
    hashing: hashed.Hashing = hashed.DEFAULT_HASHING,
) -> DataFrame:
    """Materialize each cleaned movie's hashed TF-IDF ``vector`` in a scratch table."""
    vectors = hashed.with_vectors(load_catalog(spark, movies_path), hashing)
    return materialize(vectors.select("movie_id", "vector"), "vectors")


def join_movie_metadata(
    df: DataFrame, catalog: DataFrame, few_movies: bool = False
) -> DataFrame:
    """Left join ``title`` and ``genres`` from the catalog. Unmatched movies get nulls.

    Set ``few_movies`` when ``df`` likely references a small subset of the catalog. It only affects the join strategy.
    """
    join_fn = join_few_movies if few_movies else join_lookup
    return join_fn(
        df, catalog.select("movie_id", "title", "genres"), ["movie_id"], "left"
    )


def describe_catalog(catalog: DataFrame, selected_id: int) -> dict:
    """Return the catalog's row count and the selected movie's id and title for reporting."""
    n_movies, title = catalog.agg(
        count("*"), F.max(when(col("movie_id") == selected_id, col("title")))
    ).first()
    return {"movies": n_movies, "selected movie": selected_id, "selected title": title}
