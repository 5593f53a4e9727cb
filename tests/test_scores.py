"""Tests for cleaning, splitting and metrics on small, hand-computed cases. All movies and names are synthetic."""

import math

import pytest
from flickfactor.functions import text
from flickfactor.operators import metrics
from flickfactor.operators.cleaning import clean_movies, clean_ratings
from flickfactor.operators.splitting import assign_hash_split
from flickfactor.plans import preparation
from flickfactor.sources import schemas
from tests.support import assert_same_rows, make_df, get_physical_plan, to_tuples

LISTS_SCHEMA = "user_id bigint, rank int, movie_id bigint, score double"
PAIRS_SCHEMA = "user_id bigint, movie_id bigint"


def test_newer_null_or_nan_rating_does_not_overwrite_valid_rating(spark):
    rows = [
        (1, 1, 2.0, 5),
        (1, 1, 3.0, 5),
        (1, 1, 5.0, None),
        (1, 1, None, 9),
        (1, 1, math.nan, 9),
        (None, 1, 4.0, 1),
    ]
    assert to_tuples(clean_ratings(make_df(spark, rows, schemas.RATINGS))) == [
        (1, 1, 3.0, 5)
    ]


def test_clean_movies_deduplicates_without_merging_rows(spark):
    rows = [
        (1, None, "A", "A", "A"),
        (1, "b", "A", "A", "A"),
        (1, "B", "Z", None, "Z"),
        (None, "A", "A", "A", "A"),
    ]
    assert to_tuples(clean_movies(make_df(spark, rows, schemas.MOVIES))) == [
        (1, "B", "Z", "", "Z")
    ]


def test_hash_bucket_is_reproducible_outside_spark(spark):
    # The MD5 of '42|7|1' begins with 3104b48d.
    split_df = assign_hash_split(make_df(spark, [(7, 1)], PAIRS_SCHEMA))
    assert to_tuples(split_df) == [(7, 1, 0x3104B48D % 100, "train")]


def test_cleaning_pushes_down_filters_and_shuffles_once(spark, awkward_dir):
    split_df = preparation.ratings_split(spark, awkward_dir)
    pushed_filters = next(
        line
        for line in get_physical_plan(split_df, "formatted").splitlines()
        if line.startswith("PushedFilters")
    )
    assert all(
        f"IsNotNull({column})" in pushed_filters
        for column in ("user_id", "movie_id", "rating")
    )
    assert get_physical_plan(split_df).count("Exchange") == 1
    assert "partial_max" in get_physical_plan(split_df)


def test_evaluation_metrics(spark):
    predictions = make_df(
        spark, [(4.0, 1.0), (1.0, 5.0), (3.0, None)], "rating double, prediction double"
    )
    recommendations = make_df(
        spark,
        [(7, 1, 1, 0.0), (7, 2, 2, 0.0), (8, 1, 1, 0.0), (8, 2, 3, 0.0)],
        LISTS_SCHEMA,
    )
    metrics_df = metrics.evaluate(
        predictions, recommendations, make_df(spark, [(7, 2), (9, 1)], PAIRS_SCHEMA)
    )
    assert_same_rows(metrics_df, [(2, 4, 2, 1, math.sqrt(12.5), 0.25, 0.5, 1 / 3)])
