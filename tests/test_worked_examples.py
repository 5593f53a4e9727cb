"""Tests for queries on small synthetic datasets against hand-computed results."""

import hashlib
import itertools
import math

import pytest

from flickfactor.operators import corating
from flickfactor.operators.dense_core import compute_k_core
from flickfactor.plans import baselines, insights, loading, preparation
from tests.support import assert_same_rows, make_df, write_tables

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on (user, movie, rating) tuples and any additional tables."""

    def run_query(query, ratings=(), **tables):
        return query(
            spark,
            write_tables(
                tmp_path, ratings=[(*rating, 0)[:4] for rating in ratings], **tables
            ),
        )

    return run_query


def find_users_with_split(train_movies: list[int], test_movies: list[int] = ()):
    """Generate IDs of users whose ratings of the given movies hash to the train and test splits, respectively."""

    def is_train(user: int, movie: int) -> bool:
        return (
            int(hashlib.md5(f"42|{user}|{movie}".encode()).hexdigest()[:8], 16) % 100
            < 80
        )

    return (
        user
        for user in itertools.count(1)
        if all(
            is_train(user, movie) == (movie in train_movies)
            for movie in [*train_movies, *test_movies]
        )
    )


def test_bias_baseline(run):
    user_a = next(find_users_with_split([1, 2]))
    user_b = next(find_users_with_split([1], [2]))
    cold_start_user = next(find_users_with_split([], [1]))
    ratings = [
        (user_a, 1, 5.0),
        (user_a, 2, 1.0),
        (user_b, 1, 3.0),
        (user_b, 2, 4.0),
        (cold_start_user, 1, 2.0),
    ]
    # The training mean is 3, the movie biases are 2/12 and -2/11, and user_b's bias is -(2/12)/11.
    prediction = 3 - 2 / 11 - 1 / 66
    recommendations = [
        (user_b, 1, 2, prediction),
        (cold_start_user, 1, 1, 3 + 1 / 6),
        (cold_start_user, 2, 2, 3 - 2 / 11),
    ]
    assert_same_rows(
        run(baselines.bias_baseline_recommendations, ratings), recommendations
    )
    rmse = math.sqrt(((4 - prediction) ** 2 + (7 / 6) ** 2) / 2)
    assert_same_rows(
        run(baselines.bias_baseline_evaluation, ratings),
        [(2, rmse, 4, 1, 1, 0.25, 1.0, 0.4)],
    )


def test_corating_similarity_requires_two_common_raters_and_normalizes_over_all_ratings(
    run,
):
    ratings = [
        (1, 10, 3.0),
        (2, 10, 4.0),
        (1, 20, 2.0),
        (2, 20, 1.0),
        (3, 20, 2.0),
        (3, 30, 5.0),
    ]
    expected = [(10, 1, 20, 2, 10 / 15), (20, 1, 10, 2, 10 / 15)]
    assert_same_rows(run(baselines.corating_similar_movies, ratings), expected)


def test_corating_predictions_weight_user_ratings_by_similarity(spark):
    train = [
        (1, 10, 3.0),
        (2, 10, 4.0),
        (1, 20, 4.0),
        (2, 20, 3.0),
        (2, 30, 2.0),
        (1, 40, 1.0),
    ]
    test_df = make_df(spark, [(1, 30, 5.0), (1, 50, 5.0), (9, 30, 5.0)], RATINGS_SCHEMA)
    expected = [
        (1, 30, 5.0, 2, (0.8 * 3 + 0.6 * 4) / 1.4),
        (1, 50, 5.0, 0, None),
        (9, 30, 5.0, 0, None),
    ]
    assert_same_rows(
        corating.predict(make_df(spark, train, RATINGS_SCHEMA), test_df), expected
    )


def test_liked_together_rules(run):
    users_by_movie = {10: range(50), 9: range(25), 100: range(5, 25), 7: range(19)}
    ratings = [
        (user, movie, 4.0) for movie, users in users_by_movie.items() for user in users
    ] + [(99, 7, 3.5)]
    expected = [
        ("9", 10, 25, 1.0, 1.0),
        ("10", 9, 25, 0.5, 1.0),
        ("100", 10, 20, 1.0, 1.0),
        ("100", 9, 20, 1.0, 2.0),
        ("9", 100, 20, 0.8, 2.0),
        ("9,10", 100, 20, 0.8, 2.0),
        ("9,100", 10, 20, 1.0, 1.0),
        ("10,100", 9, 20, 1.0, 2.0),
    ]
    assert_same_rows(run(insights.liked_together_rules, ratings), expected)


def test_random_walk_follows_only_likes(run):
    ratings = [(5, 1, 4.0), (5, 2, 5.0), (5, 3, 3.5), (6, 4, 5.0)]
    assert_same_rows(
        run(insights.random_walk_related_movies, ratings),
        [(1, 0.85 / 2 + 0.15), (2, 0.85 / 2)],
    )


def test_connected_components_distinguish_user_and_movie_with_same_id(run):
    ratings = [(1, 8, 1.0), (2, 8, 1.0), (2, 7, 1.0), (7, 1, 1.0)]
    large_component = [
        (*node, 7, 2, 2)
        for node in [("user", 1), ("user", 2), ("movie", 7), ("movie", 8)]
    ]
    small_component = [("user", 7, 1, 1, 1), ("movie", 1, 1, 1, 1)]
    assert_same_rows(
        run(insights.rating_graph_components, ratings),
        large_component + small_component,
    )


def test_k_core_prunes_long_chain(spark):
    core_edges = [(user, movie, 5.0) for user in (0, -1) for movie in (0, -1)]
    chain_edges = [
        (user, movie, 1.0) for user in range(1, 400) for movie in (user - 1, user)
    ]
    assert_same_rows(
        compute_k_core(make_df(spark, core_edges + chain_edges, RATINGS_SCHEMA), 2),
        [(*row, 2, 2) for row in core_edges],
    )


def test_movie_rating_stats_and_genre_top_movies(run):
    movies = [
        (1, "One", " Noir|noir|Farce", "", ""),
        (2, "Two", "Noir", "", ""),
        (3, "Unrated", "Noir", "", ""),
    ]
    ratings = [(1, 1, 5.0), (2, 1, 2.0), (1, 2, 4.0), (1, 9, 1.0)]
    expected_stats = [
        (1, True, "One", 2, 1, 3.5, 3.5, 1.5),
        (2, True, "Two", 1, 1, 4.0, 4.0, 0.0),
        (3, True, "Unrated", 0, 0, None, None, None),
        (9, False, None, 1, 0, 1.0, 1.0, 0.0),
    ]
    assert_same_rows(
        run(insights.movie_rating_stats, ratings, movies=movies), expected_stats
    )
    expected_rankings = [
        ("noir", 1, 2, "Two", 1, 34 / 11),
        ("noir", 2, 1, "One", 2, 37 / 12),
        ("farce", 1, 1, "One", 2, 37 / 12),
    ]
    assert_same_rows(
        run(insights.genre_top_movies, ratings, movies=movies), expected_rankings
    )


def test_csv_column_type_inference(run):
    lines = [
        "userId,movieId,rating,timestamp",
        "1,3000000000,4.5,",
        "-2,7,4,NaN",
        "too,few",
    ]
    expected = [
        ("userId", 0, 2, 0, 0, "int"),
        ("movieId", 0, 2, 0, 0, "bigint"),
        ("rating", 0, 1, 1, 0, "double"),
        ("timestamp", 1, 0, 0, 1, "string"),
    ]
    actual = run(
        loading.csv_column_types,
        rating_lines=[(n, "a.csv", n, line) for n, line in enumerate(lines, 1)],
    )
    assert_same_rows(actual, [("ratings", "a.csv", *row) for row in expected])


def test_input_quality_report(run):
    ratings = [(1, 1, 4.0), (1, 1, 4.25), (None, 9, math.inf), (2, None, 6.0, None)]
    movies = [
        (1, "A", "B", None, None),
        (2, " ", "", " ", None),
        (2, None, "B", "", ""),
        (None, "X", "", "Y", ""),
    ]
    rating_violations = dict(
        null_user=1,
        null_movie=1,
        null_time=1,
        no_rating=1,
        off_scale=2,
        unknown_movie=1,
        surplus=1,
    )
    movie_violations = dict(
        null_movie=1, no_title=2, no_credits=1, unrated=2, surplus=1
    )
    checks = {"ratings": rating_violations, "movies": movie_violations}
    expected = [
        (table, name, n, n / 4)
        for table, counts in checks.items()
        for name, n in counts.items()
    ]
    assert_same_rows(
        run(preparation.input_quality_report, ratings, movies=movies), expected
    )
