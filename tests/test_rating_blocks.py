"""Tests for ALS shuffles and shuffle file cleanup when the factors are too large to broadcast."""

import re

import pytest
from pyspark.sql.functions import col

from flickfactor import limits
from flickfactor.operators.least_squares import FactorSolver
from flickfactor.operators.model import AlsSettings
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    get_physical_plan,
    to_tuples,
)

NO_BROADCAST = {limits.MAX_BROADCAST_BYTES.key: 0}


@pytest.fixture
def ratings(spark):
    pairs = [
        (user, movie)
        for user in range(120)
        for movie in range(20)
        if user % (movie + 1) == 0
    ]
    rows = [(user << 33, movie, 1.0 + (user + movie) % 5) for user, movie in pairs]
    return make_df(spark, rows, "user_id bigint, movie_id bigint, rating double")


@pytest.fixture
def users(spark):
    """Factors for most of the users."""
    rows = [(user << 33, [user % 3, user / 100]) for user in range(120) if user % 7]
    return make_df(spark, rows, "user_id bigint, factors array<float>")


@pytest.mark.parametrize("rows_per_key", [40, 1000])
def test_blocked_solve_matches_join_without_shuffling_ratings(
    spark, ratings, users, rows_per_key
):
    expected = to_tuples(FactorSolver(ratings, AlsSettings(rank=2)).movies(users))
    with (
        configured(spark, NO_BROADCAST | {limits.MAX_ROWS_PER_KEY.key: rows_per_key}),
        FactorSolver(ratings, AlsSettings(rank=2)) as solver,
    ):
        movie_factors = solver.movies(users)
        exchanges = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (\w+)",
            get_physical_plan(movie_factors, "formatted"),
        )
        assert exchanges
        assert not [
            columns
            for columns, partitioning in exchanges
            if "rating" in columns and partitioning == "hashpartitioning"
        ]
        assert_same_rows(movie_factors, expected, tolerance=1e-6)
        assert not to_tuples(solver.movies(users.filter(col("user_id") < 0)))


def test_nested_solvers_enable_shuffle_cleanup_and_restore_config(
    spark, ratings, users
):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with configured(spark, NO_BROADCAST | {config_key: "false"}):
        with FactorSolver(ratings, AlsSettings(rank=2)) as outer_solver:
            with FactorSolver(ratings, AlsSettings(rank=2)) as inner_solver:
                inner_solver.movies(users)
                outer_solver.movies(users)
            assert spark.conf.get(config_key) == "true"
        assert spark.conf.get(config_key) == "false"
