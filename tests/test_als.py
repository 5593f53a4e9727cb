"""Tests for fitting the ALS factor model."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import desc

from flickfactor import limits
from flickfactor.operators import als
from flickfactor.operators.least_squares import FactorSolver
from flickfactor.operators.model import AlsSettings, FactorModel
from tests import brute_force
from tests.brute_force import Factors
from tests.support import TINY_LIMITS, configured, make_df, get_physical_plan, to_tuples

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture(scope="module")
def tastes() -> tuple[brute_force.Ratings, brute_force.Ratings]:
    """Return low-rank train and test ratings with hot keys (one movie, one user) and ids that exceed 32 bits."""
    rng = np.random.default_rng(0)
    rating_matrix = 2.5 * rng.random((150, 3)) @ rng.random((3, 60)) + rng.normal(
        1, 0.2, (150, 60)
    )
    is_rated = rng.random(rating_matrix.shape) < 0.25
    is_rated[0], is_rated[:, 0] = True, True
    pairs = np.argwhere(is_rated).tolist()
    ratings = [
        ((user << 32, -movie << 33), float(rating_matrix[user, movie]))
        for user, movie in pairs
    ]
    return dict(rating for index, rating in enumerate(ratings) if index % 5), dict(
        ratings[::5]
    )


def make_ratings_df(spark, ratings):
    return make_df(
        spark, [(*pair, rating) for pair, rating in ratings.items()], RATINGS_SCHEMA
    )


def test_fit_matches_reference_accuracy_and_ends_with_exact_solve(
    spark, tastes, either_limits
):
    train, test = tastes
    rows = to_tuples(als.fit(make_ratings_df(spark, train)).factors())
    fitted = Factors.of_rows(rows)
    counts = Counter(
        entity for user, movie in train for entity in (("user", user), ("movie", movie))
    )
    assert sorted(row[:3] for row in rows) == sorted(
        (*entity, n) for entity, n in counts.items()
    )
    assert all(len(factors) == 10 and min(factors) >= 0 for *_, factors in rows)
    assert brute_force.rms(fitted.errors(test)) < 1.1 * brute_force.rms(
        brute_force.fit(train).errors(test)
    )
    refitted = (
        Factors(brute_force.solve_factors(train, fitted.movies, 0), fitted.movies),
        Factors(fitted.users, brute_force.solve_factors(train, fitted.users, 1)),
    )
    assert max(factors.loss(train) for factors in refitted) > 0.9999 * fitted.loss(
        train
    )


def test_fit_matches_mllib_accuracy(spark, tastes):
    train, test = (
        {(user >> 32, movie >> 33): rating for (user, movie), rating in split.items()}
        for split in tastes
    )
    mllib_als = ALS(
        userCol="user_id",
        itemCol="movie_id",
        nonnegative=True,
        seed=42,
        numUserBlocks=1,
        numItemBlocks=1,
    )
    mllib_model = mllib_als.fit(make_ratings_df(spark, train))
    factor_tables = (
        to_tuples(df) for df in (mllib_model.userFactors, mllib_model.itemFactors)
    )
    mllib_factors = Factors(
        *({key: np.array(factors) for key, factors in table} for table in factor_tables)
    )
    solver_factors = Factors.of_rows(
        to_tuples(als.fit(make_ratings_df(spark, train)).factors())
    )
    assert solver_factors.loss(train) < 1.05 * mllib_factors.loss(train)
    assert brute_force.rms(solver_factors.errors(test)) < 1.1 * brute_force.rms(
        mllib_factors.errors(test)
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_size_limits_do_not_change_scores(spark, tastes, implicit):
    train, test = tastes

    def compute_errors(session_settings: dict) -> list[float]:
        with configured(spark, session_settings):
            model = als.fit(
                make_ratings_df(spark, train),
                AlsSettings(iterations=3, implicit=implicit),
            )
            return Factors.of_rows(to_tuples(model.factors())).errors(train | test)

    baseline_errors = compute_errors({})
    for session_settings in (TINY_LIMITS, {limits.MAX_ROWS_PER_KEY.key: 40}):
        assert compute_errors(session_settings) == pytest.approx(
            baseline_errors, abs=1e-5
        )


def test_fit_fails_when_extreme_rating_would_collapse_model(spark, tastes):
    with pytest.raises(Exception, match="the fit collapses at id 7"):
        als.fit(make_ratings_df(spark, tastes[0] | {(7, 0): 1e30}))


def test_fit_ignores_row_order_and_partitioning(spark, tastes):
    train, test = tastes
    first = Factors.of_rows(to_tuples(als.fit(make_ratings_df(spark, train)).factors()))
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        shuffled = (
            make_ratings_df(spark, train)
            .repartition(5)
            .sortWithinPartitions(desc("rating"))
        )
        second = Factors.of_rows(to_tuples(als.fit(shuffled).factors()))
    assert second.errors(test) == pytest.approx(first.errors(test), abs=1e-5)


@pytest.mark.parametrize("implicit", [False, True])
def test_solver_minimizes_loss_across_batches_and_shards(
    spark, tastes, either_limits, implicit
):
    train, _ = tastes
    rng = np.random.default_rng(1)
    user_factors = {
        user: rng.random(4).astype(np.float32).astype(float) for user, _ in train
    }
    rows = [(user, vector.tolist()) for user, vector in user_factors.items()]
    fixed_factors = make_df(spark, rows, "user_id bigint, factors array<float>")
    with (
        configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}),
        FactorSolver(
            make_ratings_df(spark, train), AlsSettings(rank=4, implicit=implicit)
        ) as solver,
    ):
        actual = to_tuples(solver.movies(fixed_factors))
    expected = Factors(
        user_factors, brute_force.solve_factors(train, user_factors, 1, implicit)
    )
    assert len(actual) == len(expected.movies)
    for movie, _, factors, *_ in actual:
        assert factors == pytest.approx(expected.movies[movie], abs=1e-5)
    if not implicit:
        assert sum(row[3] for row in actual) == pytest.approx(
            sum(error**2 for error in expected.errors(train))
        )
        assert sum(row[4] for row in actual) == pytest.approx(expected.loss(train))


def test_predict_does_not_shuffle_broadcast_movie_factors(spark):
    users = make_df(
        spark,
        [(n, 1, [2.0]) for n in range(500)],
        "user_id bigint, n_train bigint, factors array<float>",
    )
    movies = make_df(
        spark,
        [(1, 500, [1.5])],
        "movie_id bigint, n_train bigint, factors array<float>",
    )
    with configured(spark, {limits.MAX_BROADCAST_BYTES.key: 1000}):
        predictions = FactorModel(users, movies, AlsSettings(rank=1)).predict(
            make_df(spark, [(7, 1, 4.0)], RATINGS_SCHEMA)
        )
    plan = get_physical_plan(predictions)
    assert plan.index("BroadcastHashJoin") < plan.index("SortMergeJoin")
    assert to_tuples(predictions) == [(7, 1, 4.0, 3.0)]


def test_factors_can_be_negative_without_nonnegative_constraint(spark):
    fixed_factors = make_df(
        spark, [(1, [1.0])], "movie_id bigint, factors array<float>"
    )
    with FactorSolver(
        make_df(spark, [(7, 1, -2.2)], RATINGS_SCHEMA),
        AlsSettings(rank=1, nonnegative=False),
    ) as solver:
        assert solver.users(fixed_factors).first()["factors"] == pytest.approx([-2.0])


def test_implicit_fit_recommends_within_user_cluster(spark, either_limits):
    watched = [
        (user, movie)
        for user in range(90)
        for movie in range(user % 3, 30, 3)
        if (user + movie) % 7
    ]
    rows = [
        *((*pair, 4.0) for pair in watched),
        *((user, 99, 1.0) for user in range(90)),
    ]
    ratings = make_df(spark, [*rows, (500, 1, 0.0), (1, 500, -1.0)], RATINGS_SCHEMA)
    model = als.fit(ratings, AlsSettings(rank=4, iterations=4, implicit=True))
    recommendations = to_tuples(model.recommend(1, seen=ratings))
    assert sorted(user for user, *_ in recommendations) == list(range(90))
    assert sum(user % 3 == movie % 3 for user, _, movie, _ in recommendations) >= 85


@pytest.mark.parametrize(
    "wrong", [{"rank": 0}, {"iterations": 0}, {"regularization": 0.0}]
)
def test_rejects_non_positive_settings(wrong):
    with pytest.raises(ValueError, match="must be positive"):
        AlsSettings(**wrong)
