"""Tests for full ALS iterations over user and movie groups against a per-ID brute-force solver."""

import re

import numpy as np
import pyarrow as pa
import pytest

from flickfactor import limits
from flickfactor.functions import rating_lists
from flickfactor.operators import least_squares, rating_groups
from flickfactor.operators.least_squares import FactorSolver
from flickfactor.operators.model import AlsSettings
from tests import brute_force
from tests.support import configured, make_df, get_physical_plan, to_tuples

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
FACTORS_SCHEMA = "movie_id bigint, factors array<float>"


@pytest.mark.parametrize(
    ("implicit", "broadcast_bytes"), [(False, 0), (False, 1 << 20), (True, 1 << 20)]
)
def test_iteration_matches_brute_force_without_shuffling_ratings_or_users(
    spark, implicit, broadcast_bytes
):
    # Movies range from rated by every user to rated by a few, so some are popular only in certain user groups.
    rng = np.random.default_rng(0)
    pairs = np.argwhere(rng.random((400, 30)) < np.linspace(1, 0.01, 30)).tolist()
    train = {
        (user << 33, movie - 9): float(rng.integers(1, 6)) for user, movie in pairs
    }
    initial_factors = {
        movie - 9: rng.random(3).astype(np.float32).astype(float) for movie in range(30)
    }
    ratings = make_df(
        spark, [(*pair, rating) for pair, rating in train.items()], RATINGS_SCHEMA
    )
    initial_factors_df = make_df(
        spark,
        [(movie, vector.tolist()) for movie, vector in initial_factors.items()],
        FACTORS_SCHEMA,
    )
    config = {
        limits.MAX_BROADCAST_BYTES.key: broadcast_bytes,
        limits.RATINGS_PER_GROUP.key: 1600,
    }
    with (
        configured(spark, config),
        FactorSolver(ratings, AlsSettings(rank=3, implicit=implicit)) as solver,
    ):
        users, movies = solver.iteration(initial_factors_df)
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)\n",
            get_physical_plan(movies, "formatted"),
        )
        actual = to_tuples(users), to_tuples(movies)
    assert exchange_inputs
    assert not [
        columns
        for columns in exchange_inputs
        if re.search(r"\b(rating|user_id)#", columns)
    ]
    expected_users = brute_force.solve_factors(train, initial_factors, 0, implicit)
    for rows, expected in zip(
        actual,
        (expected_users, brute_force.solve_factors(train, expected_users, 1, implicit)),
        strict=True,
    ):
        assert sorted(row[0] for row in rows) == sorted(expected)
        assert sum(row[1] for row in rows) == len(train)
        for key, _, factors, *_ in rows:
            assert factors == pytest.approx(expected[key], abs=1e-5)


def test_iteration_raises_when_rated_movie_has_no_factors(spark):
    with (
        FactorSolver(
            make_df(spark, [(7, 1, 4.0), (7, 2, 3.0)], RATINGS_SCHEMA),
            AlsSettings(rank=1),
        ) as solver,
        pytest.raises(Exception, match="needs factors for every rated movie"),
    ):
        to_tuples(solver.iteration(make_df(spark, [(1, [1.0])], FACTORS_SCHEMA))[0])


def test_long_rating_lists_are_aggregated_in_chunks(monkeypatch):
    monkeypatch.setattr(rating_lists, "_RATINGS_PER_PRODUCT", 4)
    list_indices = np.repeat([0, 1, 2], [9, 1, 9])
    factors = np.arange(19.0)[:, None]
    ratings = np.linspace(1, 5, 19)
    serialized = pa.scalar(
        rating_lists.serialize_rating_lists(
            np.array([10, 11, 12]), list_indices, np.arange(19), ratings
        )
    )
    ((ids, sums),) = rating_lists.aggregate_rating_lists(
        serialized, factors, implicit=False
    )
    terms = np.column_stack(
        [factors**2, factors[:, 0] * ratings, ratings**2, np.ones(19)]
    )
    assert sums == pytest.approx(
        np.array([terms[list_indices == key - 10].sum(axis=0) for key in ids])
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_tasks_in_same_block_reuse_movie_factor_exchange(spark, monkeypatch, implicit):
    sent_dfs = []
    original_send = rating_groups.send_factors
    monkeypatch.setattr(
        rating_groups,
        "send_factors",
        lambda *args, **kwargs: sent_dfs.append(original_send(*args, **kwargs))
        or sent_dfs[-1],
    )
    monkeypatch.setattr(least_squares, "_MOST_GROUPS_PER_TASK", 1)
    # Some movies have ratings in every task; the rest are rated by a single user.
    train = {
        (user, movie): 1.0 + (user + movie) % 5
        for user in range(50)
        for movie in (-1, user % 3, user + 9)
    }
    initial_factors = {
        movie: np.array([1 + movie / 64, movie % 4 / 4]) for _, movie in train
    }
    ratings = make_df(
        spark, [(*pair, rating) for pair, rating in train.items()], RATINGS_SCHEMA
    )
    initial_factors_df = make_df(
        spark,
        [(movie, vector.tolist()) for movie, vector in initial_factors.items()],
        FACTORS_SCHEMA,
    )
    config = {
        limits.MAX_BROADCAST_BYTES.key: 0,
        limits.RATINGS_PER_GROUP.key: len(train) // 5,
    }
    with (
        configured(spark, config),
        FactorSolver(ratings, AlsSettings(rank=2, implicit=implicit)) as solver,
    ):
        users, movies = solver.iteration(initial_factors_df)
        actual = to_tuples(users), to_tuples(movies)
        assert {block for block, *_ in to_tuples(*sent_dfs)} == {0, 1}
        assert (
            len(
                re.findall(
                    r"\) ReusedExchange .*\nOutput .*matrix#",
                    get_physical_plan(movies, "formatted"),
                )
            )
            == 2
        )
    expected_users = brute_force.solve_factors(train, initial_factors, 0, implicit)
    for rows, expected in zip(
        actual,
        (expected_users, brute_force.solve_factors(train, expected_users, 1, implicit)),
        strict=True,
    ):
        assert sorted(row[0] for row in rows) == sorted(expected)
        for key, _, factors, *_ in rows:
            assert factors == pytest.approx(expected[key], abs=1e-5)
