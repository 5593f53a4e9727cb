"""Tests that model fitting, search and metrics avoid unnecessary shuffles without changing their results."""

import math
import re

import numpy as np
import pytest

from flickfactor import limits
from flickfactor.jobs import collaborative
from flickfactor.operators import als, metrics, splitting
from flickfactor.operators.least_squares import FactorSolver
from flickfactor.operators.model import AlsSettings
from flickfactor.operators.search import dense
from tests import brute_force
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    get_physical_plan,
    to_tuples,
)

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.mark.parametrize(("implicit", "broadcast_bytes"), [(False, 0), (True, 1 << 20)])
def test_more_rating_groups_do_not_increase_vector_replication(
    spark, implicit, broadcast_bytes
):
    rng = np.random.default_rng(0)
    pairs = np.argwhere(rng.random((600, 30)) < np.linspace(1, 0.01, 30)).tolist()
    train = {
        (user << 33, movie - 9): float(rng.integers(1, 6)) for user, movie in pairs
    }
    initial_factors = {
        movie - 9: rng.random(3).astype(np.float32).astype(float) for movie in range(30)
    }
    ratings = make_df(
        spark, [(*pair, rating) for pair, rating in train.items()], RATINGS_SCHEMA
    )
    fixed_factors = make_df(
        spark,
        [(key, vector.tolist()) for key, vector in initial_factors.items()],
        "movie_id bigint, factors array<float>",
    )
    size_limits = {
        limits.MAX_BROADCAST_BYTES.key: broadcast_bytes,
        limits.RATINGS_PER_GROUP.key: len(train) // 7,
    }
    with configured(spark, size_limits), FactorSolver(
        ratings, AlsSettings(rank=3, implicit=implicit)
    ) as solver:
        factor_dfs = solver.iteration(fixed_factors)
        assert [df.rdd.getNumPartitions() for df in factor_dfs] == [2, 2]
        actual = [to_tuples(df) for df in factor_dfs]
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


@pytest.fixture
def shuffles(spark, monkeypatch) -> list[set[str]]:
    """Record the input columns of each shuffle in the plan of any DataFrame the test writes or collects."""
    shuffled_columns = []

    def record_shuffles(df):
        exchanges = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)\n", get_physical_plan(df, "formatted")
        )
        shuffled_columns.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchanges
        )
        return df

    df_class = type(spark.range(0))
    write = df_class.write.fget
    to_arrow = df_class.toArrow
    collect = df_class.collect
    monkeypatch.setattr(
        df_class, "write", property(lambda df: write(record_shuffles(df)))
    )
    monkeypatch.setattr(df_class, "toArrow", lambda df: to_arrow(record_shuffles(df)))
    monkeypatch.setattr(df_class, "collect", lambda df: collect(record_shuffles(df)))
    return shuffled_columns


@pytest.fixture
def ratings(spark):
    return make_df(
        spark,
        [(user, movie, 1.0 + user % 5) for user in range(50) for movie in range(4)],
        RATINGS_SCHEMA,
    )


def test_fit_shuffles_user_ids_only_to_group_ratings(ratings, shuffles):
    assert als.fit(ratings, AlsSettings(rank=2, iterations=1)).users.count() == 50
    assert [columns for columns in shuffles if "user_id" in columns] == [
        {"user_id", "movie_id", "rating"}
    ]


def make_vectors_df(spark, rows):
    return make_df(spark, rows, "id bigint, vector array<float>")


def test_reranks_only_queries_with_new_candidates(spark, monkeypatch):
    reranked_dfs, top_k = [], dense.top_k
    monkeypatch.setattr(
        dense, "top_k", lambda df, *args: reranked_dfs.append(df) or top_k(df, *args)
    )
    queries = make_vectors_df(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    items = make_vectors_df(spark, [(7, [4.0, 0.0]), (8, [0.0, 2.0])])
    with configured(spark, {limits.MAX_BROADCAST_VECTORS.key: 1}):
        assert_same_rows(
            dense.top_k_by_dot_product(queries, items, 1),
            [(1, 1, 7, 4.0), (2, 1, 8, 2.0)],
        )
    assert {row[0] for df in reranked_dfs for row in to_tuples(df)} == {2}


@pytest.fixture
def lists(spark):
    """Yield recommendations of movies 1 and 2 for each of 60 users, with broadcasts limited to a few rows."""
    rows = [(user, rank, rank, 3.0 - rank) for user in range(60) for rank in (1, 2)]
    with configured(
        spark,
        {
            limits.MAX_BROADCAST_BYTES.key: 400,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield make_df(
            spark, rows, "user_id bigint, rank int, movie_id bigint, score double"
        )


@pytest.fixture
def relevant(spark):
    return make_df(
        spark,
        [(0, 1), (0, 2), (1, 2), *((n, n + 10) for n in range(61))],
        "user_id bigint, movie_id bigint",
    )


def test_find_hits_does_not_shuffle_recommendations(lists, relevant, shuffles):
    assert_same_rows(
        metrics.find_hits(lists, relevant),
        [(0, 1, 1, 2.0), (0, 2, 2, 1.0), (1, 2, 2, 1.0)],
    )
    assert not [columns for columns in shuffles if "rank" in columns]


def test_metrics_at_k_do_not_shuffle_recommendations(lists, relevant, shuffles):
    metrics_df = metrics.compute_metrics_at_k(lists, relevant, 2).select(
        "k", "n_recommended", "n_relevant", "hits", "ndcg"
    )
    assert_same_rows(
        metrics_df,
        [(1, 60, 64, 1, 1 / 61), (2, 120, 64, 3, (1 + 1 / (1 + math.log2(3))) / 61)],
    )
    assert not [columns for columns in shuffles if {"user_id", "rank"} <= columns]


def test_per_user_metrics_collect_only_hits(spark, lists, relevant, shuffles):
    metrics_df = metrics.compute_metrics_per_user(
        lists, relevant, make_df(spark, [(99,), (99,), (None,)], "user_id bigint")
    )
    with_hits = [(0, 2, 3, [1, 2], 1.0, 2 / 3), (1, 2, 2, [2], 0.5, 0.5)]
    without_recs = [
        (60, 0, 1, [], 0.0, 0.0),
        (99, 0, 0, [], 0.0, 0.0),
        (None, 0, 0, [], 0.0, 0.0),
    ]
    assert_same_rows(
        metrics_df,
        [
            *with_hits,
            *without_recs,
            *((user, 2, 1, [], 0.0, 0.0) for user in range(2, 60)),
        ],
    )
    assert not [columns for columns in shuffles if {"movie_id", "rank"} <= columns]


def test_time_cutoff_is_exact_without_shuffling_timestamps(spark, shuffles):
    timestamps = sorted(
        [
            -(2**63),
            -5,
            *range(10**9, 10**9 + 9000, 3),
            *[10**9 + 7000] * 500,
            10**12,
            2**63 - 1,
        ]
    )
    ratings = make_df(spark, [(ts,) for ts in [None, *timestamps]], "rated_at bigint")
    for percent in (1, 50, 80, 100):
        assert (
            splitting.find_time_cutoff(ratings, percent)
            == timestamps[math.ceil(len(timestamps) * percent / 100) - 1]
        )
    assert splitting.find_time_cutoff(ratings.filter("rated_at is null")) is None
    assert not [columns for columns in shuffles if "rated_at" in columns]


def test_rated_movies_returns_each_movie_once_per_group_not_per_rating(ratings):
    with FactorSolver(ratings, AlsSettings(rank=2)) as solver:
        assert_same_rows(solver.rated_movies(), [(movie,) for movie in range(4)] * 2)


@pytest.mark.parametrize(("banned", "listed"), [(None, [1, 2]), ([1, 3, 9], [2, 4])])
def test_zero_vector_query_returns_lowest_ids_without_scanning_blocks(
    spark, monkeypatch, banned, listed
):
    monkeypatch.delattr(dense._BlockSearch, "scan_cells")
    queries = make_vectors_df(spark, [(5, [0.0]), (6, [1.0])])
    items = make_vectors_df(spark, [(n, [float(n)]) for n in range(1, 10)])
    excluded = banned and make_df(
        spark, [(5, item) for item in banned], "query bigint, item bigint"
    )
    with configured(spark, {limits.MAX_BROADCAST_VECTORS.key: 3}):
        actual = dense.top_k_by_dot_product(queries, items, 2, excluded)
    assert_same_rows(
        actual,
        [
            (5, 1, listed[0], 0.0),
            (5, 2, listed[1], 0.0),
            (6, 1, 9, 9.0),
            (6, 2, 8, 8.0),
        ],
    )


def test_joining_titles_from_large_catalog_does_not_shuffle_recommendations(
    spark, lists, shuffles
):
    # The titles are synthetic.
    rows = [(movie, f"Part {movie}", "Farce") for movie in range(2, 50)]
    actual = collaborative.titled(
        lists, make_df(spark, rows, "movie_id bigint, title string, genres string")
    )
    entries = [(1, 1, None, None, 2.0), (2, 2, "Part 2", "Farce", 1.0)]
    assert_same_rows(
        actual, [(user, *entry) for user in range(60) for entry in entries]
    )
    assert not [columns for columns in shuffles if "user_id" in columns]
