"""Tests that approximate, sampling and ML queries stay within their stated error bounds."""

import bisect
import itertools
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from flickfactor.operators.splitting import SplitRule
from flickfactor.plans import baselines, insights, preparation
from flickfactor.plans import sql_fragments as sql
from flickfactor.sources import schemas
from tests.brute_force import rms
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    sample_data_dir,
    to_tuples,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.fixture(params=["awkward", "generated"])
def data_dir(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else sample_data_dir("sf0.01")


def assert_high_recall_subset(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that `actual` is a duplicate-free subset of `expected` with matching values and at least 90% recall."""
    pairs = {row[:2] for row in actual}
    assert_same_rows(actual, [row for row in expected if row[:2] in pairs])
    assert len(actual) >= 0.9 * len(expected) > 0


def test_similar_users(spark, data_dir):
    query = f"WITH {sql.CLEAN_RATINGS} SELECT user_id, list(movie_id) FROM clean GROUP BY 1 HAVING count(*) >= 20"
    active_users = sorted(
        (user, set(movies)) for user, movies in to_tuples(run_sql(query, data_dir))
    )
    expected = [
        (
            user,
            other_user,
            len(movies & other_movies),
            len(movies & other_movies) / len(movies | other_movies),
        )
        for (user, movies), (other_user, other_movies) in itertools.combinations(
            active_users, 2
        )
        if 2 * len(movies & other_movies) >= len(movies | other_movies)
    ]
    assert_high_recall_subset(
        to_tuples(baselines.similar_users_approx(spark, data_dir)), expected
    )


def test_genre_audiences(spark, data_dir):
    query = f"""WITH {sql.MOVIE_GENRES},
    dated AS (
        SELECT *, year(make_timestamp(if(rated_at BETWEEN 0 AND 4102444799, rated_at, NULL) * 1000000)) AS year
        FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    ),
    labelled AS (
        SELECT coalesce(genre, 'NONE') AS genre, year, user_id FROM dated LEFT JOIN movie_genres USING (movie_id)
        UNION ALL SELECT 'ALL', year, user_id FROM dated
    )
    SELECT genre, period, count(*), count(DISTINCT user_id)
    FROM (SELECT *, unnest([coalesce(year::TEXT, 'unknown'), 'ALL']) AS period FROM labelled) GROUP BY ALL"""
    actual = sorted(to_tuples(insights.genre_audience_approx(spark, data_dir)))
    expected = sorted(to_tuples(run_sql(query, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def assert_quantiles_are_close(spark, data_dir: str) -> None:
    users, movies, _, timestamps = zip(
        *to_tuples(run_sql(preparation.RATINGS_CLEAN_SQL, data_dir)), strict=True
    )
    measures = {
        "per_user": sorted(Counter(users).values()),
        "per_movie": sorted(Counter(movies).values()),
        "rated_at": sorted(ts for ts in timestamps if ts is not None),
    }
    rows = sorted(to_tuples(insights.activity_quantiles_approx(spark, data_dir)))
    assert [row[:2] for row in rows] == list(
        itertools.product(sorted(measures), (1, 10, 25, 50, 75, 90, 99))
    )
    for measure, percentile, n, value in rows:
        min_rank = bisect.bisect_left(measures[measure], value) + 1
        max_rank = bisect.bisect_right(measures[measure], value)
        rank_tolerance = 0.001 * n + 1
        assert n == len(measures[measure])
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= percentile * n / 100
            <= max_rank + rank_tolerance
        )


def test_activity_quantiles(spark, data_dir):
    assert_quantiles_are_close(spark, data_dir)


def test_quantiles_preserve_precision_of_large_timestamps(spark, tmp_path):
    ratings = [(user, 1, 3.0, 2**62 + 100_003 * user + 1) for user in range(50)]
    assert_quantiles_are_close(spark, write_tables(tmp_path, ratings=ratings))


def test_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(spark, data_dir):
    shares = defaultdict(dict)
    for user, genre, *_, share in to_tuples(
        run_sql(insights.USER_GENRE_TASTES_SQL, data_dir)
    ):
        shares[user][genre] = share
    users, n_genres, clusters, distances = zip(
        *to_tuples(insights.user_taste_clusters(spark, data_dir)), strict=True
    )
    assert sorted(zip(users, n_genres, strict=True)) == sorted(
        (user, len(genre_shares)) for user, genre_shares in shares.items()
    )
    assert set(clusters) <= set(range(8))
    genres = sorted(set().union(*shares.values()))
    points = np.array(
        [[shares[user].get(genre, 0.0) for genre in genres] for user in users]
    )

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed: int) -> float:
        labels = (
            ((points[:, None] - np.random.default_rng(seed).choice(points, 8)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(30):
            labels = compute_centroid_distances(labels).argmin(axis=1)
        return compute_centroid_distances(labels).min(axis=1).sum()

    assignments = np.unique(clusters, return_inverse=True)[1]
    centroid_distances = compute_centroid_distances(assignments)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(users)), assignments], abs=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.95
    assert sum(distances) <= 1.25 * min(map(compute_kmeans_inertia, range(10)))


def test_random_split_is_complete_disjoint_and_deterministic(spark, data_dir):
    rows = to_tuples(preparation.ratings_random_split(spark, data_dir))
    clean_ratings = run_sql(preparation.RATINGS_CLEAN_SQL, data_dir).drop_columns(
        "rated_at"
    )
    assert_same_rows([row[:3] for row in rows], clean_ratings)
    assert fmean(row[3] == "train" for row in rows) == pytest.approx(0.8, abs=0.04)
    assert_same_rows(preparation.ratings_random_split(spark, data_dir), rows)


@pytest.mark.parametrize("split_by", ["hash", "random", "time"])
def test_each_split_rule_respects_train_percent(spark, split_by):
    ratings = make_df(
        spark, [(user, 1, 3.0, user) for user in range(2000)], schemas.RATINGS
    )
    split_counts = Counter(
        split
        for (split,) in to_tuples(
            SplitRule(split_by, train_percent=60).label(ratings).select("split")
        )
    )
    assert split_counts.total() == 2000
    assert split_counts["train"] == pytest.approx(
        1200, abs=0 if split_by == "time" else 80
    )
