"""Tests for dense and sparse vector search against brute-force pairwise comparison."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id
from flickfactor.functions.linalg import normalize_rows
from flickfactor.operators import rules
from flickfactor.operators.requests import find_similar_unrated
from flickfactor.operators.search import dense, minhash
from tests.brute_force import Factors, to_ranked_rows, best
from tests.support import assert_same_rows, make_df, to_tuples

DENSE_SCHEMA = "id bigint, vector array<float>"
SPARSE_SCHEMA = "id bigint, term string, weight double"
PAIRS_SCHEMA = "query bigint, item bigint"


def make_dense_vectors(seed: int, n: int) -> dict[int, np.ndarray]:
    """Generate vectors with varying norms, a third of them identical, including a zero vector and a 64-bit ID."""
    rng = np.random.default_rng(seed)
    vectors = (rng.random((n, 4)) ** 3 * rng.uniform(0.5, 1.5, (n, 1))).astype(
        np.float32
    )
    vectors[::3] = [0.9, 0.8, 0.7, 0.0]
    vectors[1] = 0
    return dict(
        zip(
            [2**40, *rng.permutation(n - 1).tolist()],
            vectors.astype(float),
            strict=True,
        )
    )


def make_sparse_vectors(
    seed: int, n: int, min_weight: float = 0.2
) -> dict[int, dict[str, float]]:
    """Generate sparse unit vectors with skewed term frequencies. A third of the vectors are identical."""
    rng = random.Random(seed)
    terms = [f"t{i}" for i in range(150)]
    frequencies = [1 / (i + 1) for i in range(150)]
    vectors = {}
    for vector_id in range(n):
        weights = {
            term: rng.uniform(min_weight, 1)
            for term in rng.choices(terms, frequencies, k=rng.randint(1, 7))
        }
        weights = {"t0": 1.0, "t1": 2.0, "t5": 2.0} if vector_id % 3 == 0 else weights
        vectors[vector_id] = {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }
    return vectors


def make_dense_df(spark, vectors):
    return make_df(
        spark, [(key, vector.tolist()) for key, vector in vectors.items()], DENSE_SCHEMA
    )


def make_sparse_df(spark, vectors):
    return make_df(
        spark,
        [(key, *entry) for key, vector in vectors.items() for entry in vector.items()],
        SPARSE_SCHEMA,
    )


def overlap_and_dot_product(vector: dict, other: dict) -> tuple[int, float]:
    shared_terms = sorted(vector.keys() & other.keys())
    return len(shared_terms), sum(vector[term] * other[term] for term in shared_terms)


def make_exclusions(queries, items) -> set[tuple[int, int]]:
    """Generate (query, item) exclusions covering none, a few, most or all of the items for each query."""
    rng = random.Random(1)
    exclusion_rates = zip(queries, itertools.cycle([0, 0.1, 0.9, 1]), strict=False)
    return {
        (query, item)
        for query, rate in exclusion_rates
        for item in items
        if rng.random() < rate
    }


@pytest.mark.parametrize("excluding", [False, True])
def test_top_k_by_dot_product(spark, either_limits, excluding):
    queries = make_dense_vectors(1, 60)
    items = make_dense_vectors(2, 200)
    excluded = make_exclusions(queries, items) if excluding else set()
    expected = []
    for query, vector in queries.items():
        scored = sorted(
            (-sum(vector * other), item)
            for item, other in items.items()
            if (query, item) not in excluded
        )
        expected += [
            (query, rank, item, float(-score))
            for rank, (score, item) in enumerate(scored[:5], 1)
        ]
    excluded_df = make_df(spark, excluded, PAIRS_SCHEMA) if excluding else None
    actual = dense.top_k_by_dot_product(
        make_dense_df(spark, queries), make_dense_df(spark, items), 5, excluded_df
    )
    assert_same_rows(actual, expected)


def test_top_k_by_dot_product_with_negative_values(spark, tiny_limits):
    rng = np.random.default_rng(3)
    queries, items = (
        dict(enumerate(rng.normal(-1, 1, (n, 3)).astype(np.float32).astype(float)))
        for n in (30, 120)
    )
    queries[0] = np.ones(3)
    expected = to_ranked_rows(Factors(queries, items).lists(20))
    assert_same_rows(
        dense.top_k_by_dot_product(
            make_dense_df(spark, queries), make_dense_df(spark, items), 20
        ),
        expected,
    )


def test_slack_bounds_approximation_error_at_every_rank(spark, either_limits):
    queries = make_dense_vectors(4, 40)
    items = make_dense_vectors(5, 600)
    actual = to_tuples(
        dense.top_k_by_dot_product(
            make_dense_df(spark, queries), make_dense_df(spark, items), 5, slack=0.2
        )
    )
    assert len(actual) == 5 * len(queries)
    for query, rank, item, score in actual:
        assert score == pytest.approx(queries[query] @ items[item])
        assert (
            score
            >= 0.8 * sorted(queries[query] @ other for other in items.values())[-rank]
        )


def test_top_k_by_cosine(spark, either_limits):
    vectors = make_dense_vectors(6, 150)
    unit_vectors = {
        key: vector / (np.linalg.norm(vector) or 1) for key, vector in vectors.items()
    }
    expected = []
    for key, unit_vector in unit_vectors.items():
        scored = sorted(
            (-round(float(unit_vector @ other), 12), item)
            for item, other in unit_vectors.items()
            if item != key
        )
        expected += [
            (key, rank, item, -score)
            for rank, (score, item) in enumerate(scored[:4], 1)
        ]
    assert_same_rows(dense.top_k_by_cosine(make_dense_df(spark, vectors), 4), expected)


def test_cosine_search_prunes_most_pairs(spark):
    unit_vectors, _ = normalize_rows(np.random.default_rng(0).random((6000, 4)) ** 3)
    rows = [(item, vector, 1.0) for item, vector in enumerate(unit_vectors.tolist())]
    probes, items = dense.plan_cosine_probes(
        make_df(spark, rows, "item_id bigint, vector array<double>, length double"), 11
    )
    assert (
        probes.join(items.select("cell", "block"), ["cell", "block"]).count()
        < 0.15 * 6000**2
    )


def test_large_basket_is_expanded_across_partitions(spark, tiny_limits):
    n_pairs = math.comb(600, 2)
    basket = make_df(
        spark,
        [([], list(range(600)), 1)],
        "movies array<bigint>, rest array<bigint>, n_users bigint",
    )
    by_partition = (
        rules.extend_itemsets(basket, n_pairs)
        .groupBy(spark_partition_id())
        .agg(F.sum(size("rest")))
    )
    pair_counts = [count for _, count in to_tuples(by_partition)]
    assert sum(pair_counts) == n_pairs
    assert max(pair_counts) < n_pairs / 4


def test_minhash_cosine_pairs_have_no_false_positives_and_high_recall(
    spark, either_limits
):
    vectors = make_sparse_vectors(9, 150)
    cosines = {
        pair: overlap_and_dot_product(*map(vectors.get, pair))[1]
        for pair in itertools.combinations(vectors, 2)
    }
    expected = {pair for pair, cosine in cosines.items() if round(cosine, 9) >= 0.7}
    actual = to_tuples(minhash.find_cosine_pairs(make_sparse_df(spark, vectors), 0.7))
    assert_same_rows(
        actual,
        [(*pair, cosines[pair]) for pair in expected & {row[:2] for row in actual}],
    )
    assert len(expected) - len(actual) <= 0.1 * sum(
        cosines[pair] < 0.999 for pair in expected
    )


def test_minhash_finds_jaccard_pairs_at_threshold(spark, either_limits):
    starts = {
        set_id: 100 * (set_id // 2) + 7 * (set_id % 2) + 1 for set_id in range(200)
    }
    sets = {set_id: {0, *range(start, start + 20)} for set_id, start in starts.items()}
    sets |= {duplicate_id: set(range(-20, 1)) for duplicate_id in range(200, 220)}
    sizes = {
        (a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
    }
    expected = {
        (*pair, n_common, n_common / n_union)
        for pair, (n_common, n_union) in sizes.items()
        if 2 * n_common >= n_union
    }
    memberships = make_df(
        spark,
        [(key, member) for key, members in sets.items() for member in members],
        PAIRS_SCHEMA,
    )
    actual = to_tuples(minhash.find_jaccard_pairs(memberships, 0.5))
    assert len(expected) == 100 + 190
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= len(expected) - 5


def test_lsh_band_width_grows_with_input_size_and_preserves_recall():
    band_params = [
        minhash.choose_band_params(n_vectors, 0.5, 0.99)
        for n_vectors in (0, 10**4, 10**7, 10**10)
    ]
    assert [width for width, _ in band_params] == [2, 3, 5, 6]
    assert all(
        1 - (1 - 0.5**width) ** n_bands >= 0.99 for width, n_bands in band_params
    )


def test_finds_unrated_movies_when_shared_candidates_are_all_rated(spark):
    """User 7 makes one request, user 8 makes a request for every movie, and user 9 has rated every movie."""
    vectors = make_sparse_vectors(10, 60)
    rated = {
        7: set(range(2, 50)),
        8: {movie for movie in vectors if movie % 7},
        9: set(vectors),
        None: set(),
    }
    request_pairs = [(7, 0), (None, 0), *itertools.product([8, 9], vectors)]
    expected = []
    for request_id, (user, query_movie) in enumerate(request_pairs):
        cosines = {
            movie: overlap_and_dot_product(vectors[query_movie], vectors[movie])[1]
            for movie in vectors.keys() - rated[user]
        }
        candidates = {
            movie: round(cosine, 9)
            for movie, cosine in cosines.items()
            if cosine and movie != query_movie
        }
        expected += to_ranked_rows({request_id: best(candidates, 2)})
    requests = [
        (request_id, *pair)
        for request_id, pair in enumerate([*request_pairs, (7, None)])
    ]
    actual = find_similar_unrated(
        make_df(spark, requests, "request_id bigint, user_id bigint, movie_id bigint"),
        make_sparse_df(spark, vectors).withColumnRenamed("id", "movie_id"),
        make_df(
            spark,
            [(user, movie) for user in rated for movie in rated[user]],
            "user_id bigint, movie_id bigint",
        ),
        k=2,
    )
    assert_same_rows(
        actual.select("request_id", "rank", "similar_id", "similarity"), expected
    )


def test_finished_queries_are_stored_without_their_vectors(spark):
    rows = [(1, [1.0, 0.0], [7], [3.0]), (2, [0.0, 1.0], [7], [0.5])]
    scanned = make_df(
        spark,
        rows,
        "query_id bigint, vector array<double>, item_ids array<bigint>, scores array<double>",
    )
    stored, unfinished, min_norm = dense._BlockSearch(1, 0.0, None).unfinished(
        scanned, next_length=2.0
    )
    assert sorted(to_tuples(stored.select("query_id", "vector", "item_ids"))) == [
        (1, None, [7]),
        (2, [0.0, 1.0], [7]),
    ]
    assert to_tuples(unfinished.select("query_id", "floor")) == [(2, 0.5)]
    assert min_norm == pytest.approx(0.5)
