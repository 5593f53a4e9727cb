"""Test SimHash fingerprints against a pure Python reference, and vantage-point search against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import create_map, lit

from flickfactor.functions.arrays import label_connected_components
from flickfactor.llm import simhash, vantage_trees
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    brute_force_components,
    split_into_words,
)
from tests.support import assert_same_rows, make_df, to_tuples


def reference_simhash(text: str | None) -> int:
    words = split_into_words(text, lower=True)
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, 1 if words else 0))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_clustered_fingerprints(n_random: int, n_clustered: int) -> np.ndarray:
    """Generate random fingerprints, some with a neighbor at Hamming distance 1-6, plus a cluster varying in only 20 bits."""
    rng = random.Random(0)
    points = [rng.getrandbits(64) for _ in range(n_random)]
    points += [
        point ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for point in points[::3]
    ]
    points += [points[0] ^ rng.getrandbits(20) << 7 for _ in range(n_clustered)]
    return np.unique(np.array(points, np.uint64))


def brute_force_hamming_pairs(points: np.ndarray, max_distance: int) -> set[tuple]:
    left, right = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    return {
        pair
        for pair in zip(points[left].tolist(), points[right].tolist(), strict=True)
        if pair[0] < pair[1]
    }


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    rng = random.Random(1)
    originals = [prose(rng, 12) for _ in range(30)]
    edited = [
        f"{originals[n % 3]} {' '.join(prose(rng).split()[: n % 7])}" for n in range(90)
    ]
    texts = [
        *originals,
        *edited,
        originals[4].upper(),
        *[originals[5]] * 60,
        *EDGE_CASE_TEXTS,
        prose(rng, 1500),
    ]
    rows = [
        (doc_id << 32, text)
        for doc_id, text in zip(
            rng.sample(range(-99, 999), len(texts)), texts, strict=True
        )
    ]
    return [*rows, rows[6], (rows[7][0], prose(rng)), (None, prose(rng))]


def test_fingerprints_and_components_match_brute_force(
    spark, documents, either_limits, scalable_plans
):
    ids = [doc_id for doc_id, _ in documents]
    fingerprints = [reference_simhash(text) for _, text in documents]
    component_ids = brute_force_components(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    assert len(set(component_ids)) < len(set(fingerprints)) - 20
    actual = to_tuples(
        simhash.near_duplicates(
            make_df(spark, documents, DOCS_SCHEMA).withColumn(
                "fingerprint", lit("clash")
            )
        )
    )
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ]
    assert_same_rows(
        actual_unsigned, zip(ids, fingerprints, component_ids, strict=True)
    )


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    first, second, third = (prose(random.Random(seed)) for seed in range(3))
    rows = [
        (5, first),
        (2, first.replace(" ", "  ")),
        (7, second),
        (7, second),
        (5, third),
        (None, None),
        (1, ""),
    ]
    docs_df = make_df(spark, rows, DOCS_SCHEMA).withColumns(
        {"identity": lit(1), "row": create_map(lit(1), lit(2))}
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], (7, second), (5, third), (None, None)],
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 6])
def test_every_pair_within_max_distance_shares_a_leaf(max_distance):
    points = make_clustered_fingerprints(3000, 1200)
    leaves = vantage_trees.iter_candidate_leaves(points, max_distance)
    assert set().union(
        *(brute_force_hamming_pairs(leaf, max_distance) for leaf in leaves)
    ) == brute_force_hamming_pairs(points, max_distance)


def test_trees_prune_most_candidate_pairs():
    points = make_clustered_fingerprints(75_000, 0)
    assert (
        sum(len(leaf) ** 2 for leaf in vantage_trees.iter_candidate_leaves(points, 4))
        < 0.04 * len(points) ** 2
    )


def test_shards_stay_small_and_components_match_brute_force(spark, monkeypatch):
    points = make_clustered_fingerprints(2500, 2000)
    shard_sizes = Counter()
    map_groups = vantage_trees.map_groups

    def spy_map_groups(df, keys, *args):
        shard_sizes.update(to_tuples(df.select(*keys)))
        return map_groups(df, keys, *args)

    def get_component_labels(pairs) -> list[int]:
        return label_connected_components(
            len(points), *np.searchsorted(points, np.array(list(pairs), np.uint64).T)
        ).tolist()

    monkeypatch.setattr(vantage_trees, "map_groups", spy_map_groups)
    fingerprints_df = make_df(
        spark, zip(points.view(np.int64).tolist()), "fingerprint bigint"
    )
    links = [
        (a % 2**64, b % 2**64)
        for a, b in to_tuples(
            vantage_trees.find_spanning_links(fingerprints_df, len(points), 4)
        )
    ]
    assert get_component_labels(links) == get_component_labels(
        brute_force_hamming_pairs(points, 4)
    )
    assert max(shard_sizes.values()) < 1000
