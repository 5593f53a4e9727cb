"""Test embedding near-duplicate detection against brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flickfactor.llm import link_counts
from flickfactor.llm.embedding_dedup import (
    ProjectionSearchSettings,
    find_near_duplicates,
)
from tests.llm.corpus import brute_force_components
from tests.support import assert_same_rows, configured, make_df, to_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_edge_case_vectors() -> list[tuple]:
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(150, 24))
    chain = [originals[0]]
    for _ in range(12):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.985))
    cluster = [
        make_vector_at_cosine(rng, originals[1], cosine)
        for cosine in rng.uniform(0.98, 1, 160)
    ]
    borderline = [
        make_vector_at_cosine(rng, originals[n], 0.98 + (-1) ** n * 1e-7)
        for n in range(10, 30)
    ]
    valid_vectors = [
        *originals,
        *chain,
        *cluster,
        *borderline,
        *[cluster[0]] * 60,
        originals[2] * 1e200,
        originals[2] * 1e-200,
    ]
    malformed_vectors = [
        None,
        [],
        [0.0] * 24,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0],
        [1.0, 2.0, 0.0],
    ]
    rows = [(vector.tolist(), 1) for vector in valid_vectors] + [
        (vector, 1) for vector in malformed_vectors * 2
    ]
    rows += [(originals[3].tolist(), label) for label in (2, None, None)]
    rows = [
        (int(vec_id) << 33, *row)
        for vec_id, row in zip(rng.permutation(len(rows)), rows, strict=True)
    ]
    return [*rows, rows[4], (None, originals[5].tolist(), 1), (None, None, 1)]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(vector: list | None, label: int | None) -> np.ndarray | None:
        values = np.array(vector or [0], float)
        is_valid = label is not None and np.isfinite(values).all() and values.any()
        return values / math.hypot(*values) if is_valid else None

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(*row[1:]) for row in rows]

    def is_linked(i: int, j: int) -> bool:
        if (
            i == j
            or unit_vectors[i] is None
            or unit_vectors[j] is None
            or rows[i][2] != rows[j][2]
        ):
            return False
        return len(unit_vectors[i]) == len(unit_vectors[j]) and bool(
            unit_vectors[i] @ unit_vectors[j] >= 0.98
        )

    return [
        (
            ids[i],
            sum(is_linked(i, j) for j in range(len(rows))),
            component_id,
            component_id is not None and component_id == ids[i],
        )
        for i, component_id in enumerate(brute_force_components(ids, is_linked))
    ]


def test_links_and_components_match_brute_force(spark, either_limits, scalable_plans):
    rows = make_edge_case_vectors()
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {name: lit("clash") for name in ("node", "scope", "kept")}
    )
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}
    ):
        assert_same_rows(
            find_near_duplicates(
                vectors_df, ["label"], ProjectionSearchSettings(window=8)
            ),
            brute_force_dedup(rows),
        )


def test_recall_is_high_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(0.5, size=(4000, 32))
    near_duplicates = [
        make_vector_at_cosine(rng, vector, 0.9801) for vector in originals
    ]
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate([*originals, *near_duplicates])
    ]
    actual = to_tuples(find_near_duplicates(make_df(spark, rows, VECTORS_SCHEMA)))
    assert all(
        component_id in (vec_id, vec_id - 4000) for vec_id, _, component_id, _ in actual
    )
    assert sum(not kept for *_, kept in actual) >= 0.998 * 4000


def test_links_every_duplicate_to_its_original_in_large_cluster_near_threshold(
    spark, scalable_plans
):
    rng = np.random.default_rng(3)
    original = make_vector_at_cosine(rng, rng.normal(size=64), 1)
    unit_vectors = np.array(
        [
            original,
            *(
                make_vector_at_cosine(rng, original, cosine)
                for cosine in rng.uniform(0.981, 0.985, 3000)
            ),
        ]
    )
    n_links = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    actual = to_tuples(
        find_near_duplicates(
            make_df(
                spark,
                [(n, vector.tolist(), 0) for n, vector in enumerate(unit_vectors)],
                VECTORS_SCHEMA,
            )
        )
    )
    assert sum(component_id != 0 for _, _, component_id, _ in actual) == 0
    assert sorted(actual) == [(n, count, 0, n == 0) for n, count in enumerate(n_links)]


def test_recall_is_high_in_dense_region_of_unlinked_vectors(spark):
    rng = np.random.default_rng(4)
    originals = [make_vector_at_cosine(rng, np.ones(64), 0.88) for _ in range(3000)]
    near_duplicates = [
        make_vector_at_cosine(rng, vector, 0.9801) for vector in originals
    ]
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate([*originals, *near_duplicates])
    ]
    actual = to_tuples(
        find_near_duplicates(
            make_df(spark, rows, VECTORS_SCHEMA),
            search=ProjectionSearchSettings(window=8),
        )
    )
    assert all(
        component_id in (vec_id, vec_id - 3000) for vec_id, _, component_id, _ in actual
    )
    assert sum(not kept for *_, kept in actual) >= 0.999 * 3000


def test_counts_links_in_tight_cluster_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    compared_dfs = []
    map_groups = link_counts.map_groups
    monkeypatch.setattr(
        link_counts,
        "map_groups",
        lambda *args: compared_dfs.append(args[0]) or map_groups(*args),
    )
    rows = [
        (n, make_vector_at_cosine(rng, np.ones(16), 0.999).tolist(), 2, 0)
        for n in range(3000)
    ]
    cluster_df = make_df(
        spark,
        rows,
        "node bigint, embedding array<double>, copies bigint, leader bigint",
    )
    counts_df = link_counts.count_links(
        cluster_df.select("node", "leader"), cluster_df, 0.98
    )
    assert_same_rows(counts_df, [(n, 5999) for n in range(3000)])
    assert compared_dfs[0].isEmpty()


def test_settings_scale_passes_with_vector_count_and_reject_invalid_threshold():
    assert (
        ProjectionSearchSettings().n_passes(10**4)
        < ProjectionSearchSettings().n_passes(10**10)
        < 64
    )
    with pytest.raises(ValueError, match="must lie between"):
        ProjectionSearchSettings(threshold=0)
