"""Tests for the NumPy linear algebra helpers against their mathematical definitions."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from flickfactor.functions import linalg

seeds = st.integers(0, 2**32 - 1)
hypothesis_settings = settings(max_examples=40, deadline=None, database=None)


@hypothesis_settings
@given(seeds, st.integers(1, 12), st.sampled_from([1e-6, 0.1, 10.0]))
def test_solve_nonnegative_satisfies_kkt_conditions(seed, rank, reg_param):
    rng = np.random.default_rng(seed)
    design = rng.normal(size=(50, rng.integers(1, 20), rank))
    grams = design.transpose(0, 2, 1) @ design + reg_param * np.eye(rank)
    targets = np.einsum("nri,nr->ni", design, rng.normal(size=design.shape[:2]))
    targets[0] = 0
    solutions = linalg.solve_nonnegative(grams, targets)
    gradients = np.einsum("nij,nj->ni", grams, solutions) - targets
    assert solutions.min() >= 0
    assert gradients.min() > -1e-6
    assert np.abs(gradients[solutions > 0]).max(initial=0) < 1e-6


@hypothesis_settings
@given(seeds, st.integers(1, 700), st.integers(1, 200))
def test_top_k_inner_products_matches_full_sort_with_ties_and_exclusions(
    seed, n_items, k
):
    rng = np.random.default_rng(seed)
    queries, items = (
        rng.integers(-1, 3, size=(n, 3)).astype(float) for n in (20, n_items)
    )
    items = items[np.argsort(-np.linalg.norm(items, axis=1))]
    ids = rng.permutation(n_items) - 5
    is_excluded = rng.random((20, n_items)) < rng.random((20, 1))
    top_ids, top_scores = linalg.top_k_inner_products(
        queries, items, ids, k, np.nonzero(is_excluded), np.full(20, -np.inf), 0
    )
    for row, scores in enumerate(queries @ items.T):
        expected = sorted(
            zip(-scores[~is_excluded[row]], ids[~is_excluded[row]], strict=True)
        )[:k]
        is_valid = top_scores[row] > -np.inf
        assert (
            list(zip(-top_scores[row][is_valid], top_ids[row][is_valid], strict=True))
            == expected
        )


@hypothesis_settings
@given(seeds, st.integers(1, 30))
def test_cell_cosine_bounds_hold_for_every_vector(seed, n_cells):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        linalg.normalize_rows(rng.normal(1, 1, size=(n, 4)))[0] for n in (300, 40)
    )
    centers = vectors[rng.integers(0, 40, n_cells)]
    cells = (vectors @ centers.T).argmax(axis=1)
    cosines = (vectors @ centers.T).max(axis=1)
    min_cosines = np.array(
        [cosines[cells == cell].min(initial=1.0) for cell in range(n_cells)]
    )
    assert (
        linalg.cell_cosine_bounds(queries, centers, min_cosines)[:, cells]
        >= queries @ vectors.T
    ).all()


def test_solve_nonnegative_uses_batched_elimination(monkeypatch):
    rng = np.random.default_rng(0)
    design = rng.random((40, 3, 10))
    expected = rng.random((40, 10)) * (rng.random((40, 10)) < 0.7)
    grams = design.transpose(0, 2, 1) @ design + 0.3 * np.eye(10)
    targets = np.einsum("nij,nj->ni", grams, expected) - (expected == 0)
    monkeypatch.delattr(np.linalg, "solve")
    assert np.abs(linalg.solve_nonnegative(grams, targets) - expected).max() < 1e-12
