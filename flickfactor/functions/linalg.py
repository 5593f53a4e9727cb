"""Dense linear algebra on batches of factor vectors."""

import numpy as np

# Relative tolerance for floating-point error when comparing a bound with a score.
TOLERANCE = 1e-9

_FIRST_CHUNK, _WIDEST_CHUNK = 128, 1024
_MAX_FULL_EXCHANGES = 8


def normalize_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero rows stay zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def solve_nonnegative(gram_matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimises ``x'Gx / 2 - b'x`` for each positive definite system ``(G, b)``.

    Uses block principal pivoting (Kim and Park, 2011), vectorized over all systems. A system that has not converged
    after a few full exchanges falls back to exchanging one variable at a time, which guarantees termination.
    """
    systems = np.concatenate([gram_matrices.transpose(1, 2, 0), rhs.T[:, None]], axis=1)
    solutions = np.zeros(rhs.shape)
    is_free, pending = np.ones(rhs.T.shape, dtype=bool), np.arange(len(rhs))
    min_gradient = -TOLERANCE * np.abs(rhs).max(axis=1)
    n_exchanges = 0
    while len(pending):
        x = _solve_free_variables(np.ascontiguousarray(systems), is_free)
        gradient = np.einsum("ijn,jn->in", systems[:, :-1], x) - systems[:, -1]
        is_infeasible = (x < 0) | (~is_free & (gradient < min_gradient[pending]))
        if n_exchanges >= _MAX_FULL_EXCHANGES:
            is_infeasible &= np.cumsum(is_infeasible, axis=0) == 1
        solutions[pending] = x.T
        unconverged = np.flatnonzero(is_infeasible.any(axis=0))
        systems, is_free = (
            values.take(unconverged, axis=-1)
            for values in (systems, is_free ^ is_infeasible)
        )
        pending = pending[unconverged]
        n_exchanges += 1
    return np.abs(solutions)


def _solve_free_variables(systems: np.ndarray, is_free: np.ndarray) -> np.ndarray:
    """Solve for the free variables by Gaussian elimination, fixing the others at 0.

    Positive definite systems need no pivoting. The last axis indexes the systems, and the last column of each
    system is its right-hand side.
    """
    upper = np.empty(systems.shape)
    inv_pivots = np.empty(is_free.shape)
    x = np.empty(is_free.shape)
    for row in range(len(is_free)):
        eliminated = np.einsum(
            "kn,kjn->jn", upper[:row, row] * inv_pivots[:row], upper[:row, row:]
        )
        np.subtract(systems[row, row:], eliminated, out=upper[row, row:])
        np.divide(is_free[row], upper[row, row], out=inv_pivots[row])
    for row in reversed(range(len(is_free))):
        x[row] = (
            upper[row, -1]
            - np.einsum("jn,jn->n", upper[row, row + 1 : -1], x[row + 1 :])
        ) * inv_pivots[row]
    return x


def top_k_inner_products(
    queries: np.ndarray,
    items: np.ndarray,
    item_ids: np.ndarray,
    k: int,
    excluded: tuple[np.ndarray, np.ndarray],
    min_scores: np.ndarray,
    slack: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of each query's top ``k`` items, breaking ties by lower id.

    ``items`` must be sorted by descending norm, so a query can stop early once no remaining item can exceed its
    k-th best score or its minimum score by more than the relative margin ``slack``. ``excluded`` holds the
    (query row, item row) pairs to skip. Unfilled positions have a score of ``-inf``.
    """
    query_norms = np.linalg.norm(queries, axis=1)
    best_ids = np.zeros((len(queries), k), dtype=np.int64)
    best_scores = np.full((len(queries), k), -np.inf)
    start, chunk_size = 0, max(_FIRST_CHUNK, k)
    while start < len(items):
        thresholds = np.maximum(min_scores, best_scores[:, -1])
        upper_bounds = query_norms * np.linalg.norm(items[start]) * (1 + TOLERANCE)
        is_active = upper_bounds * (1 - slack) >= thresholds
        active = np.flatnonzero(is_active)
        if not len(active):
            break
        scores = queries[active] @ items[start : start + chunk_size].T
        in_chunk = (
            is_active[excluded[0]]
            & (excluded[1] >= start)
            & (excluded[1] < start + chunk_size)
        )
        scores[
            np.searchsorted(active, excluded[0][in_chunk]),
            excluded[1][in_chunk] - start,
        ] = -np.inf
        cutoffs = np.maximum(thresholds[active], -2 * upper_bounds[active])
        if start == 0 and scores.shape[1] >= k:
            cutoffs = np.maximum(cutoffs, np.partition(scores, -k, axis=1)[:, -k])
        candidates = np.flatnonzero(
            scores >= (cutoffs - TOLERANCE * upper_bounds[active])[:, None]
        )
        rows = active[candidates // scores.shape[1]]
        columns = start + candidates % scores.shape[1]
        # Rounding in a matrix product varies by element. Recompute in a fixed order so that identical items tie.
        stable_scores = np.cumsum(queries[rows] * items[columns], axis=1)[:, -1]
        _merge_top_k(best_ids, best_scores, rows, item_ids[columns], stable_scores)
        start = start + chunk_size
        chunk_size = min(2 * chunk_size, _WIDEST_CHUNK)
    return best_ids, best_scores


def _merge_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    k = best_ids.shape[1]
    affected_rows = np.unique(rows)
    rows = np.concatenate([rows, np.repeat(affected_rows, k)])
    ids = np.concatenate([ids, best_ids[affected_rows].ravel()])
    scores = np.concatenate([scores, best_scores[affected_rows].ravel()])
    order = np.lexsort((ids, -scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)
    ]
    best_ids[affected_rows], best_scores[affected_rows] = (
        ids[top_indices],
        scores[top_indices],
    )


def cell_cosine_bounds(
    unit_queries: np.ndarray, anchors: np.ndarray, min_cosines: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the cosine similarity between each unit query vector and any member of each cell.

    A cell contains the vectors closest in angle to its anchor. They lie within a cone around the anchor, and behind
    the hyperplane that bisects that anchor and the query's nearest anchor. The tighter of the two bounds is returned.
    """
    cosines = np.clip(unit_queries @ anchors.T, -1, 1)
    angle_to_cone = np.arccos(cosines) - np.arccos(np.clip(min_cosines, -1, 1))
    anchor_distance = np.sqrt(
        np.maximum(2 - 2 * anchors[cosines.argmax(axis=1)] @ anchors.T, 1e-6)
    )
    distance_to_plane = np.minimum(
        (cosines.max(axis=1, keepdims=True) - cosines) / anchor_distance, 1
    )
    bounds = np.minimum(
        np.cos(np.maximum(angle_to_cone, 0)), np.sqrt(1 - distance_to_plane**2)
    )
    return np.maximum(bounds, 0) + 1e-6
