"""Per-id lists of factor indices and ratings, laid out so tasks can accumulate normal equations by matrix products."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from flickfactor.functions.arrays import (
    serialize_table,
    find_run_starts,
    deserialize_table,
)

_IDS_PER_BATCH = 1024
_RATINGS_PER_PRODUCT = 1 << 14


def serialize_rating_lists(
    ids: np.ndarray, id_idx: np.ndarray, factor_idx: np.ndarray, ratings: np.ndarray
) -> bytes:
    """Group ratings by id and serialize them, shortest lists first.

    For each rating, ``id_idx`` is its index into ``ids`` and ``factor_idx`` is its row in the factor matrix.
    """
    counts = np.bincount(id_idx, minlength=len(ids))
    count_order = np.argsort(counts, kind="stable")
    order = np.argsort((np.argsort(count_order) << 32)[id_idx] | factor_idx)
    offsets = pa.array(np.append(0, np.cumsum(counts[count_order])), pa.int32())
    lists = (
        pa.ListArray.from_arrays(offsets, values[order])
        for values in (factor_idx.astype(np.int32), ratings)
    )
    return serialize_table(
        pa.table([ids[count_order], *lists], ["id", "slots", "ratings"]), _IDS_PER_BATCH
    )


def aggregate_rating_lists(
    lists: pa.BinaryScalar, factors: np.ndarray, implicit: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ids and their sums: Gram matrix upper triangle, right-hand side, squared ratings and count."""
    rank = factors.shape[1]
    packed_idx = np.flatnonzero(
        np.vstack([np.triu(np.ones((rank, rank))), np.ones(rank)])
    )
    for batch in filter(len, deserialize_table(lists)):
        counts = np.asarray(batch["slots"].value_lengths())
        factor_idx = np.asarray(batch["slots"].flatten())
        ratings = np.asarray(batch["ratings"].flatten(), np.float64)
        products = np.zeros((len(batch), rank + 1, rank))
        sum_squares = np.zeros(len(batch))
        for rows, indices in _batch_by_length(counts):
            vectors = factors.take(factor_idx[indices], axis=0).astype(np.float64)
            values = ratings[indices][:, :, None]
            weighted = np.concatenate(
                [vectors * values, values + 1] if implicit else [vectors, values],
                axis=2,
            )
            products[rows] += weighted.transpose(0, 2, 1) @ vectors
            sum_squares[rows] += np.einsum("nri,nri->n", values, values)
        sums = np.vstack(
            [products.reshape(len(batch), -1).T[packed_idx], sum_squares, counts]
        )
        yield np.asarray(batch["id"]), sums.T


def _batch_by_length(counts: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (row slice, entry indices) for runs of equal-length lists, in bounded chunks with one row per list."""
    offsets = np.cumsum(counts) - counts
    for lo, hi in itertools.pairwise([*find_run_starts(counts), len(counts)]):
        length = counts[lo]
        chunk_size = max(1, _RATINGS_PER_PRODUCT // (hi - lo))
        for start in range(0, length, chunk_size):
            yield slice(lo, hi), offsets[lo:hi, None] + np.arange(
                start, min(start + chunk_size, length)
            )
