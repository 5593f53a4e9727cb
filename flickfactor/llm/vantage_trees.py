"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

A node splits fingerprints at their median distance to a vantage point. By the triangle inequality, two fingerprints
within ``radius`` of each other differ by at most ``radius`` in that distance. The inner branch therefore also includes
those up to ``radius`` beyond the boundary, which guarantees that every close pair shares a leaf.

Distances between unrelated fingerprints concentrate around 32, so at radius 4 a branch retains 69% of its parent and a
single tree would be nearly quadratic. The bits are therefore partitioned across several trees, so that a close pair
differs by at most one bit in at least one tree. At that radius a branch retains about 58%.

The top levels of each tree are built from a sample and route all fingerprints to shards. Each shard then builds its
own trees.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sequence, xxhash64

from flickfactor import limits
from flickfactor.functions.arrays import label_connected_components
from flickfactor.llm.groups import (
    TILE_PAIR_COLUMNS,
    replicate_to_tile_pairs,
    map_groups,
)

# Maximum sample size for building the routing trees. The sample affects only partitioning, not correctness.
MAX_SAMPLE = 1 << 20

_SAMPLE_PER_SHARD = 32
_LEAF_SIZE = 384
_VANTAGE_TRIALS = 4
_DISTANCES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree over the bits in ``mask``. Arrays are indexed by node, and the root is node 0.

    A node's children are ``inner`` and ``inner + 1``; a leaf has ``inner`` 0.
    """

    mask: np.uint64
    radius: int
    vantage: np.ndarray
    boundary: np.ndarray
    inner: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, mask: np.uint64, radius: int, leaf_size: int
    ) -> tuple["VantageTree", dict[int, np.ndarray]]:
        """Return a new tree and the points in each leaf. A leaf may exceed ``leaf_size`` if no split reduces cost."""
        pending, nodes, leaves = {0: points}, [], {}
        while pending:
            members = pending.pop(len(nodes))
            split = (
                _find_best_split(members & mask, radius)
                if len(members) > leaf_size
                else None
            )
            if split is None:
                leaves[len(nodes)] = members
                nodes.append((0, 0, 0))
                continue
            vantage, boundary, distances = split
            inner = len(nodes) + len(pending) + 1
            pending[inner], pending[inner + 1] = (
                members[distances <= boundary + radius],
                members[distances > boundary],
            )
            nodes.append((vantage, boundary, inner))
        vantage, boundary, inner = zip(*nodes, strict=True)
        return (
            cls(
                mask,
                radius,
                np.array(vantage, np.uint64),
                np.array(boundary),
                np.array(inner),
            ),
            leaves,
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Route points to their leaves, yielding parallel arrays of leaf ids and points level by level."""
        nodes = np.zeros(len(points), np.int64)
        while len(nodes):
            is_leaf = self.inner[nodes] == 0
            if is_leaf.any():
                yield nodes[is_leaf], points[is_leaf]
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            margin = (
                np.bitwise_count(points & self.mask ^ self.vantage[nodes])
                - self.boundary[nodes]
            )
            is_inner = margin <= self.radius
            is_outer = margin > 0
            nodes = np.concatenate(
                [self.inner[nodes[is_inner]], self.inner[nodes[is_outer]] + 1]
            )
            points = np.concatenate([points[is_inner], points[is_outer]])


def find_spanning_links(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return (node, other) edges between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance``. Every such pair is found, but
    each shard emits at most one edge per fingerprint.
    """
    shard_size = min(
        limits.MAX_ROWS_PER_KEY.of(fingerprints),
        max(4 * math.isqrt(n_fingerprints), _LEAF_SIZE),
    )
    stride = max(
        shard_size // _SAMPLE_PER_SHARD, math.ceil(n_fingerprints / MAX_SAMPLE), 1
    )
    sample = (
        fingerprints.select("fingerprint")
        .filter(xxhash64("fingerprint") % stride == 0)
        .limit(MAX_SAMPLE)
    )
    sample = _fingerprints_to_numpy(sample.toArrow())
    samples_per_shard = max(shard_size // stride, _SAMPLE_PER_SHARD)

    routing_trees = []
    for mask, radius in _partition_bits(sample, max_distance):
        tree, leaves = VantageTree.grow(sample, mask, radius, samples_per_shard)
        # A cluster of near-duplicates cannot be split by distance, so partition its leaf into tiles.
        n_tiles = [
            max(math.ceil(len(leaves.get(node, ())) / samples_per_shard), 1)
            for node in range(len(tree.inner))
        ]
        routing_trees.append((tree, np.array(n_tiles)))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_index, (tree, n_tiles) in enumerate(routing_trees):
                for leaves, points in tree.route(_fingerprints_to_numpy(batch)):
                    columns = [
                        leaves * len(routing_trees) + tree_index,
                        n_tiles[leaves],
                        points.view(np.int64),
                    ]
                    yield pa.record_batch(columns, ["shard", "n_tiles", "fingerprint"])

    def find_shard_edges(shard: pa.Table) -> dict:
        points = np.sort(_fingerprints_to_numpy(shard))
        roots = _label_components(points, max_distance)
        is_non_root = roots != np.arange(len(points))
        return {
            "node": points[is_non_root].view(np.int64),
            "other": points[roots[is_non_root]].view(np.int64),
        }

    sharded = fingerprints.select("fingerprint").mapInArrow(
        assign_shards, "shard long, n_tiles long, fingerprint long"
    )
    tile = pmod(F.hash("fingerprint"), col("n_tiles"))
    tiled = replicate_to_tile_pairs(
        sharded, tile, sequence(lit(0), col("n_tiles") - 1)
    ).drop("n_tiles", "tile")
    return map_groups(
        tiled, ["shard", *TILE_PAIR_COLUMNS], find_shard_edges, "node long, other long"
    )


def iter_candidate_leaves(
    points: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield small sets of points such that every pair within ``max_distance`` shares at least one set.

    A leaf that stays large because its points match on the masked bits is split recursively on the bits that vary.
    """
    if len(points) > _LEAF_SIZE:
        trees = (
            VantageTree.grow(points, *params, _LEAF_SIZE)
            for params in _partition_bits(points, max_distance)
        )
        leaves = list(
            itertools.chain.from_iterable(leaves.values() for _, leaves in trees)
        )
        if sum(len(leaf) ** 2 for leaf in leaves) < len(points) ** 2:
            for leaf in leaves:
                yield from iter_candidate_leaves(leaf, max_distance)
            return
    yield points


def _fingerprints_to_numpy(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(rows["fingerprint"], np.int64).view(np.uint64)


def _partition_bits(
    points: np.ndarray, max_distance: int
) -> list[tuple[np.uint64, int]]:
    """Return each tree's (mask, radius). Any pair within ``max_distance`` is within at least one tree's radius."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    bits_by_variance = bits[
        np.argsort(
            [abs(2 * np.count_nonzero(points & bit) - len(points)) for bit in bits]
        )
    ]
    band_masks = np.array(
        [
            bits_by_variance[band :: max_distance + 1].sum()
            for band in range(max_distance + 1)
        ]
    )
    return [
        (masks.sum(), len(masks) - 1)
        for masks in np.split(band_masks, range(2, len(band_masks), 2))
    ]


def _find_best_split(
    points: np.ndarray, radius: int
) -> tuple[np.uint64, int, np.ndarray] | None:
    """Return the (vantage, boundary, distances) minimizing within-branch pairs, or None if the gain is too small."""
    min_pairs = 0.95 * len(points) ** 2
    best_split = None
    for vantage in points[:: math.ceil(len(points) / _VANTAGE_TRIALS)]:
        distances = np.bitwise_count(points ^ vantage)
        cumulative_counts = np.cumsum(np.bincount(distances, minlength=65 + radius))
        pair_counts = (
            cumulative_counts[radius:] ** 2
            + (len(points) - cumulative_counts[:65]) ** 2
        )
        if pair_counts.min() < min_pairs:
            min_pairs = pair_counts.min()
            best_split = (vantage, int(pair_counts.argmin()), distances)
    return best_split


def _label_components(points: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each point with the lowest index in its connected component of close pairs. ``points`` must be sorted."""
    nodes = [np.empty(0, np.int64)]
    roots = [np.empty(0, np.int64)]
    for leaf in iter_candidate_leaves(points, max_distance):
        labels = np.arange(len(leaf))
        chunk_size = max(_DISTANCES_AT_ONCE // len(leaf), 1)
        for start in range(0, len(leaf), chunk_size):
            rows = slice(start, start + chunk_size)
            is_close = np.bitwise_count(leaf[rows, None] ^ leaf[start:]) <= max_distance
            if np.count_nonzero(is_close) > len(is_close):
                left, right = np.nonzero(
                    is_close & (labels[rows, None] != labels[start:])
                )
                labels = label_connected_components(
                    len(leaf), labels[start + left], labels[start + right]
                )[labels]
        is_non_root = labels != np.arange(len(leaf))
        nodes.append(np.searchsorted(points, leaf[is_non_root]))
        roots.append(np.searchsorted(points, leaf[labels[is_non_root]]))
    return label_connected_components(
        len(points), np.concatenate(nodes), np.concatenate(roots)
    )
