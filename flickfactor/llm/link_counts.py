"""Exact direct link counts within connected components of near-duplicate vectors, without materializing the pairs.

A component's core is the members within half the threshold angle of its centroid. By the triangle inequality they are
all linked to each other, so they only need to be counted. The remaining members (the rim) are compared with all members
by tiled matrix multiplication. The same tiling finds the missing links in groups too large for a window.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from flickfactor import limits
from flickfactor.functions.arrays import label_connected_components
from flickfactor.functions.linalg import TOLERANCE, normalize_rows
from flickfactor.llm.groups import (
    TILE_PAIR_COLUMNS,
    replicate_to_tile_pairs,
    map_groups,
)
from flickfactor.operators.joins import join_lookup, hint_shuffle_join
from flickfactor.sources.scratch import materialize

_COSINES_AT_ONCE = 1 << 21


def directions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Normalize finite vectors to unit length in double precision, zero-padding them to the largest dimension."""
    dims = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(dims), dims.max()))
    matrix[np.arange(dims.max()) < dims[:, None]] = np.asarray(pc.list_flatten(vectors))
    # Scaling by a power of two is exact, and avoids overflow or underflow when squaring extreme values.
    return normalize_rows(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    )[0]


def count_links(
    leaders_df: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return (node, n_links) for each node that has a ``leader``, given distinct (node, embedding, copies) vectors.

    Cost per component is linear in the core size, plus rim size times component size. It is distributed across tasks.
    """
    members_df = join_lookup(
        vectors.select("node", "copies", "embedding"),
        leaders_df.select("node", "leader"),
        "node",
    )
    members_df = _with_group_shapes(
        _with_core_flag(materialize(members_df, "members"), threshold)
    )

    def count_tile_links(table: pa.Table) -> dict:
        copies = np.asarray(table["copies"])
        counts = np.zeros(len(table), np.int64)
        for left_rows, right_rows, is_linked in _compare_tiles(table, threshold):
            counts[left_rows] += is_linked @ copies[right_rows]
            counts[right_rows] += copies[left_rows] @ is_linked
        return {"node": np.asarray(table["node"]), "n": counts}

    tile_counts_df = _map_tile_pairs(members_df, count_tile_links, "node long, n long")
    known_counts_df = members_df.select(
        "node", when(col("in_core"), col("core_copies")).otherwise(col("copies")) - 1
    )
    return (
        tile_counts_df.union(known_counts_df)
        .groupBy("node")
        .agg(F.sum("n").alias("n_links"))
    )


def find_cross_part_links(
    groups_df: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return (node, other) edges that connect every linked pair from different parts of a (leader, node, part) group.

    The largest part of a group is used as its core, so the cost is the group size times the number of non-core members.
    """
    parts_by_leader = groups_df.groupBy("leader", "part").count().groupBy("leader")
    cores_df = parts_by_leader.agg(
        F.max(struct("count", "part"))["part"].alias("core"),
        count("*").alias("n_parts"),
    )
    members_df = (
        join_lookup(
            groups_df, materialize(cores_df.filter("n_parts > 1"), "cores"), "leader"
        )
        .select("leader", "node", (col("part") == col("core")).alias("in_core"))
        .join(hint_shuffle_join(vectors.select("node", "copies", "embedding")), "node")
    )

    def find_tile_links(table: pa.Table) -> dict:
        nodes = np.asarray(table["node"])
        roots = np.arange(len(table))
        for left_rows, right_rows, is_linked in _compare_tiles(table, threshold):
            left, right = np.nonzero(
                is_linked & (roots[left_rows, None] != roots[right_rows])
            )
            roots = label_connected_components(
                len(roots), roots[left_rows[left]], roots[right_rows[right]]
            )[roots]
        is_non_root = nodes != nodes[roots]
        return {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}

    return _map_tile_pairs(
        _with_group_shapes(materialize(members_df, "members")),
        find_tile_links,
        "node long, other long",
    )


def _with_group_shapes(members_df: DataFrame) -> DataFrame:
    in_core = col("in_core")
    # Larger tiles replicate each vector fewer times; smaller tiles give more parallelism.
    tile_size = least(
        8 * sqrt(count("*")), lit(limits.VECTORS_PER_BLOCK.of(members_df) / 2)
    )
    shapes_df = members_df.groupBy("leader").agg(
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        ceil(count_if(in_core) / tile_size).alias("core_tiles"),
        ceil(count_if(~in_core) / tile_size).alias("rim_tiles"),
    )
    return join_lookup(members_df, materialize(shapes_df, "shapes"), "leader")


def _map_tile_pairs(
    members_df: DataFrame, compute: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``compute`` to each tile pair within a group that includes at least one rim tile."""
    in_core = col("in_core")
    # Rim tiles are numbered from 0 up and core tiles from -1 down.
    bucket = pmod(
        xxhash64("node"), when(in_core, col("core_tiles")).otherwise(col("rim_tiles"))
    )
    paired_tiles = sequence(
        when(in_core, 0).otherwise(-col("core_tiles")), col("rim_tiles") - 1
    )
    tiled_df = replicate_to_tile_pairs(
        members_df.filter("rim_tiles > 0"),
        when(in_core, -1 - bucket).otherwise(bucket),
        paired_tiles,
    )
    tiled_df = tiled_df.select(
        "leader", *TILE_PAIR_COLUMNS, "tile", "node", "copies", "embedding"
    )
    return map_groups(tiled_df, ["leader", *TILE_PAIR_COLUMNS], compute, schema)


def _compare_tiles(
    table: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left row indices, right row indices, link mask) per batch of the left tile, covering each pair once."""
    matrix = directions(table["embedding"])
    tiles = np.asarray(table["tile"])
    left_rows = np.flatnonzero(tiles == tiles.min())
    right_rows = np.flatnonzero(tiles == tiles.max())
    right_matrix = matrix[right_rows].T
    for left_batch in np.array_split(
        left_rows, math.ceil(len(left_rows) * len(right_rows) / _COSINES_AT_ONCE)
    ):
        is_linked = matrix[left_batch] @ right_matrix >= threshold
        if len(left_rows) == len(table):
            is_linked &= left_batch[:, None] < right_rows
        yield left_batch, right_rows, is_linked


def _with_core_flag(members_df: DataFrame, threshold: float) -> DataFrame:
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    centroids_df = (
        members_df.select("leader", "embedding", max_abs.alias("largest"))
        .select("leader", "largest", posexplode("embedding"))
        .groupBy("leader", "pos")
        .agg(F.sum(col("col") / col("largest")).alias("total"))
        .groupBy("leader")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("centre"))
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + TOLERANCE

    def flag_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = np.einsum(
                "ij,ij->i", directions(batch["embedding"]), directions(batch["centre"])
            )
            yield batch.drop_columns("centre").append_column(
                "in_core", pa.array(cosines >= min_cosine)
            )

    joined_df = join_lookup(members_df, materialize(centroids_df, "centres"), "leader")
    schema = joined_df.drop("centre").schema.toNullable().add("in_core", "boolean")
    return materialize(joined_df.mapInArrow(flag_core_members, schema), "cores")
