"""Exact top-k maximum inner product search between two tables of factor vectors, without scoring every pair.

A dot product is the product of the two norms and the cosine of the angle between the vectors, which allows pruning:

1. A fixed number of the largest-norm items are broadcast. Each query scans them in descending norm order and stops
   once no remaining item can enter its top k. For typical catalog sizes this completes the search without a shuffle.
2. The remaining items are partitioned into cells by direction, and each cell into blocks by norm. An unfinished query
   probes only the blocks that could improve its top k. Blocks probed by many queries are split across several tasks.

In cosine search all norms are equal, so norm pruning is skipped and each query probes the cells directly, starting
with its own.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    forall,
    get,
    least,
    lit,
    posexplode,
    transform,
    try_divide,
    when,
    xxhash64,
)

from flickfactor import limits
from flickfactor.functions import linalg
from flickfactor.functions.arrays import flatten_lists, to_list_array, to_matrix
from flickfactor.functions.numeric import dot, l2_norm
from flickfactor.operators.frames import bigint_lit, explode_literals, union_by_name
from flickfactor.operators.joins import (
    HotKeys,
    broadcast_if_small,
    join_lookup,
    join_lookups,
)
from flickfactor.operators.ranking import assign_global_top_k, top_k, with_row_number
from flickfactor.operators.search.copies import Copies
from flickfactor.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)

_QUERIES_PER_STEP = 2048
_MOST_CELLS = 4096
_CELLS_PER_BLOCK = 16
_LISTS_PER_CELL = 4
_BLOCK = ["cell", "block"]
_LISTS = "item_ids array<bigint>, scores array<double>"


def top_k_by_dot_product(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    slack: float = 0.0,
) -> DataFrame:
    """Return the top ``k`` items per query as (query_id, rank, item_id, score), breaking ties by lower item id.

    Args:
        queries: two columns, an id and a vector.
        items: two columns, an id and a vector.
        excluded: two columns, the distinct (query, item) pairs to exclude.
        slack: 0 for exact results. With 0.02, a search stops once no item can beat its k-th score by 2%.
    """
    search = _BlockSearch(
        k, slack, None if excluded is None else excluded.toDF("query_id", "item_id")
    )
    queries = queries.toDF("query_id", "vector")
    all_items = items = _with_norm(items.toDF("item_id", "vector"))
    head, next_item = _collect_largest_norm_items(items)
    if next_item is None:
        return _explode_top_k(search.scan_head(queries, head))

    candidates = []
    duplicates = Copies.find(items.select("item_id", col("vector").alias("signature")))
    if duplicates:
        items = duplicates.thin(items, k)
        head, next_item = _collect_largest_norm_items(items)
    if duplicates and excluded is not None:
        candidates.append(
            _score_pairs(
                duplicates.stand_ins(search.excluded, k),
                queries,
                all_items,
                len(head["vector"][0]),
            )
        )
    head_results = search.scan_head(queries, head)
    if next_item is not None:
        head_results, unfinished, min_norm = search.unfinished(
            head_results, next_item["length"]
        )
        if min_norm is not None and min_norm <= 0:
            is_zero = forall("vector", lambda value: value == 0)
            candidates.append(
                search.lowest_ids(
                    unfinished.filter(is_zero),
                    _filter_remaining_items(items, next_item, 0.0),
                )
            )
            unfinished = unfinished.filter(~is_zero)
            min_norm = unfinished.agg(F.min("needed")).first()[0]
        if min_norm is not None:
            candidates.append(
                search.scan_cells(
                    unfinished, _filter_remaining_items(items, next_item, min_norm)
                )
            )
    elif candidates:
        head_results = materialize(head_results.drop("vector"), "lists")
    return (
        _merge_top_k(head_results, union_by_name(candidates), k)
        if candidates
        else _explode_top_k(head_results)
    )


def top_k_by_cosine(vectors: DataFrame, k: int) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours by cosine similarity, excluding itself.

    The output schema matches :func:`top_k_by_dot_product`. Zero vectors score 0.
    """
    scale = when(col("length") > 0, col("length")).otherwise(1.0)
    unit_vectors = _with_norm(vectors.toDF("id", "vector")).select(
        "id", transform("vector", lambda x: x / scale)
    )
    unit_vectors = materialize(
        _with_norm(unit_vectors.toDF("item_id", "vector")), "directions"
    )
    zero_queries = unit_vectors.filter(col("length") == 0).select(
        col("item_id").alias("query_id"), lit(0.0).alias("score")
    )
    candidates = [
        assign_global_top_k(
            zero_queries, unit_vectors.select("item_id"), ["item_id"], k + 1
        )
    ]
    if not unit_vectors.isEmpty():
        candidates.insert(
            0,
            _BlockSearch(k + 1, 0.0, None).scan_blocks(
                *plan_cosine_probes(unit_vectors, k + 1)
            ),
        )
    neighbours = (
        union_by_name(candidates)
        .filter(col("query_id") != col("item_id"))
        .select("query_id", "rank", "item_id", "score")
    )
    clipped = neighbours.withColumn("score", least("score", lit(1.0)))
    return top_k(clipped, ["query_id"], [desc("score"), "item_id"], k)


def plan_cosine_probes(unit_vectors: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Return the blocks to probe for each non-zero (item_id, vector, length) row, and the items with their blocks.

    A vector's k-th best score in the first block of its own cell is the lower bound used to prune other cells.
    """
    duplicates = Copies.find(
        unit_vectors.select("item_id", col("vector").alias("signature"))
    )
    items, centroids = _partition_into_blocks(
        duplicates.thin(unit_vectors, k) if duplicates else unit_vectors,
        _LISTS_PER_CELL * k,
    )
    queries = _with_cell(
        unit_vectors.filter(col("length") > 0), centroids
    ).withColumnRenamed("item_id", "query_id")
    initial_probes = queries.select("query_id", "vector", "cell").withColumns(
        {"block": bigint_lit(0), "floor": lit(-math.inf)}
    )
    kth_scores = (
        _BlockSearch(k, 0.0, None)
        .scan_blocks(initial_probes, items)
        .filter(col("rank") == k)
    )
    bounded_queries = initial_probes.join(kth_scores, "query_id", "left").withColumn(
        "floor", coalesce("score", "floor")
    )
    return (
        _plan_block_probes(
            bounded_queries.select(
                "query_id", "vector", "floor", col("floor").alias("needed")
            ),
            items,
            centroids,
        ),
        items,
    )


@dataclass(frozen=True)
class _BlockSearch:
    k: int
    slack: float
    excluded: DataFrame | None

    def scan_head(self, queries: DataFrame, head: pa.Table) -> DataFrame:
        """Broadcast the ``head`` items and add each query's top k among them."""
        spark = queries.sparkSession
        k = self.k
        slack = self.slack
        schema = f"query_id bigint, vector array<double>, {_LISTS}"
        if not head.num_rows:
            return spark.createDataFrame([], schema)
        block = spark.sparkContext.broadcast(
            (np.asarray(head["item_id"]), to_matrix(head["vector"]))
        )

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                batch.drop_columns(["banned", "floor"])
                for batch in _scan_block(batches, *block.value, k, slack)
            )

        exclusions = None
        if self.excluded is not None:
            head_ids = broadcast(spark.createDataFrame(head.select(["item_id"])))
            exclusions = self.excluded.join(head_ids, "item_id", "left_semi")
        # Cast vectors to double only after the join to keep the shuffle small.
        queries = _with_exclusions(queries, exclusions, ["query_id"])
        queries = queries.withColumn("vector", col("vector").cast("array<double>"))
        return queries.withColumn("floor", lit(-math.inf)).mapInArrow(scan, schema)

    def unfinished(
        self, head_results: DataFrame, next_length: float
    ) -> tuple[DataFrame, DataFrame, float | None]:
        """Return the materialized top-k lists, the unfinished queries, and the minimum item norm they require.

        A query is unfinished if an item with norm ``next_length`` could still enter its top k.
        """
        head_results = head_results.withColumn(
            "floor", coalesce(get("scores", self.k - 1), lit(-math.inf))
        )
        adjusted_norm = (
            l2_norm(col("vector")) * (1 + linalg.TOLERANCE) * (1 - self.slack)
        )
        head_results = head_results.withColumn(
            "needed", coalesce(try_divide("floor", adjusted_norm), lit(0.0))
        )
        is_unfinished = col("needed") <= next_length
        # A finished query needs only its top-k list, which is much smaller than its vector.
        head_results = head_results.withColumns(
            {
                name: when(is_unfinished, col(name))
                for name in ("vector", "floor", "needed")
            }
        )
        head_results, metrics = materialize_observed(
            head_results, "lists", least=F.min("needed")
        )
        return (
            head_results,
            head_results.filter(is_unfinished).select(
                "query_id", "vector", "floor", "needed"
            ),
            metrics["least"],
        )

    def lowest_ids(self, zero_queries: DataFrame, items: DataFrame) -> DataFrame:
        """Return the lowest non-excluded item ids as candidates for zero-vector queries.

        All items tie at 0 for these queries, so a block search could not prune anything.
        """
        zero_queries = zero_queries.select("query_id")
        items = items.select("item_id")
        if self.excluded is None:
            return assign_global_top_k(
                zero_queries, items, ["item_id"], self.k
            ).withColumn("score", lit(0.0))
        exclusions = materialize(
            join_lookup(self.excluded, zero_queries, "query_id", "left_semi"), "banned"
        )
        # Fetch one extra candidate per exclusion.
        extra_positions = with_row_number(exclusions, ["query_id"], ["item_id"]).select(
            "query_id", col("position") + self.k
        )
        positions = zero_queries.withColumn(
            "position", explode_literals(range(1, self.k + 1))
        ).union(extra_positions)
        numbered_items = materialize(
            with_row_number(items, [], ["item_id"]), "numbered-items"
        )
        pairs = join_lookup(positions, numbered_items, "position").join(
            exclusions, ["query_id", "item_id"], "left_anti"
        )
        return pairs.select("query_id", "item_id", lit(0.0).alias("score"))

    def scan_cells(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Partition the items into blocks and search those that could improve each unfinished query's top k."""
        items, centroids = _partition_into_blocks(
            items, limits.VECTORS_PER_BLOCK.of(items) / _CELLS_PER_BLOCK
        )
        exclusions = None
        if self.excluded is not None:
            exclusions = join_lookup(
                self.excluded, queries.select("query_id"), "query_id", "left_semi"
            )
            exclusions = join_lookup(
                exclusions, items.select("item_id", *_BLOCK), "item_id"
            )
        return self.scan_blocks(
            _plan_block_probes(queries, items, centroids), items, exclusions
        )

    def scan_blocks(
        self, probes: DataFrame, items: DataFrame, exclusions: DataFrame | None = None
    ) -> DataFrame:
        """Return the top k items for each (query, block) probe."""
        k, slack, keys = self.k, self.slack, _BLOCK
        probes = materialize(
            _with_exclusions(probes, exclusions, [*keys, "query_id"]), "visits"
        )

        def scan(block_queries: pa.Table, block_items: pa.Table) -> pa.Table:
            if not block_queries.num_rows:
                return pa.table({})
            block_items = block_items.sort_by([("length", "descending")])
            ids = np.asarray(block_items["item_id"])
            vectors = to_matrix(block_items["vector"])
            result_batches = _scan_block(
                block_queries.to_batches(), ids, vectors, k, slack
            )
            return pa.Table.from_batches(result_batches).select(
                ["query_id", "item_ids", "scores"]
            )

        hot_keys = HotKeys(probes, keys, limits.VECTORS_PER_BLOCK.of(probes))
        grouped_queries = hot_keys.deal(probes, by=["query_id"]).groupBy(
            *keys, HotKeys.SHARD
        )
        grouped_items = hot_keys.repeat(items).groupBy(*keys, HotKeys.SHARD)
        return _explode_top_k(
            grouped_queries.cogroup(grouped_items).applyInArrow(
                scan, f"query_id bigint, {_LISTS}"
            )
        )


def _scan_block(
    queries: Iterable[pa.RecordBatch],
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    slack: float,
) -> Iterator[pa.RecordBatch]:
    """Append each query's top k from one block. Runs on executors; items must be sorted by descending norm."""
    id_order = np.argsort(ids)
    for batch in _slice_batches(queries):
        rows, excluded_ids = flatten_lists(batch["banned"])
        excluded_indices = (
            rows,
            id_order[np.searchsorted(ids, excluded_ids, sorter=id_order)],
        )
        min_scores = np.asarray(batch["floor"])
        top_ids, scores = linalg.top_k_inner_products(
            to_matrix(batch["vector"]),
            vectors,
            ids,
            k,
            excluded_indices,
            min_scores,
            slack,
        )
        valid_mask = scores > -np.inf
        batch = batch.append_column("item_ids", to_list_array(top_ids, valid_mask))
        yield batch.append_column("scores", to_list_array(scores, valid_mask))


def _with_norm(vectors: DataFrame) -> DataFrame:
    double_vectors = vectors.withColumn("vector", col("vector").cast("array<double>"))
    return double_vectors.withColumn("length", l2_norm(col("vector")))


def _collect_largest_norm_items(items: DataFrame) -> tuple[pa.Table, dict | None]:
    """Collect the largest-norm items up to the broadcast limit, and the first item beyond it, if any."""
    max_items = limits.MAX_BROADCAST_VECTORS.of(items)
    top_items = items.orderBy(desc("length"), "item_id").limit(max_items + 1).toArrow()
    return top_items.slice(0, max_items), next(
        iter(top_items.slice(max_items).to_pylist()), None
    )


def _filter_remaining_items(
    items: DataFrame, next_item: dict, min_norm: float
) -> DataFrame:
    norm = col("length")
    is_remaining = (norm < next_item["length"]) | (
        (norm == next_item["length"]) & (col("item_id") >= next_item["item_id"])
    )
    return items.filter(is_remaining & (norm >= min_norm))


def _with_exclusions(
    queries: DataFrame, exclusions: DataFrame | None, keys: list[str]
) -> DataFrame:
    """Add each query's excluded item ids for one block. The array is bounded by the block size."""
    if exclusions is None:
        return queries.withColumn("banned", array().cast("array<bigint>"))
    return queries.join(
        exclusions.groupBy(*keys).agg(collect_list("item_id").alias("banned")),
        keys,
        "left",
    )


def _partition_into_blocks(
    items: DataFrame, cell_size: float
) -> tuple[DataFrame, np.ndarray]:
    """Assign each item a ``cell`` and a ``block``. Cell centroids are the unit vectors of items sampled by hash."""
    items, n_items = materialize_counted(items, "shorter-items")
    n_cells = min(_MOST_CELLS, math.ceil(n_items / cell_size))
    sample = (
        items.orderBy(xxhash64("item_id")).limit(n_cells).select("vector").toArrow()
    )
    centroids, sample_norms = linalg.normalize_rows(to_matrix(sample["vector"]))
    centroids[sample_norms == 0, 0] = 1.0
    ranked = with_row_number(
        materialize(_with_cell(items, centroids), "cells"),
        ["cell"],
        [desc("length"), "item_id"],
    )
    block = floor((col("position") - 1) / limits.VECTORS_PER_BLOCK.of(items))
    return (
        materialize(
            ranked.withColumn("block", block).drop("position"), "blocked-items"
        ),
        centroids,
    )


def _with_cell(items: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cell``, the index of the nearest centroid, and ``alignment``, the cosine similarity to it."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            unit_vectors, norms = linalg.normalize_rows(to_matrix(batch["vector"]))
            cosines = unit_vectors @ centroids.T
            batch = batch.append_column("cell", pa.array(cosines.argmax(axis=1)))
            yield batch.append_column(
                "alignment", pa.array(np.where(norms > 0, cosines.max(axis=1), 1.0))
            )

    schema = "item_id bigint, vector array<double>, length double, cell bigint, alignment double"
    return items.select("item_id", "vector", "length").mapInArrow(assign_cells, schema)


def _plan_block_probes(
    queries: DataFrame, items: DataFrame, centroids: np.ndarray
) -> DataFrame:
    """Return one row per (query, block) pair where the block could meet the query's minimum score, ``floor``."""
    block_stats = items.groupBy(*_BLOCK).agg(
        F.max("length").alias("longest"), F.min("alignment").alias("alignment")
    )
    block_stats = materialize(block_stats, "blocks")
    probes = join_lookup(
        _find_candidate_cells(queries, centroids, block_stats), block_stats, "cell"
    )
    return probes.filter(col("longest") >= col("needed")).select(
        *_BLOCK, "query_id", "vector", "floor"
    )


def _find_candidate_cells(
    queries: DataFrame, centroids: np.ndarray, block_stats: DataFrame
) -> DataFrame:
    """Return the (query, cell) pairs that could improve the query's top k, with the minimum item norm as ``needed``."""
    max_norms = np.full(len(centroids), np.nan)
    min_cosines = np.ones(len(centroids))
    for cell, norm, cosine in (
        block_stats.groupBy("cell").agg(F.max("longest"), F.min("alignment")).collect()
    ):
        max_norms[cell], min_cosines[cell] = norm, cosine

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            unit_vectors, _ = linalg.normalize_rows(to_matrix(batch["vector"]))
            bounds = linalg.cell_cosine_bounds(unit_vectors, centroids, min_cosines)
            required_norms = np.asarray(batch["needed"])[:, None] / bounds
            rows, cells = np.nonzero(required_norms <= max_norms)
            routed = batch.drop_columns("needed").take(rows)
            yield routed.append_column("cell", pa.array(cells)).append_column(
                "needed", pa.array(required_norms[rows, cells])
            )

    return queries.mapInArrow(
        route_queries,
        "query_id bigint, vector array<double>, floor double, cell bigint, needed double",
    )


def _score_pairs(
    pairs: DataFrame, queries: DataFrame, items: DataFrame, size: int
) -> DataFrame:
    vectors = {
        "query_id": queries.select("query_id", col("vector").alias("query")),
        "item_id": items.select("item_id", col("vector").alias("item")),
    }
    return join_lookups(pairs, vectors).select(
        "query_id", "item_id", dot("query", "item", size).alias("score")
    )


def _merge_top_k(lists: DataFrame, new_candidates: DataFrame, k: int) -> DataFrame:
    """Merge new candidates into the top-k lists and return ranked rows. Only affected queries are re-ranked."""
    new_candidates = materialize(
        new_candidates.select("query_id", "item_id", "score"), "later-items"
    )
    affected_queries = materialize(
        new_candidates.select("query_id")
        .distinct()
        .withColumn("has_gained", lit(True)),
        "gainers",
    )
    lists = lists.select("query_id", "item_ids", "scores").join(
        broadcast_if_small(affected_queries), "query_id", "left"
    )
    is_final = col("has_gained").isNull() & col("query_id").isNotNull()
    candidates = union_by_name(
        [_explode_top_k(lists.filter(~is_final)).drop("rank"), new_candidates]
    )
    return union_by_name(
        [
            _explode_top_k(lists.filter(is_final)),
            top_k(candidates, ["query_id"], [desc("score"), "item_id"], k),
        ]
    )


def _explode_top_k(lists: DataFrame) -> DataFrame:
    entries = lists.select("query_id", posexplode(arrays_zip("item_ids", "scores")))
    return entries.select("query_id", col("pos") + 1, "col.*").toDF(
        "query_id", "rank", "item_id", "score"
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _QUERIES_PER_STEP):
            yield batch.slice(start, _QUERIES_PER_STEP)
