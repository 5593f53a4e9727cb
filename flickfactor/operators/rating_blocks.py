"""Block-partitioned ratings for repeated joins with factor tables that are too large to broadcast.

A regular join would shuffle and sort a copy of the factors for every rating. Instead, ratings are partitioned into
blocks once, and each block records which ids it needs from each factor block. Each iteration then sends those factors
as packed matrices, with one copy of a vector per block regardless of how many ratings use it (Zhou et al., 2008).
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from flickfactor.functions.arrays import (
    serialize_table,
    find_run_starts,
    deserialize_table,
)
from flickfactor.operators.joins import get_block_id
from flickfactor.sources.scratch import materialize

_PARTS_SCHEMA = "block int, source int, data binary"
_RATINGS_PER_BATCH = 10_000


class RatingBlocks:
    """Ratings partitioned into blocks by ``key`` and cached for joins with the factors of the ``other`` id.

    Rows flagged ``is_hot`` are distributed across all blocks. Hot and non-hot rows never share a batch, and each batch
    is sorted by ``key``.
    """

    def __init__(self, ratings: DataFrame, key: str, other: str, n_blocks: int):
        self._other, self._n_blocks = other, n_blocks
        source = get_block_id(other, n_blocks)
        block = when(col("is_hot"), source).otherwise(get_block_id(key, n_blocks))
        assigned = ratings.dropna(subset=[other]).withColumns(
            {"block": block, "source": source}
        )
        layout = assigned.repartitionById(n_blocks, "block").mapInArrow(
            partial(_build_block_layout, key=key, other=other), _PARTS_SCHEMA
        )
        layout = materialize(layout, "rating-blocks")
        is_request = col("source").isNotNull()
        ratings = (
            layout.where(~is_request).select("block", "data").toDF("home", "ratings")
        )
        requests = layout.where(is_request).toDF("to_block", "from_block", "ids")
        self._ratings = ratings.repartitionById(n_blocks, "home").persist()
        self._orders = requests.repartitionById(n_blocks, "from_block").persist()
        # The planner only uses a cached DataFrame's partitioning once the cache is materialized.
        for cached in (self._ratings, self._orders):
            cached.count()

    def map(
        self, fixed: DataFrame, rank: int, compute: Callable, schema: str
    ) -> DataFrame:
        """Add ``factors`` to each block's batches and apply ``compute``. Ratings without factors are dropped."""

        def process_block(ratings: pa.Table, messages: pa.Table) -> pa.Table:
            has_factors, factors = unpack_factor_messages(messages, rank)
            factor_indices = np.cumsum(has_factors) - 1

            def attach_factors() -> Iterator[pa.RecordBatch]:
                for batch in deserialize_table(ratings["ratings"][0]):
                    if len(
                        batch := batch.filter(has_factors[np.asarray(batch["slot"])])
                    ):
                        values = factors[
                            factor_indices[np.asarray(batch["slot"])]
                        ].ravel()
                        yield batch.append_column(
                            "factors", pa.FixedSizeListArray.from_arrays(values, rank)
                        )

            results = list(compute(attach_factors()))
            return (
                pa.Table.from_batches(results).combine_chunks()
                if results
                else pa.table({})
            )

        messages = send_factors(self._orders, fixed, self._other, rank, self._n_blocks)
        messages_by_block = messages.repartitionById(self._n_blocks, "block").groupBy(
            "block"
        )
        return (
            self._ratings.groupBy("home")
            .cogroup(messages_by_block)
            .applyInArrow(process_block, schema)
        )

    def unpersist(self) -> None:
        """Unpersist the cached ratings and factor requests."""
        self._ratings.unpersist()
        self._orders.unpersist()


def send_factors(
    orders: DataFrame,
    fixed: DataFrame,
    key: str,
    rank: int,
    n_sources: int,
    with_ids: bool = False,
) -> DataFrame:
    """Build a factor message for each (to_block, from_block, ids) request in ``orders``.

    The ``block`` column is the message's destination. Set ``with_ids`` to include the requested ids for receivers
    that do not already have them.
    """

    def build_messages(orders: pa.Table, factor_block: pa.Table) -> pa.Table:
        ids = pd.Index(factor_block["id"].to_numpy())
        factors = pc.list_flatten(factor_block["factors"]).to_numpy().reshape(-1, rank)
        indexers = [
            ids.get_indexer(deserialize_table(requested_ids).read_all()[0].to_numpy())
            for requested_ids in orders["ids"]
        ]
        masks = pa.array(
            (
                serialize_table(pa.table({"known": indexer >= 0}))
                for indexer in indexers
            ),
            pa.binary(),
        )
        matrices = pa.array(
            (pack_floats(factors[indexer[indexer >= 0]]) for indexer in indexers),
            pa.binary(),
        )
        columns = [
            orders["to_block"],
            orders["from_block"],
            masks,
            matrices,
            orders["ids"],
        ]
        return pa.table(columns, ["block", "source", "known", "matrix", "ids"])

    factor_blocks = fixed.select(
        get_block_id(key, n_sources), key, col("factors").cast("array<float>")
    )
    factor_blocks = (
        factor_blocks.toDF("held_in", "id", "factors")
        .repartitionById(n_sources, "held_in")
        .groupBy("held_in")
    )
    cogrouped = orders.groupBy("from_block").cogroup(factor_blocks)
    messages = cogrouped.applyInArrow(
        build_messages, "block int, source int, known binary, matrix binary, ids binary"
    )
    return messages if with_ids else messages.drop("ids")


def unpack_factor_messages(
    messages: pa.Table, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the requested ids that have factors, and their factor matrix, ordered by source block."""
    order = np.argsort(messages["source"].to_numpy()).tolist()
    has_factors = np.concatenate(
        [
            deserialize_table(messages["known"][row]).read_all()[0].to_numpy()
            for row in order
        ]
    )
    return has_factors, np.concatenate(
        [unpack_floats(messages["matrix"][row]) for row in order]
    ).reshape(-1, rank)


def _build_block_layout(
    batches: Iterator[pa.RecordBatch], key: str, other: str
) -> Iterator[pa.RecordBatch]:
    """Serialize one block's factor requests (one per ``source``) and its ratings.

    Each rating's ``slot`` is the index of its ``other`` id in the concatenated requests.
    """
    if not (batches := list(batches)):
        return
    ratings = (
        pa.Table.from_batches(batches)
        .combine_chunks()
        .sort_by([(key, "ascending"), (other, "ascending")])
    )
    ids, first_indices, inverse = np.unique(
        ratings[other].to_numpy(), return_index=True, return_inverse=True
    )
    sources = ratings["source"].to_numpy()[first_indices]
    order = np.argsort(sources, kind="stable")
    starts = find_run_starts(sources[order])
    slots = np.argsort(order).astype(np.int32)[inverse]
    data = [
        serialize_table(pa.table({"id": requested_ids}))
        for requested_ids in np.split(ids[order], starts[1:])
    ]
    indexed = ratings.select([key, "rating", "is_hot"]).append_column("slot", [slots])
    is_hot = ratings["is_hot"]
    reordered = pa.concat_tables(
        [indexed.filter(pc.invert(is_hot)), indexed.filter(is_hot)]
    )
    data.append(serialize_table(reordered, _RATINGS_PER_BATCH))
    blocks = pa.repeat(ratings["block"][0], len(data))
    sources = pa.array([*sources[order][starts], None], pa.int32())
    yield pa.record_batch({"block": blocks, "source": sources, "data": data})


def pack_floats(values: np.ndarray) -> bytes:
    """Serialize float32 values losslessly, using byte stream split encoding so the exponents compress well."""
    return serialize_table(
        pa.table({"bytes": values.ravel().view(np.uint8).reshape(-1, 4).T.ravel()})
    )


def unpack_floats(packed: pa.BinaryScalar) -> np.ndarray:
    return (
        np.stack(
            deserialize_table(packed).read_all()[0].to_numpy().reshape(4, -1), axis=1
        )
        .ravel()
        .view(np.float32)
    )
