"""Shared near-duplicate helpers for mapping over sorted groups, tiling large groups and assigning component IDs."""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, greatest, least

from flickfactor.functions.arrays import find_run_starts
from flickfactor.operators.connectivity import find_component_leaders
from flickfactor.operators.joins import join_lookup
from flickfactor.sources.scratch import materialize

TILE_PAIR_COLUMNS = ("low_tile", "high_tile")


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Group by the integer columns ``keys`` and apply ``compute`` to each group. The caller must bound group size.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = itertools.chain.from_iterable(_runs(batch, keys) for batch in batches)
        for _, group in itertools.groupby(
            runs, lambda run: [run[key][0] for key in keys]
        ):
            if (
                result := pa.record_batch(compute(pa.Table.from_batches(group)))
            ).num_rows:
                yield result

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def replicate_to_tile_pairs(
    rows: DataFrame, tile: Column, partner_tiles: Column
) -> DataFrame:
    """Replicate each row once per tile that its own ``tile`` is compared with, keyed by :data:`TILE_PAIR_COLUMNS`.

    This distributes the exact self-join of a group too large for one task across many tasks, two tiles at a time.
    """
    replicated = rows.withColumn("tile", tile).withColumn(
        "partner", explode(partner_tiles)
    )
    tile_pair = (least("tile", "partner"), greatest("tile", "partner"))
    return replicated.withColumns(
        dict(zip(TILE_PAIR_COLUMNS, tile_pair, strict=True))
    ).drop("partner")


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return (node, leader, component_id) for each linked node, given distinct rows of (node, first_id).

    ``component_id`` is the smallest ``first_id`` in the node's connected component.
    """
    members = materialize(
        join_lookup(
            nodes.select("node", "first_id"), find_component_leaders(links), "node"
        ),
        "members",
    )
    component_ids = materialize(
        members.groupBy("leader").agg(F.min("first_id").alias("component_id")), "names"
    )
    return materialize(
        join_lookup(members, component_ids, "leader").select(
            "node", "leader", "component_id"
        ),
        "components",
    )


def _runs(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    boundaries = np.unique(
        np.concatenate(
            [[len(batch)], *(find_run_starts(np.asarray(batch[key])) for key in keys)]
        )
    )
    return (batch[start:end] for start, end in itertools.pairwise(boundaries))
