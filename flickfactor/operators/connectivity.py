"""Connected components for graphs with 64-bit integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from flickfactor import limits
from flickfactor.functions.arrays import label_connected_components
from flickfactor.operators.joins import join_lookup, join_lookups
from flickfactor.sources.scratch import materialize, materialize_counted


def find_component_leaders(edges: DataFrame) -> DataFrame:
    """Return (node, leader) for every node that has a neighbour in a two-column edge list.

    A leader is the representative node of a component. Each pass maps every node to the lowest-hashing node among
    itself and its neighbours, using a new hash seed. This contracts any graph by a constant factor, so even long chains
    take logarithmically many passes (Bögeholz et al., 2020). Once small enough, the rest is solved in a single task.
    """
    mappings = []
    edges, n_edges = _deduplicate_edges(edges)
    while not mappings or n_edges > limits.MAX_ROWS_PER_KEY.of(edges):
        seed = lit(len(mappings))
        min_node = when(
            xxhash64(seed, "node") < xxhash64(seed, "other"), col("node")
        ).otherwise(col("other"))
        candidates = edges.select(
            explode(array("node", "other")).alias("end"), min_node.alias("offer")
        )
        leaders = candidates.groupBy("end").agg(
            min_by("offer", xxhash64(seed, "offer"))
        )
        mappings.append(materialize(leaders.toDF("node", "leader"), "pass"))
        joined = join_lookups(
            edges,
            {"node": mappings[-1], "other": mappings[-1].toDF("other", "other_leader")},
        )
        edges, n_edges = _deduplicate_edges(joined.select("leader", "other_leader"))
    if n_edges:
        mappings.append(
            materialize(
                edges.coalesce(1).mapInArrow(
                    _find_local_components, "node bigint, leader bigint"
                ),
                "pass",
            )
        )

    resolved = mappings.pop()
    for leaders in reversed(mappings):
        resolved = materialize(resolve_leaders(leaders, resolved), "pass")
    return resolved


def resolve_leaders(df: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace the node in each row's ``leader`` column with that node's own leader, if it has one."""
    joined = join_lookup(df, leaders.toDF("leader", "_final"), "leader", "left")
    return joined.withColumn("leader", coalesce("_final", "leader")).select(*df.columns)


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = (
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    )
    return materialize_counted(
        edges.toDF("node", "other")
        .filter("node != other")
        .select(*endpoints)
        .distinct(),
        "edges",
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
    yield pa.record_batch(
        {
            "node": nodes,
            "leader": nodes[
                label_connected_components(len(nodes), *endpoints.reshape(2, -1))
            ],
        }
    )
