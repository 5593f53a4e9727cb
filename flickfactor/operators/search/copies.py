"""Deduplication of large groups of identical vectors, which score bounds cannot distinguish.

Without deduplication, every member of such a group is compared with every nearby query. Searches therefore run on
a few representatives per group, and these helpers restore the exact result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from flickfactor import limits
from flickfactor.operators.joins import HotKeys, join_lookup, pack_into_pages
from flickfactor.operators.ranking import with_row_number
from flickfactor.sources.scratch import materialize, materialize_observed


@dataclass(frozen=True)
class Copies:
    """Members of large duplicate groups as (item_id, signature, position), numbered by id within each group."""

    members: DataFrame

    @classmethod
    def find(cls, signatures: DataFrame) -> "Copies | None":
        """Find large duplicate groups in rows of (item_id, signature). Return None if there are none."""
        hot_keys = HotKeys(
            signatures, ["signature"], limits.COPIES_PER_GROUP.of(signatures)
        )
        if not hot_keys.count:
            return None
        _, members = hot_keys.separate(signatures)
        return cls(
            materialize(with_row_number(members, ["signature"], ["item_id"]), "copies")
        )

    @classmethod
    def among_sparse(cls, items: DataFrame) -> "Copies | None":
        """Find large duplicate groups in rows of (item_id, term, weight), using a 128-bit hash of each vector."""
        hashes = (
            bit_xor(xxhash64(lit(half), "term", "weight")).alias(half)
            for half in ("low", "high")
        )
        return cls.find(
            items.groupBy("item_id").agg(struct(*hashes).alias("signature"))
        )

    def thin(self, items: DataFrame, max_per_group: int) -> DataFrame:
        """Keep each group's ``max_per_group`` lowest ids. Ties go to lower ids, so no others can rank that high."""
        duplicates = self.members.filter(col("position") > max_per_group).select(
            "item_id"
        )
        return materialize(
            join_lookup(items, duplicates, "item_id", "left_anti"), "thinned"
        )

    def stand_ins(self, excluded: DataFrame, max_per_group: int) -> DataFrame:
        """Return replacement (query_id, item_id) pairs from beyond ``max_per_group``, one per excluded member."""
        excluded_members = join_lookup(
            excluded, self.members.drop("position"), "item_id"
        )
        numbered = with_row_number(
            excluded_members, ["query_id", "signature"], ["item_id"], "nth"
        )
        positions = numbered.select(
            "query_id", "signature", (col("nth") + max_per_group).alias("position")
        )
        pairs = join_lookup(positions, self.members, ["signature", "position"]).select(
            "query_id", "item_id"
        )
        return materialize(
            pairs.join(excluded, ["query_id", "item_id"], "left_anti"), "stand-ins"
        )

    def expand(self, pairs: DataFrame, column: str) -> DataFrame:
        """Expand each row whose ``column`` is a group's first member into one row per member."""
        groups = self.members.groupBy("signature").agg(
            F.min("item_id").alias("first"), count("*").alias("size")
        )
        pages = pack_into_pages(
            join_lookup(self.members, groups, "signature"),
            ["first"],
            col("size"),
            ["item_id"],
        )
        joined = join_lookup(
            pairs,
            materialize(pages.withColumnRenamed("first", column), "copy-pages"),
            column,
            "left",
        )
        joined = joined.withColumn(
            "entries", coalesce(col("entries.item_id"), array(column))
        )
        joined, metrics = materialize_observed(
            joined, "copy-pairs", n_pairs=F.sum(size("entries"))
        )
        partitioned = joined.repartition(
            limits.estimate_task_count(pairs, metrics["n_pairs"] or 0),
            "query_id",
            "item_id",
            "page",
        )
        return partitioned.withColumn(column, explode("entries")).select(*pairs.columns)


def self_join_with_dedup(
    items: DataFrame, find_pairs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a similarity self-join with each large duplicate group reduced to one representative.

    ``find_pairs`` takes rows of (item_id, term, weight) and returns matches with ``query_id <= item_id``, including
    self-matches. The result contains every matching pair once, with ``query_id < item_id``.
    """
    duplicates = Copies.among_sparse(items)
    if duplicates is None:
        return find_pairs(items).filter(col("query_id") < col("item_id"))
    pairs = find_pairs(duplicates.thin(items, 1)).withColumn(
        "within", col("query_id") == col("item_id")
    )
    pairs = duplicates.expand(duplicates.expand(pairs, "query_id"), "item_id")
    id_columns = ("query_id", "item_id")
    unique_pairs = pairs.filter(
        ~col("within") | (col("query_id") < col("item_id"))
    ).drop("within")
    return unique_pairs.withColumns(
        {"query_id": least(*id_columns), "item_id": greatest(*id_columns)}
    )
