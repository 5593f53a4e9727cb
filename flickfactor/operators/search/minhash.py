"""Approximate similarity self-joins using MinHash LSH. Candidates are verified, so only false negatives occur."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from flickfactor import limits
from flickfactor.functions.numeric import round_score
from flickfactor.operators.joins import (
    HotKeys,
    join_lookup,
    join_pages,
    pack_into_pages,
)
from flickfactor.operators.search.common_terms import MATCH
from flickfactor.operators.search.copies import self_join_with_dedup
from flickfactor.operators.search.sparse import score_pairs
from flickfactor.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)

DEFAULT_RECALL = 0.99

# The initial band width assumes that unrelated vectors collide on one in this many hashes.
_CHANCE_AGREEMENT = 50

# Verifying one candidate costs about as much as this many hashes of a vector.
_HASHES_PER_CANDIDATE = 16


def find_cosine_pairs(
    vectors: DataFrame, threshold: float, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return nearly all pairs of unit vectors with cosine similarity >= ``threshold``, as (query_id, item_id, score).

    Terms are sampled in proportion to their squared weight. Two vectors with proportional weights on their shared
    terms then have a per-hash collision probability of at least the squared cosine.
    """

    def find_pairs(items: DataFrame) -> DataFrame:
        ids = items.select("item_id").distinct()
        squared = items.withColumn("weight", col("weight") * col("weight"))
        candidates = _find_candidate_pairs(squared, ids.count(), threshold**2, recall)
        scored = score_pairs(
            candidates, items.withColumnRenamed("item_id", "query_id"), items
        )
        matches = scored.filter(round_score(col("score")) >= threshold).select(
            *MATCH, least("score", lit(1.0))
        )
        return matches.union(ids.select("item_id", "item_id", lit(1.0))).toDF(
            *MATCH, "score"
        )

    return self_join_with_dedup(
        vectors.toDF("item_id", "term", "weight").filter(col("weight") != 0), find_pairs
    )


def find_jaccard_pairs(
    memberships: DataFrame, threshold: float, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return nearly all pairs of sets with Jaccard index >= ``threshold``, as (query_id, item_id, n_shared, score).

    ``memberships`` has two columns, a set id and a member, and must not contain duplicates.
    """

    def find_pairs(items: DataFrame) -> DataFrame:
        sizes, n_sets = materialize_counted(
            items.groupBy("item_id").agg(count("*").alias("size")), "set-sizes"
        )
        candidates = join_lookup(
            _find_candidate_pairs(items, n_sets, threshold, recall), sizes, "item_id"
        )
        candidates = join_lookup(
            candidates, sizes.toDF("query_id", "other_size"), "query_id"
        )
        size_filter = (
            least("size", "other_size") / greatest("size", "other_size") >= threshold
        )
        scored = score_pairs(
            candidates.filter(size_filter),
            items.withColumnRenamed("item_id", "query_id"),
            items,
        )
        jaccard = col("n_shared") / (col("size") + col("other_size") - col("n_shared"))
        matches = scored.filter(jaccard >= threshold).select(
            *MATCH, "n_shared", jaccard
        )
        return matches.union(sizes.select("item_id", "item_id", "size", lit(1.0))).toDF(
            *MATCH, "n_shared", "score"
        )

    return self_join_with_dedup(
        memberships.toDF("item_id", "term").withColumn("weight", lit(1.0)), find_pairs
    )


def choose_band_params(
    n_vectors: int, collision_prob: float, recall: float, extra_width: int = 0
) -> tuple[int, int]:
    """Return the hashes per band and the band count to achieve ``recall`` at this per-hash collision probability."""
    width = (
        max(2, math.ceil(math.log(max(n_vectors, 1), _CHANCE_AGREEMENT))) + extra_width
    )
    return width, (
        1
        if collision_prob >= 1
        else math.ceil(math.log1p(-recall) / math.log1p(-(collision_prob**width)))
    )


def _find_candidate_pairs(
    items: DataFrame, n_vectors: int, collision_prob: float, recall: float
) -> DataFrame:
    """Return the distinct pairs that share an LSH bucket in at least one band, lower id first.

    Collisions are counted before pairs are generated. While verification would cost more than hashing, the bands are
    widened and more are added to preserve recall. Once that stops helping, the collisions are true matches.
    """
    prev_n_pairs = math.inf
    for extra_width in itertools.count():
        width, n_bands = choose_band_params(
            n_vectors, collision_prob, recall, extra_width
        )
        buckets = materialize(_assign_lsh_buckets(items, width, n_bands), "buckets")
        collisions = F.sum(col("size") / 2 * (col("size") - 1))
        colliding_buckets, metrics = materialize_observed(
            _find_colliding_buckets(buckets), "shared-buckets", n_pairs=collisions
        )
        n_pairs = metrics["n_pairs"] or 0
        if (
            n_pairs * _HASHES_PER_CANDIDATE <= n_vectors * width * n_bands
            or n_pairs > prev_n_pairs / 2
        ):
            break
        prev_n_pairs = n_pairs

    members = materialize(
        join_lookup(buckets, colliding_buckets, "bucket"), "bucket-members"
    )
    pages = materialize(
        pack_into_pages(members, ["bucket"], col("size"), ["item_id"]), "bucket-pages"
    )
    queries = members.select("bucket", col("item_id").alias("query_id"))
    joined = join_pages(queries, pages, ["bucket"], 2 * n_pairs, ["query_id"])
    pairs = joined.select("query_id", inline("entries")).filter(
        col("query_id") < col("item_id")
    )
    return materialize(pairs.distinct(), "bucket-pairs")


def _assign_lsh_buckets(items: DataFrame, width: int, n_bands: int) -> DataFrame:
    """Return one (item_id, bucket) row per item and band. The bucket is a hash of the band's MinHash signature."""
    salted = HotKeys(
        items, ["item_id"], max(1, limits.PAIRS_PER_TASK.of(items) // n_bands)
    ).deal(items)
    salted = salted.repartition(
        limits.estimate_task_count(items, items.count() * n_bands),
        "item_id",
        HotKeys.SHARD,
    )
    band = explode(sequence(lit(1), lit(n_bands)))
    banded = salted.withColumn("term", xxhash64("term")).withColumn("band", band)
    minhashes = [
        min_by("term", _exponential_hash(hash_index)) for hash_index in range(width)
    ]
    return (
        banded.groupBy("item_id", "band")
        .agg(xxhash64("band", *minhashes).alias("bucket"))
        .drop("band")
    )


def _find_colliding_buckets(buckets: DataFrame) -> DataFrame:
    """Return the buckets with multiple members and their ``size``, deduplicated by member set."""
    bucket_stats = buckets.groupBy("bucket").agg(
        count("*").alias("size"), bit_xor(xxhash64("item_id")).alias("who")
    )
    return (
        bucket_stats.filter(col("size") > 1)
        .groupBy("size", "who")
        .agg(F.min("bucket").alias("bucket"))
        .drop("who")
    )


def _exponential_hash(hash_index: int) -> Column:
    """Hash each term to an exponential variate, consistent across vectors, and divide by the term's weight.

    The term with the minimum value is a weighted sample (P-MinHash).
    """
    uniform = (
        shiftrightunsigned(xxhash64("term", "band", lit(hash_index)), 12) + 0.5
    ) / 2.0**52
    return -log(uniform) / col("weight")
