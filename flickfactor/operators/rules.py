"""Association rules between liked movies.

MLlib's FP-growth collects all users who like a movie into a single task's tree. To avoid that skew, frequent itemsets
are mined level-wise here: each pass adds one movie and counts support with map-side aggregation.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from flickfactor import limits
from flickfactor.operators.frames import union_by_name, sum_by
from flickfactor.operators.joins import join_lookup
from flickfactor.sources.scratch import materialize, materialize_observed

_CHUNKS_PER_TASK = 16


def mine_association_rules(
    likes: DataFrame,
    min_users: int = 20,
    support_divisor: int = 1000,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine rules "users who liked all of ``antecedent`` also liked ``movie_id``" from frequent itemsets of any size.

    An itemset is frequent if its support is at least ``min_users`` and at least ``1 / support_divisor`` of the users
    with any likes. ``antecedent`` is a sorted array of movie ids.
    """
    total_users = likes.select("user_id").distinct().count()
    min_support = max(min_users, math.ceil(total_users / support_divisor))
    like_counts = likes.groupBy("movie_id").agg(count("*").alias("n_fans"))
    frequent_movies = materialize(
        like_counts.filter(col("n_fans") >= min_support), "popular"
    )
    # Baskets hold only frequent movies. Minimum support scales with the user count, so the number of those does not.
    rarest_first = sort_array(collect_list(struct("n_fans", "movie_id")))["movie_id"]
    baskets = (
        join_lookup(likes, frequent_movies, "movie_id")
        .groupBy("user_id")
        .agg(rarest_first.alias("basket"))
    )
    singletons = frequent_movies.select(
        array("movie_id").alias("movies"), col("n_fans").alias("n_users")
    )
    itemsets = union_by_name(
        [singletons, *_mine_frequent_itemsets(baskets, min_support)]
    )

    exploded = itemsets.filter(size("movies") > 1).withColumn(
        "movie_id", explode("movies")
    )
    rules = exploded.select(
        array_except("movies", array("movie_id")).alias("antecedent"),
        "movie_id",
        "n_users",
    )
    rules = join_lookup(
        rules, itemsets.toDF("antecedent", "n_antecedent"), "antecedent"
    )
    rules = rules.withColumn("confidence", col("n_users") / col("n_antecedent"))
    rules = join_lookup(
        rules.filter(col("confidence") >= min_confidence), frequent_movies, "movie_id"
    )
    lift = col("confidence") * total_users / col("n_fans")
    return rules.select(
        "antecedent", "movie_id", "n_users", "confidence", lift.alias("lift")
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_support: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of size two, then three, and so on, as (movies, n_users).

    Each projected basket represents ``n_users`` who like both the prefix ``movies`` and the suffix ``rest``: the later
    movies in their baskets that each extend the prefix to a frequent itemset.
    """
    empty_prefix = array().cast("array<bigint>")
    projected = baskets.select(empty_prefix, "basket", lit(1)).toDF(
        "movies", "rest", "n_users"
    )
    while True:
        projected = sum_by(projected.filter(size("rest") > 1), ["movies", "rest"])
        projected, metrics = materialize_observed(
            projected, "branches", n_tries=F.sum(F.pow(size("rest"), 2) / 2)
        )
        if not metrics["n_tries"]:
            return
        extended = extend_itemsets(projected, metrics["n_tries"])
        candidates = sum_by(
            extended.select("movies", explode("rest").alias("added"), "n_users"),
            ["movies", "added"],
        )
        frequent = materialize(candidates.filter(col("n_users") >= min_support), "sets")
        yield frequent.select(
            sort_array(array_append("movies", col("added"))).alias("movies"), "n_users"
        )

        extensions = frequent.groupBy("movies").agg(
            collect_list("added").alias("added")
        )
        projected = join_lookup(extended, extensions, "movies")
        projected = projected.select(
            "movies", array_intersect("rest", "added").alias("rest"), "n_users"
        )


def extend_itemsets(projected: DataFrame, n_candidates: float) -> DataFrame:
    """Extend each itemset with each movie in its suffix ``rest``, keeping only the later movies as the new suffix.

    Long suffixes are first split into chunks and repartitioned, so one user's pairs are generated across many tasks.
    """
    chunk_size = ceil(
        limits.PAIRS_PER_TASK.of(projected) / _CHUNKS_PER_TASK / size("rest")
    ).cast("int")
    chunks = (
        projected.withColumn("stretch", chunk_size)
        .withColumn("first", explode(sequence(lit(1), size("rest") - 1, "stretch")))
        .withColumn("rest", F.slice("rest", "first", size("rest")))
        .repartition(
            limits.estimate_task_count(projected, n_candidates), "movies", "rest"
        )
    )
    exploded = chunks.select(
        "*", posexplode(F.slice("rest", 1, "stretch")).alias("place", "added")
    )
    suffix = F.slice("rest", col("place") + 2, size("rest"))
    return exploded.select(
        array_append("movies", col("added")).alias("movies"),
        suffix.alias("rest"),
        "n_users",
    )
