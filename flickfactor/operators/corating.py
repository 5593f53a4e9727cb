"""Neighbourhood collaborative filtering: movies are similar when the same users rate them similarly.

Each movie is a sparse vector over users. The cost of their dot products is quadratic in each user's rating count, so
hot users (those with the most ratings) are treated as common terms: they still contribute in full, but are handled
through score bounds. Moderately active users with largely overlapping movies are multiplied as dense tiles, which
generate each movie pair once for the whole group. When there are too many products to shuffle, block matrix
multiplication is used instead.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
)

from flickfactor import limits
from flickfactor.functions.numeric import safe_divide, round_score
from flickfactor.operators.frames import sum_by
from flickfactor.operators.joins import (
    HotKeys,
    join_lookup,
    join_pages,
    pack_into_pages,
)
from flickfactor.operators.ranking import score_desc_order, top_k
from flickfactor.operators.search import minhash
from flickfactor.operators.search.blocks import Blocks
from flickfactor.operators.search.common_terms import MATCH, CommonTerms
from flickfactor.operators.search.sparse import InvertedIndex, best_matches
from flickfactor.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
    short_lived_shuffles,
)


def find_similar_movies(
    ratings: DataFrame, k: int = 10, min_raters: int = 2
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by cosine similarity, requiring ``min_raters`` shared raters."""
    with short_lived_shuffles(ratings.sparkSession):
        vectors, hot_threshold = _build_movie_vectors(ratings)
        vectors = vectors.select("movie_id", "user_id", "weight")
        matches = best_matches(
            vectors,
            vectors,
            k,
            others_only=True,
            min_shared=min_raters,
            rare_limit=hot_threshold,
        )
    return matches.filter(round_score(col("score")) > 0).toDF(
        "movie_id", "rank", "similar_id", "n_common", "similarity"
    )


def find_similar_users(
    ratings: DataFrame, min_movies: int = 20, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of active users whose sets of rated movies have a Jaccard similarity of at least ``threshold``.

    The search uses MinHash, so it may miss a few pairs.
    """
    active_users = (
        ratings.groupBy("user_id")
        .count()
        .filter(col("count") >= min_movies)
        .select("user_id")
    )
    user_movies = materialize(
        join_lookup(
            ratings.select("user_id", "movie_id"), active_users, "user_id", "left_semi"
        ),
        "active",
    )
    return minhash.find_jaccard_pairs(user_movies, threshold).toDF(
        "user_a", "user_b", "n_common", "jaccard"
    )


def predict(train: DataFrame, pairs: DataFrame, k: int = 20) -> DataFrame:
    """Add ``n_neighbours`` and ``prediction`` to held-out pairs.

    The prediction is the similarity-weighted mean of the user's ratings for the ``k`` movies they rated that are most
    similar to the target movie. It is null if none of their movies has a positive similarity.
    """
    vectors, hot_threshold = _build_movie_vectors(train)
    user_counts = vectors.groupBy("user_id").agg(count("*").alias("df"))
    metric_exprs = {
        "n_busy": count_if(col("df") > hot_threshold),
        "n_products": F.sum(F.pow("df", 2)),
    }
    user_counts, metrics = materialize_observed(user_counts, "activity", **metric_exprs)
    entries = vectors.select(
        "movie_id", "user_id", "weight", col("rating").cast("double")
    )
    # Each task also holds the neighbour lists for its movies' pairs, so assign it half as many movies.
    if blocks := Blocks.if_cheaper(
        entries, entries, metrics["n_products"] or 0, load=2
    ):
        neighbours = blocks.neighbours(pairs.select("movie_id", "user_id"), entries, k)
        neighbours = neighbours.toDF(
            "movie_id", "user_id", "rated_id", "score", "rating"
        )
    else:
        neighbours = _find_neighbours_by_join(
            vectors, pairs, user_counts, hot_threshold, metrics["n_busy"] > 0, k
        )

    predictions = (
        neighbours.filter(round_score(col("score")) > 0)
        .groupBy("user_id", "movie_id")
        .agg(
            count("*").cast("int").alias("n_neighbours"),
            (F.sum(col("score") * col("rating")) / F.sum("score")).alias("prediction"),
        )
    )
    return pairs.join(predictions, ["user_id", "movie_id"], "left").fillna(
        {"n_neighbours": 0}
    )


def _find_neighbours_by_join(
    vectors: DataFrame,
    pairs: DataFrame,
    user_counts: DataFrame,
    hot_threshold: int,
    has_hot_users: bool,
    k: int,
) -> DataFrame:
    """Find each pair's ``k`` nearest neighbours among the user's rated movies, using joins.

    ``user_counts`` holds the number of ratings per user.
    """
    is_hot = col("df") > hot_threshold
    vectors = join_lookup(vectors, user_counts, "user_id")
    query_pairs = join_lookup(
        pairs.select("user_id", "movie_id"), user_counts, "user_id"
    )

    regular_entries = vectors.filter(~is_hot)

    def compute_dot_products(queries: DataFrame) -> DataFrame:
        sides = (
            side.select("movie_id", "user_id", "weight")
            for side in (queries, regular_entries)
        )
        renamed = (
            side.toDF(key, "term", "weight")
            for key, side in zip(MATCH, sides, strict=True)
        )
        return InvertedIndex(*renamed, hot_threshold).pairs().select(*MATCH, "score")

    # Dot products are symmetric, so compute and look them up with the lower id first. They feed directly into the
    # join and are never materialized.
    products = compute_dot_products(regular_entries).filter(
        col("query_id") <= col("item_id")
    )
    join_keys = {
        "query_id": least("movie_id", "rated_id"),
        "item_id": greatest("movie_id", "rated_id"),
    }
    candidates = _join_rated_movies(
        query_pairs.filter(~is_hot), regular_entries
    ).withColumns(join_keys)
    candidates = HotKeys(candidates, MATCH).join(candidates, products).drop(*MATCH)
    if has_hot_users:
        hot_queries = join_lookup(
            regular_entries,
            query_pairs.filter(is_hot).select("movie_id"),
            "movie_id",
            "left_semi",
        )
        similarities = compute_dot_products(hot_queries).toDF(
            "movie_id", "rated_id", "score"
        )
        return _find_neighbours_with_hot_users(
            candidates, similarities, query_pairs, vectors, is_hot, k
        )
    return top_k(
        candidates, ["user_id", "movie_id"], score_desc_order("score", "rated_id"), k
    )


def _build_movie_vectors(ratings: DataFrame) -> tuple[DataFrame, int]:
    """Return the ratings with a ``weight`` L2-normalized per movie, and the rating count above which a user is hot.

    The threshold grows with the square root of the row count, which keeps the number of hot users small.
    """
    rating = col("rating")
    norms = ratings.groupBy("movie_id").agg(
        sqrt(F.sum(rating * rating)).alias("length")
    )
    weight = safe_divide(rating, col("length")).alias("weight")
    weighted = join_lookup(ratings, norms, "movie_id").select(
        "user_id", "movie_id", "rating", weight
    )
    vectors, n_ratings = materialize_counted(weighted, "rating-vectors")
    return vectors, min(
        max(1, 4 * math.isqrt(n_ratings)), limits.MAX_ROWS_PER_KEY.of(ratings)
    )


def _join_rated_movies(query_pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join each query pair to every movie its (non-hot) user has rated, adding ``rated_id`` and ``rating``."""
    pages = pack_into_pages(
        vectors.withColumnRenamed("movie_id", "rated_id"),
        ["user_id"],
        col("df"),
        ["rated_id", "rating"],
    )
    n_pairs = query_pairs.agg(F.sum("df")).first()[0] or 0
    joined = join_pages(
        query_pairs.drop("df"),
        materialize(pages, "own-movies"),
        ["user_id"],
        n_pairs,
        ["user_id", "movie_id"],
    )
    return joined.select("user_id", "movie_id", inline("entries"))


def _find_neighbours_with_hot_users(
    candidates: DataFrame,
    products: DataFrame,
    query_pairs: DataFrame,
    vectors: DataFrame,
    is_hot: Column,
    k: int,
) -> DataFrame:
    """Find each pair's nearest neighbours, handling hot users both as query users and as raters.

    For a hot query user, candidates come from movies similar to the target instead of their full rating history. A hot
    rater is treated as a common term. Including the query user in every query id, item id and term scopes each search
    to that user's rated movies.
    """
    user_ratings = vectors.select(
        "user_id", col("movie_id").alias("rated_id"), "rating"
    )
    similar_movies = join_lookup(
        products, query_pairs.filter(is_hot).drop("df"), "movie_id"
    )
    candidates = candidates.unionByName(
        join_lookup(similar_movies, user_ratings, ["user_id", "rated_id"])
    )
    query_id = struct("user_id", "movie_id").alias("query_id")
    item_id = struct("user_id", "rated_id").alias("item_id")
    term = struct("user_id", "rater_id").alias("term")

    hot_entries = materialize(
        vectors.filter(is_hot).withColumnRenamed("user_id", "rater_id").drop("rating"),
        "busy-raters",
    )
    query_terms = join_lookup(query_pairs.drop("df"), hot_entries, "movie_id").select(
        query_id, term, "weight", "df"
    )
    item_terms = join_lookup(
        user_ratings, hot_entries.withColumnRenamed("movie_id", "rated_id"), "rated_id"
    )
    common_terms = CommonTerms.of(
        query_terms, item_terms.select(item_id, term, "weight", "df")
    )

    seed_pairs = join_lookup(
        common_terms.queries, common_terms.leaders(k), "term"
    ).select(*MATCH, lit(0.0), lit(0))
    scored = candidates.select(
        query_id, item_id, "score", lit(1).alias("n_shared")
    ).union(seed_pairs)
    scored = materialize(sum_by(scored, MATCH), "partly-scored")
    for key in MATCH:
        scored = join_lookup(scored, common_terms.reaches(key), key, "left")
    scored = scored.withColumn(
        "headroom", coalesce(col("query_reach") * col("item_reach"), lit(0.0))
    )

    def get_scored_pairs(query_ids: DataFrame | None) -> DataFrame:
        return (
            scored
            if query_ids is None
            else join_lookup(scored, query_ids, "query_id", "left_semi")
        )

    matches = common_terms.best(get_scored_pairs, k, allowed=lambda pairs: pairs)
    return join_lookup(
        matches.select("query_id.*", "item_id.rated_id", "score"),
        user_ratings,
        ["user_id", "rated_id"],
    )
