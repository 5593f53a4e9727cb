"""Content-based recommendations per request: movies similar to the selected one that the user has not rated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, struct

from flickfactor import limits
from flickfactor.functions.ratings import RATING_KEY_COLUMNS
from flickfactor.operators.content import find_similar_per_user
from flickfactor.operators.joins import join_lookup
from flickfactor.operators.ranking import top_k
from flickfactor.operators.search.sparse import best_matches
from flickfactor.sources.scratch import materialize, materialize_counted

_RESULT_COLUMNS = ["selection", "rank", "similar_id", "similarity"]

# Fetch this multiple of k candidates per selected movie, to allow for filtering out movies a user has rated.
_OVERFETCH_FACTOR = 4


def find_similar_unrated(
    requests: DataFrame, vectors: DataFrame, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """For each request, find the ``k`` movies most similar to its ``movie_id`` that its ``user_id`` has not rated.

    Requests for the same movie share one candidate list. A request falls back to its own search only if too few
    candidates remain after filtering out rated movies. Adds ``rank``, ``similar_id`` and ``similarity``.
    """
    selections, n_selections = materialize_counted(
        requests.select(_selection_key(), *RATING_KEY_COLUMNS).distinct(), "selections"
    )
    queries = materialize(
        vectors.join(selections.select("movie_id").distinct(), "movie_id", "left_semi"),
        "selected",
    )
    n_candidates = _OVERFETCH_FACTOR * k
    candidates = best_matches(queries, vectors, n_candidates, others_only=True).drop(
        "n_shared"
    )
    candidates = materialize(
        candidates.toDF("movie_id", "place", "similar_id", "similarity"), "shared-lists"
    )

    rated = ratings.select("user_id", col("movie_id").alias("similar_id"))
    partitioned = selections.repartition(
        limits.estimate_task_count(selections, n_selections * n_candidates), "selection"
    )
    unrated = join_lookup(
        join_lookup(partitioned, candidates, "movie_id"),
        rated,
        ["user_id", "similar_id"],
        "left_anti",
    )
    results = materialize(
        top_k(unrated, ["selection"], ["place"], k).select(*_RESULT_COLUMNS), "answers"
    )

    truncated = join_lookup(
        selections,
        candidates.filter(col("place") == n_candidates).select("movie_id"),
        "movie_id",
        "left_semi",
    )
    incomplete = truncated.join(
        results.filter(col("rank") == k), "selection", "left_anti"
    )
    incomplete, n_incomplete = materialize_counted(incomplete, "lacking")
    if n_incomplete:
        fallback = _search_per_selection(
            incomplete, vectors, ratings.select(*RATING_KEY_COLUMNS), k
        )
        results = materialize(
            results.join(incomplete, "selection", "left_anti").unionByName(fallback),
            "answers",
        )
    return join_lookup(
        requests.select("*", _selection_key()), results, "selection"
    ).drop("selection")


def _search_per_selection(
    selections: DataFrame, vectors: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Run a search per selection, excluding the user's rated movies with whichever strategy needs fewer rows.

    Per-query exclusion lists cost a user's selection count times their rating count. Filtering a per-user copy of the
    vectors costs at most the size of the vectors, regardless of the number of selections.
    """
    selection_counts = selections.groupBy("user_id").agg(
        count("*").alias("n_selections")
    )
    rated = materialize(
        join_lookup(ratings, selection_counts, "user_id", "left_semi"), "askers-ratings"
    )
    user_counts = rated.groupBy("user_id").count().join(selection_counts, "user_id")
    heavy_users = user_counts.filter(
        col("count") * col("n_selections") > vectors.count()
    ).select("user_id")
    heavy_users, n_heavy_users = materialize_counted(heavy_users, "heavy-askers")
    results = _search_with_exclusions(
        join_lookup(selections, heavy_users, "user_id", "left_anti"), vectors, rated, k
    )
    if not n_heavy_users:
        return results
    return results.union(
        _search_per_user(
            join_lookup(selections, heavy_users, "user_id", "left_semi"),
            vectors,
            rated,
            k,
        )
    )


def _search_with_exclusions(
    selections: DataFrame, vectors: DataFrame, rated: DataFrame, k: int
) -> DataFrame:
    queries = materialize(
        join_lookup(selections, vectors, "movie_id").select(
            "selection", "term", "weight"
        ),
        "queries",
    )
    rated_by_selection = join_lookup(rated, selections.drop("movie_id"), "user_id")
    excluded = materialize(
        rated_by_selection.unionByName(selections)
        .select("selection", "movie_id")
        .distinct(),
        "excluded",
    )
    return (
        best_matches(queries, vectors, k, excluded=excluded)
        .drop("n_shared")
        .toDF(*_RESULT_COLUMNS)
    )


def _search_per_user(
    selections: DataFrame, vectors: DataFrame, rated: DataFrame, k: int
) -> DataFrame:
    queries = join_lookup(selections, vectors, "movie_id")
    candidates = join_lookup(
        vectors, queries.select("user_id", "term").distinct(), "term"
    )
    matches = find_similar_per_user(
        queries,
        candidates.join(rated, RATING_KEY_COLUMNS, "left_anti"),
        k,
        others_only=True,
    )
    return matches.withColumn("selection", _selection_key()).select(*_RESULT_COLUMNS)


def _selection_key() -> Column:
    """Build a null-safe (user, selected movie) join key, so that anonymous users (null ids) match each other."""
    return struct(*RATING_KEY_COLUMNS).alias("selection")
