"""Algorithms on the bipartite user-movie graph, whose edges are ratings."""

from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from flickfactor.operators.connectivity import find_component_leaders, resolve_leaders
from flickfactor.operators.joins import RepeatedLookup, join_lookup
from flickfactor.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each user's and movie's connected component, labelled by its smallest movie id, and the component's size.

    Each user is first merged into one of their movies. The resulting movie graph is contracted until no edges remain.
    """
    edges = edges.select("user_id", "movie_id")
    user_to_node = materialize(
        edges.groupBy("user_id").agg(F.min("movie_id").alias("node")), "homes"
    )
    movie_edges = materialize(
        join_lookup(edges, user_to_node, "user_id")
        .select("node", "movie_id")
        .distinct(),
        "movie-edges",
    )
    movies = (
        movie_edges.select(col("movie_id").alias("node"))
        .distinct()
        .withColumn("leader", col("node"))
    )
    movies = materialize(
        resolve_leaders(movies, find_component_leaders(movie_edges)), "leaders"
    )

    users = join_lookup(user_to_node, movies, "node").select(
        lit("user"), "user_id", "leader"
    )
    nodes = users.union(movies.select(lit("movie"), "node", "leader"))
    nodes = materialize(nodes.toDF("kind", "id", "leader"), "nodes")
    is_movie = col("kind") == "movie"
    components = nodes.groupBy("leader").agg(
        F.min(when(is_movie, col("id"))).alias("component"),
        count_if(~is_movie).alias("n_users"),
        count_if(is_movie).alias("n_movies"),
    )
    return join_lookup(nodes, components, "leader").drop("leader")


def random_walk_with_restart(
    edges: DataFrame, source_id: int, n_steps: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Score movies by their visit probability in a random walk with restart from the movie ``source_id``.

    Each step goes from movies to users and back. A node's ``share`` is the score it propagates along each of its edges.
    Every edge takes part in every step, so a node's degree is the row count in the same aggregation and needs no join.
    """
    edges = edges.select("user_id", "movie_id")
    source_indicator = (col("movie_id") == source_id).cast("double")
    incoming_score = coalesce(F.sum("share"), lit(0.0))

    def aggregate_scores(df: DataFrame, key: str, score: Column) -> DataFrame:
        scores = df.groupBy(key).agg(
            score.alias("score"), (score / count("*")).alias("share")
        )
        return materialize(scores.filter(col("score") > 0), "walk")

    movies = aggregate_scores(
        edges.filter(col("movie_id") == source_id), "movie_id", source_indicator
    )
    with closing(RepeatedLookup(edges, "movie_id")) as by_movie, closing(
        RepeatedLookup(edges, "user_id")
    ) as by_user:
        for _ in range(n_steps):
            users = aggregate_scores(
                by_movie.join(movies.drop("score"), "left"), "user_id", incoming_score
            )
            score = (
                1 - restart_prob
            ) * incoming_score + restart_prob * source_indicator
            movies = aggregate_scores(
                by_user.join(users.drop("score"), "left"), "movie_id", score
            )
    return movies.drop("share")
