"""Rating analytics by genre: user preferences, top movies, audience sizes and user segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    from_json,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from flickfactor.functions.ratings import is_liked
from flickfactor.functions.text import parse_genres
from flickfactor.functions.times import plausible_year
from flickfactor.operators.frames import double_lit
from flickfactor.operators.joins import join_lookup
from flickfactor.operators.ranking import score_desc_order, top_k, with_row_number
from flickfactor.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)

# Genre names are lower-cased, so these labels cannot collide with a real genre.
NO_GENRE = "NONE"
TOTAL = "ALL"

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def build_genre_lists(movies: DataFrame) -> DataFrame:
    """Materialize (movie_id, genres) with the genres parsed into an array, excluding movies that have none."""
    genre_lists = movies.select("movie_id", parse_genres(col("genres")).alias("genres"))
    return materialize(genre_lists.filter(F.size("genres") > 0), "genre-lists")


def with_genres(df: DataFrame, genre_lists: DataFrame) -> DataFrame:
    """Add the ``genres`` array from :func:`build_genre_lists`, defaulting to ['NONE'] for unmatched movies."""
    joined = join_lookup(df, genre_lists, "movie_id", "left")
    return joined.withColumn("genres", coalesce("genres", array(lit(NO_GENRE))))


def compute_genre_preferences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count, like count, mean rating and share of the user's ratings per user and genre."""
    genre_stats = (
        join_lookup(ratings, build_genre_lists(movies), "movie_id")
        .withColumn("genre", explode("genres"))
        .groupBy("user_id", "genre")
        .agg(
            count("*").alias("n_ratings"),
            count_if(is_liked()).alias("n_liked"),
            avg("rating").alias("mean_rating"),
        )
    )
    user_counts = ratings.groupBy("user_id").count()
    return (
        genre_stats.join(user_counts, "user_id")
        .withColumn("share", col("n_ratings") / col("count"))
        .drop("count")
    )


def get_top_movies(
    ratings: DataFrame, movies: DataFrame, k: int = 10, damping: float = 10
) -> DataFrame:
    """Return the top ``k`` movies per genre by Bayesian average, weighting the global mean as ``damping`` ratings."""
    totals = ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("total")
    )
    totals, global_stats = materialize_observed(
        totals, "totals", mean=F.sum("total") / F.sum("n_ratings")
    )
    score = (col("total") + damping * double_lit(global_stats["mean"])) / (
        col("n_ratings") + damping
    )
    scored = movies.join(totals.withColumn("score", score), "movie_id")
    by_genre = scored.withColumn("genre", explode(parse_genres(col("genres"))))
    top_movies = top_k(by_genre, ["genre"], score_desc_order("score", "movie_id"), k)
    return top_movies.select("genre", "rank", "movie_id", "title", "n_ratings", "score")


def estimate_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users per genre and year, with 'ALL' rollups over either or both.

    HyperLogLog sketches are built map-side in a single pass, then merged to get the totals across years.
    """
    period = coalesce(plausible_year(col("rated_at")).cast("string"), lit("unknown"))
    sketches = (
        with_genres(
            ratings.select("user_id", "movie_id", period.alias("period")),
            build_genre_lists(movies),
        )
        .withColumn("genre", explode(array_append("genres", TOTAL)))
        .groupBy("genre", "period")
        .agg(
            count("*").alias("n_ratings"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        )
    )
    return (
        sketches.withColumn("period", explode(array("period", lit(TOTAL))))
        .groupBy("genre", "period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            hll_sketch_estimate(hll_union_agg("users")).alias("n_users"),
        )
    )


def cluster_users(
    genre_shares: DataFrame, k: int = 8, n_init: int = 2, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Cluster users with k-means on (user_id, genre, share) rows, keeping the lowest-cost of ``n_init`` runs.

    Returns the cluster assignments as (user_id, n_genres, cluster, squared_distance), and the centroids as
    (cluster, n_users, genre, mean_share).
    """
    genre_shares = materialize(
        genre_shares.select("user_id", "genre", "share"), "shares"
    )
    genre_index, n_features = materialize_counted(
        with_row_number(genre_shares.select("genre").distinct(), [], ["genre"]), "axes"
    )
    genre_index = genre_index.select(
        "genre", (col("position") - 1).cast("int").alias("axis")
    )
    entries = sort_array(collect_list(struct("axis", "share"))).alias("entries")
    users = (
        join_lookup(genre_shares, genre_index, "genre").groupBy("user_id").agg(entries)
    )
    users = materialize(
        users.withColumn("features", _sparse_vector(col("entries"), n_features)),
        "taste-vectors",
    )
    if n_features:
        kmeans = KMeans(k=k, maxIter=100, tol=2e-3, predictionCol="cluster")
        models = (kmeans.fit(users, {kmeans.seed: seed + run}) for run in range(n_init))
        users = min(models, key=lambda model: model.summary.trainingCost).transform(
            users
        )
    else:
        users = users.withColumn("cluster", lit(0))
    users = materialize(users.drop("features"), "clustered")

    cluster_sizes = users.groupBy("cluster").agg(count("*").alias("n_users"))
    user_features = users.select("user_id", "cluster", inline("entries"))
    centroids = (
        user_features.groupBy("cluster", "axis")
        .agg(F.sum("share").alias("total"))
        .join(cluster_sizes, "cluster")
    )
    centroids = materialize(
        centroids.withColumn("mean_share", col("total") / col("n_users")).drop("total"),
        "means",
    )

    # |x - m|^2 = |m|^2 + the sum of x(x - 2m) over the user's own genres.
    share, mean = col("share"), col("mean_share")
    user_terms = join_lookup(
        user_features, centroids.drop("n_users"), ["cluster", "axis"]
    ).groupBy("user_id", "cluster")
    user_terms = user_terms.agg(
        count("*").cast("int").alias("n_genres"),
        F.sum(share * (share - 2 * mean)).alias("own_part"),
    )
    assignments = join_lookup(
        user_terms,
        centroids.groupBy("cluster").agg(F.sum(mean * mean).alias("mean_part")),
        "cluster",
    )
    squared_distance = greatest(col("mean_part") + col("own_part"), lit(0.0)).alias(
        "squared_distance"
    )
    return (
        assignments.select("user_id", "n_genres", "cluster", squared_distance),
        centroids.join(genre_index, "axis").select(
            "cluster", "n_users", "genre", "mean_share"
        ),
    )


def _sparse_vector(entries: Column, size: int) -> Column:
    """Build an MLlib sparse vector in the JVM by round-tripping its fields through JSON."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["axis"].alias("indices"),
        entries["share"].alias("values"),
    )
    return from_json(
        to_json(struct(fields.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]
