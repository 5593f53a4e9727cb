"""Content-based recommendations using the feature vectors from :mod:`.hashed` and :mod:`.tfidf`."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, struct

from flickfactor.functions.ratings import (
    LIKE_THRESHOLD,
    RATING_KEY_COLUMNS,
    favourite_sort_key,
    is_liked,
)
from flickfactor.functions.text import credit_features
from flickfactor.operators import hashed
from flickfactor.operators.frames import double_lit
from flickfactor.operators.joins import join_lookup
from flickfactor.operators.search.sparse import best_matches
from flickfactor.sources.scratch import materialize, short_lived_shuffles

DEFAULT_SELECTED_MOVIE_ID = 1


def score_against_movie(vectors: DataFrame, selected_id: int) -> DataFrame:
    """Return each movie's ``content_score``: hashed-vector cosine similarity to the selected movie, or 0 if absent."""
    query_vector = hashed.vector_of(vectors, selected_id)
    score = (
        lit(0.0) if query_vector is None else hashed.cosine(col("vector"), query_vector)
    )
    return vectors.select("movie_id", score.alias("content_score"))


def score_other_movies(vectors: DataFrame, selected_id: int) -> DataFrame:
    """Return all other movies with ``similarity`` in place of ``vector``. Empty if the selected movie is absent."""
    query_vector = hashed.vector_of(vectors, selected_id)
    if query_vector is None:
        return vectors.limit(0).withColumn("similarity", lit(0.0)).drop("vector")
    other_movies = vectors.filter(col("movie_id") != selected_id)
    return other_movies.withColumn(
        "similarity", hashed.cosine(col("vector"), query_vector)
    ).drop("vector")


def find_similar_movies(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most similar movies for each movie, excluding itself."""
    matches = best_matches(vectors, vectors, k, others_only=True).drop("n_shared")
    return matches.toDF("movie_id", "rank", "similar_id", "similarity")


def find_similar_per_user(
    queries: DataFrame, items: DataFrame, k: int, others_only: bool = False
) -> DataFrame:
    """For each (user, movie) in ``queries``, find the ``k`` most similar movies among that user's ``items``.

    Both inputs have rows of (user_id, movie_id, term, weight). Including the user in every id and term scopes each
    search to one user. Returns (user_id, movie_id, rank, similar_id, similarity).
    """

    def scope_by_user(entries: DataFrame) -> DataFrame:
        ids = struct(*RATING_KEY_COLUMNS).alias("id")
        terms = struct("user_id", "term").alias("term")
        return materialize(entries.select(ids, terms, "weight"), "user-entries")

    matches = best_matches(
        scope_by_user(queries), scope_by_user(items), k, others_only=others_only
    )
    matches = matches.select("query_id.*", "rank", "item_id.movie_id", "score")
    return matches.toDF(*RATING_KEY_COLUMNS, "rank", "similar_id", "similarity")


def get_favourites(ratings: DataFrame) -> DataFrame:
    """Return each user's highest-rated movie as ``favourite_id``, breaking ties by the latest rating."""
    return ratings.groupBy("user_id").agg(
        F.max(favourite_sort_key())["movie_id"].alias("favourite_id")
    )


def recommend_from_favourites(
    users: DataFrame, vectors: DataFrame, k: int = 5
) -> DataFrame:
    """Recommend the ``k`` movies most similar to each user's favourite, as returned by :func:`get_favourites`.

    The search runs once per distinct favourite.
    """
    favourite_ids = users.select(col("favourite_id").alias("movie_id")).distinct()
    matches = best_matches(
        materialize(vectors.join(favourite_ids, "movie_id"), "favourites"),
        vectors,
        k,
        others_only=True,
    )
    recs = materialize(
        matches.drop("n_shared").toDF("favourite_id", "rank", "movie_id", "score"),
        "shared-lists",
    )
    return join_lookup(users, recs, "favourite_id").select(
        "user_id", "rank", "movie_id", "score"
    )


def recommend_from_profiles(
    ratings: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Recommend the ``k`` unrated movies most similar to each user's profile, the sum of their liked movie vectors."""
    # Profiles have several times as many rows as the ratings, so normalize them once and release their shuffle files.
    with short_lived_shuffles(ratings.sparkSession):
        liked = join_lookup(
            ratings.filter(is_liked(like_threshold)).select("user_id", "movie_id"),
            vectors,
            "movie_id",
        )
        profiles = materialize(
            liked.groupBy("user_id", "term").agg(F.sum("weight").alias("weight")),
            "profiles",
        )
        norms = profiles.groupBy("user_id").agg(
            sqrt(F.sum(col("weight") * col("weight"))).alias("length")
        )
        normalized = join_lookup(
            profiles, materialize(norms, "profile-lengths"), "user_id"
        )
        normalized = normalized.select(
            "user_id", "term", (col("weight") / col("length")).alias("weight")
        )
        matches = best_matches(
            materialize(normalized, "unit-profiles"),
            vectors,
            k,
            excluded=ratings.select(*RATING_KEY_COLUMNS),
        )
    return matches.drop("n_shared").toDF("user_id", "rank", "movie_id", "score")


def predict_from_credits(
    movies: DataFrame,
    train: DataFrame,
    label: str,
    shrinkage: float = 8.0,
    n_buckets: int = 1 << 18,
) -> DataFrame:
    """Add a ``prediction`` of ``label`` to ``movies``, using ridge regression fitted on the credits in ``train``.

    ``shrinkage`` acts like adding that many average movies to every credited name, so rare names have little influence.
    """
    n_examples, mean, stddev = train.agg(
        count("*"), avg(label), F.stddev(label)
    ).first()
    if not stddev:
        return movies.withColumn("prediction", double_lit(mean))
    # MLlib averages the loss and scales the label to unit variance, so rescale the penalty to match.
    ridge = LinearRegression(
        labelCol=label,
        regParam=shrinkage * stddev / n_examples,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    hashing = HashingTF(
        numFeatures=n_buckets, binary=True, inputCol="credits", outputCol="features"
    )
    model = Pipeline(stages=[hashing, ridge]).fit(
        train.withColumn("credits", credit_features())
    )
    return model.transform(movies.withColumn("credits", credit_features())).select(
        *movies.columns, "prediction"
    )
