"""Matrix factorization model: ALS settings, factor tables, prediction and top-k queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from flickfactor.functions.numeric import dot
from flickfactor.operators.joins import join_lookups
from flickfactor.operators.search import dense

DEFAULT_TOP_K = 5


@dataclass(frozen=True)
class AlsSettings:
    """Alternating least squares (ALS) hyperparameters. Regularization is scaled by each id's rating count."""

    rank: int = 10
    iterations: int = 10
    regularization: float = 0.1
    nonnegative: bool = True
    implicit: bool = False
    seed: int = 42

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError(
                f"rank, iterations and regularization must be positive: {self}"
            )

    def counted(self, ratings: DataFrame) -> DataFrame:
        """Select the ratings used for training. With implicit feedback, only positive ratings are interactions."""
        ratings = ratings.select("user_id", "movie_id", "rating")
        return ratings.filter(col("rating") > 0) if self.implicit else ratings


DEFAULT_SETTINGS = AlsSettings()


@dataclass(frozen=True)
class FactorModel:
    """Factor tables of (user_id or movie_id, n_train, factors). A pair's score is the dot product of its factors."""

    users: DataFrame
    movies: DataFrame
    settings: AlsSettings

    def factors(self) -> DataFrame:
        """Return the union of the user and movie factors as (kind, id, n_train, factors)."""
        users = self.users.select(
            lit("user").alias("kind"), col("user_id").alias("id"), "n_train", "factors"
        )
        return users.union(
            self.movies.select(lit("movie"), "movie_id", "n_train", "factors")
        )

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add a ``prediction`` column. Pairs with an unknown id are dropped, or get a null if ``keep_unknown``."""
        return self.with_both_sides(pairs, "left" if keep_unknown else "inner").select(
            *pairs.columns, "prediction"
        )

    def with_both_sides(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``user`` and ``movie`` structs of (n_train, factors) and a ``prediction`` to each pair."""
        factor_struct = struct("n_train", "factors")
        # The user join is more likely to need a shuffle, so do it first, while the rows are still narrow.
        lookups = {
            "user_id": self.users.select("user_id", factor_struct.alias("user")),
            "movie_id": self.movies.select("movie_id", factor_struct.alias("movie")),
        }
        score = dot("user.factors", "movie.factors", self.settings.rank)
        return join_lookups(pairs, lookups, how).withColumn("prediction", score)

    def recommend(
        self,
        k: int = DEFAULT_TOP_K,
        *,
        users: DataFrame | None = None,
        seen: DataFrame | None = None,
        slack: float = 0.0,
    ) -> DataFrame:
        """Return the top ``k`` movies for each user as (user_id, rank, movie_id, score).

        Args:
            users: restrict recommendations to these ``user_id`` values.
            seen: (``user_id``, ``movie_id``) pairs to exclude.
            slack: trade accuracy for speed; see :func:`.search.dense.top_k_by_dot_product`.
        """
        user_factors = self.users.select("user_id", "factors")
        if users is not None:
            user_factors = user_factors.join(
                users.select("user_id").distinct(), "user_id", "left_semi"
            )
        excluded = None if seen is None else seen.select("user_id", "movie_id")
        top_movies = dense.top_k_by_dot_product(
            user_factors, self.movies.select("movie_id", "factors"), k, excluded, slack
        )
        return top_movies.toDF("user_id", "rank", "movie_id", "score")

    def audiences(self, k: int, seen: DataFrame | None = None) -> DataFrame:
        """Return the top ``k`` users for each movie as (movie_id, rank, user_id, score)."""
        excluded = None if seen is None else seen.select("movie_id", "user_id")
        top_users = dense.top_k_by_dot_product(
            self.movies.select("movie_id", "factors"),
            self.users.select("user_id", "factors"),
            k,
            excluded,
        )
        return top_users.toDF("movie_id", "rank", "user_id", "score")

    def similar_movies(self, k: int) -> DataFrame:
        """Return each movie's ``k`` nearest neighbors by cosine similarity of their factors."""
        neighbors = dense.top_k_by_cosine(self.movies.select("movie_id", "factors"), k)
        return neighbors.toDF("movie_id", "rank", "similar_id", "similarity")
