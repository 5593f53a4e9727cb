"""The mean-plus-offsets (bias) predictor, used as the baseline for the factor model and as a fallback without one."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from flickfactor.operators.frames import bigint_lit, double_lit, explode_literals
from flickfactor.operators.joins import join_lookup
from flickfactor.operators.model import DEFAULT_TOP_K
from flickfactor.operators.ranking import (
    score_desc_order,
    assign_global_top_k,
    top_k,
    with_row_number,
)
from flickfactor.sources.scratch import materialize, materialize_observed

DAMPING = 10


@dataclass(frozen=True)
class OffsetModel:
    """Scores a (user, movie) pair as the global mean rating plus a movie offset and a user offset.

    All users share the same movie order, so recommendations use one global ranking instead of scoring all pairs.
    """

    mean: float | None
    movies: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, damping: float = DAMPING) -> "OffsetModel":
        """Fit offsets as mean residuals, shrunk towards 0 by ``damping`` pseudo-ratings with zero residual."""
        mean = ratings.agg(avg("rating")).first()[0]

        def damped_offset(value: Column) -> Column:
            return (F.sum(value) - count("*") * double_lit(mean)) / (
                count("*") + damping
            )

        movies = ratings.groupBy("movie_id").agg(
            damped_offset(col("rating")).alias("movie_offset")
        )
        movies = materialize(movies, "movie-offsets")
        users = join_lookup(ratings, movies, "movie_id").groupBy("user_id")
        users = users.agg(
            damped_offset(col("rating") - col("movie_offset")).alias("user_offset")
        )
        return cls(mean, movies, materialize(users, "user-offsets"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` for each pair. Unknown ids get an offset of 0."""
        joined = join_lookup(
            join_lookup(pairs, self.movies, "movie_id", "left"),
            self.users,
            "user_id",
            "left",
        )
        return joined.select(*pairs.columns, self._score().alias("prediction"))

    def recommend(self, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top ``k`` movies for each user in the model, as (user_id, rank, movie_id, score)."""
        recs = assign_global_top_k(
            self.users, self.movies, score_desc_order("movie_offset", "movie_id"), k
        )
        return recs.select("user_id", "rank", "movie_id", self._score().alias("score"))

    def recommend_unseen(
        self, users: DataFrame, seen: DataFrame, k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """Return the top ``k`` movies that each of ``users`` has not ``seen``, including users not in the model."""
        ranked = materialize(
            with_row_number(
                self.movies, [], score_desc_order("movie_offset", "movie_id")
            ),
            "ranked-movies",
        )
        seen_positions = join_lookup(
            seen, ranked.select("movie_id", "position"), "movie_id"
        ).select("user_id", "position")
        unseen = _first_free_positions(
            users.select("user_id").distinct(), seen_positions, k
        ).join(self.users, "user_id", "left")
        unseen, maxima = materialize_observed(
            unseen, "free-positions", position=F.max("position")
        )
        recs = join_lookup(
            unseen,
            ranked.filter(col("position") <= bigint_lit(maxima["position"])),
            "position",
        )
        return recs.select("user_id", "rank", "movie_id", self._score().alias("score"))

    def _score(self) -> Column:
        movie_offset, user_offset = (
            coalesce(name, lit(0.0)) for name in ("movie_offset", "user_offset")
        )
        return double_lit(self.mean) + movie_offset + user_offset


def _first_free_positions(
    users: DataFrame, seen_positions: DataFrame, k: int
) -> DataFrame:
    """Return each user's ``k`` lowest positions that are not in ``seen_positions``.

    Each result is at most ``k`` plus the user's seen count, and at most ``k`` past the start or a seen position.
    Each row therefore expands to at most ``k`` candidates, even for a user who has seen most movies.
    """
    counts = (
        seen_positions.groupBy("user_id").count().join(users, "user_id", "left_semi")
    )
    with_counts = join_lookup(
        seen_positions, materialize(counts, "taken-counts"), "user_id"
    )
    seen_in_range = with_counts.filter(col("position") < col("count") + k).select(
        "user_id", "position"
    )
    starts = seen_in_range.unionByName(users.withColumn("position", lit(0)))
    candidates = starts.withColumn("step", explode_literals(range(k + 1))).withColumn(
        "position", col("position") + col("step")
    )
    unseen = (
        candidates.groupBy("user_id", "position")
        .agg(F.min("step").alias("step"))
        .filter(col("step") > 0)
    )
    return top_k(unseen.drop("step"), ["user_id"], ["position"], k)
