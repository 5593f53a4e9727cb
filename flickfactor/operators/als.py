"""Fit the factor model with alternating least squares (ALS).

MLlib's ALS supports only 32-bit ids and solves each id in a single task, which cannot handle skew such as one movie
having a third of all ratings. Every step therefore uses :class:`.FactorSolver`, with the same algorithm and
initialization at any data size.
"""

from functools import partial

from pyspark.sql import DataFrame

from flickfactor.operators.joins import join_lookup
from flickfactor.operators.least_squares import FactorSolver, initialize_factors
from flickfactor.operators.model import DEFAULT_SETTINGS, AlsSettings, FactorModel
from flickfactor.sources.scratch import materialize


def fit(ratings: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS) -> FactorModel:
    """Fit a factor model to cleaned ratings. The input is scanned several times, so it should be materialized.

    The result depends only on the rows and the settings, not on row order, the cluster or any size limit. With implicit
    feedback, ratings above 0 are interactions with confidence 1 + rating and the others are ignored. The fit fails if a
    rating is so large that the others are lost to rounding error.
    """
    with FactorSolver(ratings, settings) as solver:
        movie_factors = initialize_factors(solver.rated_movies(), settings)
        for _ in range(0 if ratings.isEmpty() else settings.iterations - 1):
            _, movie_factors = solver.iteration(movie_factors)
        user_factors, movie_factors = solver.iteration(
            movie_factors, partial(_materialize_factors, label="user-factors")
        )
        return FactorModel(
            user_factors, _materialize_factors(movie_factors, "movie-factors"), settings
        )


def fold_in_users(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute factors for the new users in ``ratings`` from their ratings of movies already in the model."""
    new_user_ratings = materialize(filter_new_users(model, ratings), "newcomer-ratings")
    return materialize(
        FactorSolver(new_user_ratings, model.settings).users(model.movies), "newcomers"
    )


def filter_new_users(model: FactorModel, df: DataFrame) -> DataFrame:
    """Return the rows whose ``user_id`` is not in the model."""
    new_user_ids = (
        df.select("user_id").distinct().join(model.users, "user_id", "left_anti")
    )
    return join_lookup(
        df, materialize(new_user_ids, "newcomer-ids"), "user_id", "left_semi"
    )


def _materialize_factors(solved: DataFrame, label: str) -> DataFrame:
    return materialize(solved.drop("squared_error", "loss"), label)
