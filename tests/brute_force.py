"""In-memory reference implementations of the model's computations, used to verify the Spark jobs."""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

Ratings = dict[tuple[int, int], float]
Lists = dict[int, list[tuple[int, float]]]


@dataclass
class Factors:
    users: dict[int, np.ndarray]
    movies: dict[int, np.ndarray]

    @classmethod
    def of_rows(cls, rows: Iterable[tuple]) -> "Factors":
        """Build user and movie factors from rows of (kind, id, n_train, factors)."""
        factors_by_kind = {"user": {}, "movie": {}}
        for kind, key, _, factors in rows:
            factors_by_kind[kind][key] = np.array(factors)
        return cls(factors_by_kind["user"], factors_by_kind["movie"])

    def score(self, user: int, movie: int) -> float:
        return float(np.cumsum(self.users[user] * self.movies[movie])[-1])

    def knows(self, user: int, movie: int) -> bool:
        return user in self.users and movie in self.movies

    def errors(self, ratings: Ratings) -> list[float]:
        return [
            self.score(*pair) - rating
            for pair, rating in ratings.items()
            if self.knows(*pair)
        ]

    def lists(self, k: int, seen: Iterable[tuple[int, int]] = ()) -> Lists:
        seen = set(seen)
        return {
            user: best(
                {
                    movie: self.score(user, movie)
                    for movie in self.movies
                    if (user, movie) not in seen
                },
                k,
            )
            for user in self.users
        }

    def loss(self, ratings: Ratings, reg_param: float = 0.1) -> float:
        squared_norms = sum(
            (self.users[user] ** 2 + self.movies[movie] ** 2).sum()
            for user, movie in ratings
        )
        return (
            sum(error**2 for error in self.errors(ratings)) + reg_param * squared_norms
        )


def best(scores: dict[int, float], k: int) -> list[tuple[int, float]]:
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]


def to_ranked_rows(recommendations: Lists) -> list[tuple]:
    return [
        (key, rank, *entry)
        for key, entries in recommendations.items()
        for rank, entry in enumerate(entries, 1)
    ]


def rms(values: list[float]) -> float | None:
    return (
        math.sqrt(sum(value**2 for value in values) / len(values)) if values else None
    )


def compute_ranking_metrics(
    recommendations: Lists, relevant: set[tuple[int, int]]
) -> tuple:
    """Return n_recommended, n_relevant, hits, precision, recall and F1."""
    pairs = {
        (user, entry[0])
        for user, entries in recommendations.items()
        for entry in entries
    }
    hits = len(pairs & relevant)
    precision = hits / len(pairs)
    recall = hits / len(relevant)
    return (
        len(pairs),
        len(relevant),
        hits,
        precision,
        recall,
        2 * precision * recall / (precision + recall or 1),
    )


def solve_factors(
    ratings: Ratings,
    fixed_factors: dict[int, np.ndarray],
    side: int,
    implicit: bool = False,
) -> dict:
    """Solve for the optimal non-negative factors of each user (side 0) or movie (side 1) by coordinate descent."""
    observations_by_id = defaultdict(list)
    for pair, rating in ratings.items():
        if pair[1 - side] in fixed_factors:
            observations_by_id[pair[side]].append(
                (fixed_factors[pair[1 - side]], rating)
            )
    fixed_matrix = np.array(list(fixed_factors.values()))
    rank = fixed_matrix.shape[1]
    grams = []
    targets = []
    for observations in observations_by_id.values():
        design = np.array([vector for vector, _ in observations])
        values = np.array([rating for _, rating in observations])
        gram = (
            fixed_matrix.T @ fixed_matrix + design.T * values @ design
            if implicit
            else design.T @ design
        )
        grams.append(gram + 0.1 * len(observations) * np.eye(rank))
        targets.append(design.T @ (values + implicit))
    grams = np.array(grams)
    targets = np.array(targets)
    solutions = np.zeros_like(targets)
    for dim in list(range(rank)) * 1500:
        gradient = np.einsum("ni,ni->n", grams[:, dim], solutions) - targets[:, dim]
        solutions[:, dim] = np.maximum(
            solutions[:, dim] - gradient / grams[:, dim, dim], 0
        )
    return dict(zip(observations_by_id, solutions, strict=True))


def fit(ratings: Ratings, rank: int = 10, iterations: int = 10) -> Factors:
    rng = np.random.default_rng(0)
    user_factors = {}
    movie_factors = {movie: rng.random(rank) for _, movie in ratings}
    for _ in range(iterations):
        user_factors = solve_factors(ratings, movie_factors, 0)
        movie_factors = solve_factors(ratings, user_factors, 1)
    return Factors(user_factors, movie_factors)
