"""An ALS half-iteration as a Spark job: solve for one side's factors while the other side's are held fixed.

MLlib does not support warm starts, and it processes all ratings for an id in one task. An id's least-squares problem
depends only on sums over its ratings, so here hot ids are pre-aggregated within each partition. Data size affects only
how the fixed factors are distributed (by broadcast, in blocks or by a join) and how many partial sums are computed.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import cache, cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_if,
    floor,
    lit,
    posexplode,
    xxhash64,
)

from flickfactor import limits
from flickfactor.functions.arrays import find_run_starts, to_list_array, to_matrix
from flickfactor.functions.linalg import solve_nonnegative
from flickfactor.functions.ratings import RATING_KEY_COLUMNS
from flickfactor.operators.joins import HotKeys, join_lookup
from flickfactor.operators.model import AlsSettings
from flickfactor.operators.rating_blocks import RatingBlocks
from flickfactor.operators.rating_groups import RatingGroups, GroupPartitioning
from flickfactor.sources.scratch import materialize, short_lived_shuffles

_SOLVED = (
    "id bigint, n_train bigint, factors array<float>, squared_error double, loss double"
)
_SOLVED_OR_SHARED = {
    "id": pa.int64(),
    "n_train": pa.int64(),
    "factors": pa.list_(pa.float32()),
    "squared_error": pa.float64(),
    "loss": pa.float64(),
    "sums": pa.list_(pa.float64()),
}
_BYTES_PER_ID = 24
# Relative standard error of the approximate distinct id counts, which affect only how factors are distributed.
_ID_COUNT_ERROR = 0.05
_LEAST_RATINGS_PER_TASK = 30_000
# Movies are fewer than users and so faster to solve, and each movie task needs its own copy of its users' vectors.
_USER_TASKS_PER_MOVIE_TASK = 3
# This many compressed groups use less memory than a single group does while it is unpacked.
_MOST_GROUPS_PER_TASK = 5
# Tasks in a team share movie vectors and each reads them all, so this bounds the read amplification.
_MOST_TASKS_PER_TEAM = 4
# A system whose sums exceed its regularisation by more than this factor is too ill-conditioned for double precision.
_WORST_CONDITION = 1e15
_RatingFrames = tuple[DataFrame, DataFrame | None]
_SumBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class FactorSolver:
    """Solves for the user or movie factors of a ratings table.

    Results contain the id, ``n_train`` and ``factors``. For explicit ratings, ``squared_error`` and ``loss`` are the
    id's contribution to the model's totals. Ratings with no factors on the fixed side are ignored.

    To alternate between the sides, use it as a context manager and pass factors only for ids that have ratings. It then
    caches the shuffled ratings so that only factors are transferred, and truncates the factors' lineage each iteration.
    """

    def __init__(self, ratings: DataFrame, settings: AlsSettings):
        self._ratings = settings.counted(ratings)
        self._settings = settings
        self._blocks: dict[str, tuple[RatingBlocks, bool]] = {}
        self._groups: RatingGroups | None = None
        self._held = ExitStack()
        self._cache: dict[str, _RatingFrames] | None = None

    def __enter__(self) -> "FactorSolver":
        self._cache = {}
        return self

    def __exit__(self, *_) -> None:
        self._held.close()
        self._blocks.clear()
        self._groups = None
        for regular_ratings, _ in self._cache.values():
            regular_ratings.unpersist()
        self._cache = None

    def users(self, movie_factors: DataFrame) -> DataFrame:
        """Solve for the user factors with the movie factors held fixed."""
        return self._solve("user_id", "movie_id", movie_factors)

    def movies(self, user_factors: DataFrame) -> DataFrame:
        """Solve for the movie factors with the user factors held fixed."""
        return self._solve("movie_id", "user_id", user_factors)

    def rated_movies(self) -> DataFrame:
        """Return each rated ``movie_id``, possibly duplicated. Cached groups yield far fewer rows than the ratings."""
        if self._cache is None or not self._has_ordinary_users:
            return self._ratings.select("movie_id")
        return self._in_groups_once().rated_movies()

    def iteration(
        self,
        movie_factors: DataFrame,
        store: Callable[[DataFrame], DataFrame] = lambda users: users,
    ) -> tuple[DataFrame, DataFrame]:
        """Run one ALS iteration: solve :meth:`users`, pass the result through ``store``, then solve :meth:`movies`.

        ``movie_factors`` must cover all rated movies. Where possible, this shuffles far less data than running the two
        half-iterations separately; see :mod:`.rating_groups`.
        """
        if self._cache is None or not self._has_ordinary_users:
            users = store(self.users(movie_factors))
            return users, self.movies(users)
        groups = self._in_groups_once()
        fixed_factors = movie_factors.select("movie_id", "factors")
        settings = self._settings
        if self._fits_broadcast("movie_id"):
            fixed_factors = fixed_factors.toArrow()
            matrix = to_matrix(fixed_factors["factors"])
            background = matrix.T @ matrix if settings.implicit else 0.0
        else:
            fixed_factors = materialize(fixed_factors, "factors")
            background = (
                _gram_matrix(fixed_factors, settings.rank) if settings.implicit else 0.0
            )
        users, movies = groups.iteration(fixed_factors, background)
        return store(
            users.withColumnRenamed("id", "user_id")
        ), movies.withColumnRenamed("id", "movie_id")

    def _solve(self, key: str, other: str, fixed_factors: DataFrame) -> DataFrame:
        settings, fixed_factors, broadcast_factors, blocks = (
            self._settings,
            fixed_factors.select(other, "factors"),
            None,
            None,
        )
        if self._cache is not None and self._fits_broadcast(other):
            table = fixed_factors.toArrow().combine_chunks()
            broadcast_factors = fixed_factors.sparkSession.sparkContext.broadcast(table)
            fixed_factors = (
                fixed_factors.sparkSession.createDataFrame(table)
                if settings.implicit
                else None
            )
            regular_ratings, hot_ratings = self._grouped_once(key, other)
        elif self._cache is not None:
            # Materializing the smaller side is enough to truncate the lineage.
            if settings.implicit or self._counts[other] <= self._counts[key]:
                fixed_factors = materialize(fixed_factors, "factors")
            blocks, has_hot_ids = self._blocked_once(key, other)
        else:
            regular_ratings, hot_ratings = self._separate(
                join_lookup(self._ratings, fixed_factors, other), key, other
            )
            regular_ratings = regular_ratings.repartition(key).sortWithinPartitions(
                key, other
            )
        background = (
            _gram_matrix(fixed_factors, settings.rank) if settings.implicit else 0.0
        )
        solve = partial(_solve_batches, settings=settings, background=background)

        def sum_rating_terms(batches: Iterator[pa.RecordBatch]) -> _SumBatches:
            batches = (
                batches
                if broadcast_factors is None
                else _with_factors(batches, broadcast_factors.value, other)
            )
            return _sum_by_id(
                (
                    np.asarray(batch[key]),
                    _normal_equation_terms(batch, settings.implicit),
                )
                for batch in batches
            )

        def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> _SumBatches:
            return _sum_by_id(
                (np.asarray(batch["id"]), to_matrix(batch["sums"])) for batch in batches
            )

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"id": ids, "sums": to_list_array(sums)})
                for ids, sums in sum_rating_terms(batches)
            )

        def solve_or_preaggregate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for is_hot, group in itertools.groupby(
                batches, lambda batch: batch["is_hot"][0].as_py()
            ):
                yield from map(
                    _to_result_batch,
                    (
                        compute_partial_sums(group)
                        if is_hot
                        else solve(sum_rating_terms(group))
                    ),
                )

        def solve_hot_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = []
            for batch in batches:
                yield batch.filter(batch["sums"].is_null()).drop_columns("sums")
                partial_sums.append(batch.filter(batch["sums"].is_valid()))
            yield from solve(merge_partial_sums(filter(len, partial_sums)))

        if blocks is not None:
            solved = blocks.map(
                fixed_factors,
                settings.rank,
                solve_or_preaggregate,
                f"{_SOLVED}, sums array<double>",
            )
            if has_hot_ids:
                solved = (
                    solved.repartition("id")
                    .sortWithinPartitions("id")
                    .mapInArrow(solve_hot_ids, _SOLVED)
                )
            return solved.drop("sums").withColumnRenamed("id", key)

        solved = regular_ratings.mapInArrow(
            lambda batches: solve(sum_rating_terms(batches)), _SOLVED
        )
        if hot_ratings is not None:
            solved = solved.union(
                hot_ratings.sortWithinPartitions(key)
                .mapInArrow(compute_partial_sums, "id bigint, sums array<double>")
                .repartition("id")
                .sortWithinPartitions("id")
                .mapInArrow(lambda batches: solve(merge_partial_sums(batches)), _SOLVED)
            )
        return solved.withColumnRenamed("id", key)

    @cached_property
    def _counts(self) -> dict[str, int]:
        """Rating counts and upper estimates of the distinct id counts. Exact distinct counts would shuffle every id."""
        approx_counts = {
            key: approx_count_distinct(key, _ID_COUNT_ERROR)
            for key in RATING_KEY_COLUMNS
        }
        upper_estimates = (
            floor(n_ids * (1 + 3 * _ID_COUNT_ERROR)).alias(key)
            for key, n_ids in approx_counts.items()
        )
        non_null_count = count_if(
            col("user_id").isNotNull() & col("movie_id").isNotNull()
        ).alias("keyed")
        return (
            self._ratings.agg(
                count("*").alias("ratings"), non_null_count, *upper_estimates
            )
            .first()
            .asDict()
        )

    @cached_property
    def _has_ordinary_users(self) -> bool:
        """Whether the ratings are non-empty, have no null ids, and have no user with too many rows for one task."""
        return (
            0 < self._counts["keyed"] == self._counts["ratings"]
            and self._separate(self._ratings, *RATING_KEY_COLUMNS)[1] is None
        )

    def _in_groups_once(self) -> RatingGroups:
        """Get or build the cached rating groups, using the fewest tasks that fit in memory and keep the cores busy."""
        if self._groups is None:
            spark = self._ratings.sparkSession
            n_ratings = self._counts["ratings"]
            parallelism = max(
                min(
                    spark.sparkContext.defaultParallelism,
                    n_ratings // _LEAST_RATINGS_PER_TASK,
                ),
                1,
            )
            team_size = 1 if self._fits_broadcast("movie_id") else _MOST_TASKS_PER_TEAM
            user_partitioning = self._spread(
                "movie_id", itertools.count(max(parallelism, 2), parallelism), team_size
            )
            movie_partitioning = self._spread(
                "user_id",
                itertools.count(
                    max(math.ceil(parallelism / _USER_TASKS_PER_MOVIE_TASK), 2)
                ),
            )
            solve = partial(_solve_batches, settings=self._settings)
            self._held.enter_context(short_lived_shuffles(spark))
            self._groups = RatingGroups(
                self._ratings,
                self._settings,
                user_partitioning,
                movie_partitioning,
                solve,
                _SOLVED,
            )
            self._held.callback(self._groups.unpersist)
        return self._groups

    def _spread(
        self, other: str, task_counts: Iterator[int], team_size: int = 1
    ) -> GroupPartitioning:
        """Choose the first task count at which a task receives no more ``other`` vectors than a group has ratings.

        Up to ``team_size`` tasks share their vectors, subject to the same limit.
        """
        group_size = limits.RATINGS_PER_GROUP.of(self._ratings)
        n_groups = math.ceil(self._counts["ratings"] / group_size)

        @cache
        def get_degree_histogram() -> list[Row]:
            return (
                self._ratings.groupBy(other)
                .agg(count("*").alias("length"))
                .groupBy("length")
                .count()
                .collect()
            )

        def fits_vector_limit(n_tasks: int) -> bool:
            if n_tasks >= n_groups or self._counts[other] <= group_size:
                return True
            return (
                sum(
                    n_ids * (1 - (1 - 1 / n_tasks) ** degree)
                    for degree, n_ids in get_degree_histogram()
                )
                <= group_size
            )

        n_tasks = next(
            n
            for n in task_counts
            if n * _MOST_GROUPS_PER_TASK >= n_groups and fits_vector_limit(n)
        )
        n_teams = next(
            filter(
                fits_vector_limit,
                itertools.count(max(math.ceil(n_tasks / team_size), 2)),
            )
        )
        return GroupPartitioning(n_tasks, math.ceil(n_groups / n_tasks), n_teams)

    def _fits_broadcast(self, key: str) -> bool:
        return self._counts[key] * (
            _BYTES_PER_ID + 4 * self._settings.rank
        ) <= limits.MAX_BROADCAST_BYTES.of(self._ratings)

    def _separate(self, ratings: DataFrame, key: str, other: str) -> _RatingFrames:
        """Split ``ratings`` into those with regular ids and those with hot ids (``None`` if no id is hot)."""
        # An id has at most one rating for each id on the other side.
        if self._cache is not None and self._counts[
            other
        ] <= limits.MAX_ROWS_PER_KEY.of(ratings):
            return ratings, None
        hot_keys = HotKeys(self._ratings, [key])
        return hot_keys.separate(ratings) if hot_keys.count else (ratings, None)

    def _grouped_once(self, key: str, other: str) -> _RatingFrames:
        """Split all ratings with :meth:`_separate`, partitioning the regular ones by id and caching them."""
        if key not in self._cache:
            n_ratings = self._counts["ratings"]
            n_tasks = min(
                limits.estimate_task_count(self._ratings, n_ratings),
                max(n_ratings // _LEAST_RATINGS_PER_TASK, 2),
            )
            regular_ratings, hot_ratings = self._separate(self._ratings, key, other)
            self._cache[key] = (
                regular_ratings.repartition(n_tasks, key)
                .sortWithinPartitions(key, other)
                .persist(),
                hot_ratings,
            )
        return self._cache[key]

    def _blocked_once(self, key: str, other: str) -> tuple[RatingBlocks, bool]:
        """Get or build the cached rating blocks, along with a flag for whether any id is hot."""
        if key not in self._blocks:
            spark = self._ratings.sparkSession
            block_size = limits.ENTRIES_PER_BLOCK.of(self._ratings)
            n_blocks = max(
                spark.sparkContext.defaultParallelism,
                math.ceil(self._counts["ratings"] / block_size),
            )
            regular_ratings, hot_ratings = self._separate(self._ratings, key, other)
            flagged_ratings = regular_ratings.withColumn("is_hot", lit(False))
            if hot_ratings is not None:
                flagged_ratings = flagged_ratings.union(
                    hot_ratings.withColumn("is_hot", lit(True))
                )
            self._held.enter_context(short_lived_shuffles(spark))
            blocks = RatingBlocks(flagged_ratings, key, other, n_blocks)
            self._held.callback(blocks.unpersist)
            self._blocks[key] = blocks, hot_ratings is not None
        return self._blocks[key]


def initialize_factors(ratings: DataFrame, settings: AlsSettings) -> DataFrame:
    """Initialize movie factors as positive vectors of roughly unit norm that depend only on the seed and movie id."""
    hashes = (
        xxhash64(lit(settings.seed), lit(dim), "movie_id")
        for dim in range(settings.rank)
    )
    factors = array(
        *(
            F.abs(hash_value / 2.0**63) * (3 / settings.rank) ** 0.5
            for hash_value in hashes
        )
    )
    return (
        ratings.select("movie_id")
        .distinct()
        .withColumn("factors", factors.cast("array<float>"))
    )


def _gram_matrix(fixed_factors: DataFrame, rank: int) -> np.ndarray:
    """Sum the outer products of all factor vectors. This accounts for unobserved pairs under implicit feedback."""
    vector = col("factors").cast("array<double>")
    exploded = fixed_factors.select(vector.alias("vector"), posexplode(vector))
    gram_rows = exploded.groupBy("pos").agg(
        *(F.sum(col("col") * col("vector")[dim]) for dim in range(rank))
    )
    return np.array([row[1:] for row in sorted(gram_rows.collect())] or 0.0)


def _with_factors(
    batches: Iterator[pa.RecordBatch], fixed_factors: pa.Table, key: str
) -> Iterator[pa.RecordBatch]:
    """Inner-join batches of ratings with the broadcast factors on ``key``."""
    ids = pd.Index(fixed_factors[key].to_numpy())
    factors = fixed_factors["factors"].combine_chunks()
    for batch in batches:
        indices = ids.get_indexer(np.asarray(batch[key]))
        if (is_matched := indices >= 0).any():
            yield batch.filter(is_matched).append_column(
                "factors", factors.take(indices[is_matched])
            )


def _to_result_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Align a batch of solutions or partial sums to the combined schema, filling missing columns with nulls."""
    null_columns = {
        name: pa.nulls(len(batch), dtype) for name, dtype in _SOLVED_OR_SHARED.items()
    }
    return pa.record_batch(
        null_columns | dict(zip(batch.column_names, batch.columns, strict=True))
    )


def _normal_equation_terms(batch: pa.RecordBatch, implicit: bool) -> np.ndarray:
    """Compute each rating's normal equation terms: outer product (upper triangle), target, squared rating and count."""
    factors = np.ascontiguousarray(to_matrix(batch["factors"]).T)
    ratings = np.asarray(batch["rating"])
    weighted, targets = (
        (factors * ratings, ratings + 1) if implicit else (factors, ratings)
    )
    upper_triangle = (weighted[row] * factors[row:] for row in range(len(factors)))
    return np.vstack(
        [*upper_triangle, factors * targets, ratings**2, np.ones_like(ratings)]
    ).T


def _sum_by_id(batches: _SumBatches) -> _SumBatches:
    """Sum rows per id from batches sorted by id. Each batch's last id is carried over, as it may span batches."""
    carry = None
    for ids, rows in batches:
        starts = find_run_starts(ids)
        ids = ids[starts]
        sums = np.add.reduceat(rows, starts)
        if carry is not None and carry[0][0] == ids[0]:
            sums[0] += carry[1][0]
        elif carry is not None:
            ids = np.concatenate([carry[0], ids])
            sums = np.concatenate([carry[1], sums])
        carry = ids[-1:], sums[-1:]
        if len(ids) > 1:
            yield ids[:-1], sums[:-1]
    if carry is not None:
        yield carry


def _solve_batches(
    batches: _SumBatches, settings: AlsSettings, background: np.ndarray | float
) -> Iterator[pa.RecordBatch]:
    rank = settings.rank
    reg_param = settings.regularization
    packed_indices = np.zeros((rank, rank), np.int64)
    packed_indices[np.triu_indices(rank)] = np.arange(rank * (rank + 1) // 2)
    for ids, sums in batches:
        # Column-major order makes the id axis contiguous, so the operations below vectorize across ids.
        sums = np.asfortranarray(sums)
        grams = sums.T.take(
            np.maximum(packed_indices, packed_indices.T), axis=0
        ).transpose(2, 0, 1)
        targets = sums[:, -rank - 2 : -2]
        sum_squares = sums[:, -2]
        counts = sums[:, -1]
        if not (
            is_well_conditioned := np.einsum("nii->n", grams) + sum_squares
            <= _WORST_CONDITION * reg_param * counts
        ).all():
            raise ValueError(
                f"the fit collapses at id {ids[~is_well_conditioned][0]}: a rating nearby is far too large"
            )
        systems = grams + background
        np.einsum("nii->ni", systems)[:] += reg_param * counts[:, None]
        if settings.nonnegative:
            factors = solve_nonnegative(systems, targets)
        else:
            factors = np.linalg.solve(systems, targets[:, :, None])[:, :, 0]
        explained = np.einsum(
            "ni,ni->n", factors, 2 * targets - np.einsum("nij,nj->ni", grams, factors)
        )
        squared_error = np.maximum(sum_squares - explained, 0)
        squared_norms = counts * np.einsum("ni,ni->n", factors, factors) + np.einsum(
            "nii->n", grams
        )
        yield pa.record_batch(
            {
                "id": ids,
                "n_train": counts.astype(np.int64),
                "factors": to_list_array(factors.astype(np.float32)),
                "squared_error": squared_error,
                "loss": squared_error + reg_param * squared_norms,
            }
        )
