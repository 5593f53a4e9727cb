"""A full ALS iteration that never materializes user factors, by far the larger side, as rows.

Users and movies are partitioned once into groups, each small enough to build its layout in memory. Layouts are
compressed, so a task holds several. For each user group that it solves, a task sends one message to each movie task:
partial sums for the movies popular in that group, and one copy of each rater's vector for the other movies. Hot movies
are thus aggregated map-side, no user data passes through the driver, and vectors are replicated per task, not group.

User tasks need largely the same movies. When the movie factors are too large to broadcast, tasks are therefore grouped
into teams that share a shuffle partition: a team's movie factors are written once and read by each of its tasks.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flickfactor.functions.arrays import (
    serialize_table,
    find_run_starts,
    to_list_array,
    to_matrix,
    deserialize_table,
)
from flickfactor.functions.rating_lists import (
    serialize_rating_lists,
    aggregate_rating_lists,
)
from flickfactor.operators.frames import union_by_name
from flickfactor.operators.joins import get_block_id
from flickfactor.operators.model import AlsSettings
from flickfactor.operators.rating_blocks import (
    unpack_factor_messages,
    pack_floats,
    send_factors,
    unpack_floats,
)
from flickfactor.sources.scratch import materialize

# With at least this many ratings in a user group, a movie's partial sums are cheaper to send than its raters' vectors.
_POPULAR_FROM = 48
# A user group stores its own rating lists and, per movie task, the rated movie ids, the rating lists of the popular
# movies, and a mask of the users who rated the other movies. Ratings of those other movies go to their movie group.
_USER_LISTS, _MOVIE_IDS, _POPULAR_LISTS, _RATERS, _OTHER_RATINGS = range(5)
_PARTS = "user_group int, target int, part int, n_raters bigint, data binary"
_PARCELS = (
    "to_task int, from_group int, vectors binary, shares binary, gram array<double>"
)


@dataclass(frozen=True)
class GroupPartitioning:
    """User or movie partitioning. Group ``n`` maps to task ``n % n_tasks``, task ``n`` to team ``n % n_teams``."""

    n_tasks: int
    groups_per_task: int
    n_teams: int

    @property
    def n_groups(self) -> int:
        """Total number of groups across all tasks."""
        return self.n_tasks * self.groups_per_task

    def seats(self) -> Iterator[list[int]]:
        """Yield the group ids of every team's first task, then those of every team's second task, and so on."""
        for start in range(0, self.n_tasks, self.n_teams):
            yield [
                group
                for group in range(self.n_groups)
                if start <= group % self.n_tasks < start + self.n_teams
            ]


class RatingGroups:
    """Ratings without null ids or hot users, cached by user group and by movie group.

    ``solve`` takes batches of (ids, sums) and a ``background``, and yields batches of ``schema`` with ``id`` first.
    """

    def __init__(
        self,
        ratings: DataFrame,
        settings: AlsSettings,
        of_users: GroupPartitioning,
        of_movies: GroupPartitioning,
        solve: Callable,
        schema: str,
    ):
        self._settings = settings
        self._solve = solve
        self._schema = schema
        self._n_teams = of_users.n_teams
        self._n_of_movies = of_movies.n_tasks
        self._caches: list[DataFrame] = []
        user_group = get_block_id("user_id", of_users.n_groups)
        movie_group = get_block_id("movie_id", of_movies.n_groups)
        partitioned = ratings.repartitionById(of_users.n_groups, user_group)
        partitioned = partitioned.withColumns(
            {"user_group": user_group, "movie_group": movie_group}
        )
        parts = materialize(
            partitioned.mapInArrow(
                partial(_build_user_layout, of_movies=of_movies), _PARTS
            ),
            "groups",
        )
        is_movie_part = col("part") == _OTHER_RATINGS
        movie_parts = parts.where(is_movie_part).repartitionById(
            of_movies.n_groups, "target"
        )
        movies = movie_parts.mapInArrow(
            _build_movie_layout, "movie_group int, n_vectors bigint, lists binary"
        )
        movies = movies.withColumn("home", col("movie_group") % of_movies.n_tasks)
        users = parts.where(~is_movie_part).withColumn(
            "team", col("user_group") % of_users.n_tasks % of_users.n_teams
        )
        user_shards = (
            users.where(col("user_group").isin(groups)) for groups in of_users.seats()
        )
        self._seats = [
            self._cached(shard, of_users.n_teams, "team") for shard in user_shards
        ]
        self._users = union_by_name(self._seats)
        self._movies = self._cached(movies, of_movies.n_tasks, "home")
        self._orders: DataFrame | None = None

    def iteration(
        self, movies: DataFrame | pa.Table, background: np.ndarray | float
    ) -> tuple[DataFrame, DataFrame]:
        """Solve user factors from (movie_id, factors), then movie factors from those. An Arrow table is broadcast."""
        solve = self._solve
        implicit = self._settings.implicit
        rank = self._settings.rank

        def solve_users(
            group: pa.Table, movie_factors: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            return solve(
                aggregate_rating_lists(
                    _get_parts(group, _USER_LISTS)[0], movie_factors, implicit
                ),
                background=background,
            )

        def build_user_messages(
            group: pa.Table, movie_factors: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            user_factors = np.concatenate(
                [
                    batch["factors"].flatten()
                    for batch in solve_users(group, movie_factors)
                ]
            )
            return _build_factor_messages(
                group, user_factors.reshape(-1, rank), implicit
            )

        def solve_movies(groups: pa.Table, messages: pa.Table) -> pa.Table:
            gram = to_matrix(messages["gram"]).sum(axis=0).reshape(rank, rank)
            solved = list(
                solve(
                    _compute_movie_sums(groups, messages, rank, implicit),
                    background=gram,
                )
            )
            return pa.Table.from_batches(solved) if solved else pa.table({})

        map_groups = (
            self._by_broadcast(movies)
            if isinstance(movies, pa.Table)
            else self._by_parcels(movies)
        )
        user_messages = map_groups(build_user_messages, _PARCELS).repartitionById(
            self._n_of_movies, "to_task"
        )
        cogrouped = self._movies.groupBy("home").cogroup(
            user_messages.groupBy("to_task")
        )
        return map_groups(solve_users, self._schema), cogrouped.applyInArrow(
            solve_movies, self._schema
        )

    def rated_movies(self) -> DataFrame:
        """Return each ``movie_id`` once per user task that has ratings for it."""

        def extract_movie_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                for ids in _rated_movie_ids_by_task(pa.Table.from_batches(batches)):
                    yield pa.record_batch({"movie_id": ids})

        return self._users.where(col("part") == _MOVIE_IDS).mapInArrow(
            extract_movie_ids, "movie_id bigint"
        )

    def unpersist(self) -> None:
        """Unpersist all cached DataFrames."""
        for cached in self._caches:
            cached.unpersist()

    def _by_broadcast(self, movies: pa.Table) -> Callable[[Callable, str], DataFrame]:
        """Broadcast the movie factors and return a mapper over each user group and its rated movies' factors."""
        matrix = to_matrix(movies["factors"]).astype(np.float32)
        broadcast = self._users.sparkSession.sparkContext.broadcast(
            (movies["movie_id"].to_numpy(), matrix)
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch], compute: Callable
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                yield from _map_user_groups(
                    pa.Table.from_batches(batches), *broadcast.value, compute
                )

        return lambda compute, schema: self._users.mapInArrow(
            partial(process_partition, compute=compute), schema
        )

    def _by_parcels(self, movies: DataFrame) -> Callable[[Callable, str], DataFrame]:
        """Return a mapper like ``_by_broadcast`` that shuffles movie factors too large to broadcast."""
        rank = self._settings.rank
        if self._orders is None:
            rated = self._users.where(col("part") == _MOVIE_IDS).repartitionById(
                self._n_teams, "team"
            )
            factor_requests = rated.mapInArrow(
                _orders, "to_block int, from_block int, ids binary"
            )
            # Spark would not reuse the shuffle across a team's tasks if there were a cache upstream of it.
            self._orders = materialize(factor_requests, "orders").repartitionById(
                self._n_of_movies, "from_block"
            )
        movie_messages = send_factors(
            self._orders, movies, "movie_id", rank, self._n_of_movies, with_ids=True
        )
        messages_by_team = movie_messages.repartitionById(
            self._n_teams, "block"
        ).groupBy("block")

        def map_groups(compute: Callable, schema: str) -> DataFrame:
            def process_cogroup(parts: pa.Table, messages: pa.Table) -> pa.Table:
                if not parts.num_rows:
                    return pa.table({})
                is_known, factors = unpack_factor_messages(messages, rank)
                id_payloads = messages.select(["source", "ids"]).sort_by("source")[
                    "ids"
                ]
                ids = np.concatenate(
                    [_deserialize_column(payload) for payload in id_payloads]
                )[is_known]
                return pa.Table.from_batches(
                    _map_user_groups(parts, ids, factors, compute)
                )

            return union_by_name(
                shard.groupBy("team")
                .cogroup(messages_by_team)
                .applyInArrow(process_cogroup, schema)
                for shard in self._seats
            )

        return map_groups

    def _cached(
        self, df: DataFrame, n_partitions: int, partition_column: str
    ) -> DataFrame:
        self._caches.append(
            cached := df.repartitionById(n_partitions, partition_column).persist()
        )
        # The planner only uses a cache's partitioning once the cache is populated.
        cached.count()
        return cached


def _build_user_layout(
    batches: Iterator[pa.RecordBatch], of_movies: GroupPartitioning
) -> Iterator[pa.RecordBatch]:
    """Build the layout parts of one user group. They depend only on its ratings, regardless of row order."""
    if not (batches := list(batches)):
        return
    user_group = batches[0]["user_group"][:1]
    n_groups = of_movies.n_groups
    n_tasks = of_movies.n_tasks
    # Groups are large, so free each column as soon as it has been factorized.
    columns = {
        name: [np.array(batch[name]) for batch in batches]
        for name in ("user_id", "movie_id", "rating")
    }
    columns["movie_group"] = [
        np.array(batch["movie_group"], np.min_scalar_type(n_groups))
        for batch in batches
    ]
    batches.clear()
    users, user_ids = _factorize_ids(np.concatenate(columns.pop("user_id")))
    movies, movie_ids = _factorize_ids(np.concatenate(columns.pop("movie_id")))
    ratings, groups = (
        np.concatenate(columns.pop(name)) for name in ("rating", "movie_group")
    )
    group_by_movie = np.empty(len(movie_ids), groups.dtype)
    group_by_movie[movies] = groups
    task_by_movie = group_by_movie % n_tasks
    tasks = groups % n_tasks

    def build_part(
        target: int, kind: int, data: bytes, n_raters: int = 0
    ) -> pa.RecordBatch:
        header = {
            "user_group": user_group,
            "target": np.int32([target]),
            "part": np.int32([kind]),
        }
        return pa.record_batch(header | {"n_raters": [n_raters], "data": [data]})

    yield build_part(
        0,
        _USER_LISTS,
        serialize_rating_lists(
            user_ids, users, _stable_ranks(task_by_movie)[movies], ratings
        ),
    )
    factor_rows = _stable_ranks(np.bincount(users))
    is_popular = np.bincount(movies) >= _POPULAR_FROM
    for task in range(n_tasks):
        rows = np.flatnonzero(tasks == task)
        popular = rows[is_popular[movies[rows]]]
        other = rows[~is_popular[movies[rows]]]
        id_indices, ids = _factorize_ids(movie_ids[movies[popular]])
        other = other[
            np.argsort(movies[other].astype(np.int64) << 32 | factor_rows[users[other]])
        ]
        raters = factor_rows[users[other]]
        is_rater = np.bincount(raters, minlength=len(user_ids)) > 0
        slots = np.cumsum(is_rater, dtype=np.int32)[raters] - 1
        other_ratings = pa.table(
            {"id": movie_ids[movies[other]], "slot": slots, "rating": ratings[other]}
        )
        yield build_part(
            task,
            _MOVIE_IDS,
            serialize_table(pa.table({"id": movie_ids[task_by_movie == task]})),
        )
        yield build_part(
            task,
            _POPULAR_LISTS,
            serialize_rating_lists(
                ids, id_indices, factor_rows[users[popular]], ratings[popular]
            ),
        )
        yield build_part(
            task, _RATERS, serialize_table(pa.table({"is_rater": is_rater}))
        )
        for group in range(task, n_groups, n_tasks):
            yield build_part(
                group,
                _OTHER_RATINGS,
                serialize_table(other_ratings.filter(groups[other] == group)),
                int(is_rater.sum()),
            )


def _build_movie_layout(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one movie group's rating lists. Slots index the vectors its task receives, ordered by user group."""
    if not (batches := list(batches)):
        return
    parts = pa.Table.from_batches(batches)
    columns = {"id": [], "slot": [], "rating": []}
    n_vectors = 0
    for row in np.argsort(parts["user_group"].to_numpy()).tolist():
        ratings = deserialize_table(parts["data"][row]).read_all()
        columns["id"].append(ratings["id"].to_numpy())
        columns["rating"].append(ratings["rating"].to_numpy())
        columns["slot"].append(ratings["slot"].to_numpy() + n_vectors)
        n_vectors += parts["n_raters"][row].as_py()
    id_indices, ids = _factorize_ids(np.concatenate(columns.pop("id")))
    rating_lists = serialize_rating_lists(
        ids,
        id_indices,
        *(np.concatenate(columns.pop(name)) for name in ("slot", "rating")),
    )
    yield pa.record_batch(
        {
            "movie_group": batches[0]["target"][:1],
            "n_vectors": [n_vectors],
            "lists": [rating_lists],
        }
    )


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one team's factor requests: the movie ids it needs from each movie task."""
    if batches := list(batches):
        for task, ids in enumerate(
            _rated_movie_ids_by_task(pa.Table.from_batches(batches))
        ):
            header = {
                "to_block": batches[0]["team"][:1],
                "from_block": np.int32([task]),
            }
            yield pa.record_batch(
                header | {"ids": [serialize_table(pa.table({"id": ids}))]}
            )


def _rated_movie_ids_by_task(parts: pa.Table) -> list[np.ndarray]:
    """Return, for each movie task, the distinct movie ids rated by the given user groups, in ascending order."""
    payloads = _get_parts(parts, _MOVIE_IDS)
    n_groups = len(parts["user_group"].unique())
    ids_by_task = []
    for start in range(0, len(payloads), n_groups):
        ids = np.sort(
            np.concatenate(
                [
                    _deserialize_column(payload)
                    for payload in payloads[start : start + n_groups]
                ]
            ),
            kind="stable",
        )
        ids_by_task.append(ids[find_run_starts(ids)] if len(ids) else ids)
    return ids_by_task


def _map_user_groups(
    parts: pa.Table, movie_ids: np.ndarray, factors: np.ndarray, compute: Callable
) -> Iterator[pa.RecordBatch]:
    """Apply ``compute`` to each user group in turn, passing the factors of the movies that it rated."""
    movie_index = pd.Index(movie_ids)
    for group_id in parts["user_group"].unique():
        group = parts.filter(pc.equal(parts["user_group"], group_id))
        indices = movie_index.get_indexer(
            np.concatenate(
                [
                    _deserialize_column(payload)
                    for payload in _get_parts(group, _MOVIE_IDS)
                ]
            )
        )
        if (indices < 0).any():
            raise ValueError("an iteration needs factors for every rated movie")
        yield from compute(group, factors.take(indices, axis=0))


def _build_factor_messages(
    group: pa.Table, user_factors: np.ndarray, implicit: bool
) -> Iterator[pa.RecordBatch]:
    """Build a user group's message to each movie task: rater vectors, partial sums and the Gram matrix."""
    rank = user_factors.shape[1]
    gram = (
        np.einsum("ni,nj->ij", user_factors, user_factors, dtype=np.float64)
        if implicit
        else np.zeros((rank, rank))
    )
    for task, (raters, popular) in enumerate(
        zip(_get_parts(group, _RATERS), _get_parts(group, _POPULAR_LISTS), strict=True)
    ):
        partial_sums = [
            pa.table({"id": ids, "sums": to_list_array(sums)})
            for ids, sums in aggregate_rating_lists(popular, user_factors, implicit)
        ]
        yield pa.record_batch(
            {
                "to_task": np.int32([task]),
                "from_group": group["user_group"].to_numpy()[:1],
                "vectors": [
                    pack_floats(
                        user_factors.compress(_deserialize_column(raters), axis=0)
                    )
                ],
                "shares": [
                    serialize_table(
                        pa.concat_tables(partial_sums) if partial_sums else pa.table({})
                    )
                ],
                "gram": [gram.ravel()],
            }
        )


def _compute_movie_sums(
    groups: pa.Table, messages: pa.Table, rank: int, implicit: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (movie ids, sums) for one task, combining the vectors and partial sums in its messages."""
    vectors, offset, partial_sums = (
        np.empty((groups["n_vectors"][0].as_py(), rank), np.float32),
        0,
        [],
    )
    for row in np.argsort(messages["from_group"].to_numpy()).tolist():
        chunk = unpack_floats(messages["vectors"][row]).reshape(-1, rank)
        vectors[offset : offset + len(chunk)] = chunk
        offset += len(chunk)
        partial_sums += deserialize_table(messages["shares"][row])
    popular_ids = pd.Index(
        pa.chunked_array([batch["id"] for batch in partial_sums], pa.int64())
        .unique()
        .to_numpy()
    )
    totals = np.zeros(
        (len(popular_ids), len(partial_sums[0]["sums"][0]) if partial_sums else 1)
    )
    for batch in partial_sums:
        totals[popular_ids.get_indexer(np.asarray(batch["id"]))] += to_matrix(
            batch["sums"]
        )
    is_pending = np.ones(len(popular_ids), bool)
    for ids, sums in itertools.chain(
        *(
            aggregate_rating_lists(rating_lists, vectors, implicit)
            for rating_lists in groups["lists"]
        )
    ):
        indices = popular_ids.get_indexer(ids)
        sums[indices >= 0] += totals[indices[indices >= 0]]
        is_pending[indices[indices >= 0]] = False
        yield ids, sums
    if is_pending.any():
        yield popular_ids.to_numpy()[is_pending], totals[is_pending]


def _get_parts(group: pa.Table, kind: int) -> list[pa.BinaryScalar]:
    """Return the serialized parts of the given kind, ordered by target movie task."""
    rows = np.flatnonzero(pc.equal(group["part"], kind))
    return [
        group["data"][row]
        for row in rows[np.argsort(group["target"].to_numpy()[rows])].tolist()
    ]


def _deserialize_column(payload: pa.BinaryScalar) -> np.ndarray:
    return deserialize_table(payload).read_all()[0].to_numpy()


def _factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each id's index into the distinct ids, and the distinct ids in ascending order."""
    codes, uniques = pd.factorize(ids, sort=True)
    return codes.astype(np.int32), uniques.astype(np.int64)


def _stable_ranks(values: np.ndarray) -> np.ndarray:
    """Return the position of each value after a stable sort."""
    return np.argsort(np.argsort(values, kind="stable")).astype(np.int32)
