"""Skew-aware joins for data where a hot key, such as the most popular movie, holds a large share of the rows."""

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from flickfactor import limits
from flickfactor.functions.sizes import row_bytes
from flickfactor.sources.scratch import materialize, materialize_counted, recorded_bytes

PAGE_ROWS = 512

# A DataFrame's sources must be this many times smaller than the broadcast limit to skip measuring its size.
_SAFETY_FACTOR = 4
_SAMPLED_ROWS_PER_SHARD = 1000


def measure_size_bytes(rows: DataFrame) -> int:
    """Return the uncompressed size of ``rows``, measured by a Spark job rather than estimated from file sizes."""
    return rows.agg(F.sum(row_bytes(rows.schema))).first()[0] or 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the uncompressed size of ``rows`` is within the broadcast limit.

    Scratch tables record their actual size on write. If ``rows`` reads only from very small scratch tables and Spark's
    estimate of the output is also small, no job is needed. Otherwise the size is measured.
    """
    limit = limits.MAX_BROADCAST_BYTES.of(rows)
    if (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        * _SAFETY_FACTOR
        <= limit
    ):
        source_bytes = recorded_bytes(rows)
        if source_bytes is not None and source_bytes * _SAFETY_FACTOR <= limit:
            return True
    return limit > 0 and measure_size_bytes(rows) <= limit


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``rows`` fits the broadcast limit, or a shuffle join otherwise. Does not handle skew."""
    return broadcast(rows) if fits_broadcast(rows) else hint_shuffle_join(rows)


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark does not auto-broadcast based on compressed file sizes."""
    return rows.hint("merge")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, with a ``lookup`` that has a modest number of rows per key.

    The lookup is broadcast if it fits. Otherwise each hot key is salted across as many shards as it needs, and only
    the lookup rows for those keys are replicated. ``how`` is inner, left, left_semi or left_anti. Pass ``keys_in`` to
    detect hot keys from a DataFrame that has the same keys as ``rows`` but is cheaper to scan.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), join_keys, how)
    return HotKeys(rows if keys_in is None else keys_in, join_keys).join(
        rows, lookup, how
    )


def join_lookups(
    rows: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Apply :func:`join_lookup` for each entry in ``lookups``, which maps a join key in ``rows`` to its lookup."""
    return reduce(
        lambda acc, key: join_lookup(acc, lookups[key], key, how, keys_in=rows),
        lookups,
        rows,
    )


def join_few_movies(
    lists: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    is_stored: bool = False,
) -> DataFrame:
    """Apply :func:`join_lookup` to many list entries with few distinct movies. ``on`` must include ``movie_id``.

    A lookup too large to broadcast is first semi-joined to the movies in ``lists``, which usually avoids shuffling the
    entries. This reads ``lists`` twice, so it is materialized unless ``is_stored`` indicates that it already is.
    """
    if fits_broadcast(lookup):
        return lists.join(broadcast(lookup), list(on), how)
    lists = lists if is_stored else materialize(lists, "entries")
    movie_ids = materialize(lists.select("movie_id").distinct(), "listed-movies")
    return join_lookup(
        lists,
        materialize(
            join_lookup(lookup, movie_ids, "movie_id", "left_semi"), "of-listed"
        ),
        on,
        how,
    )


class HotKeys:
    """Detects keys that have too many rows for one task and computes the number of shards each needs.

    Counts come from a sample, which is enough to detect hot keys. Sampling error affects only partitioning: every row
    is still processed.
    """

    SHARD = "_shard"

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_shard: int | None = None
    ):
        self._keys = list(keys)
        rows_per_shard = rows_per_shard or limits.MAX_ROWS_PER_KEY.of(rows)
        samples_per_shard = min(rows_per_shard, _SAMPLED_ROWS_PER_SHARD)
        sampled_keys = rows.select(*keys).sample(
            samples_per_shard / rows_per_shard, seed=0
        )
        n_shards = ceil(count("*") / samples_per_shard).cast("int")
        shard_counts = (
            sampled_keys.groupBy(*keys)
            .agg(n_shards.alias("_n_shards"))
            .filter(col("_n_shards") > 1)
        )
        hot_keys, self.count = materialize_counted(
            shard_counts.select(struct(*keys).alias("_key"), "_n_shards"), "hot-keys"
        )
        self._hot = broadcast_if_small(hot_keys) if self.count else None

    def deal(self, rows: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
        """Salt each row with a shard id, hashed from its values so that task retries are deterministic."""
        hashable_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
        shard = pmod(xxhash64(*(by or hashable_columns)), col("_n_shards")).cast("int")
        return self._with_n_shards(rows).withColumn(self.SHARD, shard).drop("_n_shards")

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key."""
        shard = explode(sequence(lit(0), col("_n_shards") - 1))
        return self._with_n_shards(rows).withColumn(self.SHARD, shard).drop("_n_shards")

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a salted shuffle join, replicating each hot key's ``lookup`` rows across its shards."""
        if not self.count:
            return rows.join(hint_shuffle_join(lookup), self._keys, how)
        return (
            self.deal(rows)
            .join(
                hint_shuffle_join(self.repeat(lookup)), [*self._keys, self.SHARD], how
            )
            .drop(self.SHARD)
        )

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with regular keys and those with hot keys."""
        with_shard_counts = self._with_n_shards(rows)
        is_hot = col("_n_shards") > 1
        return with_shard_counts.filter(~is_hot).drop(
            "_n_shards"
        ), with_shard_counts.filter(is_hot).drop("_n_shards")

    def _with_n_shards(self, rows: DataFrame) -> DataFrame:
        if self._hot is None:
            return rows.withColumn("_n_shards", lit(1))
        # Joining on a struct is null-safe for its fields, so null keys are salted like any other.
        keyed = rows.withColumn("_key", struct(*self._keys))
        return (
            keyed.join(self._hot, "_key", "left").drop("_key").fillna({"_n_shards": 1})
        )


class RepeatedLookup:
    """A :func:`join_lookup` for iterative algorithms that join the same ``rows`` with a new lookup each iteration.

    Once a lookup exceeds the broadcast limit, ``rows`` is salted, repartitioned and cached, and only the lookups are
    shuffled afterwards. The cache keeps its lineage, so partitions on a lost executor can be recomputed.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows = rows
        self._key = key
        self._spread: DataFrame | None = None

    @cached_property
    def hot(self) -> HotKeys:
        """The hot keys of the rows, detected on first access."""
        return HotKeys(self._rows, [self._key])

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows with the current iteration's lookup."""
        if self._spread is None and fits_broadcast(lookup):
            return self._rows.join(broadcast(lookup), self._key, how)
        join_keys = [self._key, HotKeys.SHARD] if self.hot.count else [self._key]
        if self._spread is None:
            salted = self.hot.deal(self._rows) if self.hot.count else self._rows
            self._spread = (
                salted.repartition(*join_keys)
                .sortWithinPartitions(*join_keys)
                .persist()
            )
        replicated = self.hot.repeat(lookup) if self.hot.count else lookup
        return self._spread.join(hint_shuffle_join(replicated), join_keys, how).drop(
            HotKeys.SHARD
        )

    def close(self) -> None:
        """Unpersist the cached rows."""
        if self._spread is not None:
            self._spread.unpersist()


def pack_into_pages(
    rows: DataFrame, keys: Sequence[str], group_size: Column, fields: Sequence[str]
) -> DataFrame:
    """Pack each key's rows into pages of about :data:`PAGE_ROWS`, with columns ``keys``, ``page`` and ``entries``.

    A many-to-many join against pages transfers compact arrays and can be repartitioned before they are exploded.
    The first of ``fields`` must be unique within each key.
    """
    page = pmod(xxhash64(fields[0]), page_count(group_size)).alias("page")
    return rows.groupBy(*keys, page).agg(collect_list(struct(*fields)).alias("entries"))


def join_pages(
    rows: DataFrame,
    pages: DataFrame,
    on: Sequence[str],
    n_pairs: float,
    partition_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` with :func:`pack_into_pages` output, using enough partitions to explode it into ``n_pairs`` rows.

    The result is partitioned by ``partition_by``. If the pages can be broadcast, their entries are never shuffled.
    """
    n_tasks = limits.estimate_task_count(rows, n_pairs)
    if fits_broadcast(pages):
        return rows.repartition(n_tasks, *partition_by).join(
            broadcast(pages), list(on), how
        )
    return HotKeys(rows, on).join(rows, pages, how).repartition(n_tasks, *partition_by)


def get_block_id(key: str, n_blocks: int) -> Column:
    """Hash an integer id to a zero-based block id, giving the same result for any integer width."""
    return pmod(xxhash64(col(key).cast("bigint")), lit(n_blocks)).cast("int")


def page_count(group_size: Column) -> Column:
    """Return the number of pages :func:`pack_into_pages` uses for a key with ``group_size`` rows."""
    return ceil(group_size / PAGE_ROWS)
