"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

Level 0 contains the listed keys. Level 1 contains the false positives of level 0 among the other corpus keys, level 2
the false positives of level 1 among the listed keys, and so on until a level has none. A key is listed if it passes an
odd number of consecutive levels. This is exact for every key in the corpus, takes a few bytes per listed key, and
requires no join.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    bit_or,
    bool_or,
    col,
    explode,
    lit,
    pmod,
    xxhash64,
)

from flickfactor import limits
from flickfactor.llm.texts import hash_strings, list_array, mix_hashes
from flickfactor.sources.scratch import materialize, materialize_counted

# Upper bound on cascade size per listed key, for a corpus with up to 2^40 times as many keys as the list.
_BYTES_PER_KEY = 10
_MIN_PARTITION_BYTES = 4096
_LATER_LEVEL_PROBES = 4
# Must match the seed of Spark's ``xxhash64``, which is used to partition the keys.
_PARTITION_SEED = 42


class BloomFilterLevel(NamedTuple):
    """One Bloom filter in a cascade. Half of its bits are set, so each probe halves the false positive rate."""

    words: Broadcast
    n_probes: int
    seed: int

    def passes(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys that the filter might contain."""
        words = self.words.value
        mask = np.ones(len(keys), bool)
        for word_indices, bit_masks in _iter_probes(
            keys, len(words), self.n_probes, self.seed
        ):
            mask &= words[word_indices] & bit_masks != 0
        return mask


def filter_listed_keys(df: DataFrame, column: str, listed_keys: DataFrame) -> DataFrame:
    """Filter each array in ``column`` to the values in the ``key`` column of ``listed_keys``. Neither may contain nulls.

    The cascade is built from the keys in ``df``, so its rows must not change between reads. A list too large for one
    broadcast is hash-partitioned, and the cascades of the partitions are applied sequentially.
    """
    listed_keys, n_listed = materialize_counted(
        listed_keys.select("key").distinct(), "listed"
    )
    n_partitions = max(
        math.ceil(
            n_listed
            * _BYTES_PER_KEY
            / max(limits.MAX_BROADCAST_BYTES.of(df), _MIN_PARTITION_BYTES)
        ),
        1,
    )
    for partition in range(n_partitions):
        df = materialize(df, "screened") if partition else df
        in_partition = pmod(xxhash64("key"), lit(n_partitions)) == partition
        levels = build_cascade(
            listed_keys.filter(in_partition),
            df.select(explode(column).alias("key")).filter(in_partition),
        )
        df = df.withColumn(
            column, _drop_unlisted_keys(col(column), levels, partition, n_partitions)
        )
    return df


def build_cascade(
    listed_keys: DataFrame, universe: DataFrame
) -> list[BloomFilterLevel]:
    """Build the filter levels that separate the distinct ``listed_keys`` from all other keys in ``universe``."""
    included = listed_keys
    n_included = listed_keys.count()
    # Size the first level to yield about as many false positives as it has keys, regardless of corpus size.
    n_universe = universe.agg(approx_count_distinct("key")).first()[0]
    n_probes = max(
        math.ceil(math.log2((n_universe + 1) / (n_included + 1))), _LATER_LEVEL_PROBES
    )
    excluded, levels = universe, []
    while n_included:
        levels.append(_build_level(included, n_included, n_probes, seed=len(levels)))
        false_positives = excluded.filter(_might_contain(col("key"), levels[-1]))
        if excluded is universe:
            false_positives = _distinct_except(false_positives, listed_keys)
        excluded, n_probes = included, _LATER_LEVEL_PROBES
        included, n_included = materialize_counted(false_positives, "mistaken")
    return levels


def _distinct_except(keys: DataFrame, listed_keys: DataFrame) -> DataFrame:
    """Return the distinct ``keys`` that are not in ``listed_keys``.

    Avoids an anti-join, which Spark would push below the ``distinct``, sending all rows of a hot key to one task.
    """
    flagged = keys.withColumn("is_listed", lit(False)).union(
        listed_keys.withColumn("is_listed", lit(True))
    )
    return (
        flagged.groupBy("key")
        .agg(bool_or("is_listed").alias("is_listed"))
        .filter("NOT is_listed")
        .select("key")
    )


def _iter_probes(
    keys: pa.Array, n_words: int, n_probes: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and bit mask of every key, once per probe."""
    hashes = hash_strings(keys, seed)
    for _ in range(n_probes):
        hashes = mix_hashes(hashes)
        word_indices, bit_offsets = np.divmod(
            (hashes >> np.uint64(16)).view(np.int64) % (64 * n_words), 64
        )
        yield word_indices, 1 << bit_offsets


def _build_level(
    keys: DataFrame, n_keys: int, n_probes: int, seed: int
) -> BloomFilterLevel:
    n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(n_words, np.int64)
        for batch in batches:
            for word_indices, bit_masks in _iter_probes(
                batch["key"], n_words, n_probes, seed
            ):
                np.bitwise_or.at(words, word_indices, bit_masks)
        yield pa.record_batch(
            {"place": np.flatnonzero(words), "bits": words[words != 0]}
        )

    merged = (
        keys.mapInArrow(set_bits, "place long, bits long")
        .groupBy("place")
        .agg(bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[merged[0].to_numpy()] = merged[1].to_numpy()
    return BloomFilterLevel(
        keys.sparkSession.sparkContext.broadcast(words), n_probes, seed
    )


def _might_contain(key: Column, level: BloomFilterLevel) -> Column:
    def probe_filter(keys: pa.Array) -> pa.Array:
        return pa.array(level.passes(keys))

    return arrow_udf(probe_filter, "boolean")(key)


def _drop_unlisted_keys(
    key_lists: Column, levels: list[BloomFilterLevel], partition: int, n_partitions: int
) -> Column:
    def filter_keys(lists: pa.Array) -> pa.Array:
        keys = lists.flatten()
        keep_mask = (
            hash_strings(keys, _PARTITION_SEED).view(np.int64) % n_partitions
            != partition
        )
        candidates = np.flatnonzero(~keep_mask)
        for level in levels:
            candidates = candidates[level.passes(keys.take(candidates))]
            keep_mask[candidates] ^= True
        parent_indices = np.asarray(pc.list_parent_indices(lists))[keep_mask]
        return list_array(
            keys.filter(keep_mask), np.bincount(parent_indices, minlength=len(lists))
        )

    return arrow_udf(filter_keys, "array<string>")(key_lists)
