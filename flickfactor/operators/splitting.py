"""Train/test splitting."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, shiftright, when

from flickfactor.functions.numeric import hash_bucket
from flickfactor.functions.ratings import LIKE_THRESHOLD, is_liked
from flickfactor.sources.scratch import materialize, materialize_observed

SEED = 42
TRAIN_PERCENT = 80

_BITS_PER_PASS = 12


@dataclass(frozen=True)
class SplitRule:
    """Split strategy: :func:`assign_hash_split`, :func:`assign_random_split` or :func:`assign_time_split`."""

    split_by: Literal["hash", "random", "time"] = "hash"
    train_percent: int = TRAIN_PERCENT
    split_seed: int = SEED

    def __post_init__(self):
        if not 0 < self.train_percent <= 100:
            raise ValueError(f"train_percent must be from 1 to 100: {self}")

    def label(self, ratings: DataFrame) -> DataFrame:
        """Add the ``split`` column to cleaned ratings."""
        match self.split_by:
            case "hash":
                return assign_hash_split(ratings, self.train_percent, self.split_seed)
            case "random":
                return assign_random_split(ratings, self.train_percent, self.split_seed)
            case "time":
                ratings = materialize(ratings, "unsplit")
                return assign_time_split(
                    ratings, find_time_cutoff(ratings, self.train_percent)
                )
        raise ValueError(f"cannot split by {self.split_by!r}")


DEFAULT_SPLIT = SplitRule()


@dataclass(frozen=True)
class Split:
    """Cleaned ratings materialized with a ``split`` column of 'train' or 'test'."""

    ratings: DataFrame
    n_train: int
    n_test: int

    @classmethod
    def store(cls, labelled: DataFrame) -> "Split":
        """Materialize labelled ratings, counting train and test rows in the same pass."""
        table, counts = materialize_observed(
            labelled,
            "split",
            n_train=_count_in_split("train"),
            n_test=_count_in_split("test"),
        )
        return cls(table, **counts)

    @classmethod
    def of_stored(cls, labelled: DataFrame) -> "Split":
        """Create a split from labelled ratings that are already materialized."""
        return cls(
            labelled,
            *labelled.agg(_count_in_split("train"), _count_in_split("test")).first(),
        )

    @property
    def n_ratings(self) -> int:
        """The total number of train and test ratings."""
        return self.n_train + self.n_test

    @property
    def train(self) -> DataFrame:
        """The training ratings."""
        return self.ratings.filter(col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        """The held-out test ratings."""
        return self.ratings.filter(col("split") == "test").drop("split")

    def relevant(self, like_threshold: float = LIKE_THRESHOLD) -> DataFrame:
        """Return the liked (user_id, movie_id) pairs in the test set, the ground truth for recommendations."""
        return self.test.filter(is_liked(like_threshold)).select("user_id", "movie_id")


def assign_hash_split(
    ratings: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``slot`` and ``split`` by hashing the user and movie ids, so assignments are stable as data is added."""
    bucketed = ratings.withColumn(
        "slot", hash_bucket(seed, col("user_id"), col("movie_id"))
    )
    return bucketed.withColumn(
        "split", when(col("slot") < train_percent, "train").otherwise("test")
    )


def assign_random_split(
    ratings: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``split`` using Spark's seeded ``randomSplit``, whose result depends on the input partitioning.

    The input is materialized first: both splits must sample identical partitions to be disjoint and complete.
    """
    train, test = materialize(ratings, "unsplit").randomSplit(
        [float(train_percent), 100.0 - train_percent], seed
    )
    return train.withColumn("split", lit("train")).unionByName(
        test.withColumn("split", lit("test"))
    )


def find_time_cutoff(
    ratings: DataFrame, train_percent: int = TRAIN_PERCENT
) -> int | None:
    """Return the exact ``train_percent`` percentile of the non-null rating timestamps.

    Each pass builds a histogram of a few thousand time buckets and narrows to the one containing the percentile, so
    the timestamps are never sorted or shuffled. ``ratings`` is scanned up to seven times and should be materialized.
    """
    rated_at = col("rated_at")
    range_aggs = F.min(rated_at), F.max(rated_at), count(rated_at)
    min_time, max_time, n_timestamped = ratings.agg(*range_aggs).first()
    n_remaining = -(-n_timestamped * train_percent // 100)
    if n_remaining > n_timestamped:
        return None
    while min_time != max_time:
        bucket = shiftright(
            rated_at, max((max_time - min_time).bit_length() - _BITS_PER_PASS, 0)
        )
        histogram = (
            ratings.filter(rated_at.between(min_time, max_time))
            .groupBy(bucket)
            .agg(*range_aggs)
            .collect()
        )
        for _, min_time, max_time, n_in_bucket in sorted(histogram):
            if n_in_bucket >= n_remaining:
                break
            n_remaining -= n_in_bucket
    return min_time


def assign_time_split(ratings: DataFrame, cutoff: int | None) -> DataFrame:
    """Add ``split``: 'train' at or before the cutoff, 'test' after it. Ratings with a null timestamp are dropped."""
    split_label = when(col("rated_at") <= lit(cutoff), "train").otherwise("test")
    return ratings.filter(col("rated_at").isNotNull()).withColumn("split", split_label)


def _count_in_split(split_label: str) -> Column:
    return count_if(col("split") == split_label)
