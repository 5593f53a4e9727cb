"""Sessionization of each user's ratings by inactivity gap.

Time is bucketed into slots as long as the gap, so a user's ratings in one slot all belong to the same session. Ratings
are aggregated by slot before sorting, so a user's window partition has one row per slot regardless of rating volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lag,
    lit,
    sequence,
    try_subtract,
    when,
)

from flickfactor.functions.ratings import favourite_sort_key
from flickfactor.functions.times import period_number
from flickfactor.operators.joins import join_lookup
from flickfactor.sources.scratch import materialize

SESSION_GAP_SECONDS = 1800
SLOT_KEY = ["user_id", "slot"]


def to_slot_activity(
    ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Convert each rating to an activity row for :func:`combine_activity`."""
    return ratings.select(
        "user_id",
        period_number(col("rated_at"), gap_seconds).alias("slot"),
        "movie_id",
        col("rated_at").alias("first_at"),
        col("rated_at").alias("last_at"),
        lit(1).alias("n_ratings"),
        favourite_sort_key().alias("best"),
    )


def combine_activity(activity: DataFrame) -> DataFrame:
    """Aggregate activity to one row per user, slot and movie, with the statistics needed to build sessions."""
    return activity.groupBy(*SLOT_KEY, "movie_id").agg(
        *_time_range_aggs(),
        F.sum("n_ratings").alias("n_ratings"),
        F.max("best").alias("best")
    )


def sessionize(
    activity: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group aggregated activity into sessions. A gap of exactly ``gap_seconds`` does not end a session."""
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = (
        try_subtract("first_at", lag("last_at").over(user_window)) <= gap_seconds
    )
    session_starts = (
        activity.groupBy(*SLOT_KEY)
        .agg(*_time_range_aggs())
        .withColumn("start", when(is_same_session, None).otherwise(col("first_at")))
        .select(*SLOT_KEY, F.max("start").over(user_window).alias("session_start"))
    )
    return (
        join_lookup(activity, materialize(session_starts, "sitting-starts"), SLOT_KEY)
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("n_ratings").alias("n_ratings"),
            count_distinct("movie_id").alias("n_movies"),
            F.max("best")["movie_id"].alias("favourite_id"),
        )
    )


def explode_session_slots(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Explode each session into one row per ``slot`` it spans. Each slot contains at least one of its ratings."""
    first_slot, last_slot = (
        period_number(col(name), gap_seconds)
        for name in ("session_start", "session_end")
    )
    return sessions.withColumn("slot", explode(sequence(first_slot, last_slot)))


def _time_range_aggs() -> tuple[Column, Column]:
    return F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
