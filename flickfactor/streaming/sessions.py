"""Incremental sessionization of user ratings. A late rating may extend a session or merge two sessions."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flickfactor.functions.times import period_number
from flickfactor.operators import sessions
from flickfactor.operators.frames import explode_literals, union_by_name
from flickfactor.operators.sessions import SESSION_GAP_SECONDS, SLOT_KEY
from flickfactor.sources.scratch import materialize
from flickfactor.stores.merge_table import MergeTable, Token
from flickfactor.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_rating_stream,
    run_stream,
)

# A session is stored under each time slot it spans, so a batch can look it up without scanning the user's history.
_SESSION_KEY = [*SLOT_KEY, "session_start"]
_SESSIONS_SCHEMA = (
    "user_id bigint, slot bigint, session_start bigint, batch bigint, session_end bigint, n_ratings bigint,"
    " n_movies bigint, favourite_id bigint"
)
_ACTIVITY_SCHEMA = (
    "user_id bigint, slot bigint, movie_id bigint, first_at bigint, last_at bigint, n_ratings bigint,"
    " best struct<rating: double, rated_at: bigint, reversed_id: bigint, movie_id: bigint>"
)


def run(
    spark: SparkSession,
    events_path: str,
    store_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the stored sessions and return them. Each batch recomputes only the sessions that it affects."""
    activity_root, sessions_root = (
        posixpath.join(store_dir, name) for name in ("slot_activity", "sessions")
    )
    activity_table = MergeTable(
        spark,
        activity_root,
        _ACTIVITY_SCHEMA,
        [*SLOT_KEY, "movie_id"],
        sessions.combine_activity,
        "slot",
    )
    sessions_table = MergeTable.of_greatest(
        spark, sessions_root, _SESSIONS_SCHEMA, _SESSION_KEY, period="slot"
    )

    def process_batch(ratings: DataFrame, token: Token) -> None:
        new_activity = sessions.to_slot_activity(ratings)
        activity_table.merge(new_activity, token)
        if sessions_table.has_applied(token):
            return
        new_slots = materialize(new_activity.select(*SLOT_KEY).distinct(), "new-slots")
        affected_keys = materialize(
            sessions.explode_session_slots(
                _read_adjacent_sessions(sessions_table, new_slots)
            ).select(*_SESSION_KEY),
            "touched",
        )
        affected_activity = activity_table.read_matching(
            affected_keys.select(*SLOT_KEY).union(new_slots)
        )
        recomputed = sessions.explode_session_slots(
            sessions.sessionize(materialize(affected_activity, "regrouped"))
        )
        # A row with a null session_end is a tombstone: it deletes the session unless the same batch also rewrites it.
        sessions_table.merge(
            union_by_name([recomputed, affected_keys]).withColumn(
                "batch", lit(token.number)
            ),
            token,
        )

    run_stream(
        read_rating_stream(spark, events_path, options),
        "sessions",
        store_dir,
        process_batch,
        options,
    )
    is_first_slot = col("slot") == period_number(
        col("session_start"), SESSION_GAP_SECONDS
    )
    return _drop_tombstones(sessions_table.read().filter(is_first_slot))


def _read_adjacent_sessions(sessions_table: MergeTable, slots: DataFrame) -> DataFrame:
    """Read the sessions with a rating in or adjacent to the given slots. New ratings can only affect these sessions."""
    adjacent_slots = slots.withColumn("step", explode_literals([-1, 0, 1])).withColumn(
        "slot", col("slot") + col("step")
    )
    return _drop_tombstones(
        sessions_table.read_matching(adjacent_slots.select(*SLOT_KEY))
    ).distinct()


def _drop_tombstones(stored_sessions: DataFrame) -> DataFrame:
    return stored_sessions.filter(col("session_end").isNotNull()).drop("slot", "batch")
