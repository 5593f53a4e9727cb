"""Join the request and rating streams to match each request with its follow-up ratings."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flickfactor.functions.ratings import RATING_KEY_COLUMNS
from flickfactor.functions.times import SECONDS_PER_DAY, epoch_seconds, period_number
from flickfactor.operators import followups
from flickfactor.operators.frames import explode_literals, union_by_name
from flickfactor.sources import schemas
from flickfactor.sources.scratch import materialize
from flickfactor.stores.merge_table import MergeTable, Token
from flickfactor.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_rating_stream,
    read_request_stream,
    run_stream,
)

_RATINGS_SCHEMA = f"day bigint, event_id bigint, {schemas.RATINGS}"
_REQUEST_COLUMNS = ["day", *RATING_KEY_COLUMNS, "request_id", "asked_at"]
# A request's follow-up count never decreases, so its stored row with the highest count is the latest.
_MATCHES_SCHEMA = (
    "day bigint, user_id bigint, movie_id bigint, request_id bigint, asked_at bigint, n_followups bigint,"
    " delay_seconds bigint, rating double"
)


def run(
    spark: SparkSession,
    requests_path: str,
    events_path: str,
    store_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """For each request with a selected movie, track whether the user rated that movie within a day.

    A stream-stream outer join would delay unmatched requests and drop late rows. Instead, each request is written
    immediately and updated whenever a rating with the same user and movie arrives for the same day or the next.
    """
    ratings = MergeTable(
        spark,
        posixpath.join(store_dir, "followup_ratings"),
        _RATINGS_SCHEMA,
        period="day",
    )
    matches = MergeTable.of_greatest(
        spark,
        posixpath.join(store_dir, "followups"),
        _MATCHES_SCHEMA,
        _REQUEST_COLUMNS,
        period="day",
    )

    def process_batch(batch: DataFrame, token: Token) -> None:
        is_rating = col("event_id").isNotNull()
        ratings.merge(batch.filter(is_rating), token)
        if matches.has_applied(token):
            return
        affected_requests = matches.read_matching(
            _join_keys_by_day(batch.filter(is_rating), [-1, 0])
        )
        requests = materialize(
            batch.filter(~is_rating)
            .select(*_REQUEST_COLUMNS)
            .union(affected_requests.select(*_REQUEST_COLUMNS)),
            "requests",
        )
        updates = followups.match_followup_ratings(
            requests,
            ratings.read_matching(_join_keys_by_day(requests, [0, 1])),
            within=SECONDS_PER_DAY,
        )
        matches.merge(_with_day(updates, "asked_at"), token)

    request_stream = read_request_stream(spark, requests_path, options).filter(
        col("movie_id").isNotNull()
    )
    request_stream = request_stream.select(
        "request_id",
        *RATING_KEY_COLUMNS,
        epoch_seconds(col("requested_at")).alias("asked_at"),
    )
    rating_stream = read_rating_stream(spark, events_path, options).select(
        "event_id", *RATING_KEY_COLUMNS, "rating", "rated_at"
    )
    combined_stream = union_by_name(
        [_with_day(request_stream, "asked_at"), _with_day(rating_stream, "rated_at")]
    )
    run_stream(combined_stream, "followups", store_dir, process_batch, options)
    return matches.read().select(
        "request_id", *RATING_KEY_COLUMNS, "n_followups", "delay_seconds", "rating"
    )


def _with_day(df: DataFrame, epoch_column: str) -> DataFrame:
    return df.withColumn("day", period_number(col(epoch_column), SECONDS_PER_DAY))


def _join_keys_by_day(df: DataFrame, day_offsets: list[int]) -> DataFrame:
    """Return the distinct (day, user, movie) join keys at each day offset, for lookups in the other stream's table."""
    with_offsets = df.withColumn("shift", explode_literals(day_offsets))
    return with_offsets.select(
        (col("day") + col("shift")).alias("day"), *RATING_KEY_COLUMNS
    ).distinct()
