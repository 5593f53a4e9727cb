"""Maintain the latest rating per user and movie from the rating event stream."""

from pyspark.sql import DataFrame, SparkSession

from flickfactor.jobs.maintenance import ratings_table, unusable_events_table
from flickfactor.operators import changes
from flickfactor.sources import schemas
from flickfactor.stores.merge_table import Token
from flickfactor.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_file_stream,
    run_stream,
)


def run(
    spark: SparkSession,
    events_path: str,
    store_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Merge incoming rating events into the ratings table and return the current ratings.

    The merge itself handles duplicate and late events, so the streaming query is stateless.
    """
    ratings = ratings_table(spark, store_dir)
    invalid_events = unusable_events_table(spark, store_dir)

    def process_batch(events: DataFrame, token: Token) -> None:
        invalid_events.merge(events.filter(~changes.is_usable_event()), token)
        ratings.merge(changes.rating_changes(events), token)

    event_stream = read_file_stream(spark, events_path, schemas.RATING_EVENTS, options)
    run_stream(event_stream, "current_ratings", store_dir, process_batch, options)
    return changes.current_ratings(ratings.read()).drop("origin")
