"""Shared streaming utilities: file sources, deduplication and exactly-once micro-batch processing.

Spark replays an unfinished batch from its checkpoint with the same batch id, and a stored table skips batch ids that
it has already applied. A crash at any point therefore causes no data loss or duplicates.
"""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, current_timestamp

from flickfactor.functions.ratings import is_rate_event
from flickfactor.sources import schemas
from flickfactor.sources.files import Location
from flickfactor.sources.scratch import scratch_path, scratch_scope
from flickfactor.stores.merge_table import Token, Transform

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    Attributes:
        interval: processing-time trigger interval, e.g. '30 seconds'. By default the query processes all available
            data and then stops.
        files_per_batch: maximum number of new files per micro-batch.
        redelivery_horizon: how long an id stays in the deduplication state after it is first read, e.g. '7 days'.
            This bounds the state size. A first delivery is processed however late it is. A duplicate arriving after
            the horizon, which includes downtime, would be processed again. By default all ids are retained on disk.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    redelivery_horizon: str | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str | None,
    options: StreamOptions,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a landing directory or a single file as a stream."""
    if Location(spark, path).is_file():
        # The file stream source only accepts directories and glob patterns.
        directory, file_name = posixpath.split(path)
        path = posixpath.join(directory, f"{{{file_name}}}")
    reader_options = (
        {}
        if options.files_per_batch is None
        else {"maxFilesPerTrigger": options.files_per_batch}
    )
    return spark.readStream.load(path, file_format, schema, **reader_options)


def deduplicate_stream(
    stream: DataFrame, id_column: str, options: StreamOptions
) -> DataFrame:
    """Deduplicate a stream by ``id_column``, within and across micro-batches.

    Streaming deduplication shuffles every row for an id to the task that holds its state, with no map-side combine.
    Each input task therefore deduplicates locally first, so a retry storm never reaches the shuffle. Only the id
    column leaves the JVM for this step.
    """

    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), np.arange(len(ids)))

    # The result depends on neighbouring rows, so mark the UDF nondeterministic to stop Spark pushing filters past it.
    stream = stream.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(id_column)
    )
    if options.redelivery_horizon is None:
        return stream.dropDuplicates([id_column])
    # Watermark on processing time so that no row is ever dropped as late.
    watermarked = stream.withColumn("_read_at", current_timestamp()).withWatermark(
        "_read_at", options.redelivery_horizon
    )
    return watermarked.dropDuplicatesWithinWatermark([id_column]).drop("_read_at")


def read_rating_stream(
    spark: SparkSession, events_path: str, options: StreamOptions
) -> DataFrame:
    """Read the deduplicated stream of events that set a rating."""
    events = read_file_stream(spark, events_path, schemas.RATING_EVENTS, options)
    return deduplicate_stream(events.filter(is_rate_event()), "event_id", options)


def read_request_stream(
    spark: SparkSession, requests_path: str, options: StreamOptions
) -> DataFrame:
    """Read the deduplicated stream of requests from signed-in users."""
    requests = read_file_stream(spark, requests_path, schemas.MOVIE_REQUESTS, options)
    return deduplicate_stream(
        requests.filter(col("user_id").isNotNull()), "request_id", options
    )


def run_stream(
    stream: DataFrame,
    name: str,
    store_dir: str,
    process_batch: Callable[[DataFrame, Token], None],
    options: StreamOptions,
    output_mode: str = "append",
    on_read: Transform = lambda batch: batch,
) -> None:
    """Call ``process_batch`` with each non-empty micro-batch and its idempotency token until the query terminates.

    Each batch is first materialized to scratch space, so it is computed exactly once, as stateful operators require,
    however often ``process_batch`` reads it. ``on_read`` is applied beforehand, while the rows are still in read order.
    """
    spark = stream.sparkSession

    def materialize_and_process(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            path, batch = scratch_path(spark, "batch"), on_read(batch)
            batch.write.parquet(path)
            materialized = spark.read.schema(batch.schema).parquet(path)
            if not materialized.isEmpty():
                process_batch(materialized, Token(name, batch_id))

    trigger = (
        {"availableNow": True}
        if options.interval is None
        else {"processingTime": options.interval}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(materialize_and_process)
    )
    with _with_default_config(spark, _ROCKSDB_STATE_CONFIG):
        query = writer.start(
            checkpointLocation=posixpath.join(store_dir, "checkpoints", name)
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _with_default_config(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A streaming query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
