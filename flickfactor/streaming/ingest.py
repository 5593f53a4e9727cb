"""Streaming ingestion and validation of rating CSV files, with per-file audit counts."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from flickfactor.functions.ratings import has_both_ids
from flickfactor.operators import uploads
from flickfactor.sources import csv_files, schemas
from flickfactor.sources.scratch import materialize
from flickfactor.sources.tables import detect_format
from flickfactor.stores.merge_table import MergeTable, Token
from flickfactor.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_file_stream,
    run_stream,
)


def accepted_table(spark: SparkSession, store_dir: str) -> MergeTable:
    """Return the table of accepted, typed ratings with their source file and line number."""
    schema = f"{schemas.RATINGS}, file_name string, line_no bigint"
    return MergeTable(spark, posixpath.join(store_dir, "uploaded_ratings"), schema)


def quarantine_table(spark: SparkSession, store_dir: str) -> MergeTable:
    """Return the table of rejected lines with their source file, line number and rejection reason."""
    schema = "file_name string, line_no bigint, line_text string, reason string"
    return MergeTable(spark, posixpath.join(store_dir, "upload_quarantine"), schema)


def audit_table(spark: SparkSession, store_dir: str) -> MergeTable:
    """Return the table of per-file line counts by validation status."""
    schema = (
        "file_name string, n_lines bigint, n_skipped bigint, n_accepted bigint, n_malformed bigint,"
        " n_bad_value bigint, n_complete bigint"
    )
    return MergeTable.of_sums(
        spark, posixpath.join(store_dir, "upload_ledger"), schema, ["file_name"]
    )


def run(
    spark: SparkSession,
    landing_path: str,
    store_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Validate incoming rating files, either CSV or tables of CSV lines, and return the audit counts."""
    accepted = accepted_table(spark, store_dir)
    quarantine = quarantine_table(spark, store_dir)
    audit = audit_table(spark, store_dir)

    def process_batch(lines: DataFrame, token: Token) -> None:
        parsed = materialize(
            uploads.parse_lines(lines, uploads.RATING_UPLOAD), "parsed"
        )
        accepted.merge(uploads.get_accepted_rows(parsed, uploads.RATING_UPLOAD), token)
        quarantine.merge(uploads.get_rejected_lines(parsed), token)
        audit.merge(_count_statuses_by_file(parsed), token)

    def process_text_batch(text: DataFrame, token: Token) -> None:
        process_batch(csv_files.add_line_numbers(text), token)

    file_format = detect_format(spark, landing_path)
    if file_format == "csv":
        text_stream = csv_files.with_source_metadata(
            read_file_stream(spark, landing_path, None, options, "text")
        )
        run_stream(
            text_stream,
            "ingest",
            store_dir,
            process_text_batch,
            options,
            on_read=csv_files.in_read_order,
        )
    else:
        line_stream = read_file_stream(
            spark, landing_path, schemas.LINES, options, file_format
        )
        run_stream(line_stream, "ingest", store_dir, process_batch, options)
    return audit.read()


def _count_statuses_by_file(parsed: DataFrame) -> DataFrame:
    status = col("status")
    return parsed.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(status == uploads.SKIPPED).alias("n_skipped"),
        count_if(status == uploads.OK).alias("n_accepted"),
        count_if(status == uploads.MALFORMED).alias("n_malformed"),
        count_if(status == uploads.BAD_VALUE).alias("n_bad_value"),
        count_if(has_both_ids() & col("rating").isNotNull()).alias("n_complete"),
    )
