"""Tests that streaming results are unaffected by out-of-order input, micro-batch boundaries and restarts."""

import random
import re
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from flickfactor.plans import sql_fragments as sql
from flickfactor.plans.common import train_and_save_model
from flickfactor.sources import schemas
from flickfactor.sources.tables import table_path
from flickfactor.streaming import answers, current_ratings, daily, ingest, sessions
from flickfactor.streaming.runner import StreamOptions, deduplicate_stream
from tests import awkward_data
from tests.awkward_data import NEW_YEAR
from tests.brute_force import rms
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    get_physical_plan,
    stopped,
)

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)
N_FILES = 4


class StreamHarness:
    """Manages the landing directories and output store for a stream under test."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.events, self.requests, self.lines, self.store = (
            str(folder / name)
            for name in ("rating_events", "movie_requests", "rating_lines", "store")
        )

    def land(self, table: str, rows: list[tuple]) -> None:
        landing_dir = self.folder / table
        landing_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, schemas.TABLES[table]),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )

    def land_share(self, chunk_index: int) -> None:
        """Write one chunk of each edge-case feed. Duplicate deliveries mostly end up in different chunks."""
        for table in ("rating_events", "movie_requests", "rating_lines"):
            rows = awkward_data.tables()[table]
            self.land(
                table, random.Random(3).sample(rows, len(rows))[chunk_index::N_FILES]
            )

    def run_with_a_stop(self, stream: Callable[..., DataFrame]) -> DataFrame:
        """Run a stream over all chunks, interrupting and restarting it as soon as one table commits the second batch."""
        run = partial(stream, store_dir=self.store, options=ONE_FILE_PER_BATCH)
        self.land_share(0)
        run()
        for chunk_index in range(1, N_FILES):
            self.land_share(chunk_index)
        with stopped(after_record=1):
            run()
        return run()


@pytest.fixture
def feeds(tmp_path) -> StreamHarness:
    return StreamHarness(tmp_path)


@pytest.fixture(scope="module")
def model_dir(spark, awkward_dir) -> str:
    return train_and_save_model(spark, awkward_dir)


def make_rating_event(
    event_id: int, user_id: int, movie_id: int, rating: float | None, rated_at: int
) -> tuple:
    return (
        event_id,
        user_id,
        movie_id,
        rating,
        rated_at,
        "remove" if rating is None else "rate",
        NEW_YEAR,
    )


def test_late_rating_merges_two_sessions(spark, feeds):
    run = partial(
        sessions.run,
        spark,
        feeds.events,
        feeds.store,
        StreamOptions(redelivery_horizon="1 day"),
    )
    feeds.land(
        "rating_events",
        [
            make_rating_event(1, 7, 10, 3.0, 0),
            make_rating_event(2, 7, 11, 5.0, 3600),
            make_rating_event(3, 7, 12, 1.0, 5401),
        ],
    )
    assert_same_rows(
        run(),
        [(7, 0, 0, 1, 1, 10), (7, 3600, 3600, 1, 1, 11), (7, 5401, 5401, 1, 1, 12)],
    )
    feeds.land(
        "rating_events",
        [make_rating_event(4, 7, 10, 4.0, 1800), make_rating_event(1, 7, 10, 3.0, 0)],
    )
    assert_same_rows(run(), [(7, 0, 3600, 3, 2, 11), (7, 5401, 5401, 1, 1, 12)])


def test_first_delivery_is_processed_beyond_redelivery_horizon(spark, feeds):
    run = partial(
        sessions.run,
        spark,
        feeds.events,
        feeds.store,
        StreamOptions(redelivery_horizon="1 day"),
    )
    feeds.land(
        "rating_events",
        [(*make_rating_event(1, 7, 10, 3.0, 0)[:-1], NEW_YEAR + timedelta(days=30))],
    )
    run()
    feeds.land("rating_events", [make_rating_event(2, 8, 10, 3.0, 0)])
    assert_same_rows(run(), [(7, 0, 0, 1, 1, 10), (8, 0, 0, 1, 1, 10)])


def test_deduplication_passes_only_ids_to_python_udf(spark):
    events = [(2**60 + n % 3, f"payload {n % 3}") for n in range(50)] + [
        (None, "no id")
    ] * 2
    deduplicated = deduplicate_stream(
        make_df(spark, events, "event_id bigint, payload string"),
        "event_id",
        StreamOptions(),
    )
    assert re.search(
        r"ArrowEvalPython \[is_first\(event_id#\d+L\)", get_physical_plan(deduplicated)
    )
    assert_same_rows(deduplicated, set(events))


def test_csv_ingest_counts_lines_and_quarantines_invalid_records(spark, tmp_path):
    # The invalid lines are synthetic test data.
    landing_dir = tmp_path / "landing"
    store_dir = str(tmp_path / "store")
    landing_dir.mkdir()
    (landing_dir / "monday.csv").write_text(
        "userId,movieId,rating,timestamp\n1,2,4.5,9\n\n1;2;3;4\n"
    )
    ingest.run(spark, str(landing_dir), store_dir)
    (landing_dir / "tuesday.csv").write_text("1,2,good,9\n1,,4.5,9\n")
    file_stats = ingest.run(spark, str(landing_dir), store_dir)
    assert_same_rows(
        file_stats,
        [("monday.csv", 4, 2, 1, 1, 0, 1), ("tuesday.csv", 2, 0, 1, 0, 1, 0)],
    )
    rejected = [
        ("monday.csv", 4, "1;2;3;4", "malformed"),
        ("tuesday.csv", 1, "1,2,good,9", "bad_value"),
    ]
    assert_same_rows(ingest.quarantine_table(spark, store_dir).read(), rejected)


def test_model_error_after_restart_matches_single_run(
    spark, feeds, awkward_dir, model_dir
):
    expected = daily.model_error(
        spark,
        table_path(awkward_dir, "rating_events"),
        model_dir,
        f"{feeds.store}-at-once",
    )
    assert_same_rows(
        feeds.run_with_a_stop(
            partial(daily.model_error, spark, feeds.events, model_dir)
        ),
        expected,
    )


def test_answers_after_restart_match_single_run(spark, feeds, awkward_dir, model_dir):
    sources = table_path(awkward_dir, "movies"), model_dir
    expected = answers.run(
        spark,
        table_path(awkward_dir, "movie_requests"),
        *sources,
        f"{feeds.store}-at-once",
    )
    assert_same_rows(
        feeds.run_with_a_stop(partial(answers.run, spark, feeds.requests, *sources)),
        expected,
    )
