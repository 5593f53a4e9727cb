"""Tests that skew-safe joins and ranking match the standard operations and spread hot keys evenly."""

import itertools
from contextlib import closing

import pytest
from pyspark.sql.functions import col, desc, lit

from flickfactor import limits
from flickfactor.operators.joins import (
    HotKeys,
    RepeatedLookup,
    join_lookup,
    measure_size_bytes,
    pack_into_pages,
)
from flickfactor.operators.ranking import (
    score_desc_order,
    with_running_total,
    assign_global_top_k,
    top_k,
    with_row_number,
)
from flickfactor.sources.scratch import materialize, recorded_bytes
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    get_physical_plan,
    to_tuples,
)


@pytest.fixture
def skewed(spark):
    """Skewed DataFrame in which a third of the rows have key 1 and a sixth have a null key."""
    keys = [1, 1, None]
    return make_df(
        spark,
        [(keys[row % 6] if row % 6 < 3 else row, row) for row in range(900)],
        "key bigint, row bigint",
    )


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (-1, "e")],
        "key bigint, label string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_standard_join(skewed, lookup, either_limits, how):
    assert_same_rows(
        join_lookup(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_repeated_lookup_matches_standard_join(skewed, lookup, either_limits):
    with closing(RepeatedLookup(skewed, "key")) as repeated_lookup:
        for lookup_df in (lookup, lookup.filter("label > 'a'")):
            assert_same_rows(
                repeated_lookup.join(lookup_df, "left"),
                skewed.join(lookup_df, "key", "left"),
            )


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, lookup):
    size_bytes = measure_size_bytes(lookup)
    for limit, is_broadcast in ((size_bytes, True), (size_bytes - 1, False)):
        with configured(
            spark,
            {
                limits.MAX_BROADCAST_BYTES.key: limit,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            },
        ):
            assert (
                "BroadcastHashJoin"
                in get_physical_plan(join_lookup(skewed, lookup, "key"))
            ) == is_broadcast


def test_lookup_is_not_broadcast_when_uncompressed_size_exceeds_limit(
    spark, skewed, tmp_path
):
    titles = spark.range(2000, numPartitions=1).select(
        col("id").alias("key"), lit("x" * 2000).alias("title")
    )
    titles.write.parquet(str(tmp_path / "titles"))
    assert sum(file.stat().st_size for file in (tmp_path / "titles").iterdir()) < 50_000
    with configured(spark, {limits.MAX_BROADCAST_BYTES.key: 1 << 20}):
        for lookup_df in (
            spark.read.parquet(str(tmp_path / "titles")),
            materialize(titles, "titles"),
        ):
            joined = join_lookup(skewed, lookup_df, "key", "left")
            assert len(joined.collect()) == 900
            assert "Broadcast" not in get_physical_plan(joined)


def test_materialized_tables_record_measured_size(lookup):
    assert recorded_bytes(
        materialize(lookup, "lookup").select("key")
    ) == measure_size_bytes(lookup)
    assert recorded_bytes(lookup) is None


def test_measured_size_includes_nested_strings(spark):
    nested = make_df(
        spark,
        [([{"name": "x" * 5000}] * 3,), (None,)],
        "cast array<struct<name: string>>",
    )
    assert 15_000 < measure_size_bytes(nested) < 15_500


def test_hot_keys_are_salted_evenly_including_null_key(skewed):
    hot_keys = HotKeys(skewed, ["key"], rows_per_shard=50)
    shard_counts = to_tuples(
        hot_keys.deal(skewed).groupBy("key", HotKeys.SHARD).count()
    )
    assert hot_keys.count == 2
    assert max(count for _, _, count in shard_counts) < 80
    assert all(shard == 0 for key, shard, _ in shard_counts if key not in (1, None))


def test_pack_into_pages_preserves_rows_and_limits_page_size(spark):
    df = spark.range(3000).withColumn("key", lit("hot"))
    pages = [
        [entry["id"] for entry in entries]
        for _, _, entries in to_tuples(pack_into_pages(df, ["key"], lit(3000), ["id"]))
    ]
    assert sorted(itertools.chain(*pages)) == list(range(3000))
    assert max(map(len, pages)) < 700


def test_top_k_limits_groups_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k(skewed, ["key"], ["row"], 3)
    )


def test_scores_within_rounding_error_are_tied(spark):
    df = make_df(
        spark,
        [(1, 9, 0.1 + 0.2), (1, 2, 0.3), (1, 5, 0.300000002)],
        "list int, id int, score double",
    )
    ranked = top_k(df, ["list"], score_desc_order("score", "id"), 3)
    assert_same_rows(ranked.select("rank", "id"), [(1, 5), (2, 2), (3, 9)])


def test_running_totals_accumulate_across_partitions(spark, skewed):
    expected, totals = [], {}
    for key, row in sorted(to_tuples(skewed), key=lambda pair: -pair[1]):
        totals[key] = totals.get(key, 0) + row
        expected.append((key, row, totals[key]))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            with_running_total(skewed, ["key"], [desc("row")], col("row"), "total"),
            expected,
        )
        assert_same_rows(
            with_row_number(skewed, [], ["row"]).drop("key"),
            [(row, row + 1) for row in range(900)],
        )


def test_global_top_k_handles_short_or_empty_list(spark):
    users = spark.range(2)
    movies = make_df(spark, [(7, 0.5), (2**40, None)], "movie_id bigint, score double")
    expected = [
        (user, *entry) for user in range(2) for entry in [(1, 7, 0.5), (2, 2**40, None)]
    ]
    assert_same_rows(assign_global_top_k(users, movies, ["movie_id"], 5), expected)
    assert assign_global_top_k(users, movies.limit(0), ["movie_id"], 5).isEmpty()
