"""Data profiling: row counts, data quality checks and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from flickfactor.functions.numeric import is_finite, safe_divide
from flickfactor.functions.ratings import has_both_ids, is_liked
from flickfactor.functions.text import CREDIT_COLUMNS, is_blank
from flickfactor.operators.frames import combine_aggregates
from flickfactor.operators.joins import join_lookup
from flickfactor.operators.ranking import with_running_total
from flickfactor.sources.scratch import materialize, materialize_observed

RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

_MAX_EXACT_DOUBLE_INT = 2**53


def compute_row_counts(
    raw_ratings: DataFrame, raw_movies: DataFrame, split_ratings: DataFrame
) -> DataFrame:
    """Return (name, n) counts for the raw tables and the cleaned ratings, which must have a ``split`` column."""
    is_test = col("split") == "test"
    counts = combine_aggregates(
        raw_movies.agg(
            count("*").alias("raw_movies"),
            count_distinct("movie_id").alias("clean_movies"),
        ),
        raw_ratings.agg(count("*").alias("raw_ratings")),
        split_ratings.agg(
            count("*").alias("clean_ratings"),
            count_if(~is_test).alias("train"),
            count_if(is_test).alias("test"),
            count_if(is_test & is_liked()).alias("relevant"),
        ),
        split_ratings.agg(count_distinct("user_id").alias("users")),
        split_ratings.agg(count_distinct("movie_id").alias("rated_movies")),
    )
    return counts.unpivot([], counts.columns, "name", "n")


def build_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the raw rows that fail each data quality check, as (table_name, check_name, n_rows, share).

    Both tables are pre-aggregated by movie, so the join between them has no hot keys.
    """
    rating = col("rating")
    has_movie_id = col("movie_id").isNotNull()
    pair_counts = ratings.groupBy("user_id", "movie_id").agg(
        count("*").alias("ratings"),
        count_if(col("rated_at").isNull()).alias("null_time"),
        count_if(~is_finite(rating)).alias("no_rating"),
        count_if(is_finite(rating) & ~rating.isin(RATING_SCALE)).alias("off_scale"),
    )
    rating_counts = pair_counts.groupBy("movie_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("ratings", "null_time", "no_rating", "off_scale")
        ),
        F.sum(when(col("user_id").isNull(), col("ratings"))).alias("null_user"),
        F.sum(when(has_both_ids(), col("ratings") - 1)).alias("repeats"),
    )
    catalog_counts = movies.groupBy("movie_id").agg(
        count("*").alias("movies"),
        count_if(is_blank(col("title"))).alias("no_title"),
        count_if(is_blank(concat_ws("", *CREDIT_COLUMNS))).alias("no_credits"),
    )
    checks = {
        ("ratings", "null_user"): col("null_user"),
        ("ratings", "null_movie"): when(~has_movie_id, col("ratings")),
        ("ratings", "null_time"): col("null_time"),
        ("ratings", "no_rating"): col("no_rating"),
        ("ratings", "off_scale"): col("off_scale"),
        ("ratings", "unknown_movie"): when(
            has_movie_id & col("movies").isNull(), col("ratings")
        ),
        ("ratings", "surplus"): col("repeats"),
        ("movies", "null_movie"): when(~has_movie_id, col("movies")),
        ("movies", "no_title"): col("no_title"),
        ("movies", "no_credits"): col("no_credits"),
        ("movies", "unrated"): when(
            has_movie_id & col("ratings").isNull(), col("movies")
        ),
        ("movies", "surplus"): when(has_movie_id, col("movies") - 1),
    }

    def summarize_check(table: str, check: str, violations: Column) -> Column:
        n_rows = coalesce(F.sum(violations), lit(0))
        labels = lit(table).alias("table_name"), lit(check).alias("check_name")
        return struct(
            *labels,
            n_rows.alias("n_rows"),
            safe_divide(n_rows, F.sum(table)).alias("share"),
        )

    results = array(
        *(
            summarize_check(table, check, violations)
            for (table, check), violations in checks.items()
        )
    )
    return (
        rating_counts.join(catalog_counts, "movie_id", "full")
        .agg(results.alias("lines"))
        .select(inline("lines"))
    )


def compute_rating_statistics(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count, mean, exact median and standard deviation for every rated or catalog movie.

    All statistics are derived from a histogram of rating values, so heavily rated movies do not cause skew.
    """
    histogram = materialize(
        ratings.groupBy("movie_id", "rating").agg(count("*").alias("n")), "histogram"
    )
    rating = col("rating")
    n = col("n")
    n_ratings = col("n_ratings")
    cumulative_count = col("n_so_far")
    totals = histogram.groupBy("movie_id").agg(
        F.sum(n).alias("n_ratings"), (F.sum(rating * n) / F.sum(n)).alias("mean_rating")
    )

    def get_rating_at(position: Column) -> Column:
        return F.min(when(cumulative_count >= position, rating))

    cumulative = join_lookup(
        with_running_total(histogram, ["movie_id"], ["rating"], n, "n_so_far"),
        totals,
        "movie_id",
    )
    statistics = cumulative.groupBy("movie_id", "n_ratings", "mean_rating").agg(
        F.sum(when(is_liked(), n)).alias("n_liked"),
        ((get_rating_at(n_ratings / 2) + get_rating_at((n_ratings + 1) / 2)) / 2).alias(
            "median_rating"
        ),
        sqrt(F.sum(n * F.pow(rating - col("mean_rating"), 2)) / F.sum(n)).alias(
            "stddev_rating"
        ),
    )
    catalog = movies.select("movie_id", lit(True).alias("listed"), "title")
    return (
        catalog.join(statistics, "movie_id", "full")
        .fillna({"listed": False, "n_ratings": 0, "n_liked": 0})
        .select(
            "movie_id",
            "listed",
            "title",
            "n_ratings",
            "n_liked",
            "mean_rating",
            "median_rating",
            "stddev_rating",
        )
    )


def compute_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 4000
) -> DataFrame:
    """Compute approximate quantiles of ratings per user, ratings per movie and rating timestamps.

    The rank error of each quantile is at most ``n / accuracy``.
    """
    values = (
        ratings.filter(col("rated_at").isNotNull())
        .select(lit("rated_at"), "rated_at")
        .toDF("measure", "value")
    )
    for measure, key in (("per_user", "user_id"), ("per_movie", "movie_id")):
        values = values.union(
            ratings.groupBy(key).count().select(lit(measure), "count")
        )
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    quantiles = (
        values.groupBy("measure")
        .agg(
            count("*").alias("n"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("measure", "n", explode("estimates").alias("percent", "value"))
    )
    is_inexact = ~col("value").between(
        1 - _MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT - 1
    )
    quantiles, observed = materialize_observed(
        quantiles, "quantiles", n_inexact=count_if(is_inexact)
    )
    if observed["n_inexact"]:
        # percentile_approx uses doubles, which lose precision on very large integers. Replace each estimate with an
        # input value that casts to the same double.
        double_value = col("value").cast("double").alias("blurred")
        targets = broadcast(quantiles.select("measure", "percent", "n", double_value))
        matches = values.select("measure", "value", double_value).join(
            targets, ["measure", "blurred"]
        )
        quantiles = matches.groupBy("measure", "percent", "n").agg(
            F.min("value").alias("value")
        )
    return quantiles.select("measure", "percent", "n", "value")
