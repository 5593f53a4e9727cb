"""Queries for data cleaning, train/test splitting and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, sort_array

from flickfactor.functions.ratings import is_liked
from flickfactor.operators import metrics, profiling, splitting
from flickfactor.operators.dense_core import compute_k_core
from flickfactor.plans import sql_fragments as sql
from flickfactor.plans.common import (
    load_clean_movies,
    load_clean_ratings,
    load_train_test_split,
    load_materialized_ratings,
)
from flickfactor.sources.tables import read_table


def ratings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating for each user and movie."""
    return load_clean_ratings(spark, data_dir)


RATINGS_CLEAN_SQL = f"WITH {sql.CLEAN_RATINGS} SELECT * FROM clean"


def movies_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog by movie ID and fill null genres, director and actors with empty strings."""
    return load_clean_movies(spark, data_dir)


MOVIES_CLEAN_SQL = f"WITH {sql.CATALOG} SELECT * FROM catalog"


def ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned rating a hash bucket and an 80/20 train/test label, deterministically across clusters."""
    return splitting.assign_hash_split(load_clean_ratings(spark, data_dir)).drop(
        "rated_at"
    )


RATINGS_SPLIT_SQL = f"""WITH {sql.SPLIT}
SELECT user_id, movie_id, rating, slot, if(slot < 80, 'train', 'test') AS split FROM slotted"""


def ratings_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned ratings 80/20 by seeded random sampling, for comparison with work that uses random splits."""
    return splitting.assign_random_split(
        load_clean_ratings(spark, data_dir).drop("rated_at")
    )


def ratings_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core in which every user and movie has at least 20 ratings, for reliable model comparison."""
    return compute_k_core(load_materialized_ratings(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, users and movies before and after cleaning and splitting."""
    raw_ratings = read_table(spark, data_dir, "ratings")
    raw_movies = read_table(spark, data_dir, "movies")
    return profiling.compute_row_counts(
        raw_ratings, raw_movies, load_train_test_split(spark, data_dir).ratings
    )


DATASET_PROFILE_SQL = f"""WITH {sql.SPLIT}
SELECT 'raw_movies' AS name, count(*) AS n FROM movies
UNION ALL SELECT 'raw_ratings', count(*) FROM ratings
UNION ALL SELECT 'clean_movies', count(DISTINCT movie_id) FROM movies
UNION ALL SELECT 'clean_ratings', count(*) FROM clean
UNION ALL SELECT 'train', count(*) FROM train
UNION ALL SELECT 'test', count(*) FROM test
UNION ALL SELECT 'users', count(DISTINCT user_id) FROM clean
UNION ALL SELECT 'rated_movies', count(DISTINCT movie_id) FROM clean
UNION ALL SELECT 'relevant', count(*) FROM relevant"""


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with missing values, off-scale ratings, duplicate keys or unmatched movie IDs."""
    return profiling.build_quality_report(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


INPUT_QUALITY_REPORT_SQL = """
WITH of_ratings AS (
    SELECT 'ratings' AS table_name, count(*) AS total,
        count(*) FILTER (user_id IS NULL) AS null_user,
        count(*) FILTER (movie_id IS NULL) AS null_movie,
        count(*) FILTER (rated_at IS NULL) AS null_time,
        count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS no_rating,
        count(*) FILTER (isfinite(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale,
        count(movie_id) FILTER (NOT EXISTS (FROM movies m WHERE m.movie_id = ratings.movie_id)) AS unknown_movie,
        count(user_id || '|' || movie_id) - count(DISTINCT user_id || '|' || movie_id) AS surplus
    FROM ratings
),
of_movies AS (
    SELECT 'movies' AS table_name, count(*) AS total,
        count(*) FILTER (movie_id IS NULL) AS null_movie,
        count(*) FILTER (trim(coalesce(title, ''), ' ') = '') AS no_title,
        count(*) FILTER (trim(concat(genres, director, actors), ' ') = '') AS no_credits,
        count(movie_id) FILTER (NOT EXISTS (FROM ratings r WHERE r.movie_id = movies.movie_id)) AS unrated,
        count(movie_id) - count(DISTINCT movie_id) AS surplus
    FROM movies
)
SELECT table_name, check_name, n_rows, coalesce(n_rows / nullif(total, 0), 0) AS share FROM (
    FROM of_ratings UNPIVOT (n_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total))))
    UNION ALL FROM of_movies UNPIVOT (n_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total))))
)"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the test ratings a factor model cannot score because the user or movie is not in the training set."""
    split = load_train_test_split(spark, data_dir)
    return metrics.summarize_cold_start(split.train, split.test)


COLD_START_REPORT_SQL = f"""WITH {sql.SPLIT},
segmented AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS known_user,
           movie_id IN (SELECT movie_id FROM train) AS known_movie
    FROM test
)
SELECT segment, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(*) FILTER (rating >= 4) AS n_relevant
FROM (VALUES ('warm', true, true), ('new_user', false, true), ('new_movie', true, false), ('both_new', false, false))
     AS segments(segment, known_user, known_movie)
LEFT JOIN segmented USING (known_user, known_movie) GROUP BY segment"""


def relevant_test_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's liked movies in the test set into a sorted array."""
    labelled = splitting.assign_hash_split(load_clean_ratings(spark, data_dir))
    relevant = labelled.filter((col("split") == "test") & is_liked())
    movie_ids = sort_array(collect_list("movie_id")).alias("movie_ids")
    return relevant.groupBy("user_id").agg(movie_ids, count("*").alias("n_relevant"))


RELEVANT_TEST_MOVIES_SQL = f"""WITH {sql.SPLIT}
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(*) AS n_relevant FROM relevant GROUP BY 1"""
