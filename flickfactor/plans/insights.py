"""Analytics queries on movies, genres, audiences and the user-movie rating graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from flickfactor.functions.ratings import RATING_KEY_COLUMNS, is_liked, is_usable_rating
from flickfactor.jobs import segmentation
from flickfactor.operators import genres, graph, profiling, rules
from flickfactor.operators.content import DEFAULT_SELECTED_MOVIE_ID
from flickfactor.plans import sql_fragments as sql
from flickfactor.plans.common import (
    load_clean_movies,
    load_clean_ratings,
    load_materialized_ratings,
)
from flickfactor.sources.scratch import materialize, scratch_path
from flickfactor.sources.tables import read_table, table_path


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating count, mean, median and standard deviation per movie, including unrated and unlisted movies."""
    return profiling.compute_rating_statistics(
        load_clean_ratings(spark, data_dir), load_clean_movies(spark, data_dir)
    )


MOVIE_RATING_STATS_SQL = f"""WITH {sql.CLEAN_RATINGS}, {sql.CATALOG}
SELECT movie_id, genres IS NOT NULL AS listed, title, count(rating) AS n_ratings,
       count(*) FILTER (rating >= 4) AS n_liked, avg(rating) AS mean_rating, median(rating) AS median_rating,
       stddev_pop(rating) AS stddev_rating
FROM catalog FULL JOIN clean USING (movie_id) GROUP BY ALL"""


def user_genre_tastes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating counts, mean rating and share of the user's ratings for each user and genre."""
    return genres.compute_genre_preferences(
        load_materialized_ratings(spark, data_dir), load_clean_movies(spark, data_dir)
    )


USER_GENRE_TASTES_SQL = f"""WITH {sql.CLEAN_RATINGS}, {sql.MOVIE_GENRES}
SELECT user_id, genre, count(*) AS n_ratings, count(*) FILTER (rating >= 4) AS n_liked, avg(rating) AS mean_rating,
       count(*) / any_value(n_of_user) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_of_user FROM clean) JOIN movie_genres USING (movie_id)
GROUP BY user_id, genre"""


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by the genres they rate."""
    paths = table_path(data_dir, "ratings"), table_path(data_dir, "movies")
    return segmentation.run(spark, *paths, scratch_path(spark, "output"))


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies per genre, as recommendations for cold-start users."""
    return genres.get_top_movies(
        load_clean_ratings(spark, data_dir), load_clean_movies(spark, data_dir)
    )


GENRE_TOP_MOVIES_SQL = f"""WITH {sql.CLEAN_RATINGS}, {sql.MOVIE_GENRES},
scores AS (
    SELECT movie_id, count(*) AS n_ratings,
           (sum(rating) + 10 * (SELECT avg(rating) FROM clean)) / (count(*) + 10) AS score
    FROM clean GROUP BY 1
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, n_ratings, score
FROM scores JOIN movie_genres USING (movie_id) JOIN catalog USING (movie_id) QUALIFY rank <= 10"""


def genre_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and approximate distinct users per genre and year, with subtotals, from the raw ratings."""
    return genres.estimate_audience(
        read_table(spark, data_dir, "ratings").filter(is_usable_rating()),
        load_clean_movies(spark, data_dir),
    )


def activity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of ratings per user, ratings per movie and rating timestamps."""
    return profiling.compute_activity_quantiles(
        load_materialized_ratings(spark, data_dir)
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph. Scores across components are not meaningful."""
    return graph.find_connected_components(
        read_table(spark, data_dir, "ratings").filter(is_usable_rating())
    )


RATING_GRAPH_COMPONENTS_SQL = f"""WITH RECURSIVE {sql.CLEAN_RATINGS},
neighbours AS (SELECT DISTINCT a.movie_id, b.movie_id AS other FROM clean a JOIN clean b USING (user_id)),
reached(movie_id, source) AS (
    SELECT movie_id, movie_id FROM neighbours GROUP BY 1 HAVING min(other) = movie_id
    UNION SELECT other, source FROM reached JOIN neighbours USING (movie_id)
),
islands AS (SELECT movie_id, min(source) AS component FROM reached GROUP BY 1),
nodes AS (
    SELECT 'movie' AS kind, movie_id AS id, component FROM islands
    UNION SELECT 'user', user_id, component FROM clean JOIN islands USING (movie_id)
)
SELECT *, count(*) FILTER (kind = 'user') OVER (PARTITION BY component) AS n_users,
       count(*) FILTER (kind = 'movie') OVER (PARTITION BY component) AS n_movies
FROM nodes"""


def random_walk_related_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies related to movie 1 using a random walk with restart over the graph of user likes."""
    return graph.random_walk_with_restart(
        _load_likes(spark, data_dir), DEFAULT_SELECTED_MOVIE_ID
    )


_WALK_STEP = """
users_{step} AS MATERIALIZED (
    SELECT user_id, sum(score / n_users) AS score FROM likes JOIN movies_{last} USING (movie_id) GROUP BY 1
),
movies_{step} AS MATERIALIZED (
    SELECT movie_id, 0.85 * sum(score / n_movies) + if(movie_id = 1, 0.15, 0) AS score
    FROM likes JOIN users_{step} USING (user_id) GROUP BY 1
)"""

RANDOM_WALK_RELATED_MOVIES_SQL = f"""WITH {sql.CLEAN_RATINGS},
likes AS MATERIALIZED (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS n_users,
           count(*) OVER (PARTITION BY user_id) AS n_movies
    FROM clean WHERE rating >= 4
),
movies_0 AS (SELECT 1 AS movie_id, 1.0::DOUBLE AS score),
{",".join(_WALK_STEP.format(step=step, last=step - 1) for step in range(1, 11))}
SELECT * FROM movies_10"""


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules of the form "users who liked these movies also liked that one"."""
    rules_df = rules.mine_association_rules(_load_likes(spark, data_dir))
    return rules_df.withColumn(
        "antecedent", array_join(col("antecedent").cast("array<string>"), ",")
    )


LIKED_TOGETHER_RULES_SQL = f"""WITH RECURSIVE {sql.CLEAN_RATINGS},
likes AS MATERIALIZED (SELECT user_id, movie_id FROM clean WHERE rating >= 4),
likers AS MATERIALIZED (SELECT count(DISTINCT user_id) AS n, greatest(20, n / 1000) AS needed FROM likes),
frequent(movies, users) AS (
    SELECT [movie_id], list(user_id) FROM likes GROUP BY 1 HAVING count(*) >= (SELECT needed FROM likers)
    UNION ALL
    SELECT list_append(movies, movie_id), list(user_id)
    FROM (SELECT movies, unnest(users) AS user_id FROM frequent) JOIN likes USING (user_id)
    WHERE movie_id > movies[-1] GROUP BY 1 HAVING count(*) >= (SELECT needed FROM likers)
),
sets AS MATERIALIZED (SELECT movies, len(users) AS n_users FROM frequent),
members AS (SELECT *, unnest(movies) AS movie_id FROM sets WHERE len(movies) > 1)
SELECT array_to_string(others.movies, ',') AS antecedent, movie_id, members.n_users,
       members.n_users / others.n_users AS confidence, confidence / (alone.n_users / (SELECT n FROM likers)) AS lift
FROM members
JOIN sets others ON others.movies = [m FOR m IN members.movies IF m <> movie_id]
JOIN sets alone ON alone.movies = [movie_id]
WHERE confidence >= 0.5"""


def _load_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        load_clean_ratings(spark, data_dir)
        .filter(is_liked())
        .select(*RATING_KEY_COLUMNS),
        "likes",
    )
