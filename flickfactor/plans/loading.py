"""Queries for CSV ingestion, CSV export and upserts into stored tables. Job output is written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from flickfactor.jobs import loading, maintenance
from flickfactor.operators import uploads
from flickfactor.plans import sql_fragments as sql
from flickfactor.sources.scratch import scratch_path
from flickfactor.sources.tables import read_table, table_path

_FIELD = '([^",]*|"(?:[^"]|"")*")'
_MOVIE_LINE = "^" + ",".join([_FIELD] * 5) + "$"
_MOVIE_FIELDS = f"""
movie_fields AS (
    SELECT line_id, file_name, regexp_matches(line_text, '{_MOVIE_LINE}') AS well_formed, [
        nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '')
        FOR piece IN [{", ".join(f"regexp_extract(line_text, '{_MOVIE_LINE}', {group})" for group in range(1, 6))}]
    ] AS f
    FROM movie_lines WHERE line_text NOT IN ('', 'movieId,title,genres,director,actors')
)"""

_EDITED_CATALOG = f"""{sql.CATALOG},
deciding AS (
    SELECT * FROM movie_changes WHERE movie_id IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC) = 1
),
edited AS (
    SELECT *, 'kept' AS origin, NULL::BIGINT AS change_id FROM catalog ANTI JOIN deciding USING (movie_id)
    UNION ALL
    SELECT movie_id, title, coalesce(genres, ''), coalesce(director, ''), coalesce(actors, ''),
           if(movie_id IN (SELECT movie_id FROM catalog), 'updated', 'inserted'), change_id
    FROM deciding WHERE change_kind = 'upsert'
)"""


def ratings_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each uploaded rating line, with typed values for valid lines."""
    return loading.load_ratings(
        spark, table_path(data_dir, "rating_lines"), scratch_path(spark, "upload")
    )


RATINGS_CSV_LOAD_SQL = f"""WITH {sql.RATING_FIELDS}
SELECT line_id, status, good[1]::BIGINT AS user_id, good[2]::BIGINT AS movie_id, good[3]::DOUBLE AS rating,
       good[4]::BIGINT AS rated_at
FROM (SELECT *, if(status = 'ok', f, NULL) AS good FROM rating_verdicts)"""


def movies_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each uploaded catalog line, with unquoted values for valid lines."""
    return loading.load_movies(
        spark, table_path(data_dir, "movie_lines"), scratch_path(spark, "upload")
    )


MOVIES_CSV_LOAD_SQL = f"""WITH {_MOVIE_FIELDS},
verdicts AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN f[1] IS NULL OR regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL THEN 'ok'
        ELSE 'bad_value' END AS status
    FROM movie_fields
)
SELECT line_id, status, good[1]::BIGINT AS movie_id, good[2] AS title, good[3] AS genres, good[4] AS director,
       good[5] AS actors
FROM (SELECT *, if(status = 'ok', f, NULL) AS good FROM verdicts)"""


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file to detect schema drift."""
    rating_types = uploads.infer_column_types(
        read_table(spark, data_dir, "rating_lines"), uploads.RATING_UPLOAD
    )
    return rating_types.union(
        uploads.infer_column_types(
            read_table(spark, data_dir, "movie_lines"), uploads.MOVIE_UPLOAD
        )
    )


CSV_COLUMN_TYPES_SQL = f"""WITH {sql.RATING_FIELDS}, {_MOVIE_FIELDS},
cells AS (
    SELECT 'ratings' AS source, file_name, unnest(['userId', 'movieId', 'rating', 'timestamp']) AS column_name,
           unnest(f) AS field
    FROM rating_fields WHERE len(f) = 4
    UNION ALL
    SELECT 'movies', file_name, unnest(['movieId', 'title', 'genres', 'director', 'actors']), unnest(f)
    FROM movie_fields WHERE well_formed
),
typed AS (
    SELECT *, if(regexp_full_match(field, '-?[0-9]+'), try_cast(field AS BIGINT), NULL) AS whole,
           regexp_full_match(field, '-?[0-9]+([.][0-9]+)?') AS is_number
    FROM cells
)
SELECT source, file_name, column_name, count(*) - count(field) AS n_null, count(whole) AS n_integer,
       count(*) FILTER (is_number AND whole IS NULL) AS n_decimal, count(*) FILTER (NOT is_number) AS n_text,
       CASE WHEN n_text > 0 OR count(field) = 0 THEN 'string' WHEN n_decimal > 0 THEN 'double'
            WHEN count(try_cast(whole AS INT)) < n_integer THEN 'bigint' ELSE 'int' END AS inferred_type
FROM typed GROUP BY source, file_name, column_name"""


def rated_movies_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned ratings with movie titles to CSV, partitioned by year, and read the export back."""
    paths = table_path(data_dir, "ratings"), table_path(data_dir, "movies")
    return loading.export_rated_movies(spark, *paths, scratch_path(spark, "export"))


RATED_MOVIES_CSV_EXPORT_SQL = f"""WITH {sql.CLEAN_RATINGS}, {sql.CATALOG}
SELECT user_id, movie_id, title, genres, rating, rated_at,
       year(make_timestamp(if(rated_at BETWEEN 0 AND 4102444799, rated_at, NULL) * 1000000))::INT AS rated_year
FROM clean LEFT JOIN catalog USING (movie_id)"""


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rating events into the stored ratings, marking each row as kept, updated or inserted."""
    paths = table_path(data_dir, "ratings"), table_path(data_dir, "rating_events")
    return maintenance.merge_ratings(spark, *paths, scratch_path(spark, "store")).drop(
        "event_id"
    )


RATINGS_UPSERT_SQL = f"""WITH {sql.CLEAN_RATINGS}, {sql.USABLE_EVENTS},
contenders AS (
    SELECT *, NULL::BIGINT AS event_id, 'stored' AS event_kind FROM clean
    UNION ALL SELECT user_id, movie_id, rating, rated_at, event_id, event_kind FROM usable_events
)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN event_kind = 'stored' THEN 'kept'
            WHEN bool_or(event_kind = 'stored') OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS origin
FROM contenders
QUALIFY event_kind <> 'remove' AND row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST
) = 1"""


def movies_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and deletes to the stored movie catalog and return the result."""
    paths = table_path(data_dir, "movies"), table_path(data_dir, "movie_changes")
    return maintenance.merge_movies(spark, *paths, scratch_path(spark, "store"))


MOVIES_UPSERT_SQL = f"WITH {_EDITED_CATALOG} SELECT * FROM edited"


def term_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each term's document frequency from the changed movies, returning old and new values."""
    paths = table_path(data_dir, "movies"), table_path(data_dir, "movie_changes")
    return maintenance.refresh_term_index(spark, *paths, scratch_path(spark, "store"))


TERM_INDEX_REFRESH_SQL = f"""WITH {_EDITED_CATALOG},
held AS (
    SELECT DISTINCT is_new, movie_id,
           unnest(string_split_regex(lower(genres || ' ' || director || ' ' || actors), '{sql.WHITE_SPACE}')) AS term
    FROM (SELECT false AS is_new, * FROM catalog UNION ALL BY NAME SELECT true AS is_new, * FROM edited)
)
SELECT term, count(*) FILTER (NOT is_new) AS df_before, count(*) FILTER (is_new) AS df_after,
       if(df_after > 0, ln(((SELECT count(*) FROM edited) + 1) / (df_after + 1)), NULL) AS idf_after
FROM held WHERE term <> '' GROUP BY term"""
