"""Jobs that ingest CSV uploads and export cleaned data as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flickfactor.functions.times import plausible_year
from flickfactor.jobs import inputs
from flickfactor.operators import uploads
from flickfactor.operators.cleaning import clean_ratings
from flickfactor.sources import schemas
from flickfactor.sources.csv_files import read_csv_output, write_csv
from flickfactor.sources.scratch import materialize
from flickfactor.sources.tables import read_input, read_lines, write_table

EXPORT_NAME = "rated_movies"
EXPORT_SCHEMA = "user_id bigint, movie_id bigint, title string, genres string, rating double, rated_at bigint, rated_year int"


def load_ratings(spark: SparkSession, upload_path: str, output_dir: str) -> DataFrame:
    """Validate a ratings upload and write the ``ratings`` and ``ratings_quarantine`` tables."""
    return _load(spark, upload_path, output_dir, uploads.RATING_UPLOAD)


def load_movies(spark: SparkSession, upload_path: str, output_dir: str) -> DataFrame:
    """Validate a catalog upload and write the ``movies`` and ``movies_quarantine`` tables."""
    return _load(spark, upload_path, output_dir, uploads.MOVIE_UPLOAD)


def export_rated_movies(
    spark: SparkSession, ratings_path: str, movies_path: str, output_dir: str
) -> DataFrame:
    """Export the cleaned ratings with movie metadata as CSV, partitioned by year, and read the export back."""
    ratings = clean_ratings(read_input(spark, ratings_path, schemas.RATINGS))
    rated_movies = inputs.join_movie_metadata(
        ratings, inputs.load_catalog(spark, movies_path)
    )
    year = plausible_year(col("rated_at")).alias("rated_year")
    rated_movies = rated_movies.select(
        "user_id", "movie_id", "title", "genres", "rating", "rated_at", year
    )
    # Each task writes its own rows for every year. Repartitioning by year would send a skewed year to a single task.
    return read_csv_output(
        spark,
        write_csv(rated_movies, output_dir, EXPORT_NAME, ["rated_year"]),
        EXPORT_SCHEMA,
    )


def _load(
    spark: SparkSession,
    upload_path: str,
    output_dir: str,
    upload_format: uploads.UploadFormat,
) -> DataFrame:
    """Overwrite the data and quarantine tables, so reruns are idempotent, and return each data line's status."""
    parsed = materialize(
        uploads.parse_lines(read_lines(spark, upload_path), upload_format), "parsed"
    )
    write_table(
        uploads.get_accepted_rows(parsed, upload_format), output_dir, upload_format.name
    )
    write_table(
        uploads.get_rejected_lines(parsed),
        output_dir,
        f"{upload_format.name}_quarantine",
    )
    return parsed.filter(col("status") != uploads.SKIPPED).select(
        "line_id", "status", *upload_format.types
    )
