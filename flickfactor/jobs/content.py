"""Content-based job: score every movie against a selected movie by the TF-IDF cosine similarity of their credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from flickfactor.functions.text import feature_text
from flickfactor.jobs import inputs, report
from flickfactor.operators import content, hashed
from flickfactor.sources.csv_files import write_csv
from flickfactor.sources.scratch import materialize

OUTPUT_NAME = "content"
_PREVIEW_ROWS = 10


def run(
    spark: SparkSession,
    movies_path: str,
    output_dir: str,
    selected_id: int = content.DEFAULT_SELECTED_MOVIE_ID,
    hashing: hashed.Hashing = hashed.DEFAULT_HASHING,
) -> DataFrame:
    """Save all other movies by descending similarity to the selected movie, and report the top matches."""
    catalog = inputs.load_catalog(spark, movies_path)
    similarities = materialize(
        score_catalog(hashed.with_vectors(catalog, hashing), selected_id),
        "similarities",
    )
    output_path = save(similarities, output_dir)
    report.figures(
        "Content similarity",
        {**inputs.describe_catalog(catalog, selected_id), "saved to": output_path},
    )
    features = catalog.select("movie_id", "title", feature_text().alias("features"))
    report.preview("First feature texts", features.orderBy("movie_id"), _PREVIEW_ROWS)
    report.preview(
        "Most similar movies", _sort_by_similarity(similarities), _PREVIEW_ROWS
    )
    return similarities


def score_catalog(vectors: DataFrame, selected_id: int) -> DataFrame:
    """Score the catalog's hashed vectors against the selected movie and select the output columns."""
    return content.score_other_movies(vectors, selected_id).select(
        "movie_id", "title", "genres", "director", "similarity"
    )


def save(similarities: DataFrame, output_dir: str) -> str:
    """Write the sorted similarities as CSV, overwriting any previous output, and return the path."""
    return write_csv(_sort_by_similarity(similarities), output_dir, OUTPUT_NAME)


def _sort_by_similarity(similarities: DataFrame) -> DataFrame:
    return similarities.orderBy(desc("similarity"), "movie_id")
