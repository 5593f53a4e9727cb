"""Collaborative filtering job: build per-user recommendations with movie metadata from raw ratings and movies."""

from pyspark.sql import DataFrame, SparkSession

from flickfactor.jobs import inputs, report
from flickfactor.operators import als, metrics
from flickfactor.operators.model import DEFAULT_SETTINGS, DEFAULT_TOP_K, AlsSettings
from flickfactor.operators.splitting import DEFAULT_SPLIT, SplitRule
from flickfactor.sources.csv_files import write_csv
from flickfactor.sources.scratch import materialize

OUTPUT_NAME = "collaborative"
_PREVIEW_ROWS = 20


def run(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str,
    k: int = DEFAULT_TOP_K,
    exclude_seen: bool = False,
    settings: AlsSettings = DEFAULT_SETTINGS,
    split_rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit an ALS model on the training set, report its test RMSE, and save each user's top ``k`` movies."""
    split = inputs.load_split(spark, ratings_path, split_rule)
    catalog = inputs.load_catalog(spark, movies_path)
    model = als.fit(split.train, settings)
    top_k = model.recommend(k, seen=split.train if exclude_seen else None)
    recommendations = materialize(titled(top_k, catalog), "recommendations")
    predictions = materialize(
        model.predict(split.test.select("user_id", "movie_id", "rating")), "predictions"
    )
    report.figures(
        "Collaborative filtering",
        {
            "movies": catalog.count(),
            "clean ratings": split.n_ratings,
            "train ratings": split.n_train,
            "test ratings": split.n_test,
            "test RMSE": metrics.compute_rmse(predictions).first()["rmse"],
            "saved to": save(recommendations, output_dir),
        },
    )
    report.preview(
        "First test predictions",
        predictions.orderBy("user_id", "movie_id"),
        _PREVIEW_ROWS,
    )
    report.preview("First recommendations", recommendations.orderBy("user_id", "rank"))
    return recommendations


def titled(top_k: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join movie titles and genres onto the model's recommendations and select the output columns."""
    joined = inputs.join_movie_metadata(
        top_k.withColumnRenamed("score", "predicted_rating"), catalog, few_movies=True
    )
    return joined.select(
        "user_id", "rank", "movie_id", "title", "genres", "predicted_rating"
    )


def save(recommendations: DataFrame, output_dir: str) -> str:
    """Write the recommendations as CSV, overwriting any previous output, and return the path."""
    return write_csv(recommendations.drop("rank"), output_dir, OUTPUT_NAME)
