"""Evaluation job: measure the ALS model's prediction error and top-k recommendation quality on held-out ratings."""

from pyspark.sql import DataFrame, SparkSession

from flickfactor.functions.ratings import LIKE_THRESHOLD
from flickfactor.jobs import inputs, report
from flickfactor.operators import als, metrics
from flickfactor.operators.frames import bigint_lit
from flickfactor.operators.model import DEFAULT_SETTINGS, DEFAULT_TOP_K, AlsSettings
from flickfactor.operators.splitting import DEFAULT_SPLIT, Split, SplitRule
from flickfactor.sources.csv_files import write_csv
from flickfactor.sources.scratch import materialize

CHART_OUTPUT_NAME = "metric_charts"

_LABELS = {
    "n_ratings": "clean ratings",
    "n_train": "train ratings",
    "n_test": "test ratings",
    "n_scored": "scored test ratings",
    "n_recommended": "recommendations",
    "n_relevant": "relevant test ratings",
    "hits": "hits",
    "rmse": "RMSE",
    "precision": "precision",
    "recall": "recall",
    "f1": "F1",
}


def run(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
    liked_from: float = LIKE_THRESHOLD,
    exclude_seen: bool = False,
    settings: AlsSettings = DEFAULT_SETTINGS,
    split_rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Report RMSE and top-``k`` precision, recall and F1. If ``output_dir`` is set, also save them for charting."""
    split = inputs.load_split(spark, ratings_path, split_rule)
    metrics_df = materialize(
        evaluate_split(split, k, liked_from, exclude_seen, settings), "measures"
    )
    values = {
        _LABELS[name]: value for name, value in metrics_df.first().asDict().items()
    }
    if output_dir is not None:
        values["chart table saved to"] = write_csv(
            metrics.build_chart_table(metrics_df), output_dir, CHART_OUTPUT_NAME
        )
    report.figures(f"Model quality, with lists of {k}", values)
    return metrics_df


def evaluate_split(
    split: Split,
    k: int = DEFAULT_TOP_K,
    liked_from: float = LIKE_THRESHOLD,
    exclude_seen: bool = False,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit on the split's training set, evaluate on its test set, and return a single row of metrics.

    A movie that the user rated in training can never be a hit, so ``exclude_seen`` can only add hits.
    """
    model = als.fit(split.train, settings)
    recommendations = model.recommend(k, seen=split.train if exclude_seen else None)
    metrics_df = metrics.evaluate(
        model.predict(split.test), recommendations, split.relevant(liked_from)
    )
    counts = {
        "n_ratings": split.n_ratings,
        "n_train": split.n_train,
        "n_test": split.n_test,
    }
    return metrics_df.select(
        *(bigint_lit(count).alias(name) for name, count in counts.items()), "*"
    )
