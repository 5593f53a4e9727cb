"""Resumable end-to-end workflow: ingest CSV uploads, save all three recommenders' outputs, and evaluate the hybrid."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flickfactor.jobs import collaborative, content, hybrid, loading, report
from flickfactor.operators import als, blending, hashed, metrics, uploads
from flickfactor.operators.cleaning import clean_movies, clean_ratings
from flickfactor.operators.content import DEFAULT_SELECTED_MOVIE_ID
from flickfactor.operators.frames import bigint_lit
from flickfactor.operators.model import DEFAULT_SETTINGS, DEFAULT_TOP_K, AlsSettings
from flickfactor.operators.splitting import DEFAULT_SPLIT, Split, SplitRule
from flickfactor.sources import schemas
from flickfactor.sources.csv_files import write_csv
from flickfactor.sources.tables import read_input
from flickfactor.stores.model_store import ModelStore
from flickfactor.stores.stages import StageRunner, files_fingerprint


def run(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str,
    selected_id: int = DEFAULT_SELECTED_MOVIE_ID,
    weights: blending.Weights = blending.DEFAULT_WEIGHTS,
    settings: AlsSettings = DEFAULT_SETTINGS,
    split_rule: SplitRule = DEFAULT_SPLIT,
    hashing: hashed.Hashing = hashed.DEFAULT_HASHING,
) -> DataFrame:
    """Validate both uploads, then run all three recommenders with a shared split and model.

    A rerun with the same inputs and settings resumes after the last completed stage. ``output_dir`` holds the CSV
    outputs ``collaborative``, ``content``, ``hybrid`` and ``metrics``, the accepted and quarantined records under
    ``uploads``, the ``model``, and the stage checkpoints under ``progress``.
    """
    input_fingerprints = [
        files_fingerprint(spark, path) for path in (ratings_path, movies_path)
    ]
    run_id = repr(
        (input_fingerprints, selected_id, weights, settings, split_rule, hashing)
    )
    stages = StageRunner(spark, posixpath.join(output_dir, "progress"), run_id)
    uploads_dir = posixpath.join(output_dir, "uploads")

    def load_upload(
        name: str, job: Callable[..., DataFrame], path: str
    ) -> tuple[DataFrame, int]:
        is_rejected = col("status") != uploads.OK
        n_rejected = stages.value(
            f"load-{name}",
            lambda: job(spark, path, uploads_dir).filter(is_rejected).count(),
        )
        return (
            read_input(spark, posixpath.join(uploads_dir, name), schemas.TABLES[name]),
            n_rejected,
        )

    def run_and_save(
        name: str,
        compute: Callable[[], DataFrame],
        save: Callable[[DataFrame, str], str],
    ) -> DataFrame:
        df = stages.table(name, compute)
        stages.value(f"save-{name}", lambda: save(df, output_dir))
        return df

    raw_ratings, n_rejected_ratings = load_upload(
        "ratings", loading.load_ratings, ratings_path
    )
    raw_movies, n_rejected_movies = load_upload(
        "movies", loading.load_movies, movies_path
    )
    catalog = stages.table("catalog", lambda: clean_movies(raw_movies))
    split = Split.of_stored(
        stages.table("split", lambda: split_rule.label(clean_ratings(raw_ratings)))
    )

    store = ModelStore(spark, posixpath.join(output_dir, "model"))
    model = store.load(
        stages.value("model", lambda: store.save(als.fit(split.train, settings)))
    )
    user_recs = stages.table("lists", lambda: model.recommend(blending.N_CANDIDATES))
    vectors = stages.table("vectors", lambda: hashed.with_vectors(catalog, hashing))
    is_top_k = col("rank") <= DEFAULT_TOP_K

    def compute_hybrid() -> DataFrame:
        candidates = blending.with_content_score(
            blending.scale_candidates(user_recs), vectors, selected_id
        )
        return hybrid.titled(blending.blend(candidates, weights), catalog)

    als_df = run_and_save(
        "als",
        lambda: collaborative.titled(user_recs.filter(is_top_k), catalog),
        collaborative.save,
    )
    content_df = run_and_save(
        "content", lambda: content.score_catalog(vectors, selected_id), content.save
    )
    hybrid_df = run_and_save("hybrid", compute_hybrid, hybrid.save)

    def summarize() -> DataFrame:
        counts = {
            "n_rejected": n_rejected_ratings + n_rejected_movies,
            "n_movies": catalog.count(),
            "n_ratings": split.n_ratings,
            "n_train": split.n_train,
            "n_als": als_df.count(),
            "n_content": content_df.count(),
            "n_hybrid": hybrid_df.count(),
        }
        metrics_df = metrics.evaluate(
            model.predict(split.test), hybrid_df.filter(is_top_k), split.relevant()
        )
        return metrics_df.drop("n_scored").select(
            *(bigint_lit(n).alias(name) for name, n in counts.items()), "*"
        )

    summary = run_and_save(
        "metrics", summarize, lambda df, directory: write_csv(df, directory, "metrics")
    )
    report.figures("Workflow", summary.first().asDict())
    return summary
