"""Generate hybrid recommendations for each incoming request."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from flickfactor.jobs.inputs import load_vectors
from flickfactor.operators import blending, hashed
from flickfactor.operators.joins import join_lookup
from flickfactor.operators.model import DEFAULT_TOP_K
from flickfactor.sources.scratch import materialize
from flickfactor.stores.merge_table import MergeTable, Token
from flickfactor.stores.model_store import ModelStore
from flickfactor.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_request_stream,
    run_stream,
)

_ANSWERS_SCHEMA = (
    "request_id bigint, rank int, user_id bigint, movie_id bigint, cf_score double, content_score double,"
    " hybrid_score double"
)
_CANDIDATES_SCHEMA = (
    "user_id bigint, movie_id bigint, cf_score double, cf_normalized double"
)
_VECTORS_SCHEMA = "movie_id bigint, vector map<int, double>"


def run(
    spark: SparkSession,
    requests_path: str,
    movies_path: str,
    model_dir: str,
    store_dir: str,
    k: int = DEFAULT_TOP_K,
    weights: blending.Weights = blending.DEFAULT_WEIGHTS,
    hashing: hashed.Hashing = hashed.DEFAULT_HASHING,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Answer each request once, blending the user's candidate scores with similarity to the selected movie.

    All user candidates and movie vectors are snapshotted when the stream first starts. Results are therefore
    independent of batching, and of any retraining or catalog edit before a restart. A new model requires a new store.
    """

    def open_table(name: str, schema: str, layout_key: str | None = None) -> MergeTable:
        return MergeTable(
            spark, posixpath.join(store_dir, name), schema, laid_out_by=layout_key
        )

    def build_scaled_candidates() -> DataFrame:
        return blending.scale_candidates(
            ModelStore(spark, model_dir).load().recommend(blending.N_CANDIDATES)
        )

    answers = open_table("answers", _ANSWERS_SCHEMA)
    candidates = open_table(
        "answer_candidates", _CANDIDATES_SCHEMA, "user_id"
    ).filled_once(build_scaled_candidates)
    vectors = open_table("answer_vectors", _VECTORS_SCHEMA, "movie_id")
    vectors.filled_once(lambda: load_vectors(spark, movies_path, hashing))

    def process_batch(requests: DataFrame, token: Token) -> None:
        requests = requests.select(
            "request_id", "user_id", requests["movie_id"].alias("selected_id")
        )
        batch_candidates = materialize(
            candidates.read_matching(requests.select("user_id").distinct()),
            "askers-candidates",
        )
        movie_ids = (
            batch_candidates.select("movie_id")
            .union(requests.select("selected_id"))
            .distinct()
        )
        batch_vectors = materialize(vectors.read_matching(movie_ids), "needed-vectors")
        request_candidates = join_lookup(requests, batch_candidates, "user_id")
        scored = hashed.with_cosine(
            request_candidates,
            batch_vectors,
            "movie_id",
            "selected_id",
            "content_score",
        )
        answers.merge(blending.blend(scored, weights, k, per="request_id"), token)

    run_stream(
        read_request_stream(spark, requests_path, options),
        "answers",
        store_dir,
        process_batch,
        options,
    )
    return answers.read()
