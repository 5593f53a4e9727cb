"""Build packed training sequences from raw documents: two quality filters, near-duplicate removal, and packing.

Each stage consumes the previous stage's output. The filters are trained on all labelled documents in the data
directory, because the best negative examples are the ones that earlier stages have already removed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from flickfactor.llm import queries, simhash
from flickfactor.sources.scratch import materialize


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter to rows that the line quality model scores at least 0.7. Drops null texts and texts with no words."""
    return _filter_by_stage(
        docs, queries.fit_line_quality_model(spark, sf_dir).score, "predicted = 1"
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter to rows that pass the fixed rules and the n-gram model. Drops null texts and texts under ten words."""
    return _filter_by_stage(
        docs, queries.fit_quality_rules_model(spark, sf_dir).judge, "kept"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group unchanged."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its ``token_ids`` and its position in the 2048-token sequences.

    A null text yields only the end token. Use :func:`.packing.assemble_sequences` to get one row per sequence.
    """
    return queries.build_packing_layout(docs, with_ids=True)


STAGES = [
    ("quality_classifier", apply_quality_classifier),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _filter_by_stage(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Score and filter documents. Rows are wrapped in a struct so ``score_fn`` cannot overwrite their columns."""
    return (
        score_fn(docs.select("text", struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )
