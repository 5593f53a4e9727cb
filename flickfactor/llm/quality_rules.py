"""Document quality filtering: fixed rules on exact text statistics, then a threshold on a calibrated n-gram model.

The model is a logistic regression over the relative frequencies of hashed word and character n-grams. MLlib fits it on
80% of the labelled sample, and the rest is used to calibrate its margins into probabilities (Platt, 1999).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from flickfactor.llm.text_statistics import STATISTICS, compute_text_statistics
from flickfactor.llm.texts import (
    Words,
    hash_ngrams,
    hash_strings,
    list_array,
    make_text_udf,
    struct_array,
    get_utf8_buffers,
    expand_struct,
)
from flickfactor.llm.training import (
    SampleLimits,
    sample_labelled_docs,
    minimize,
    sigmoid,
)
from flickfactor.sources.scratch import scratch_scope

WORD_GRAMS = ((0,), (0, 1))
CHARACTER_GRAMS = ((0, 1), (0, 1, 2))

_CALIBRATION_FOLDS = 5
_FIT_PARTITIONS = 4
# Scaling the frequencies for training brings the weights close to the bias in magnitude, which speeds up convergence.
_FIT_SCALE = 30
# Character n-grams take eight bytes per byte of text, so keep chunks small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive limits on a text's word count, percentage of words in repeats, and probability of being good."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramSettings:
    """Training settings. The model has ``2 ** hash_bits`` weights."""

    sample: SampleLimits = SampleLimits(documents=5_000, text_bytes=20 << 20)
    hash_bits: int = 17
    l2: float = 1e-3
    steps: int = 40


@dataclass(frozen=True)
class NgramModel:
    """A linear model of the log-odds that a text is good, with one weight per hash bucket and a bias."""

    weights: np.ndarray
    bias: float

    def judge(
        self, docs_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
    ) -> DataFrame:
        """Add the :func:`.compute_text_statistics` columns, ``probability`` of good text, ``base_failed`` and ``kept``.

        Rows are evaluated independently, with no shuffle. A null text is treated as empty and fails ``min_words``.
        """
        broadcast_weights = docs_df.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            words = Words.of(texts)
            probability = sigmoid(
                bias + _compute_margins(texts, words, broadcast_weights.value)
            )
            return struct_array(
                **compute_text_statistics(texts, words), probability=probability
            )

        schema = ", ".join(
            [*(f"{name} bigint" for name in STATISTICS), "probability double"]
        )
        too_short = col("n_words") < thresholds.min_words
        too_repetitive = 100 * col(
            "n_repeat_words"
        ) > thresholds.max_repeat_percent * col("n_words")
        return (
            expand_struct(
                docs_df, make_text_udf(score_batch, schema, _CHUNK_BYTES)("text")
            )
            .withColumn("base_failed", too_short | too_repetitive)
            .withColumn(
                "kept",
                ~col("base_failed")
                & (col("probability") >= thresholds.min_probability),
            )
        )


def fit(
    docs_df: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: NgramSettings = NgramSettings(),
) -> NgramModel:
    """Fit and calibrate a model on documents from :func:`.sample_labelled_docs`.

    If the training split is missing a class, every text gets the smoothed positive rate. If the calibration split is
    missing one, the whole sample is used for calibration. Duplicate texts are assigned to the same split.
    """
    with scratch_scope(docs_df.sparkSession):
        sample_df = sample_labelled_docs(docs_df, labels, label, settings.sample)
        sample_df = sample_df.withColumn(
            "calibrates", xxhash64("text") % _CALIBRATION_FOLDS == 0
        )
        weights = _fit_regression_weights(sample_df.filter("NOT calibrates"), settings)
        margin_udf = make_text_udf(
            lambda texts: pa.array(_compute_margins(texts, Words.of(texts), weights)),
            "double",
            _CHUNK_BYTES,
        )
        scored = (
            sample_df.select(
                "draw", "calibrates", "label", margin_udf("text").alias("margin")
            )
            .toArrow()
            .sort_by("draw")
        )
    if len((held_out := scored.filter(scored["calibrates"]))["label"].unique()) == 2:
        scored = held_out
    slope, bias = fit_platt_scaling(
        scored["margin"].to_numpy(), scored["label"].to_numpy()
    )
    return NgramModel(slope * weights, bias)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map margins to log-odds. Label smoothing keeps both finite on separable classes."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ params
        return (
            np.logaddexp(0, log_odds).sum() - targets @ log_odds,
            (sigmoid(log_odds) - targets) @ design_matrix,
        )

    slope, bias = minimize(log_loss, np.zeros(2), n_steps=100)
    return float(slope), float(bias)


def _iter_ngram_buckets(
    texts: pa.Array, words: Words, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and text indices of all n-grams, one n-gram type at a time.

    A word that repeats the previous word gets a sentinel hash, so that repetition has the same features for any word.
    """
    word_hashes = hash_strings(words.distinct)[words.codes]
    word_hashes[1:][(np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)] = 0
    code_points = np.frombuffer(
        get_utf8_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    char_text_indices = np.repeat(np.arange(len(texts)), pc.utf8_length(texts))
    ngram_inputs = (word_hashes, words.owners, WORD_GRAMS), (
        code_points,
        char_text_indices,
        CHARACTER_GRAMS,
    )
    for tokens, text_indices, patterns in ngram_inputs:
        for pattern in patterns:
            hashes, ngram_text_indices = hash_ngrams(tokens, text_indices, pattern)
            yield (hashes >> np.uint64(65 - n_buckets.bit_length())).view(
                np.int64
            ), ngram_text_indices


def _compute_margins(texts: pa.Array, words: Words, weights: np.ndarray) -> np.ndarray:
    return sum(
        np.bincount(text_indices, weights[buckets], len(texts))
        / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        for buckets, text_indices in _iter_ngram_buckets(texts, words, len(weights))
    )


def _fit_regression_weights(train_df: DataFrame, settings: NgramSettings) -> np.ndarray:
    n_buckets = 1 << settings.hash_bits
    if train_df.select("label").distinct().count() < 2:
        return np.zeros(n_buckets)

    def vectorize(texts: pa.Array) -> pa.Array:
        ngrams = list(_iter_ngram_buckets(texts, Words.of(texts), n_buckets))
        flat_indices = np.concatenate(
            [rows * n_buckets + buckets for buckets, rows in ngrams]
        )
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        frequencies = np.bincount(
            inverse, np.concatenate([1 / np.bincount(rows)[rows] for _, rows in ngrams])
        )
        n_nonzero = np.bincount(flat_indices // n_buckets, minlength=len(texts))
        return struct_array(
            type=np.zeros(len(texts), np.int8),
            size=np.full(len(texts), n_buckets, np.int32),
            indices=list_array((flat_indices % n_buckets).astype(np.int32), n_nonzero),
            values=list_array(_FIT_SCALE * frequencies.astype(np.float64), n_nonzero),
        )

    vectorize_udf = make_text_udf(vectorize, VectorUDT(), _CHUNK_BYTES)
    # Fix the partitioning and row order so that the sums, and therefore the weights, are the same on every cluster.
    sorted_df = (
        train_df.repartition(_FIT_PARTITIONS, "draw")
        .coalesce(_FIT_PARTITIONS)
        .sortWithinPartitions("draw")
    )
    features_df = sorted_df.select("label", vectorize_udf("text").alias("features"))
    regression = LogisticRegression(
        regParam=settings.l2, maxIter=settings.steps, standardization=False
    )
    return _FIT_SCALE * regression.fit(features_df).coefficients.toArray()
