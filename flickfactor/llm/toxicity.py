"""Toxicity scoring with a sparse logistic regression over hashed word n-grams and skip-grams.

The model is fitted with FTRL-proximal (McMahan et al., 2013), whose L1 penalty leaves few nonzero weights. Hashes can
therefore keep all 64 bits, which avoids false positives from hash collisions in long clean texts. Features record only
whether an n-gram is present, regardless of frequency or text length, so one insult is not diluted by harmless words.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode

from flickfactor.llm.texts import (
    Words,
    cut,
    hash_ngrams,
    hash_strings,
    list_array,
    make_text_udf,
    struct_array,
    get_utf8_buffers,
    expand_struct,
)
from flickfactor.llm.training import SampleLimits, sample_labelled_docs, sigmoid
from flickfactor.sources.scratch import scratch_scope

# Unigrams, bigrams, trigrams, and skip-grams that skip one or two words.
NGRAM_SHAPES = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))

_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters for FTRL-proximal training.

    An n-gram's learning rate is ``rate / (rate_damping + sqrt(sum of its squared gradients))``. ``l1`` and ``l2`` are
    the penalties per epoch. Every n-gram found in at least two toxic examples is a feature; ``sample`` bounds how many.
    """

    sample: SampleLimits = SampleLimits(documents=20_000, text_bytes=64 << 20)
    epochs: int = 4
    rate: float = 2.0
    rate_damping: float = 1.0
    l1: float = 1.0
    l2: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the n-grams with nonzero weights, those weights, and the log-odds of a text with none of them."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and ``predicted``, 1 if ``score >= threshold``.

        Rows are scored independently, with no shuffle. A null or empty text is scored from the bias alone.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (pd.Index(self.grams), self.weights)
        )
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            vocabulary, weights = broadcast_model.value
            text_indices, feature_ids = _lookup_known_ngrams(texts, vocabulary)
            return struct_array(
                score=sigmoid(
                    bias + np.bincount(text_indices, weights[feature_ids], len(texts))
                )
            )

        scored = expand_struct(docs, make_text_udf(score_batch, "score double")("text"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Fit a model on a sample from :func:`.sample_labelled_docs`. With no labels, the model scores every text 0.5."""
    spark = docs.sparkSession
    with scratch_scope(spark):
        sample = sample_labelled_docs(docs, labels, label, settings.sample)
        ngrams = _find_recurring_ngrams(sample.where(col("label") == 1))
        broadcast_vocabulary = spark.sparkContext.broadcast(pd.Index(ngrams))

        def featurize_batch(texts: pa.Array) -> pa.Array:
            text_indices, feature_ids = _lookup_known_ngrams(
                texts, broadcast_vocabulary.value
            )
            return list_array(
                feature_ids.astype(np.int32),
                np.bincount(text_indices, minlength=len(texts)),
            )

        examples = sample.select(
            "draw",
            "label",
            make_text_udf(featurize_batch, "array<int>")("text").alias("places"),
        )
        weights, bias = _fit_ftrl(examples.toArrow(), len(ngrams), settings)
    return ToxicityModel(ngrams[weights != 0], weights[weights != 0], bias)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and text indices of all n-grams. Case is ignored, and ASCII punctuation separates words."""
    data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
    words = Words.of(cut(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.large_string()))
    word_hashes = hash_strings(words.distinct)[words.codes]
    hashes, text_indices = zip(
        *(hash_ngrams(word_hashes, words.owners, shape) for shape in NGRAM_SHAPES),
        strict=True,
    )
    return np.concatenate(hashes).view(np.int64), np.concatenate(text_indices)


def _lookup_known_ngrams(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, vocabulary index) pairs for the n-grams found in ``vocabulary``."""
    hashes, text_indices = _extract_ngrams(texts)
    feature_ids = vocabulary.get_indexer(hashes)
    return np.divmod(
        np.unique(text_indices[feature_ids >= 0] << 32 | feature_ids[feature_ids >= 0]),
        1 << 32,
    )


def _find_recurring_ngrams(examples: DataFrame) -> np.ndarray:
    def list_ngrams(texts: pa.Array) -> pa.Array:
        hashes, text_indices = _extract_ngrams(texts)
        return list_array(
            hashes[np.argsort(text_indices, kind="stable")],
            np.bincount(text_indices, minlength=len(texts)),
        )

    ngrams = examples.select(
        explode(
            array_distinct(make_text_udf(list_ngrams, "array<bigint>")("text"))
        ).alias("gram")
    )
    recurring = ngrams.groupBy("gram").count().where(col("count") > 1)
    return np.sort(recurring.select("gram").toArrow()["gram"].to_numpy())


def _fit_ftrl(
    examples: pa.Table, n_features: int, settings: FtrlSettings
) -> tuple[np.ndarray, float]:
    """Run FTRL-proximal over the examples in ``draw`` order, and return the n-gram weights and the bias."""
    order = np.argsort(examples["draw"].to_numpy())
    labels, feature_lists = (
        examples[name].to_numpy()[order] for name in ("label", "places")
    )
    # The bias is an extra feature, present in every example and never penalised.
    values = np.append(_compute_log_count_ratios(examples, n_features), 1.0)
    penalty_mask = np.append(np.ones(n_features), 0.0)
    active_features = [
        np.append(feature_ids[values[feature_ids] > 0], n_features)
        for feature_ids in feature_lists
    ]
    linear_acc = np.zeros(n_features + 1)
    sq_grad_acc = np.zeros(n_features + 1)

    def compute_weights(active: np.ndarray | slice, epochs: int) -> np.ndarray:
        penalty = epochs * penalty_mask[active]
        quadratic = (
            settings.rate_damping + np.sqrt(sq_grad_acc[active])
        ) / settings.rate + settings.l2 * penalty
        return (
            -np.sign(linear_acc[active])
            * np.maximum(np.abs(linear_acc[active]) - settings.l1 * penalty, 0)
            / quadratic
        )

    for epoch in range(1, settings.epochs + 1):
        for active, label in zip(active_features, labels, strict=True):
            weights = compute_weights(active, epoch)
            gradient = (sigmoid(weights @ values[active]) - label) * values[active]
            new_sq_grad_acc = sq_grad_acc[active] + gradient**2
            linear_acc[active] += (
                gradient
                - (np.sqrt(new_sq_grad_acc) - np.sqrt(sq_grad_acc[active]))
                / settings.rate
                * weights
            )
            sq_grad_acc[active] = new_sq_grad_acc
    weights = compute_weights(slice(None), settings.epochs) * values
    return weights[:-1], float(weights[-1])


def _compute_log_count_ratios(examples: pa.Table, n_features: int) -> np.ndarray:
    """Compute each n-gram's feature value: a lower confidence bound on how much its frequency differs between classes.

    This is the absolute log-count ratio of Wang and Manning (2012) minus two standard errors. It prevents the thousands
    of uninformative n-grams in a text from collectively outweighing a single informative one.
    """
    log_ratio = np.zeros(n_features)
    variance = np.zeros(n_features)
    for label, sign in ((1, 1), (0, -1)):
        feature_lists = examples["places"].filter(pc.equal(examples["label"], label))
        counts = sum(
            (
                np.bincount(chunk.flatten(), minlength=n_features)
                for chunk in feature_lists.chunks
            ),
            0.5,
        )
        log_ratio += sign * np.log(counts / (len(feature_lists) + 1))
        variance += 1 / counts
    return np.maximum(np.abs(log_ratio) - 2 * np.sqrt(variance), 0)
