"""Shared utilities for the text classifiers: bounded sampling of labelled documents, and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from flickfactor.sources.scratch import materialize, materialize_counted

_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of labelled documents and total text bytes used to fit a classifier."""

    documents: int
    text_bytes: int


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, limits: SampleLimits
) -> DataFrame:
    """Return (draw, label, text) rows for a uniform sample of the documents whose ``label`` is 0 or 1.

    ``draw`` is a hash of ``doc_id``, and the lowest values are selected, so neither row order nor partitioning matters.
    Texts are never truncated, and only sampled texts are shuffled. Texts over a tenth of the byte limit are skipped.
    A duplicate id counts once, with its minimum text, and is dropped if its labels conflict. Null texts become empty.
    """
    valid_labels = (
        labels.select("doc_id", col(label).cast("double").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    valid_labels, n_labelled = materialize_counted(
        valid_labels.withColumn("draw", xxhash64("doc_id")), "labels"
    )
    # Without this prefilter, every task would send its own top-k rows to be merged.
    is_candidate = col("draw") / 2.0**64 + 0.5 <= (2 * limits.documents + 100) / max(
        n_labelled, 1
    )
    sampled_labels = (
        valid_labels.filter(is_candidate).orderBy("draw").limit(limits.documents)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = texts.groupBy("draw", col("label").cast("int").alias("label")).agg(
        F.min("text").alias("text")
    )
    sample = materialize(
        texts.filter(octet_length("text") <= limits.text_bytes // 10), "sample"
    )

    sizes = (
        sample.select("draw", octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    draws_over_limit = np.asarray(sizes["draw"])[
        np.cumsum(sizes["size"], dtype=np.int64) > limits.text_bytes
    ]
    return (
        sample.filter(col("draw") < int(draws_over_limit[0]))
        if len(draws_over_limit)
        else sample
    )


def sigmoid(log_odds):
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    """Minimize a smooth convex function that returns (value, gradient), using L-BFGS with backtracking line search."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(n_steps):
        step = _lbfgs_direction(gradient, history)
        if -step @ gradient < 1e-9 * max(abs(value), 1):
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * step @ gradient:
            step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        point, (value, gradient) = point + step, trial
    return point


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
