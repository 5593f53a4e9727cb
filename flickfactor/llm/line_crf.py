"""Document quality scoring with a linear-chain conditional random field (CRF) over lines (Lafferty et al., 2001).

Each line is labelled good or bad. Its emission score depends on its own features and those of the previous and next
lines, and the transition score lets adjacent lines favour the same label. The forward-backward algorithm gives each
line's marginal probability of being good, and the document score is the mean of these, weighted by line length.

Labels are per document, so in training each line inherits its document's label. Each training chain concatenates two
documents, so that the model sees transitions between good and bad text within a page.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flickfactor.llm.line_features import N_LEVELS, N_MEASURES, Lines
from flickfactor.llm.texts import (
    cut,
    list_array,
    offsets_to_parent_indices,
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

# One weight table each for the current, previous and next line.
WEIGHTS_SHAPE = (3, N_MEASURES, N_LEVELS)

_LINES_PER_CHUNK = 128
# Absolute tolerance for treating two log-odds as equal.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CrfSettings:
    """Training settings. Sampled documents are used whole, up to a total of ``max_lines`` lines."""

    sample: SampleLimits = SampleLimits(documents=4_000, text_bytes=16 << 20)
    max_lines: int = 200_000
    l2: float = 1.0
    steps: int = 60


@dataclass(frozen=True)
class LineCrf:
    """A CRF with "good" class weights per feature level, a bias, and a transition weight for equal adjacent labels."""

    weights: np.ndarray
    bias: float
    agreement: float

    def score(self, docs_df: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``line_scores`` (one per non-blank line), ``score`` and ``predicted`` (1 if ``score >= threshold``).

        Rows are scored independently, with no shuffle. Null or blank texts score 0.
        """
        scored_df = expand_struct(
            docs_df,
            make_text_udf(self._scores, "line_scores array<double>, score double")(
                "text"
            ),
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def evidence(self, levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each line's emission log-odds of being good. Neighbour features do not cross chain boundaries."""
        feature_ids = _feature_indices(levels)
        edges = _transition_indices(offsets)
        emissions, from_previous, from_next = (
            table.take(feature_ids).sum(axis=1) for table in self.weights
        )
        emissions[edges + 1] += from_previous[edges]
        emissions[edges] += from_next[edges + 1]
        return emissions + self.bias

    def _scores(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        emissions = self.evidence(lines.levels, lines.offsets)
        forward, backward = forward_backward(emissions, lines.offsets, self.agreement)
        marginals = sigmoid(forward + backward - emissions)
        text_indices = offsets_to_parent_indices(lines.offsets)
        good_chars, total_chars = (
            np.bincount(text_indices, lines.n_chars * weight, len(texts))
            for weight in (marginals, 1)
        )
        line_scores = list_array(marginals, np.diff(lines.offsets))
        return struct_array(
            line_scores=line_scores, score=good_chars / np.maximum(total_chars, 1)
        )


def fit(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label: str = "quality",
    settings: CrfSettings = CrfSettings(),
) -> LineCrf:
    """Fit a CRF on documents from :func:`.sample_labelled_docs`. With no labels, the model scores every line 0.5."""

    def extract_levels(texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        return cut(lines.levels.ravel(), lines.offsets * N_MEASURES).cast(pa.binary())

    with scratch_scope(docs_df.sparkSession):
        sample_df = sample_labelled_docs(docs_df, labels_df, label, settings.sample)
        examples = sample_df.select(
            "draw",
            "label",
            make_text_udf(extract_levels, "binary")("text").alias("levels"),
        )
        examples = examples.toArrow().sort_by("draw")
    levels, offsets = get_utf8_buffers(examples["levels"].combine_chunks())
    offsets = offsets[offsets <= settings.max_lines * N_MEASURES] // N_MEASURES
    levels, targets = (
        levels.reshape(-1, N_MEASURES)[: offsets[-1]],
        examples["label"].to_numpy()[offsets_to_parent_indices(offsets)],
    )
    chain_offsets = np.append(offsets[::2], offsets[-1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(params, levels, chain_offsets, targets)
        return loss + settings.l2 * params @ params / 2, gradient + settings.l2 * params

    return build_model(
        minimize(objective, np.zeros(np.prod(WEIGHTS_SHAPE) + 2), settings.steps)
    )


def build_model(params: np.ndarray) -> LineCrf:
    """Build a CRF from parameters that hold weight deltas between levels, so unseen levels resemble adjacent ones."""
    return LineCrf(params[:-2].reshape(WEIGHTS_SHAPE).cumsum(axis=2), *params[-2:])


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, agreement: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's forward and backward log-odds of being good. Both include the line's own emission score."""
    backward = _forward(emissions[::-1], offsets[-1] - offsets[::-1], agreement)[::-1]
    return _forward(emissions, offsets, agreement), backward


def negative_log_likelihood(
    params: np.ndarray, levels: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss on labelled chains and its gradient (expected minus observed feature counts)."""
    model = build_model(params)
    edges = _transition_indices(offsets)
    emissions = model.evidence(levels, offsets)
    forward, backward = forward_backward(emissions, offsets, model.agreement)
    alpha, beta = forward[edges], backward[edges + 1]
    n_agreeing = np.count_nonzero(targets[edges] == targets[edges + 1])
    log_partition = (
        np.logaddexp(model.agreement, alpha).sum()
        + np.logaddexp(0, np.delete(forward, edges)).sum()
    )

    feature_ids = _feature_indices(levels)
    errors = sigmoid(forward + backward - emissions) - targets
    terms = (
        (feature_ids, errors),
        (feature_ids[edges], errors[edges + 1]),
        (feature_ids[edges + 1], errors[edges]),
    )
    weight_grads = [
        np.bincount(ids.ravel(), error.repeat(N_MEASURES), N_MEASURES * N_LEVELS)
        for ids, error in terms
    ]
    delta_grads = np.reshape(weight_grads, WEIGHTS_SHAPE)[..., ::-1].cumsum(axis=2)[
        ..., ::-1
    ]
    agreement_probs = sigmoid(
        model.agreement + np.logaddexp(0, alpha + beta) - np.logaddexp(alpha, beta)
    )
    gradient = np.append(
        delta_grads, [errors.sum(), agreement_probs.sum() - n_agreeing]
    )
    return log_partition - emissions @ targets - model.agreement * n_agreeing, gradient


def _forward(
    emissions: np.ndarray, offsets: np.ndarray, agreement: float
) -> np.ndarray:
    """Run the forward recursion from all chunks of all chains at once, so that long chains need few iterations.

    Each pass continues into the next chunk and corrects its messages. It stops when its result matches the stored
    message, because the pass ahead of it computes everything that depends on that message.
    """
    chain_ids = offsets_to_parent_indices(offsets)
    has_next = np.diff(chain_ids, append=-1) == 0
    frontier = np.flatnonzero(
        (np.arange(len(chain_ids)) - offsets[chain_ids]) % _LINES_PER_CHUNK == 0
    )
    messages = np.full(len(chain_ids), np.inf)
    messages[frontier] = emissions[frontier]
    while len(frontier := frontier[has_next[frontier]] + 1):
        previous = messages[frontier - 1]
        log_odds = emissions[frontier] + (
            np.logaddexp(0, previous + agreement) - np.logaddexp(agreement, previous)
        )
        changed = np.abs(log_odds - messages[frontier]) > _ROUNDING_TOLERANCE
        frontier = frontier[changed]
        messages[frontier] = log_odds[changed]
    return messages


def _feature_indices(levels: np.ndarray) -> np.ndarray:
    return levels + np.arange(N_MEASURES) * N_LEVELS


def _transition_indices(offsets: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(offsets_to_parent_indices(offsets)) == 0)
