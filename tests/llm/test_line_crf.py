"""Test the line CRF against brute-force enumeration of label sequences, and on held-out documents."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flickfactor.llm import line_crf
from flickfactor.llm.line_features import N_LEVELS, N_MEASURES
from flickfactor.llm.training import sigmoid
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_graded_documents,
    junk,
    prose,
    split_into_words,
)
from tests.support import make_df, to_tuples

OFFSETS = np.array([0, 4, 4, 5, 11])


@pytest.fixture(scope="module")
def chains() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return model parameters, plus feature levels and labels for four chains, one of which is empty."""
    rng = np.random.default_rng(0)
    parameters = np.append(rng.normal(0, 0.1, line_crf.WEIGHTS_SHAPE), [0.3, 1.2])
    return (
        parameters,
        rng.integers(N_LEVELS, size=(11, N_MEASURES)),
        rng.integers(2, size=11),
    )


@pytest.fixture(scope="module")
def model(spark) -> line_crf.LineCrf:
    labeled_df = make_df(
        spark, make_graded_documents(200), f"{DOCS_SCHEMA}, quality int"
    )
    return line_crf.fit(labeled_df, labeled_df)


def test_marginals_and_likelihood_match_brute_force(chains):
    parameters, levels, labels = chains
    emissions = line_crf.build_model(parameters).evidence(levels, OFFSETS)
    loss = 0
    forward, backward = line_crf.forward_backward(emissions, OFFSETS, 1.2)
    for lines in itertools.starmap(slice, itertools.pairwise(np.unique(OFFSETS))):
        label_sequences = np.array(
            list(itertools.product((0, 1), repeat=len(labels[lines])))
        )
        probabilities = np.exp(
            label_sequences @ emissions[lines]
            + 1.2 * (np.diff(label_sequences) == 0).sum(axis=1)
        )
        probabilities /= probabilities.sum()
        assert sigmoid(forward + backward - emissions)[lines] == pytest.approx(
            probabilities @ label_sequences
        )
        loss -= np.log(
            probabilities[(label_sequences == labels[lines]).all(axis=1)].item()
        )
    assert line_crf.negative_log_likelihood(parameters, levels, OFFSETS, labels)[
        0
    ] == pytest.approx(loss)


@pytest.mark.parametrize(
    ("spread", "agreement"), [(3, 1.2), (0.01, 9.0), (1, -4.0), (0, 0.0)]
)
def test_forward_backward_matches_sequential_recursion_on_long_chains(
    spread, agreement
):
    offsets = np.array([0, 1000, 1000, 1128, 1257, 3000])
    emissions = np.random.default_rng(2).normal(0, spread, offsets[-1])

    def step(acc: float, emission: float) -> float:
        return (
            emission + np.logaddexp(0, acc + agreement) - np.logaddexp(agreement, acc)
        )

    forward, backward = line_crf.forward_backward(emissions, offsets, agreement)
    for lines in itertools.starmap(slice, itertools.pairwise(offsets)):
        assert forward[lines] == pytest.approx(
            [*itertools.accumulate(emissions[lines], step)], abs=1e-9
        )
        assert backward[lines][::-1] == pytest.approx(
            [*itertools.accumulate(emissions[lines][::-1], step)], abs=1e-9
        )


def test_gradient_matches_finite_differences(chains):
    parameters, levels, labels = chains
    _, gradient = line_crf.negative_log_likelihood(parameters, levels, OFFSETS, labels)
    for step in np.random.default_rng(1).normal(0, 1e-6, (5, len(parameters))):
        plus, minus = (
            line_crf.negative_log_likelihood(
                parameters + delta, levels, OFFSETS, labels
            )
            for delta in (step, -step)
        )
        assert plus[0] - minus[0] == pytest.approx(2 * gradient @ step, rel=1e-5)


def test_classifies_held_out_documents(spark, model):
    scored_df = model.score(
        make_df(spark, make_graded_documents(300), f"{DOCS_SCHEMA}, quality int")
    )
    assert scored_df.filter("predicted = quality").count() >= 297


def test_mixed_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(2)
    lines = f"{prose(rng, 4)}\n{junk(rng, 4)}\n{prose(rng, 4)}".split("\n")
    ((*_, line_scores, score, _),) = to_tuples(
        model.score(make_df(spark, [(1, "\n\n".join(lines))], DOCS_SCHEMA))
    )
    assert [round(value) for value in line_scores] == [1] * 4 + [0] * 4 + [1] * 4
    assert score == pytest.approx(
        np.average(line_scores, weights=list(map(len, lines)))
    )


def test_scores_edge_case_texts_independently_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(3), 15_000)]
    docs_df = make_df(
        spark, [(None, text) for text in texts + texts[::-1]], DOCS_SCHEMA
    ).withColumn("Score", lit("clash"))
    scored_rows = to_tuples(model.score(docs_df))
    assert scored_rows == scored_rows[::-1]
    for _, text, line_scores, score, predicted in scored_rows:
        assert len(line_scores) == sum(
            bool(split_into_words(line)) for line in (text or "").split("\n")
        )
        assert 0 <= score <= bool(line_scores)
        assert predicted == (score >= 0.7)
