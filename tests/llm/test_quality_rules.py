"""Test text statistics against a pure Python reference, and the n-gram model on held-out documents."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flickfactor.llm import quality_rules
from flickfactor.llm.quality_rules import NgramModel, NgramSettings, QualityThresholds
from flickfactor.llm.training import sigmoid
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_graded_documents,
    prose,
    split_into_words,
)
from tests.support import assert_same_rows, make_df, to_tuples

GRADED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, quality int"


def reference_statistics(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_and_base_rules_match_reference(spark):
    rng = random.Random(0)
    boundary_texts = ["a b c d e " * 2 + " ".join(map(str, range(n))) for n in (39, 40)]
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "é$ ", "\n"], k=rng.randint(0, 60)))
        for _ in range(500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *random_texts,
        prose(rng, 3000) * 2,
    ]
    docs_df = make_df(spark, enumerate(texts), DOCS_SCHEMA).withColumns(
        {"n_words": lit("clash"), "kept": lit("clash")}
    )
    scored_df = NgramModel(np.zeros(16), bias=1.0).judge(docs_df)
    expected = [
        (n, *reference_statistics(text), not reference_statistics(text)[-1])
        for n, text in enumerate(texts)
    ]
    assert_same_rows(
        scored_df.select("doc_id", *quality_rules.STATISTICS, "base_failed", "kept"),
        expected,
    )


def test_classifies_held_out_documents(spark):
    labeled_df = make_df(spark, make_graded_documents(240), GRADED_DOCS_SCHEMA)
    model = quality_rules.fit(
        labeled_df, labeled_df, settings=NgramSettings(hash_bits=12, steps=15)
    )
    scored_df = model.judge(
        make_df(spark, make_graded_documents(300), GRADED_DOCS_SCHEMA),
        QualityThresholds(max_repeat_percent=100),
    )
    labels, kept, probability = np.array(
        to_tuples(scored_df.select("quality", "kept", "probability"))
    ).T
    assert (labels == kept).mean() >= 0.99
    assert np.mean((probability - labels) ** 2) < 0.02


def test_fit_defaults_to_17_hash_bits_and_40_max_iterations(spark, monkeypatch):
    captured_kwargs = {}
    estimator_cls = quality_rules.LogisticRegression
    monkeypatch.setattr(
        quality_rules,
        "LogisticRegression",
        lambda **kwargs: captured_kwargs.update(kwargs) or estimator_cls(**kwargs),
    )
    labeled_df = make_df(spark, make_graded_documents(60), GRADED_DOCS_SCHEMA)
    weights = quality_rules.fit(labeled_df, labeled_df).weights
    assert (len(weights), captured_kwargs["maxIter"]) == (1 << 17, 40)
    assert weights[1 << 16 :].any()


def test_single_class_model_predicts_smoothed_prior(spark):
    labeled_df = make_df(
        spark, [(n, f"text {n}", 1) for n in range(8)], GRADED_DOCS_SCHEMA
    )
    probabilities_df = (
        quality_rules.fit(labeled_df, labeled_df)
        .judge(labeled_df)
        .select("probability")
    )
    assert_same_rows(probabilities_df, [(0.9,)] * 8, tolerance=1e-4)


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 6, 50_000)
    labels = (rng.random(len(margins)) < sigmoid(0.3 * margins - 1)).astype(int)
    assert quality_rules.fit_platt_scaling(margins, labels) == pytest.approx(
        (0.3, -1), abs=0.03
    )
