"""Tests for the toxicity model on held-out documents and for training data sampling. All insults are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from flickfactor.llm import toxicity
from flickfactor.llm.training import SampleLimits, sample_labelled_docs
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_random_words, prose
from tests.support import assert_same_rows, make_df, to_tuples

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, toxic int"


def make_labelled_documents(n_docs: int) -> list[tuple]:
    """Generate labelled documents, 20% of which contain a toxic word or skip-gram.

    Non-toxic documents contain both words of the skip-gram, but far apart.
    """
    rng, rows = random.Random(n_docs), []
    for n in range(n_docs):
        insult = rng.choice(
            [
                "Zorkhead!",
                "(blargle)",
                f"utter {make_random_words(rng, 1)[0]}{n} turnip",
            ]
        )
        rows.append(
            (
                n,
                f"utter {prose(rng, 2)} {'' if n % 5 else insult} {prose(rng, 2)} turnip",
                int(n % 5 == 0),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    docs = make_df(spark, make_labelled_documents(600), LABELLED_DOCS_SCHEMA)
    return toxicity.fit(docs, docs)


def test_learns_words_and_skip_grams_with_sparse_weights(spark, model):
    assert (
        model.score(make_df(spark, make_labelled_documents(500), LABELLED_DOCS_SCHEMA))
        .filter("predicted != toxic")
        .count()
        <= 2
    )
    assert 3 <= len(model.grams) < 30


def test_flags_insult_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    long_text = prose(random.Random(0), 12_000)
    texts = [f"{long_text} ZORKHEAD", long_text, *EDGE_CASE_TEXTS]
    scored = model.score(
        make_df(spark, enumerate(texts), DOCS_SCHEMA).withColumn(
            "predicted", lit("clash")
        )
    )
    assert_same_rows(
        scored.select("doc_id", "predicted"),
        [(n, int(n == 0)) for n in range(len(texts))],
    )


def test_learns_rare_insult_among_many_more_frequent_ngrams(spark):
    # Synthetic text with 300,000 n-grams, each appearing in more toxic examples than the insult does.
    long_text = " ".join(f"w{n}" for n in range(60_000))
    examples = [(long_text, 1)] * 11 + [("zorkhead", 1)] * 10 + [("hello", 0)] * 200
    docs = make_df(
        spark,
        [(n, f"{text} n{n}", toxic) for n, (text, toxic) in enumerate(examples)],
        LABELLED_DOCS_SCHEMA,
    )
    scored = toxicity.fit(docs, docs).score(
        make_df(spark, enumerate(["unseen", "zorkhead"]), DOCS_SCHEMA)
    )
    assert_same_rows(scored.select("doc_id", "predicted"), [(0, 0), (1, 1)])


def test_fit_ignores_row_order_and_duplicates(spark, model):
    docs = make_df(
        spark, make_labelled_documents(600)[::-1] * 2, LABELLED_DOCS_SCHEMA
    ).repartition(3)
    refitted = toxicity.fit(docs, docs)
    assert (list(refitted.grams), list(refitted.weights), refitted.bias) == (
        list(model.grams),
        list(model.weights),
        model.bias,
    )


def test_sample_deduplicates_documents_and_drops_invalid_or_conflicting_labels(spark):
    docs = make_df(
        spark,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
        DOCS_SCHEMA,
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 2),
        (6, 1),
        (None, 1),
    ]
    sample = sample_labelled_docs(
        docs,
        make_df(spark, labels, "doc_id bigint, toxic int"),
        "toxic",
        SampleLimits(10, 100),
    )
    assert_same_rows(sample.select("label", "text"), [(1, "a"), (0, "")])


@pytest.mark.parametrize(
    ("bound", "size"), [(SampleLimits(50, 10_000), 50), (SampleLimits(50, 205), 20)]
)
def test_sample_respects_size_limits(spark, bound, size):
    docs = make_df(
        spark, [(n, "ten bytes.", n % 2) for n in range(1000)], LABELLED_DOCS_SCHEMA
    )
    assert len(to_tuples(sample_labelled_docs(docs, docs, "toxic", bound))) == size
