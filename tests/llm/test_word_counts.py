"""Tests for the word unigram model, checked against pure-Python counts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from flickfactor import limits
from flickfactor.llm.word_counts import WordCounts
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose, split_into_words
from tests.support import assert_same_rows, configured, make_df


def tokens(text: str | None) -> list[str | None]:
    return [*split_into_words(text, lower=True), None]


@pytest.mark.parametrize("broadcast_bytes", [0, 8_000, 64 << 20])
def test_scores_are_exact_regardless_of_broadcast_limit(
    spark, scalable_plans, broadcast_bytes
):
    rng = random.Random(0)
    train = [*EDGE_CASE_TEXTS[:7], *(prose(rng) for _ in range(30))] * 2
    texts = [*EDGE_CASE_TEXTS, *train[-3:], prose(rng, 500), "unseen " * 200] * 2
    counts = Counter(token for text in train for token in tokens(text))

    def compute_expected_row(text: str | None) -> tuple:
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return (
            None,
            "kept",
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            score,
        )

    docs = make_df(spark, [(None, text) for text in texts], DOCS_SCHEMA)
    docs = docs.withColumns({"row": lit("kept"), "n_tokens": lit("replaced")})
    with configured(
        spark,
        {
            limits.MAX_BROADCAST_BYTES.key: broadcast_bytes,
            limits.MAX_ROWS_PER_KEY.key: 100,
        },
    ):
        assert_same_rows(
            WordCounts.of(make_df(spark, enumerate(train), DOCS_SCHEMA)).score(docs),
            map(compute_expected_row, texts),
        )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    docs = make_df(spark, [(1, "two words")], DOCS_SCHEMA)
    assert_same_rows(WordCounts.of(docs.limit(0)).score(docs), [(1, 3, 0, 0, 0.0)])
