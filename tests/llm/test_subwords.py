"""Tests for segmentation sampling and lattice likelihoods, checked against brute-force enumeration."""

import base64
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import bool_and, coalesce, col, lit
from sentencepiece import SentencePieceProcessor

from flickfactor.llm import lattice, likelihood, segmentation
from flickfactor.llm.lattice import Lattice, Vocabulary
from flickfactor.llm.likelihood import log10_probability
from flickfactor.llm.queries import SENTENCEPIECE_FILE
from flickfactor.llm.segmentation import decode, sample_segmentations
from flickfactor.llm.word_counts import WordCounts
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose, split_into_words
from tests.support import assert_same_rows, make_df, to_tuples

# Synthetic vocabulary: ids below 256 are bytes, and 256 is the end-of-sequence token.
PIECES = dict(
    enumerate([" ", "a", "b", " a", "ab", "ba", " ab", "bab", "aé", "  "], 257)
)
LOG_PROBS = np.log(
    [*[1e-4] * 256, 0.05, 0.2, 0.2, 0.15, 0.1, 0.05, 0.08, 0.02, 0.01, 0.01, 0.02]
)
TINY_VOCAB = Vocabulary.of(PIECES, LOG_PROBS, list(range(256)), end_id=256)


def segmentations(text: str) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    prefixes = [
        ((piece_id,), piece)
        for piece_id, piece in PIECES.items()
        if text.startswith(piece)
    ]
    if text[0] not in PIECES.values():
        prefixes.append((tuple(text[0].encode()), text[0]))
    return [
        ids + rest
        for ids, piece in prefixes
        for rest in segmentations(text[len(piece) :])
    ]


def segmentation_probs(text: str, smoothing: float) -> dict[tuple, float]:
    weights = {
        ids: math.exp(smoothing * LOG_PROBS[list(ids)].sum())
        for ids in segmentations(text and f" {text}")
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_large_sample_size_returns_every_segmentation_once(spark):
    texts = ["", "a", "abab", "baé  ab", " x\n"]
    actual = to_tuples(
        sample_segmentations(
            make_df(spark, enumerate(texts), DOCS_SCHEMA), TINY_VOCAB, n_samples=100
        )
    )
    expected = [
        (n, [*ids], math.log(p), 0.0)
        for n, text in enumerate(texts)
        for ids, p in segmentation_probs(text, 0.5).items()
    ]
    assert_same_rows([(doc_id, *rest) for doc_id, _, *rest, _ in actual], expected)


def test_samples_are_drawn_without_replacement_with_unbiased_weights(spark):
    n_rows = 12_000
    probs = segmentation_probs("ab ab", 1.0)
    samples_by_doc = defaultdict(dict)
    estimates = Counter()
    docs = spark.range(n_rows).select(
        col("id").alias("doc_id"), lit("ab ab").alias("text")
    )
    for doc_id, sample, ids, log_prob, log_inclusion, _ in to_tuples(
        sample_segmentations(docs, TINY_VOCAB, 3, smoothing=1.0)
    ):
        samples_by_doc[doc_id][sample] = tuple(ids)
        estimates[tuple(ids)] += math.exp(log_prob - log_inclusion) / n_rows
    pair_counts = Counter(
        (samples[0], samples[1]) for samples in samples_by_doc.values()
    )
    for first, second in itertools.permutations(probs, 2):
        expected = n_rows * probs[first] * probs[second] / (1 - probs[first])
        assert abs(pair_counts[first, second] - expected) < 4.5 * math.sqrt(expected)
    assert estimates == pytest.approx(probs, abs=0.01)


def test_samples_are_distinct_deterministic_and_round_trip(
    spark, vocabulary, tokenizer_dir
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random.Random(0), 3000),
        *[prose(random.Random(1))] * 2,
    ]
    docs = make_df(spark, [*enumerate(texts), (None, "no key")], DOCS_SCHEMA)
    docs = docs.withColumns(
        {"original": coalesce("text", lit("")), "sample": lit("clash")}
    )
    samples = sample_segmentations(docs, vocabulary)
    actual = to_tuples(samples.withColumn("decoded", decode("piece_ids", vocabulary)))
    # Null and empty texts have one segmentation each; the whitespace-only text has two.
    assert Counter(row[0] for row in actual) == dict.fromkeys(
        [*range(len(texts)), None], 3
    ) | {0: 1, 1: 1, 2: 2}
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / SENTENCEPIECE_FILE)
    )
    for _, original, _, ids, log_prob, log_inclusion, round_trips, decoded in actual:
        assert round_trips
        assert decoded == tokenizer.decode(ids) == original
        assert -math.inf < log_prob <= 0
        assert -math.inf < log_inclusion <= 0
    assert len({tuple(row[3]) for row in actual if row[1]}) == len(actual) - 2
    assert_same_rows(
        sample_segmentations(docs.coalesce(1), vocabulary),
        [row[:-1] for row in actual],
        tolerance=0,
    )


def test_decode_matches_sentencepiece_and_handles_invalid_ids(
    spark, vocabulary, tokenizer_dir
):
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / SENTENCEPIECE_FILE)
    )
    valid_ids = tokenizer.encode(EDGE_CASE_TEXTS[5], add_bos=True, add_eos=True)
    invalid_ids = [None, -1, 10**6, tokenizer.piece_to_id("<0xC3>")]
    expected = [
        (valid_ids, EDGE_CASE_TEXTS[5]),
        (None, None),
        ([], ""),
        (invalid_ids, "�" * 4),
    ]
    ids_df = make_df(spark, expected, "ids array<int>, text string").coalesce(1)
    assert_same_rows(ids_df.select("ids", decode("ids", vocabulary)), expected)


def test_flags_text_that_vocabulary_cannot_encode(spark):
    vocab_without_bytes = Vocabulary.of(PIECES, LOG_PROBS, [0] * 256, end_id=256)
    samples = sample_segmentations(
        make_df(spark, [(1, "ab"), (2, "ax")], DOCS_SCHEMA),
        vocab_without_bytes,
        n_samples=1,
    )
    expected = [(True, "ab"), (False, "a\N{REPLACEMENT CHARACTER}")]
    assert_same_rows(
        samples.select("round_trips", decode("piece_ids", vocab_without_bytes)),
        expected,
    )


def test_likelihood_sums_over_all_segmentations(spark):
    def brute_force_score(text: str | None) -> float:
        normalized = "".join(f" {word}" for word in split_into_words(text, lower=True))
        return math.log10(
            sum(
                math.exp(LOG_PROBS[[*ids, 256]].sum())
                for ids in segmentations(normalized)
            )
        )

    texts = [None, "", " \n", "a", "ABAB\tbab", "baé É x", "ab ab ab", "babababababa"]
    expected = [(text, brute_force_score(text)) for text in texts]
    expected.append(
        (
            "abab " * 100_000,
            100_000 * (brute_force_score("abab") - brute_force_score(""))
            + brute_force_score(""),
        )
    )
    docs = make_df(spark, expected, "text string, score double")
    assert_same_rows(
        docs.withColumn("score", log10_probability("text", TINY_VOCAB)), expected
    )


def test_em_step_uses_expected_piece_counts_over_all_segmentations(spark):
    texts = [None, "ABAB bab abab", "baé É x", "ab ab ab"]
    expected_counts = np.full(len(LOG_PROBS), likelihood._PRIOR_COUNT)
    expected_counts[256] += len(texts)
    for word in (word for text in texts for word in split_into_words(text, lower=True)):
        for ids, prob in segmentation_probs(word, 1.0).items():
            np.add.at(expected_counts, list(ids), prob)
    model = likelihood.fit(
        WordCounts.of(make_df(spark, enumerate(texts), DOCS_SCHEMA)),
        TINY_VOCAB,
        n_word_pieces=0,
        iterations=1,
    )
    assert np.exp(model.log_probs) == pytest.approx(
        expected_counts / expected_counts.sum()
    )


def test_texts_without_spaces_split_into_short_chunks_without_losing_segmentations(
    spark, vocabulary
):
    rng = random.Random(0)
    # Synthetic base32 data and synthetic Chinese text.
    encoded = base64.b32encode(rng.randbytes(5000)).decode().lower()
    texts = [encoded, "".join(rng.choices("东京的天气很好鑫。", k=3000))]
    prefixed_texts = pa.array([f" {text}" for text in texts])
    assert np.diff(vocabulary.split_at_seams(prefixed_texts)[1]).max() < 50

    full_lattice = Lattice.of(prefixed_texts, vocabulary)
    log_likelihoods = (
        full_lattice.forward(vocabulary.log_probs[full_lattice.piece_ids])
        + vocabulary.log_probs[vocabulary.end_id]
    )
    docs = make_df(spark, enumerate(texts), DOCS_SCHEMA)
    scores = docs.select("doc_id", log10_probability("text", vocabulary))
    assert_same_rows(scores, enumerate((log_likelihoods / math.log(10)).tolist()))
    assert (
        sample_segmentations(docs, vocabulary).agg(bool_and("round_trips")).first()[0]
    )


def make_texts_without_boundaries() -> list[str]:
    """Return texts with no split points, including a synthetic DNA sequence, that end at or near block boundaries."""
    dna_sequence = "".join(random.Random(0).choices("acgt", k=3000))
    lengths = (99, 100, 101, 102, 355, 356, 357, 699, 700, 701)
    return [
        dna_sequence,
        "short",
        " " * 2000,
        "=" * 1500,
        "─" * 900,
        "ab" * 800,
        *("x" * length for length in lengths),
    ]


def test_blockwise_forward_backward_matches_bytewise(vocabulary, monkeypatch):
    text_lattice = Lattice.of(pa.array(make_texts_without_boundaries()), vocabulary)
    weights = vocabulary.log_probs[text_lattice.piece_ids]
    forward = text_lattice.forward(weights)
    backward = text_lattice.backward(weights)
    monkeypatch.setattr(lattice, "LONG_RUN", 100)
    monkeypatch.setattr(lattice, "_SECTION_NODES", 600)
    assert text_lattice.forward(weights) == pytest.approx(forward, rel=1e-12)
    assert text_lattice.backward(weights) == pytest.approx(backward, rel=1e-12)


def test_long_run_sampling_matches_sequential_sampling(spark, vocabulary, monkeypatch):
    docs = make_df(
        spark,
        enumerate(
            [
                *make_texts_without_boundaries(),
                " and ".join(make_texts_without_boundaries()),
            ]
        ),
        DOCS_SCHEMA,
    )
    sequential_samples = to_tuples(sample_segmentations(docs, vocabulary))
    for module in (lattice, segmentation):
        monkeypatch.setattr(module, "LONG_RUN", 100)
    assert_same_rows(sample_segmentations(docs, vocabulary), sequential_samples)


def test_finds_all_segmentations_after_long_unambiguous_prefix(spark):
    prefix = "x" * 20_000
    samples = sample_segmentations(
        make_df(spark, [(1, f"{prefix} abab")], DOCS_SCHEMA), TINY_VOCAB, n_samples=100
    )
    expected = [
        ([257, *prefix.encode(), *ids], math.log(prob))
        for ids, prob in segmentation_probs("abab", 0.5).items()
    ]
    assert_same_rows(samples.select("piece_ids", "log_prob"), expected)


def test_rank_based_probabilities_sum_to_one_and_prefer_real_words(spark, vocabulary):
    assert np.exp(vocabulary.log_probs).sum() == pytest.approx(1)
    sentence = "the quick brown fox jumps over the lazy dog"
    docs = make_df(spark, [(1, sentence), (2, sentence[::-1])], DOCS_SCHEMA)
    original_row, reversed_row = to_tuples(
        docs.select(log10_probability("text", vocabulary))
    )
    assert original_row[0] > reversed_row[0] + 10


def test_rejects_piece_that_crosses_word_boundary():
    with pytest.raises(ValueError, match="must not reach into the next word"):
        Vocabulary.of({257: "a b"}, LOG_PROBS, list(range(256)), end_id=256)


def test_samples_are_independent_of_batch_size(monkeypatch):
    texts = pa.array(["abab baé  ab", "", " x\n", "bababab ab ba ab aé", ""])
    expected = segmentation._sample_batch(
        texts, np.arange(5, dtype=np.uint64), TINY_VOCAB, 4, 0.5
    )
    for module in (lattice, segmentation):
        monkeypatch.setattr(module, "CACHED_ROWS", 3)
    assert segmentation._sample_batch(
        texts, np.arange(5, dtype=np.uint64), TINY_VOCAB, 4, 0.5
    ).equals(expected)
