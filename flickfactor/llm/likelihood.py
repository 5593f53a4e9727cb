"""Text likelihood under a subword vocabulary, marginalized over all segmentations. Noisy text scores low per word."""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from flickfactor.llm.lattice import Lattice, Vocabulary
from flickfactor.llm.texts import (
    Words,
    chunks,
    offsets_to_parent_indices,
    make_text_udf,
    get_utf8_buffers,
)
from flickfactor.llm.word_counts import WordCounts

_CHUNK_BYTES = 2 << 20
_LONGEST_PIECE_BYTES = 48
# Additive smoothing for every piece count, so that all texts get a finite score.
_PRIOR_COUNT = 0.02


def fit(
    word_counts: WordCounts,
    vocab: Vocabulary,
    n_word_pieces: int = 1 << 18,
    iterations: int = 2,
) -> Vocabulary:
    """Fit a unigram subword model to word counts, starting from a general vocabulary (Kudo, 2018).

    The ``n_word_pieces`` most frequent words seen more than once are added as whole-word pieces; all others are split
    into shorter pieces. Piece probabilities are then estimated by expectation maximisation over all word lattices.
    """
    eligible_df = word_counts.table.filter(
        (col("n") > 1) & (octet_length("word") < _LONGEST_PIECE_BYTES)
    )
    top_words = (
        eligible_df.orderBy(desc("n"), "word")
        .limit(n_word_pieces)
        .toArrow()
        .to_pydict()
    )
    n_tokens = word_counts.n_words + word_counts.n_texts
    model = vocab.with_pieces(
        {f" {word}": n / n_tokens for word, n in zip(*top_words.values(), strict=True)}
    )
    for _ in range(iterations):
        piece_counts = _compute_expected_counts(word_counts.table, model) + _PRIOR_COUNT
        piece_counts[model.end_id] += word_counts.n_texts
        model = replace(model, log_probs=np.log(piece_counts / piece_counts.sum()))
    return model


def log10_probability(text_col: Column | str, vocab: Vocabulary) -> Column:
    """Return the log10 marginal probability of a text's words followed by the end token.

    Each word is ASCII-lowercased and prefixed with a space. A segmentation's probability is the product of its piece
    probabilities, and the forward algorithm sums over all segmentations. A null text, or one without words, gets the
    probability of the end token alone.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(texts))
        lattice, part_indices, word_indices = _build_lattice(words.distinct, vocab)
        word_log_probs = np.bincount(
            word_indices,
            lattice.forward(vocab.log_probs[lattice.piece_ids])[part_indices],
        )
        text_log_probs = np.bincount(
            words.owners, word_log_probs[words.codes], len(texts)
        )
        return pa.array((text_log_probs + vocab.log_probs[vocab.end_id]) / math.log(10))

    return make_text_udf(score_batch, "double", _CHUNK_BYTES)(text_col)


def _build_lattice(
    words: pa.Array, vocab: Vocabulary
) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """Return the lattice of distinct word parts, plus the lattice index and word index of each part occurrence."""
    prefixed_words = pc.binary_replace_slice(words, 0, 0, " ")
    parts, part_offsets = vocab.split_at_seams(prefixed_words)
    word_indices = offsets_to_parent_indices(
        np.searchsorted(part_offsets, get_utf8_buffers(prefixed_words)[1])
    )
    return Lattice.of(parts.dictionary, vocab), np.asarray(parts.indices), word_indices


def _compute_expected_counts(words_df: DataFrame, vocab: Vocabulary) -> np.ndarray:
    """Compute the expected count of each piece id over the segmentations of (word, n) rows (the E-step)."""
    vocab_size = len(vocab.log_probs)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(vocab_size)
        for batch in batches:
            for chunk in chunks(get_utf8_buffers(batch["word"])[1], _CHUNK_BYTES):
                lattice, part_indices, word_indices = _build_lattice(
                    batch["word"][chunk], vocab
                )
                part_counts = np.bincount(
                    part_indices, np.asarray(batch["n"][chunk])[word_indices]
                )
                edge_counts = lattice.expected_uses(
                    vocab.log_probs[lattice.piece_ids], part_counts
                )
                piece_counts += np.bincount(lattice.piece_ids, edge_counts, vocab_size)
        yield pa.record_batch(
            {
                "id": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    totals = (
        words_df.mapInArrow(count_pieces, "id bigint, uses double")
        .groupBy("id")
        .agg(F.sum("uses"))
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), vocab_size)
