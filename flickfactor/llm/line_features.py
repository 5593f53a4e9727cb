"""Quantized, language-independent features for each line of a text."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flickfactor.llm.texts import (
    Words,
    is_duplicate,
    sizes_to_offsets,
    factorize_pairs,
    get_utf8_buffers,
)

# Each feature is quantized to a level from 0 to N_LEVELS - 1.
N_LEVELS = 12
N_MEASURES = 15

_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    ".,;:'\"",
    "!?",
    "#$%&*+<=>@\\^_`|~[]{}",
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (i for i, chars in enumerate(_CLASSES) if chr(byte) in chars), len(_CLASSES)
        )
        for byte in range(256)
    ],
    np.uint8,
)


class Lines(NamedTuple):
    """Features of the non-blank lines in a batch of texts. The lines of text ``n`` start at ``offsets[n]``."""

    levels: np.ndarray
    n_chars: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split texts on line feeds and compute the quantized features of each non-blank line."""
        line_lists = pc.split_pattern(texts, "\n")
        lines = pc.ascii_trim_whitespace(line_lists.flatten())
        has_word = pc.greater(pc.binary_length(lines), 0)
        lines = lines.filter(has_word)
        text_indices = np.asarray(pc.list_parent_indices(line_lists).filter(has_word))
        features = [
            *_compute_byte_class_features(lines),
            *_compute_word_features(lines),
            is_duplicate(
                factorize_pairs(
                    text_indices, np.asarray(lines.dictionary_encode().indices)
                )
            ),
            np.asarray(pc.utf8_is_upper(pc.utf8_slice_codeunits(lines, 0, 1))),
            np.asarray(
                pc.is_in(
                    pc.utf8_slice_codeunits(lines, -1),
                    pa.array(list('.?"。'), lines.type),
                )
            ),
        ]
        levels = np.minimum(np.ceil(np.stack(features, axis=1)), N_LEVELS - 1).astype(
            np.uint8
        )
        return cls(
            levels,
            np.asarray(pc.utf8_length(lines)),
            sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        )


def _quantize_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Map a ratio to the level range on a square-root scale, which gives finer resolution near zero."""
    return np.sqrt(counts / totals) * (N_LEVELS - 1)


def _compute_byte_class_features(lines: pa.Array) -> np.ndarray:
    data, offsets = get_utf8_buffers(lines)
    n_classes = len(_CLASSES) + 1
    n_bytes = np.diff(offsets)
    bins = np.repeat(np.arange(len(lines)) * n_classes, n_bytes) + _CLASS_OF_BYTE[data]
    return _quantize_ratio(
        np.bincount(bins, minlength=len(lines) * n_classes)
        .reshape(-1, n_classes)
        .T[:-1],
        n_bytes,
    )


def _compute_word_features(lines: pa.Array) -> list[np.ndarray]:
    """Compute scaled word features for each line.

    These are the word count, the mean word length, and the fractions of words that are duplicates, consecutive
    duplicates, uppercase, or made up only of punctuation and digits.
    """
    words = Words.of(lines)
    line_word_ids = factorize_pairs(words.owners, words.codes)
    masks = (
        is_duplicate(line_word_ids),
        np.diff(line_word_ids, prepend=-1) == 0,
        np.asarray(pc.utf8_is_upper(words.distinct))[words.codes],
        np.asarray(
            pc.equal(
                pc.ascii_ltrim(words.distinct, string.punctuation + string.digits), ""
            )
        )[words.codes],
    )
    n_words = np.bincount(words.owners, minlength=len(lines))
    return [
        1.5 * np.log2(n_words),
        2 * np.log2(np.asarray(pc.utf8_length(lines)) / n_words),
        *(
            _quantize_ratio(
                np.bincount(words.owners[mask], minlength=len(lines)), n_words
            )
            for mask in masks
        ),
    ]
