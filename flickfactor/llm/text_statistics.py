"""Exact counts for detecting texts that are too short, symbol-heavy or repetitive."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flickfactor.llm.texts import Words, is_duplicate, factorize_pairs, get_utf8_buffers

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_IS_SYMBOL = np.array([chr(byte) in SYMBOLS for byte in range(256)])


def compute_text_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the :data:`STATISTICS` for each text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the :data:`SYMBOLS`. ``n_dup_lines`` counts the
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any n-gram of
    :data:`REPEAT_WINDOW` words that occurs more than once in the text, including its first occurrence.
    """
    data, offsets = get_utf8_buffers(texts)
    word_lengths = np.asarray(pc.utf8_length(words.distinct))[words.codes]
    counts = (
        np.bincount(words.owners, minlength=len(texts)),
        np.bincount(words.owners, word_lengths, len(texts)).astype(np.int64),
        np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets)),
        np.bincount(_duplicate_line_text_indices(texts), minlength=len(texts)),
        np.bincount(words.owners[_in_repeated_window(words)], minlength=len(texts)),
    )
    return dict(zip(STATISTICS, counts, strict=True))


def _duplicate_line_text_indices(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = np.asarray(pc.list_parent_indices(line_lists))
    has_word = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(lines))) > 0
    return text_indices[
        has_word
        & is_duplicate(
            factorize_pairs(text_indices, np.asarray(lines.dictionary_encode().indices))
        )
    ]


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in repeated n-grams. N-grams grow one word at a time and are pruned once unique in their text."""
    starts = np.arange(len(words.codes))
    ngram_codes = words.owners
    text_indices = np.append(words.owners, -1)
    for offset in range(REPEAT_WINDOW):
        same_text = text_indices[starts + offset] == text_indices[starts]
        starts, ngram_codes = starts[same_text], factorize_pairs(
            ngram_codes[same_text], words.codes[starts[same_text] + offset]
        )
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered
