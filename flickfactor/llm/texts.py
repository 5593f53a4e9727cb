"""Helpers for building Arrow UDFs over whole texts, and the array utilities that those UDFs share.

A word is a run of characters other than the ASCII whitespace ``\\x20`` and ``\\x09`` to ``\\x0D``.
"""

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline_outer,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import DataType

from flickfactor.functions.arrays import find_run_starts

_CHUNK_BYTES = 1 << 20


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    schema: DataType | str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps an array of texts to one value per text.

    ``compute`` receives texts cleaned by :func:`sanitize_text` and split by :func:`chunks`, so its memory use is
    bounded by ``chunk_bytes`` and the longest text.
    """

    def compute_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                compute(texts[chunk])
                for chunk in chunks(get_utf8_buffers(texts)[1], chunk_bytes)
            ]
        )
        # Python workers are reused, and would otherwise hold this stage's peak memory during later stages.
        pa.default_memory_pool().release_unused()
        return results

    udf = arrow_udf(compute_in_chunks, schema)
    return lambda text: udf(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunks(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Return slices of consecutive rows with about ``size`` elements each, given the row offsets."""
    boundaries = [*find_run_starts(offsets[:-1] // size), len(offsets) - 1]
    return itertools.starmap(slice, itertools.pairwise(boundaries))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same names. The struct is evaluated only once."""
    return explode_structs(df, array(struct))


def explode_structs(df: DataFrame, structs: Column) -> DataFrame:
    """Explode a non-empty struct array into one row per struct. Its fields replace any columns with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, structs)
    # With plain ``inline``, Spark would add a filter for empty arrays and evaluate the array a second time.
    return (
        df.drop(*df.schema[temp_col].dataType.elementType.names)
        .select("*", inline_outer(temp_col))
        .drop(temp_col)
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return next(
        name for index in itertools.count() if (name := f"_{index}") not in df.columns
    )


def struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values, sizes) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert the sizes of consecutive segments to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and the string offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split bytes into a binary array at the given offsets. This is the inverse of :func:`get_utf8_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, and the text index of each word."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    return word_lists.flatten().filter(is_word), np.asarray(
        pc.list_parent_indices(word_lists).filter(is_word)
    )


class Words(NamedTuple):
    """The words of a batch of texts, dictionary-encoded so that each distinct word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split and encode texts. ``distinct[codes]`` gives the words in order, and ``owners`` their text indices."""
        words, text_indices = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, np.asarray(encoded.indices), text_indices)


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number the distinct pairs of two code arrays in order of first appearance. Unlike hashes, these never collide."""
    return pd.factorize(first.astype(np.int64) << 32 | second)[0]


def is_duplicate(codes: np.ndarray) -> np.ndarray:
    """Flag the codes from :func:`factorize_pairs` that already appeared earlier in the array."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, itertools.repeat(seed)),
        np.uint64,
        len(values),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function whose high output bits depend on all input bits."""
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and text indices of each text's n-grams. Shape (0, 1) is a bigram, and (0, 2) skips one item."""
    n_ngrams = max(len(hashes) - shape[-1], 0)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for offset in shape:
        ngram_hashes = mix_hashes(
            ngram_hashes + hashes[offset : offset + n_ngrams] + np.uint64(offset)
        )
    same_text = text_indices[:n_ngrams] == text_indices[shape[-1] :]
    return ngram_hashes[same_text], text_indices[:n_ngrams][same_text]
