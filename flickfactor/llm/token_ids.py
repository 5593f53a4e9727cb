"""Tokenize documents and split their token ids into pieces that fit in a training sequence.

Ids are stored as little-endian unsigned 32-bit integers in a binary column, the format that training data loaders read.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from flickfactor.llm.texts import (
    cut,
    list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    make_text_udf,
    struct_array,
    get_utf8_buffers,
    explode_structs,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each distinct word is encoded once per chunk, so larger chunks save work but use more memory.
_CHUNK_BYTES = 8 << 20
_WORDS_PER_STRING = 256
_STRINGS_PER_CALL = 64
# Bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize ``text`` and return one row per piece, adding ``piece``, ``start``, ``length`` and ``token_ids``.

    Each document's ids are followed by ``eos_id``; a null or empty text yields only that id. Only documents longer than
    ``max_length`` are split, and every piece except the first is full. Special tokens that appear in a text are encoded
    as ordinary text. ``tokenizer_file``, in the ``tokenizers`` JSON format, is read only on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _bytes_per_token(tokenizer))
    )

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        tokenizer, token_bytes = broadcast_tokenizer.value
        tokenizer.encode_special_tokens = True
        ids, ends = (
            _encode(tokenizer, texts)
            if token_bytes is None
            else _encode_by_word(tokenizer, token_bytes, texts)
        )
        return _split_into_pieces(
            np.insert(ids, ends, eos_id), np.diff(ends, prepend=0) + 1, max_length
        )

    schema = (
        "array<struct<piece: int, start: bigint, length: bigint, token_ids: binary>>"
    )
    return explode_structs(
        docs, make_text_udf(tokenize_batch, schema, _CHUNK_BYTES)("text")
    )


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths for a plain byte-level tokenizer, which encodes words independently, or else None."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    all_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not is_plain or not all_special or tokenizer.normalizer is not None:
        return None
    return np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )


def _encode(tokenizer: Tokenizer, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all strings, and the end offset of each string's ids."""
    parts = []
    for start in range(0, len(strings), _STRINGS_PER_CALL):
        batch = strings[start : start + _STRINGS_PER_CALL].to_pylist()
        parts += [
            np.array(encoded.ids, TOKEN_ID_DTYPE)
            for encoded in tokenizer.encode_batch_fast(batch, False, False)
        ]
    return (
        np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *parts]),
        sizes_to_offsets(list(map(len, parts)))[1:],
    )


def _encode_by_word(
    tokenizer: Tokenizer, token_bytes: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as :func:`_encode` several times faster, by encoding each distinct word once.

    This is safe because no token spans the boundary before a word's leading space.
    """
    data, offsets = get_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & _IS_WORD_START[data[1:]]
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = cut(data, boundaries).dictionary_encode()

    # Concatenate distinct words into longer strings for the tokenizer. A word with no leading space must start a string.
    dict_data, dict_offsets = get_utf8_buffers(words.dictionary)
    first_byte, second_byte = (
        np.append(dict_data, 0)[dict_offsets[:-1] + offset] for offset in (0, 1)
    )
    can_append = (
        (first_byte == 0x20) & _IS_WORD_START[second_byte] & (np.diff(dict_offsets) > 1)
    )
    can_append[::_WORDS_PER_STRING] = False
    strings = cut(dict_data, np.append(dict_offsets[:-1][~can_append], len(dict_data)))
    ids, _ = _encode(tokenizer, strings.view(pa.large_string()))

    ids_by_word = cut(
        ids,
        TOKEN_ID_DTYPE.itemsize
        * np.searchsorted(sizes_to_offsets(token_bytes[ids]), dict_offsets),
    )
    id_buffer, word_offsets = get_utf8_buffers(ids_by_word.take(words.indices))
    return (
        id_buffer.view(TOKEN_ID_DTYPE),
        word_offsets[np.searchsorted(boundaries, offsets[1:])]
        // TOKEN_ID_DTYPE.itemsize,
    )


def _split_into_pieces(ids: np.ndarray, sizes: np.ndarray, max_length: int) -> pa.Array:
    n_pieces = -(-sizes // max_length)
    doc_indices = offsets_to_parent_indices(piece_offsets := sizes_to_offsets(n_pieces))
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    ends = sizes[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * max_length
    lengths = np.minimum(ends, max_length)
    token_ids = cut(ids, TOKEN_ID_DTYPE.itemsize * sizes_to_offsets(lengths)).cast(
        pa.binary()
    )
    pieces = struct_array(
        piece=piece_indices.astype(np.int32),
        start=ends - lengths,
        length=lengths,
        token_ids=token_ids,
    )
    return list_array(pieces, n_pieces)
