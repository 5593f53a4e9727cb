"""Test token ids against direct tokenizer output, and sequence packing against a sequential reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from flickfactor.llm import packing
from flickfactor.llm.token_ids import TOKEN_ID_DTYPE, tokenize_into_pieces
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    get_physical_plan,
    to_tuples,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_packed_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Pack one piece at a time and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    packed_lengths = []
    while large_lengths:
        packed_lengths.append(large_lengths.pop())
        if candidates := [
            length
            for length in large_lengths
            if packed_lengths[-1] + length <= capacity
        ]:
            packed_lengths[-1] += candidates[-1]
            large_lengths.remove(candidates[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            packed_length
            for packed_length in packed_lengths
            if packed_length + length <= capacity
        ]:
            packed_lengths[packed_lengths.index(max(candidates))] += length
        else:
            packed_lengths.append(length)
    return sorted(packed_lengths)


def contiguous_packed_lengths(placements) -> list[int]:
    """Assert that the (sequence_id, offset, length) placements are contiguous and return the sorted sequence lengths."""
    packed_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == packed_lengths[sequence_id]
        packed_lengths[sequence_id] += length
    return sorted(packed_lengths.values())


@settings(max_examples=300, deadline=None)
@given(
    st.sampled_from([30, 31, 64]),
    st.dictionaries(st.integers(1, 30), st.integers(1, 25)),
)
def test_histogram_plan_matches_sequential_packing(capacity, histogram):
    placements, positions = [], []
    for (
        length,
        first_position,
        n_pieces,
        first_sequence,
        per_sequence,
        offset,
    ) in packing.plan_placements(histogram, capacity):
        placements += [
            (
                first_sequence + i // per_sequence,
                offset + i % per_sequence * length,
                length,
            )
            for i in range(n_pieces)
        ]
        positions += [(length, first_position + i) for i in range(n_pieces)]
    assert contiguous_packed_lengths(placements) == reference_packed_lengths(
        list(Counter(histogram).elements()), capacity
    )
    assert sorted(positions) == [
        (length, n + 1)
        for length in sorted(histogram)
        for n in range(histogram[length])
    ]


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    assert (
        len(
            packing.plan_placements(
                {length: rng.randrange(1, 10**10) for length in range(1, 2049)}, 2048
            )
        )
        < 10 * 2048
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_tokenizer_output_and_only_first_is_partial(
    spark, tokenizer_dir, name
):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "a",
        "the",
        "'s",
        "7",
        "é",
        "。",
        " ",
        " ",
        "\x1f",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 400),
        *("".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    expected = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        for piece, end in enumerate(range((len(ids) - 1) % 8 + 1, len(ids) + 1, 8)):
            expected.append(
                (
                    doc_id,
                    piece,
                    max(end - 8, 0),
                    min(end, 8),
                    ids[max(end - 8, 0) : end].tobytes(),
                )
            )
    docs_df = (
        make_df(spark, enumerate(texts), DOCS_SCHEMA)
        .withColumn("length", lit("clash"))
        .coalesce(2)
    )
    pieces_df = tokenize_into_pieces(docs_df, str(tokenizer_dir / name), 8, 0).drop(
        "text"
    )
    assert get_physical_plan(pieces_df).count("ArrowEvalPython") == 1
    assert_same_rows(pieces_df, expected)


def test_packs_across_partitions_with_skewed_lengths_and_duplicate_rows(
    spark, scalable_plans
):
    rng = random.Random(2)
    rows = [(n, 0, rng.randint(1, 100)) for n in range(600)] + [(None, 0, 7)] * 300
    pieces_df = make_df(spark, rows, PIECES_SCHEMA).withColumns(
        {"position": lit("kept"), "offset": lit("replaced")}
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed_rows = to_tuples(packing.pack_pieces(pieces_df.repartition(5), 100))
    assert_same_rows([row[:4] for row in packed_rows], [(*row, "kept") for row in rows])
    assert contiguous_packed_lengths(
        (*row[4:], row[2]) for row in packed_rows
    ) == reference_packed_lengths([row[2] for row in rows], 100)
    assert_same_rows(packing.pack_pieces(pieces_df.coalesce(1), 100), packed_rows)


def test_assembled_sequences_preserve_every_piece(spark):
    token_ids_by_doc = {
        n: np.arange(n, 2 * n, dtype=TOKEN_ID_DTYPE).tobytes() for n in range(1, 21)
    }
    pieces_df = make_df(
        spark,
        [(n, 0, n, value) for n, value in token_ids_by_doc.items()],
        f"{PIECES_SCHEMA}, token_ids binary",
    )
    actual = {
        piece["doc_id"]: token_ids[4 * piece["offset"] :][: 4 * piece["length"]]
        for _, _, token_ids, pieces in to_tuples(
            packing.assemble_sequences(packing.pack_pieces(pieces_df, 32))
        )
        for piece in pieces
    }
    assert actual == token_ids_by_doc


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 10"):
        packing.pack_pieces(
            make_df(
                spark, [(1, 0, 11), (2, 0, None), (3, 0, 0), (4, 0, 10)], PIECES_SCHEMA
            ),
            10,
        )
