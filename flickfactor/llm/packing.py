"""Greedy bin packing of document pieces into fixed-length training sequences.

A piece is large if it exceeds a third of the capacity, so a sequence holds at most two large pieces. Each large piece
is paired greedily with the longest one that still fits. Small pieces are then packed by best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram, whose size depends only
on the capacity. Each piece is then placed by its row number among pieces of the same length. The result is equivalent
to a single pass over the whole corpus, regardless of its size and partitioning.
"""

import bisect
from collections import Counter, defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from flickfactor.operators.frames import create_small_dataframe
from flickfactor.operators.joins import hint_shuffle_join
from flickfactor.operators.ranking import with_row_number
from flickfactor.sources.scratch import materialize


class Placement(NamedTuple):
    """Assigns ``n_pieces`` of one length, from row number ``first``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to (doc_id, piece, length, ...) rows. Pieces in a sequence are contiguous.

    Pieces of equal length are ordered by ``doc_id`` (nulls first) and ``piece``. Duplicate rows are placed separately.
    Raises ValueError if a length is null or not between 1 and ``capacity``.
    """
    rows_df = pieces_df.drop("sequence_id", "offset")
    rows_df = rows_df.select(
        "length",
        struct("*").alias("row"),
        monotonically_increasing_id().alias("number"),
    )
    rows_df = materialize(rows_df, "pieces")
    histogram = dict(
        rows_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    placements = [
        placement._asdict() for placement in plan_placements(histogram, capacity)
    ]
    placements = create_small_dataframe(
        rows_df.sparkSession,
        placements,
        ", ".join(f"{name} bigint" for name in Placement._fields),
    )
    keys_df = rows_df.select("length", "row.doc_id", "row.piece", "number")
    assignments_df = (
        with_row_number(keys_df, ["length"], ["doc_id", "piece", "number"])
        .join(broadcast(placements), "length")
        .withColumn("nth", col("position") - col("first"))
        .filter("nth >= 0 AND nth < n_pieces")
        .withColumn("sequence_id", expr("first_sequence + nth DIV per_sequence"))
        .withColumn("offset", expr("first_offset + nth % per_sequence * length"))
    )
    # Only the keys were sorted, so token ids are shuffled just once.
    return rows_df.join(hint_shuffle_join(assignments_df), "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``token_ids``, total ``length`` and source ``pieces``."""
    sorted_parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_parts.alias("parts")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        aggregate("parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "token_ids"
        ),
        transform("parts", lambda part: part.dropFields("token_ids")).alias("pieces"),
    )


def plan_placements(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Plan the placements from a histogram of piece lengths.

    Each length splits at most a few runs of identical sequences, and each placement at least halves a run's free space.
    The plan size is therefore ``O(capacity * log(capacity))``, independent of the number of pieces.
    """
    sequences = _SequenceRuns(capacity)
    remaining = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    large_lengths = sorted(remaining)
    while large_lengths:
        matched = [large_lengths[-1]]
        n_fitting = bisect.bisect_right(
            large_lengths,
            capacity - large_lengths[-1],
            hi=len(large_lengths) - (remaining[large_lengths[-1]] == 1),
        )
        if n_fitting:
            matched.append(large_lengths[n_fitting - 1])
        n_sequences = min(
            remaining[length] // matched.count(length) for length in matched
        )
        sequences.open(n_sequences, matched)
        for length in matched:
            remaining[length] -= n_sequences
            if not remaining[length]:
                large_lengths.pop(bisect.bisect_left(large_lengths, length))
    for length in sorted(histogram.keys() - remaining.keys(), reverse=True):
        sequences.best_fit(length, histogram[length])
    return sequences.placements


class _SequenceRuns:
    """Tracks open sequences as runs of consecutive ids with the same remaining capacity (gap)."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._n_sequences = 0
        self._n_placed: Counter[int] = Counter()
        self._runs: dict[int, list[range]] = defaultdict(list)
        self._gaps: list[int] = []

    def open(self, n_sequences: int, lengths: list[int]) -> None:
        """Open new sequences, each holding one piece per entry in ``lengths``."""
        run = range(self._n_sequences, self._n_sequences + n_sequences)
        gap = self._capacity
        self._n_sequences = run.stop
        for length in lengths:
            gap = self._place(run, gap, length, 1)
        self._leave(run, gap)

    def best_fit(self, length: int, n_pieces: int) -> None:
        """Place each piece in the smallest gap that fits it. That gap remains the best fit until no more pieces fit."""
        while n_pieces:
            if not self._gaps or self._gaps[-1] < length:
                self.open(-(-n_pieces // (self._capacity // length)), [])
            run, gap = self._take_tightest(length)
            per_sequence = min(gap // length, n_pieces)
            used = run[: n_pieces // per_sequence]
            unused = run[n_pieces // per_sequence :]
            self._leave(used, self._place(used, gap, length, per_sequence))
            self._leave(unused, gap)
            n_pieces -= len(used) * per_sequence

    def _place(self, run: range, gap: int, length: int, per_sequence: int) -> int:
        first = self._n_placed[length] + 1
        n_pieces = len(run) * per_sequence
        self.placements.append(
            Placement(
                length, first, n_pieces, run.start, per_sequence, self._capacity - gap
            )
        )
        self._n_placed[length] += n_pieces
        return gap - per_sequence * length

    def _take_tightest(self, length: int) -> tuple[range, int]:
        gap_index = bisect.bisect_left(self._gaps, length)
        runs = self._runs[self._gaps[gap_index]]
        return runs.pop(), self._gaps[gap_index] if runs else self._gaps.pop(gap_index)

    def _leave(self, run: range, gap: int) -> None:
        if run and gap:
            if not self._runs[gap]:
                bisect.insort(self._gaps, gap)
            self._runs[gap].append(run)
