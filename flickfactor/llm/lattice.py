"""A SentencePiece vocabulary, and the lattice of all segmentations of a batch of words (Kudo, 2018).

No piece crosses a word boundary, so a text's lattice is the concatenation of its word lattices, and each distinct word
in a batch is processed once. Text can likewise be split at any *seam*: a pair of adjacent bytes that occurs in no
piece. Splitting at seams keeps lattices short where spaces are rare, as in Chinese text or encoded data.
"""

import itertools
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from flickfactor.functions.arrays import find_run_starts
from flickfactor.llm.texts import (
    chunks,
    cut,
    offsets_to_parent_indices,
    get_utf8_buffers,
)

REPLACEMENT = "�".encode()
# Processing is vectorised across words, one byte at a time. Beyond this many bytes, too few words remain to benefit.
LONG_RUN = 1 << 14
# Multi-pass steps process this many rows at a time, so that they stay in the CPU cache between passes.
CACHED_ROWS = 1 << 15

_STRETCH_NODES = 256
_SECTION_NODES = 1 << 16
# Sentinel for a word's end node. This byte never occurs in valid UTF-8.
_WORD_END = 0xFF
_CHARACTER_BYTES = np.digitize(np.arange(256), [0, 0xC0, 0xE0, 0xF0]).astype(np.uint8)


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log-probability of each piece ID, the fallback ID of each byte, and a trie of the pieces.

    The trie's root is node 0. The child of node ``n`` for byte ``b`` is the index of ``256 * n + b`` in ``branches``,
    plus one. At that index, ``piece_at`` holds the ID of the piece ending there, or -1. ``is_seam`` flags the byte
    pairs that occur in no piece, indexed by ``256 * first + second``.
    """

    spellings: pa.Array
    log_probs: np.ndarray
    byte_ids: np.ndarray
    end_id: int
    branches: pd.Index
    piece_at: np.ndarray
    is_seam: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a SentencePiece model on the driver. Its text normalisation is not applied.

        Unigram scores are log-probabilities. BPE scores are integers that only rank the pieces, and are converted to
        probabilities using Zipf's law. Byte and control pieces have no score, so they get that of the rarest piece.
        """
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(len(model))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            i: model.id_to_piece(i).replace("▁", " ")
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        scores = np.array([model.get_score(i) for i in pieces])
        if (scores == np.round(scores)).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        log_probs = np.full(len(ids), scores.min())
        log_probs[list(pieces)] = scores
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        end_id = model.eos_id() if model.eos_id() >= 0 else model.unk_id()
        return cls.of(
            pieces, log_probs - np.logaddexp.reduce(log_probs), byte_ids, end_id
        )

    @classmethod
    def of(
        cls,
        pieces: dict[int, str],
        log_probs: np.ndarray,
        byte_ids: list[int],
        end_id: int,
    ) -> "Vocabulary":
        """Build a vocabulary from pieces keyed by ID. If bytes share an ID (no byte fallback), it decodes as U+FFFD."""
        if multiword_pieces := [
            piece for piece in pieces.values() if " " in piece.lstrip(" ")
        ]:
            raise ValueError(
                f"pieces must not reach into the next word, as {multiword_pieces[0]!r} does"
            )
        is_lossless = len(set(byte_ids)) == 256
        piece_bytes = {
            piece_id: bytes([byte]) if is_lossless else REPLACEMENT
            for byte, piece_id in enumerate(byte_ids)
        }
        branches, piece_at = {}, {}
        for piece_id, piece in pieces.items():
            piece_bytes[piece_id], node = piece.encode(), 0
            for byte in piece_bytes[piece_id]:
                node = branches.setdefault(256 * node + byte, len(branches) + 1)
            piece_at[node] = piece_id
        byte_pairs = [
            256 * first + second
            for piece_id in pieces
            for first, second in itertools.pairwise(piece_bytes[piece_id])
        ]
        return cls(
            pa.array(
                [piece_bytes.get(piece_id, b"") for piece_id in range(len(log_probs))],
                pa.large_binary(),
            ),
            log_probs,
            np.array(byte_ids, np.int32),
            end_id,
            pd.Index(list(branches), dtype=np.int64),
            np.array([piece_at.get(node, -1) for node in branches.values()], np.int32),
            np.bincount(np.array(byte_pairs, np.int64), minlength=256 * 256) == 0,
        )

    @cached_property
    def first_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from each one-byte and two-byte prefix to its index in ``branches``, or -1 if absent."""
        first = self.branches.get_indexer(np.arange(256))
        second = self.branches.get_indexer(
            (256 * (first[:, None] + 1) + np.arange(256)).ravel()
        )
        return first, np.where(np.repeat(first, 256) >= 0, second, -1)

    def with_pieces(self, shares: dict[str, float]) -> "Vocabulary":
        """Return a copy that adds the probability mass in ``shares`` to the given new or existing pieces.

        Existing probabilities are rescaled to fill the remaining mass.
        """
        pieces = {
            piece_id: self.spellings[piece_id].as_py().decode()
            for piece_id in self.piece_at.tolist()
            if piece_id >= 0
        }
        new_pieces = sorted(shares.keys() - pieces.values())
        pieces |= dict(enumerate(new_pieces, len(self.log_probs)))
        probs = np.append(
            np.exp(self.log_probs) * (1 - sum(shares.values())),
            np.zeros(len(new_pieces)),
        )
        probs[list(pieces)] += [shares.get(piece, 0.0) for piece in pieces.values()]
        return self.of(pieces, np.log(probs), self.byte_ids.tolist(), self.end_id)

    def split_at_seams(
        self, strings: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split strings at boundaries that no piece can span. Return the parts in order and their byte offsets."""
        data, offsets = get_utf8_buffers(strings)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.is_seam[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cut(data, boundaries).dictionary_encode(), boundaries


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice with one edge per matched piece, sorted by ``starts`` and then ``ends``.

    Each word has one node per byte plus an end node. A character that is not itself a piece gets byte fallback edges,
    so every word has a path.
    """

    first_nodes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece_ids: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, vocabulary: Vocabulary) -> "Lattice":
        """Build the lattice with a vectorised trie traversal from every byte offset of ``words``."""
        data, offsets = get_utf8_buffers(words)
        data, first_nodes = np.insert(
            data, offsets[1:], _WORD_END
        ), offsets + np.arange(len(offsets))
        node_ranges = (
            (int(first_nodes[chunk.start]), first_nodes[chunk.stop])
            for chunk in chunks(first_nodes, CACHED_ROWS)
        )
        edges = (
            _find_edges(data[start:end], start, vocabulary)
            for start, end in node_ranges
        )
        return cls(first_nodes, *map(np.concatenate, zip(*edges, strict=True)))

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of each word's total probability over all paths, given edge log-probabilities."""
        return self._arriving(weights)[self.first_nodes[1:] - 1]

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths from each node to the end of its word."""
        depths = np.repeat(
            self.first_nodes[1:] - 1, np.diff(self.first_nodes)
        ) - np.arange(self.first_nodes[-1])
        last_node = len(depths) - 1
        return _sum_paths(
            depths[::-1], last_node - self.ends, last_node - self.starts, weights
        )[::-1]

    def expected_uses(self, weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each edge given ``word_counts``, using the forward-backward algorithm."""
        word_indices = offsets_to_parent_indices(self.first_nodes)[self.starts]
        log_beta = self.backward(weights)
        log_joint = self._arriving(weights)[self.starts] + weights + log_beta[self.ends]
        return word_counts[word_indices] * np.exp(
            log_joint - log_beta[self.first_nodes[word_indices]]
        )

    def _arriving(self, weights: np.ndarray) -> np.ndarray:
        depths = (
            np.arange(self.first_nodes[-1])
            - self.first_nodes[offsets_to_parent_indices(self.first_nodes)]
        )
        return _sum_paths(depths, self.starts, self.ends, weights)


def _find_edges(
    data: np.ndarray, first_node: int, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Return the sorted starts, ends and IDs of the pieces in ``data``, a byte array of sentinel-terminated words."""
    needs_fallback = data != _WORD_END
    char_lengths = _CHARACTER_BYTES.take(data)
    starts = np.flatnonzero(needs_fallback)
    nodes = np.int64(0)
    edges = []
    while len(starts):
        length = len(edges) + 1
        if length <= 2:
            branch_indices = vocabulary.first_places[length - 1].take(
                256 * nodes + data[length - 1 :].take(starts)
            )
        else:
            branch_indices = vocabulary.branches.get_indexer(
                256 * nodes + data[length - 1 :].take(starts)
            )
        starts, branch_indices = starts.take(
            active := np.flatnonzero(branch_indices >= 0)
        ), branch_indices.take(active)
        ids = vocabulary.piece_at.take(branch_indices)
        nodes = (
            data.take(starts).astype(np.int64) if length == 1 else branch_indices + 1
        )
        match_starts, ids = starts.take(matches := np.flatnonzero(ids >= 0)), ids.take(
            matches
        )
        needs_fallback[
            match_starts.compress(char_lengths.take(match_starts) == length)
        ] = False
        edges.append((match_starts, match_starts + length, ids))
    fallback_starts = np.flatnonzero(needs_fallback)
    fallbacks = (
        fallback_starts,
        fallback_starts + 1,
        vocabulary.byte_ids[data[fallback_starts]],
    )
    starts, ends, ids = (
        np.concatenate(column, dtype=np.int32)
        for column in zip(fallbacks, *edges, strict=True)
    )
    order = np.argsort(starts.astype(np.min_scalar_type(len(data))), kind="stable")
    return (
        starts.take(order) + first_node,
        ends.take(order) + first_node,
        ids.take(order),
    )


def _sum_paths(
    depths: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run the forward recursion in log space from depth 0. Edges from the same depth must not share a target."""
    totals = np.where(depths == 0, 0.0, -np.inf)
    source_depths = (
        np.minimum(depths, LONG_RUN).astype(np.min_scalar_type(LONG_RUN)).take(sources)
    )
    shallow_edges, deep_edges = np.split(
        np.argsort(source_depths, kind="stable"),
        [np.count_nonzero(source_depths < LONG_RUN)],
    )
    for start, end in itertools.pairwise(
        [*find_run_starts(source_depths.take(shallow_edges)), len(shallow_edges)]
    ):
        for offset in range(start, end, CACHED_ROWS):
            edges = shallow_edges[offset : min(offset + CACHED_ROWS, end)]
            edge_targets = targets.take(edges).astype(np.intp)
            totals[edge_targets] = _logaddexp(
                totals.take(edge_targets),
                totals.take(sources.take(edges)) + weights.take(edges),
            )

    if len(deep_edges):
        deep_edges = deep_edges[np.argsort(sources[deep_edges], kind="stable")]
        section_starts = np.flatnonzero(
            (depths >= LONG_RUN) & ((depths - LONG_RUN) % _SECTION_NODES == 0)
        )
        for edges in filter(
            len,
            np.split(deep_edges, np.searchsorted(sources[deep_edges], section_starts)),
        ):
            offset = sources[edges[0]]
            lengths = targets[edges] - sources[edges]
            section = slice(offset, targets[edges].max() + 1)
            totals[section] = _sum_section_paths(
                totals[section], sources[edges] - offset, lengths, weights[edges]
            )
    return totals


def _logaddexp(values: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` using SIMD-accelerated functions, since NumPy's own version does not use SIMD."""
    larger = np.maximum(values, other)
    smaller = np.minimum(values, other)
    both_finite = np.flatnonzero(smaller > -np.inf)
    larger[both_finite] += np.log1p(
        np.exp(smaller.take(both_finite) - larger.take(both_finite))
    )
    return larger


def _sum_section_paths(
    initial_totals: np.ndarray,
    sources: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Continue the forward recursion through a section of one long word, from ``initial_totals`` at its first nodes.

    The probability mass leaving a chunk of nodes is linear in the mass entering it. Each distinct chunk gets a transfer
    matrix, the matrices propagate the mass from chunk to chunk, and all chunks are then computed at once.
    """
    max_span = max(
        lengths.max(), np.flatnonzero(initial_totals > -np.inf).max(initial=0) + 1
    )
    chunk_weights = np.full(
        (sources[-1] // _STRETCH_NODES + 1, _STRETCH_NODES, max_span), -np.inf
    )
    chunk_weights.reshape(-1, max_span)[sources, lengths - 1] = weights
    chunk_codes = np.asarray(
        cut(chunk_weights, np.arange(len(chunk_weights) + 1) * chunk_weights[0].nbytes)
        .dictionary_encode()
        .indices
    )
    unique_chunks = chunk_weights[np.unique(chunk_codes, return_index=True)[1]]
    transfer_matrices = _sum_chunk_paths(
        unique_chunks, np.where(np.eye(max_span), 0.0, -np.inf)
    )[..., _STRETCH_NODES:]

    incoming_mass = np.full((len(chunk_weights), 1, max_span), -np.inf)
    incoming_mass[0, 0, : len(initial_totals)] = initial_totals[:max_span]
    for i, code in enumerate(chunk_codes[:-1]):
        incoming_mass[i + 1] = np.logaddexp.reduce(
            incoming_mass[i].T + transfer_matrices[code]
        )
    totals = _sum_chunk_paths(chunk_weights, incoming_mass)[:, 0]
    return np.append(totals[:, :_STRETCH_NODES], totals[-1, _STRETCH_NODES:])[
        : len(initial_totals)
    ]


def _sum_chunk_paths(
    chunk_weights: np.ndarray, incoming_mass: np.ndarray
) -> np.ndarray:
    """Return the path totals for the nodes in and just after each chunk, for each row of ``incoming_mass``.

    ``chunk_weights`` is indexed by chunk, node and edge length.
    """
    n_chunks, n_nodes, max_span = chunk_weights.shape
    totals = np.full((n_chunks, incoming_mass.shape[-2], n_nodes + max_span), -np.inf)
    totals[..., :max_span] = incoming_mass
    for node in range(n_nodes):
        target_totals = totals[..., node + 1 : node + 1 + max_span]
        np.logaddexp(
            target_totals,
            totals[..., node, None] + chunk_weights[:, None, node],
            out=target_totals,
        )
    return totals
