"""SentencePiece encoding that samples several distinct segmentations of each text, and decoding.

Training on varied segmentations (subword regularization) makes a model robust to them. Adding Gumbel noise to every
path's log-probability and taking the top k is equivalent to sampling without replacement (Kool et al., 2019). An A*
search finds those paths while generating noise for only a few: a partial path's priority is the maximum perturbed value
among its completions, which is itself Gumbel-distributed around the exact log mass from the backward recursion
(Maddison et al., 2014).

At each step one child inherits the priority of the best partial path, so that path extends directly to the end of the
text. The branches not taken are then added to the agenda. Each step is vectorized across all texts in a batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.types import StructType

from flickfactor.llm.lattice import (
    CACHED_ROWS,
    LONG_RUN,
    REPLACEMENT,
    Lattice,
    Vocabulary,
)
from flickfactor.llm.texts import (
    chunks,
    cut,
    list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    mix_hashes,
    get_utf8_buffers,
    sanitize_text,
)

_SAMPLES = "sample int, piece_ids array<int>, log_prob double, log_inclusion double, round_trips boolean"
_CHUNK_BYTES = 3 << 19
_CHUNK_IDS = 1 << 17
_FIRST_STEPS = 32
# Upper bound on Gumbel noise generated from a 52-bit uniform value.
_GREATEST_NOISE = 37.0
# A partial path on an agenda: it follows an earlier sample up to a byte position in the batch, then takes another edge.
_BRANCH = np.dtype(
    [("text", int), ("priority", float), ("sample", int), ("place", int), ("edge", int)]
)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_samples: int = 3,
    smoothing: float = 0.5,
    key: str = "doc_id",
    seed: int = 42,
) -> DataFrame:
    """Explode each row into ``n_samples`` sampled segmentations of its full ``text``, or all if there are fewer.

    ``text`` is replaced by ``sample`` (0-based, in draw order), ``piece_ids``, ``log_prob``, ``log_inclusion`` and
    ``round_trips``: whether the ids :func:`decode` to the text, which can fail for a vocabulary without byte fallback.

    Segmentations are drawn in proportion to their probability raised to ``smoothing``, and ``log_prob`` is the natural
    log of that normalized probability. ``log_inclusion`` is the log-probability of being among the samples; the weights
    ``exp(log_prob - log_inclusion)`` give unbiased estimates over all segmentations.

    Sampling depends only on ``seed``, the row's ``key`` and its text, so retries and duplicate rows give identical
    results. A null key is treated like any other. A null or empty text has one segmentation, with no pieces.
    """
    sample_schema = StructType.fromDDL(_SAMPLES)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(get_utf8_buffers(batch["text"])[1], _CHUNK_BYTES):
                texts, seeds, rows = batch[chunk].columns
                samples = _sample_batch(
                    texts,
                    np.asarray(seeds).view(np.uint64),
                    vocabulary,
                    n_samples,
                    smoothing,
                )
                yield samples.set_column(0, "row", rows.take(samples["text"]))

    passthrough = struct("*").withField("text", lit(True))
    rows = docs.select(
        sanitize_text("text"), xxhash64(lit(seed), key), passthrough
    ).toDF("text", "seed", "row")
    samples = rows.mapInArrow(
        sample_partition, StructType([rows.schema["row"], *sample_schema]).toNullable()
    )
    return (
        samples.withColumn("row", col("row").dropFields(*sample_schema.names))
        .select("row.*", *sample_schema.names)
        .drop("text")
    )


def decode(piece_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. With byte fallback, this exactly restores the original text.

    Control ids are skipped. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD. A null array returns null.
    """

    def decode_batch(lists: pa.Array) -> pa.Array:
        return pc.if_else(
            lists.is_valid(), _decode_pieces(lists, vocabulary), None
        ).cast(pa.binary())

    return make_valid_utf8(arrow_udf(decode_batch, "binary")(piece_ids).cast("string"))


def _decode_pieces(lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    piece_bytes = pa.concat_arrays(
        [vocabulary.spellings, pa.array([REPLACEMENT], pa.large_binary())]
    )
    sizes = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
    parts = []
    for chunk in chunks(sizes_to_offsets(sizes), _CHUNK_IDS):
        ids = np.asarray(pc.fill_null(lists[chunk].flatten(), -1))
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(piece_bytes):
            ids = np.where(
                (ids < 0) | (ids >= len(piece_bytes)), len(piece_bytes) - 1, ids
            )
        data, offsets = get_utf8_buffers(piece_bytes.take(ids))
        parts.append(cut(data, offsets[sizes_to_offsets(sizes[chunk])]))
    texts = pa.concat_arrays(parts)
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


class _LatticeTransitions:
    """Transition probabilities for a random walk on a lattice: the probability of each edge given its source node."""

    def __init__(self, lattice: Lattice, weights: np.ndarray):
        log_beta = lattice.backward(weights)
        self.lattice = lattice
        self.lengths = (lattice.ends - lattice.starts).astype(np.int16)
        self.log_chances = np.empty(len(weights))
        self.first_edges = sizes_to_offsets(
            np.bincount(lattice.starts, minlength=len(log_beta))
        )
        self._chance_of_shorter = np.zeros(len(weights), np.float32)
        for node in range(0, len(log_beta), CACHED_ROWS):
            offsets = self.first_edges[node : node + CACHED_ROWS + 1]
            block = slice(offsets[0], offsets[-1])
            end_log_beta = log_beta.take(lattice.ends[block])
            start_log_beta = log_beta.take(lattice.starts[block])
            self.log_chances[block] = weights[block] + end_log_beta - start_log_beta
            edges = offsets[:-1]
            last_edges = offsets[1:] - 1
            cum_probs = np.zeros(len(offsets), np.float32)
            while len(has_longer := np.flatnonzero(edges < last_edges)):
                shorter = edges.take(has_longer)
                last_edges = last_edges.take(has_longer)
                cum_probs = (
                    cum_probs.take(has_longer) + np.exp(self.log_chances.take(shorter))
                ).astype(np.float32)
                edges = shorter + 1
                self._chance_of_shorter[edges] = cum_probs

    def choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Select an outgoing edge for each node by inverse CDF sampling with the given uniform draws."""
        edges = self.first_edges[1:].take(nodes) - 1
        pending = np.flatnonzero(draws < self._chance_of_shorter.take(edges))
        while len(pending):
            edges[pending] = shorter = edges.take(pending) - 1
            pending = pending.compress(
                draws.take(pending) < self._chance_of_shorter.take(shorter)
            )
        return edges

    def siblings(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all other edges from the same nodes, each with the index in ``edges`` of the edge it could replace."""
        nodes = self.lattice.starts[edges]
        candidates, edge_indices = _expand_ranges(
            self.first_edges[nodes], self.first_edges[nodes + 1] - 1
        )
        return candidates + (candidates >= edges[edge_indices]), edge_indices


class _BatchAStarSearch:
    """Vectorized A* search over a batch of texts. Each text's agenda is pruned to the branches that are still needed."""

    def __init__(
        self,
        texts: pa.Array,
        seeds: np.ndarray,
        vocabulary: Vocabulary,
        n_samples: int,
        smoothing: float,
    ):
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, self._offsets = get_utf8_buffers(prefixed_texts)
        words, self._borders = vocabulary.split_at_seams(prefixed_texts)
        lattice = Lattice.of(words.dictionary, vocabulary)
        self._choices = _LatticeTransitions(
            lattice, smoothing * vocabulary.log_probs[lattice.piece_ids]
        )
        self._first_nodes = lattice.first_nodes[words.indices]
        self._text_of_word = offsets_to_parent_indices(
            np.searchsorted(self._borders, self._offsets)
        )
        self._seeds = seeds
        # For each sample, the edge that starts at each byte, or -1 if there is none.
        self._taken = np.full((n_samples, len(data)), -1, np.int32)
        root_noise = _gumbel_noise(self._keys(n_samples) + self._offsets[:-1])
        self._agenda = _make_branches(
            np.arange(len(texts)), root_noise, 0, self._offsets[:-1], -1
        )

    def draw(self, sample: int) -> pa.RecordBatch:
        """Draw the next sample for every text that has one left, as (text, sample, piece_ids, log_prob)."""
        is_best = np.diff(self._agenda["text"], prepend=-1) != 0
        best, self._agenda = self._agenda[is_best], self._agenda[~is_best]
        path_edges = self._complete(best, sample)
        positions = np.flatnonzero(path_edges >= 0)
        edges = path_edges.take(positions).astype(np.intp)
        path_offsets = np.append(
            np.searchsorted(positions, self._offsets[best["text"]]), len(positions)
        )
        self._queue_branches(best, sample, positions, path_offsets)
        sizes = np.diff(path_offsets)
        log_probs = np.zeros(len(best))
        log_probs[sizes > 0] = np.add.reduceat(
            self._choices.log_chances.take(edges), path_offsets[:-1][sizes > 0]
        )
        piece_ids = list_array(self._choices.lattice.piece_ids.take(edges), sizes)
        sample_ids = np.full(len(best), sample, np.int32)
        return pa.record_batch(
            {
                "text": best["text"],
                "sample": sample_ids,
                "piece_ids": piece_ids,
                "log_prob": log_probs,
            }
        )

    def thresholds(self) -> np.ndarray:
        """Return the priority of the best unsampled path for each text."""
        return self._nth_priorities(0)

    def _complete(self, branches: np.ndarray, sample: int) -> np.ndarray:
        """Complete each branch with a random walk to the end of its text, vectorized across words."""
        path_edges = self._taken[sample]
        resume_at = self._offsets[1:].copy()
        resume_at[branches["text"]] = branches["place"]
        if sample:
            prefix, branch_indices = _expand_ranges(
                self._offsets[branches["text"]], branches["place"]
            )
            path_edges[prefix], path_edges[branches["place"]] = (
                self._taken[branches["sample"][branch_indices], prefix],
                branches["edge"],
            )
            resume_at[branches["text"]] += self._choices.lengths[branches["edge"]]
        positions = np.maximum(self._borders[:-1], resume_at[self._text_of_word])
        node_offsets = self._first_nodes - self._borders[:-1]
        keys = self._keys(sample)[self._text_of_word]
        is_long = self._borders[1:] - positions > LONG_RUN
        # A draw depends only on its position, so for long words, sample every position and keep the visited ones.
        for word in np.flatnonzero(is_long):
            remaining = np.arange(positions[word], self._borders[word + 1])
            edges = self._choices.choose(
                remaining + node_offsets[word], _uniform_noise(keys[word] + remaining)
            )
            visited = np.fromiter(
                _iter_path_positions(self._choices.lengths[edges].tolist()), np.int64
            )
            path_edges[remaining[visited]] = edges[visited]
        words = np.flatnonzero(~is_long & (positions < self._borders[1:]))
        walks = np.stack(
            [
                field.take(words)
                for field in (positions, self._borders[1:], node_offsets, keys)
            ]
        )
        while walks.size:
            walks = self._step(walks, path_edges)
        return path_edges

    def _step(self, walks: np.ndarray, path_edges: np.ndarray) -> np.ndarray:
        """Advance each word by one edge. Compact the unfinished walks to the front of ``walks`` and return them."""
        n_active = 0
        for start in range(0, walks.shape[1], CACHED_ROWS):
            positions, ends, node_offsets, keys = block = walks[
                :, start : start + CACHED_ROWS
            ]
            path_edges[positions] = edges = self._choices.choose(
                positions + node_offsets, _uniform_noise(keys + positions)
            )
            positions += self._choices.lengths.take(edges)
            unfinished = np.flatnonzero(positions < ends)
            for field, block_field in zip(walks, block, strict=True):
                field[n_active : n_active + len(unfinished)] = block_field.take(
                    unfinished
                )
            n_active += len(unfinished)
        return walks[:, :n_active]

    def _queue_branches(
        self,
        parents: np.ndarray,
        sample: int,
        positions: np.ndarray,
        path_offsets: np.ndarray,
    ) -> None:
        """Enqueue branches along the new paths until the prefix is too improbable for any noise to make one qualify.

        The stride grows with the distance covered, so long spans without branches take few iterations.
        """
        capacity = len(self._taken) - sample
        keys = self._keys(sample)
        log_probs = self._choices.log_chances
        steps = path_offsets[:-1, None] + np.arange(_FIRST_STEPS)
        ends = path_offsets[1:, None]
        prefix_log_probs, n_scanned = 0.0, 0
        while (on_path := steps < ends).any():
            step_positions = positions.take(steps, mode="clip")
            step_edges = self._taken[sample].take(step_positions)
            step_log_probs = np.where(on_path, log_probs.take(step_edges), 0.0)
            cum_log_probs = prefix_log_probs + np.cumsum(step_log_probs, axis=1)
            # Branches up to and including a path's fork were already enqueued by an earlier sample.
            flat_indices = np.flatnonzero(
                on_path & (step_positions >= parents["place"][:, None] + bool(sample))
            )
            edges, edge_indices = self._choices.siblings(step_edges.take(flat_indices))
            flat_indices = flat_indices.take(edge_indices)
            rows = flat_indices // steps.shape[1]
            texts = parents["text"].take(rows)
            forks = step_positions.take(flat_indices)
            noise = _gumbel_noise(
                keys.take(texts)
                + forks
                + (self._choices.lengths.take(edges).astype(np.int64) << 32)
            )
            perturbed = (
                (cum_log_probs - step_log_probs).take(flat_indices)
                + log_probs.take(edges)
                + noise
            )
            accepted = np.flatnonzero(
                perturbed > self._nth_priorities(capacity - 1)[texts]
            )
            # These branches rank below the sampled path, so their perturbed values are truncated at its priority.
            priorities = -np.logaddexp(
                -parents["priority"][rows[accepted]], -perturbed[accepted]
            )
            self._keep_best(
                _make_branches(
                    texts[accepted],
                    priorities,
                    sample,
                    forks[accepted],
                    edges[accepted],
                ),
                capacity,
            )
            cutoffs = self._nth_priorities(capacity - 1)[parents["text"]]
            is_active = on_path[:, -1] & (
                cum_log_probs[:, -1] + _GREATEST_NOISE > cutoffs
            )
            parents = parents[is_active]
            ends = ends[is_active]
            prefix_log_probs = cum_log_probs[is_active, -1:]
            n_scanned += steps.shape[1]
            steps = (
                steps[is_active, -1:] + 1 + np.arange(max(_FIRST_STEPS, n_scanned // 8))
            )

    def _keep_best(self, branches: np.ndarray, capacity: int) -> None:
        agenda = np.concatenate([self._agenda, branches])
        order = np.lexsort((-agenda["priority"], agenda["text"]))
        self._agenda = agenda[
            order[_rank_within_groups(agenda["text"][order]) < capacity]
        ]

    def _nth_priorities(self, n: int) -> np.ndarray:
        nth = self._agenda[_rank_within_groups(self._agenda["text"]) == n]
        priorities = np.full(len(self._seeds), -np.inf)
        priorities[nth["text"]] = nth["priority"]
        return priorities

    def _keys(self, sample: int) -> np.ndarray:
        """Return an RNG key per text, offset so that key plus byte position is independent of the rest of the batch."""
        return (
            mix_hashes(self._seeds + np.uint64(sample)).view(np.int64)
            - self._offsets[:-1]
        )


def _sample_batch(
    texts: pa.Array,
    seeds: np.ndarray,
    vocabulary: Vocabulary,
    n_samples: int,
    smoothing: float,
) -> pa.RecordBatch:
    """Return one row per sample, with the sample columns and ``text``, the index of its text in the batch."""
    search = _BatchAStarSearch(texts, seeds, vocabulary, n_samples, smoothing)
    samples = pa.concat_batches([search.draw(sample) for sample in range(n_samples)])
    margins = np.asarray(samples["log_prob"]) - search.thresholds()[samples["text"]]
    round_trips = pc.equal(
        _decode_pieces(samples["piece_ids"], vocabulary), texts.take(samples["text"])
    )
    samples = samples.append_column(
        "log_inclusion", pa.array(_gumbel_log_survival(margins))
    )
    return samples.append_column("round_trips", round_trips)


def _make_branches(*fields) -> np.ndarray:
    return np.rec.fromarrays(np.broadcast_arrays(*fields), _BRANCH).view(
        _BRANCH, np.ndarray
    )


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all integers in the half-open ranges, and the index of the range each belongs to."""
    range_indices = offsets_to_parent_indices(
        offsets := sizes_to_offsets(ends - starts)
    )
    return (
        np.arange(len(range_indices)) + (starts - offsets[:-1])[range_indices],
        range_indices,
    )


def _iter_path_positions(lengths: list[int]) -> Iterator[int]:
    """Yield the positions visited by a walk from 0, given the step length at every position."""
    position = 0
    while position < len(lengths):
        yield position
        position += lengths[position]


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    return np.arange(len(groups)) - sizes_to_offsets(np.bincount(groups))[groups]


def _uniform_noise(keys: np.ndarray) -> np.ndarray:
    """Hash each key to a uniform value in the open interval (0, 1)."""
    return (
        (
            mix_hashes(mix_hashes(mix_hashes(keys.view(np.uint64)))) >> np.uint64(12)
        ).view(np.int64)
        + 0.5
    ) / 2.0**52


def _gumbel_noise(keys: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_uniform_noise(keys)))


def _gumbel_log_survival(margins: np.ndarray) -> np.ndarray:
    """Return log P(margin + Gumbel noise > 0). For very negative margins, this reduces to the margin itself."""
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(np.clip(margins, -30, 30))))
    )
