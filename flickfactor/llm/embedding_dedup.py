"""Near-duplicate vector detection using sorted random projections (Charikar, 2002; Ravichandran et al., 2005).

Each pass sorts the vectors by their concatenated random-hyperplane hashes, which places similar ones close together,
and compares each with a bounded window of neighbours. Verified pairs from all passes are merged into connected
components.

Only the hashes are sorted. A pass shuffles an embedding only if a neighbour's hashes are nearly equal to its own.

Two kinds of group overflow a window, and are searched exactly before component IDs are assigned: buckets, whose vectors
share the same leading hashes in a pass, and dense clusters, which fill whole windows with nearly equal hashes. The
links within each component are then counted exactly.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from flickfactor import limits
from flickfactor.functions.arrays import label_connected_components
from flickfactor.functions.numeric import is_finite
from flickfactor.llm.groups import assign_component_ids, map_groups
from flickfactor.llm.link_counts import count_links, directions, find_cross_part_links
from flickfactor.llm.texts import cut, sizes_to_offsets, get_utf8_buffers
from flickfactor.operators.connectivity import find_component_leaders
from flickfactor.operators.joins import join_lookup, hint_shuffle_join
from flickfactor.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)

_N_HASHES = 128
# A window spans about this many average-sized buckets, so only much denser regions need the exact search.
_CROWDING_FACTOR = 16
# Probability that the Hamming distance prefilter rejects a pair at the threshold in a single pass.
_PREFILTER_MISS_RATE = 1e-3
# ``monotonically_increasing_id`` stores the row's index within its partition in this many low bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class ProjectionSearchSettings:
    """Settings for the random projection search.

    Pairs are linked at a cosine similarity of at least ``threshold``. Each pass compares a vector with ``window``
    neighbours on each side. The number of passes is chosen so that a pair exactly at the threshold is missed with a
    probability of about ``miss_rate``, regardless of vector count and density. Closer pairs are missed far less often.
    """

    threshold: float = 0.98
    window: int = 64
    miss_rate: float = 1e-3
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.window > 0 and 0 < self.miss_rate < 1):
            raise ValueError(
                f"threshold and miss rate must lie between 0 and 1, and the window above 0: {self}"
            )

    def n_leading(self, n_vectors: int) -> float:
        """Return the number of leading hashes needed for a typical bucket to fit in one window."""
        return math.log2(max(_CROWDING_FACTOR * n_vectors / self.window, 2))

    def n_passes(self, n_vectors: int) -> int:
        """Return the number of passes needed to achieve ``miss_rate``.

        A pair is compared in a pass if its leading hashes collide, regardless of bucket size.
        """
        recall_per_pass = (1 - self._flip_chance()) ** self.n_leading(n_vectors) * (
            1 - _PREFILTER_MISS_RATE
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-recall_per_pass))

    def most_flips(self) -> int:
        """Return the maximum Hamming distance at which neighbours are still compared."""
        flip_prob = self._flip_chance()
        pmf = [
            math.comb(_N_HASHES, n) * flip_prob**n * (1 - flip_prob) ** (_N_HASHES - n)
            for n in range(_N_HASHES)
        ]
        return int(np.searchsorted(np.cumsum(pmf), 1 - _PREFILTER_MISS_RATE))

    def _flip_chance(self) -> float:
        return math.acos(self.threshold) / math.pi


def find_near_duplicates(
    vectors: DataFrame,
    within: Sequence[str] = (),
    search: ProjectionSearchSettings = ProjectionSearchSettings(),
) -> DataFrame:
    """Find near-duplicates, returning (vec_id, n_links, component_id, kept) for each (vec_id, embedding) row.

    Vectors are compared in double precision, and only if they have the same dimension and equal values in the
    ``within`` columns. A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has
    a null in ``within``. ``n_links`` counts the other directly linked rows, including exact duplicates.
    ``component_id`` is the smallest reachable ``vec_id``, and ``kept`` is true for rows with that ID, but never for a
    null ID. Identical vectors are deduplicated before the search.
    """
    embedding = col("embedding")
    is_valid = forall(embedding, is_finite) & exists(
        embedding, lambda value: value != 0
    )
    for column in within:
        is_valid &= col(column).isNotNull()
    scope = xxhash64(size(embedding), *within)
    digest = struct(
        *(xxhash64(lit(half), scope, embedding).alias(half) for half in ("high", "low"))
    )
    hashed = vectors.select(
        "vec_id",
        "embedding",
        scope.alias("scope"),
        when(is_valid, digest).alias("digest"),
    )

    unique_vectors = (
        hashed.filter(col("digest").isNotNull())
        .groupBy("digest", "scope")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    unique_vectors, n_unique = materialize_counted(unique_vectors, "vectors")
    components = assign_component_ids(
        unique_vectors,
        _find_links(
            _find_candidate_vectors(unique_vectors, n_unique, search),
            unique_vectors,
            search,
        ),
    )
    link_counts = materialize(
        components.join(
            count_links(components, unique_vectors, search.threshold), "node"
        ),
        "counted",
    )
    # Most vectors have no duplicates and can be left out of the lookup table.
    duplicates = (
        join_lookup(unique_vectors, link_counts, "node", "left")
        .withColumn("n_links", coalesce("n_links", col("copies") - 1))
        .filter("n_links > 0 OR leader IS NOT NULL")
        .select(
            "digest",
            "n_links",
            coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    joined = join_lookup(
        hashed.select("vec_id", "digest"),
        materialize(duplicates, "grouped"),
        "digest",
        "left",
    )
    component_id = coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _find_links(
    candidates: DataFrame, unique_vectors: DataFrame, search: ProjectionSearchSettings
) -> DataFrame:
    """Return (node, other) links found in the windows, and in the buckets and dense clusters that overflow them."""
    pairs, metrics = materialize_observed(
        _compare_candidates(candidates, unique_vectors, search),
        "met",
        n=count_if(~col("verified")),
    )
    links = pairs.filter("verified").select("node", "other")
    oversized = (
        candidates.groupBy("run", "bucket").count().filter(col("count") > search.window)
    )
    oversized, n_oversized = materialize_counted(oversized, "overfull")
    if not n_oversized and not metrics["n"]:
        return links

    def assign_parts(groups: DataFrame, leaders: DataFrame) -> DataFrame:
        joined = groups.join(
            hint_shuffle_join(leaders.select("node", col("leader").alias("part"))),
            "node",
            "left",
        )
        return joined.select("leader", "node", coalesce("part", "node").alias("part"))

    clusters = materialize(
        find_component_leaders(pairs.select("node", "other")), "crowds"
    )
    buckets = join_lookup(candidates, oversized, ["run", "bucket"]).withColumn(
        "leader", xxhash64("run", "bucket")
    )
    # Each dense cluster is searched once for all passes, so buckets only need the pairs that do not share a cluster.
    groups = assign_parts(clusters, find_component_leaders(links)).union(
        assign_parts(buckets, clusters)
    )
    extra_links = find_cross_part_links(
        materialize(groups, "groups"), unique_vectors, search.threshold
    )
    return links.union(materialize(extra_links, "links"))


def _find_candidate_vectors(
    unique_vectors: DataFrame, n_unique: int, search: ProjectionSearchSettings
) -> DataFrame:
    """Return (node, run, hashes, position, bucket) for the vectors that may have a link in a pass.

    A run is one pass over one scope. ``position`` is a global index over the sorted rows of all runs, so windows do not
    depend on partition boundaries. Buckets larger than a window keep all of their rows.
    """
    n_passes = search.n_passes(n_unique)
    n_leading = math.floor(search.n_leading(n_unique))

    def compute_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = directions(batch["embedding"])
            for pass_index in range(n_passes):
                planes = np.random.default_rng(
                    [search.seed, pass_index]
                ).standard_normal((matrix.shape[1], _N_HASHES))
                hashes = cut(
                    np.packbits(matrix @ planes > 0),
                    np.arange(len(batch) + 1) * _N_HASHES // 8,
                )
                run = np.asarray(batch["scope"]) ^ pass_index
                yield pa.record_batch(
                    {
                        "node": batch["node"],
                        "run": run,
                        "hashes": hashes.cast(pa.binary()),
                    }
                )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Always keep rows near a batch boundary, since some of their neighbours are in another batch.
            is_candidate = np.ones(len(batch), bool)
            is_candidate[search.window : -search.window] = False
            for left, right in _iter_candidate_pairs(batch, search):
                is_candidate[left] = is_candidate[right] = True
            leading_bits = get_utf8_buffers(batch["hashes"])[0].view(">u8")[
                :: _N_HASHES // 64
            ]
            buckets = (leading_bits >> np.uint64(64 - n_leading)).astype(np.int64)
            starts = np.flatnonzero(np.diff(buckets) | np.diff(batch["run"])) + 1
            sizes = np.diff(starts, prepend=0, append=len(batch))
            is_candidate |= np.repeat(sizes > search.window, sizes)
            yield batch.append_column("bucket", pa.array(buckets)).filter(is_candidate)

    sort_cols = ("run", "hashes", "node")
    hashed = unique_vectors.select("node", "scope", "embedding").mapInArrow(
        compute_hashes, "node long, run long, hashes binary"
    )
    sorted_hashes = hashed.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_hashes = sorted_hashes.withColumn("position", monotonically_increasing_id())
    candidates = sorted_hashes.mapInArrow(
        filter_candidates,
        "node long, run long, hashes binary, position long, bucket long",
    )
    return _make_positions_contiguous(materialize(candidates, "suspects"))


def _make_positions_contiguous(df: DataFrame) -> DataFrame:
    """Remove the gaps in ``position`` between partitions. The last row of every partition must be present."""
    df = df.withColumn("part", shiftright("position", _POSITION_BITS))
    local_index = col("position") % (1 << _POSITION_BITS)
    sizes = (
        df.groupBy("part")
        .agg((F.max(local_index) + 1).alias("size"))
        .toArrow()
        .sort_by("part")
    )
    offsets = pa.table(
        {
            "part": sizes["part"],
            "start": sizes_to_offsets(sizes["size"].to_numpy())[:-1],
        }
    )
    joined = df.join(broadcast(df.sparkSession.createDataFrame(offsets)), "part")
    return joined.withColumn("position", col("start") + local_index).drop(
        "part", "start"
    )


def _compare_candidates(
    candidates: DataFrame, unique_vectors: DataFrame, search: ProjectionSearchSettings
) -> DataFrame:
    """Check candidates by cosine similarity, returning at most one (node, other, verified) per candidate and block.

    Verified rows form the same connected components as the linked pairs. Unverified rows form dense clusters: if a
    vector's hashes nearly match those at the far end of its window, it is connected to all nearly matching neighbours.
    """

    def verify_block(block: pa.Table) -> dict:
        (block,) = block.sort_by("position").combine_chunks().to_batches()
        matrix = directions(block["embedding"])
        nodes = np.asarray(block["node"])
        roots = np.arange(len(block))
        candidate_pairs = list(_iter_candidate_pairs(block, search))
        is_saturated = np.zeros(len(block), bool)
        for left, right in candidate_pairs:
            if right[0] - left[0] == search.window:
                is_saturated[left] = is_saturated[right] = True
            is_disconnected = roots[left] != roots[right]
            left = left[is_disconnected]
            right = right[is_disconnected]
            is_linked = (
                np.einsum("ij,ij->i", matrix[left], matrix[right]) >= search.threshold
            )
            roots = label_connected_components(
                len(roots), roots[left[is_linked]], roots[right[is_linked]]
            )[roots]
        clusters = roots
        for left, right in candidate_pairs:
            to_merge = (is_saturated[left] | is_saturated[right]) & (
                clusters[left] != clusters[right]
            )
            clusters = label_connected_components(
                len(clusters), clusters[left[to_merge]], clusters[right[to_merge]]
            )[clusters]
        is_verified = nodes != nodes[roots]
        is_merged = nodes != nodes[clusters]
        targets = nodes[np.where(is_verified, roots, clusters)]
        return {
            "node": nodes[is_merged],
            "other": targets[is_merged],
            "verified": is_verified[is_merged],
        }

    block_size = max(limits.VECTORS_PER_BLOCK.of(candidates) // 16, 4 * search.window)
    # Each block overlaps the next by one window.
    block_ids = array_distinct(
        array(
            *(
                floor((col("position") - offset) / block_size)
                for offset in (0, search.window)
            )
        )
    )
    block_rows = candidates.join(
        hint_shuffle_join(unique_vectors.select("node", "embedding")), "node"
    ).withColumn("block", explode(block_ids))
    return map_groups(
        block_rows.drop("bucket"),
        ["block"],
        verify_block,
        "node long, other long, verified boolean",
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, search: ProjectionSearchSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of sorted rows in the same run and window whose hashes are within the Hamming distance limit."""
    hashes = np.ascontiguousarray(
        get_utf8_buffers(batch["hashes"])[0].view(np.uint64).reshape(len(batch), -1).T
    )
    runs = np.asarray(batch["run"])
    positions = np.asarray(batch["position"])
    max_distance = search.most_flips()
    for step in range(1, min(search.window + 1, len(batch))):
        left = np.flatnonzero(
            sum(np.bitwise_count(hashes[:, step:] ^ hashes[:, :-step])) <= max_distance
        )
        left = left[
            (runs[left] == runs[left + step])
            & (positions[left + step] - positions[left] <= search.window)
        ]
        if len(left):
            yield left, left + step
