"""Near-duplicate detection with SimHash (Charikar, 2002): texts that share most shingles differ in few bits."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, struct, xxhash64

from flickfactor.llm.groups import assign_component_ids
from flickfactor.llm.texts import hash_strings, list_array, make_text_udf, split_words
from flickfactor.llm.vantage_trees import find_spanning_links
from flickfactor.operators.joins import join_lookup
from flickfactor.sources.scratch import materialize, materialize_counted

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def compute_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams joined by spaces, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle. A null text, or one without words, has fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_batch_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates, returning (doc_id, fingerprint, component_id) for each row of ``docs``.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, with no false negatives. ``component_id`` is
    the smallest ``doc_id`` in the connected component, and is null only if all its ids are. Fingerprints are
    deduplicated before the search.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", compute_fingerprint("text", shingle_words).alias("fingerprint")
        ),
        "simhash",
    )
    return _with_components(fingerprints, "doc_id", max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`near_duplicates` group, preserving all columns.

    Null ids sort first. Rows that share an id are distinguished by text, and rows equal in both are deduplicated.
    """
    row_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")
    fingerprints = materialize(
        docs.select(
            row_key, compute_fingerprint("text", shingle_words).alias("fingerprint")
        ),
        "simhash",
    )
    key_stats = (
        _with_components(fingerprints, "identity", max_distance)
        .groupBy("identity")
        .agg(
            bool_and(col("identity") == col("component_id")).alias("is_first"),
            F.count("*").alias("n_rows"),
        )
    )
    # Most rows are retained, so only the duplicate keys go into the lookup table.
    duplicate_keys = materialize(
        key_stats.filter("NOT is_first OR n_rows > 1").drop("n_rows"), "duplicates"
    )
    keyed_docs = docs.select(row_key, struct("*").alias("row"))
    deduplicated = join_lookup(
        keyed_docs,
        duplicate_keys.select("identity"),
        "identity",
        "left_anti",
        keys_in=fingerprints,
    )
    if not (repeated_keys := duplicate_keys.filter("is_first")).isEmpty():
        exact_duplicates = join_lookup(
            keyed_docs, repeated_keys, "identity", "left_semi", keys_in=fingerprints
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def _with_components(
    fingerprints: DataFrame, id_column: str, max_distance: int
) -> DataFrame:
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(id_column).alias("first_id"), F.count("*").alias("copies")
    )
    distinct, n_distinct = materialize_counted(distinct, "fingerprints")
    nodes = distinct.withColumn("node", col("fingerprint"))
    components = assign_component_ids(
        nodes, find_spanning_links(distinct, n_distinct, max_distance)
    )
    # Most documents are singletons and can be left out of the lookup table.
    component_lookup = (
        join_lookup(nodes, components, "node", "left")
        .filter("copies > 1 OR leader IS NOT NULL")
        .select(
            "fingerprint", coalesce("component_id", "first_id").alias("component_id")
        )
    )
    joined = join_lookup(
        fingerprints, materialize(component_lookup, "grouped"), "fingerprint", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", id_column))


def _compute_batch_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, text_indices = split_words(pc.ascii_lower(texts))
    space = pa.scalar(" ", words.type)
    n_words = np.bincount(text_indices, minlength=len(texts))
    n_shingles = max(len(words) - shingle_words + 1, 0)
    shingles = pc.binary_join_element_wise(
        *(words[offset : offset + n_shingles] for offset in range(shingle_words)), space
    )
    valid_indices = np.flatnonzero(
        text_indices[:n_shingles] == text_indices[shingle_words - 1 :]
    )
    short_indices = np.flatnonzero((n_words > 0) & (n_words < shingle_words))
    short_shingles = pc.binary_join(
        list_array(words, n_words).take(short_indices), space
    )
    hashes = np.concatenate(
        [
            hash_strings(shingles, HASH_SEED)[valid_indices],
            hash_strings(short_shingles, HASH_SEED),
        ]
    )
    return pa.array(
        _majority_bits(
            hashes,
            np.concatenate([text_indices[valid_indices], short_indices]),
            len(texts),
        )
    )


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the bitwise majority of each text's hashes. Counting byte values first takes 8 passes instead of 64."""
    thresholds = np.bincount(text_indices, minlength=n_texts)[:, None] / 2
    bin_offsets = text_indices * 256
    byte_columns = hashes.view(np.uint8).reshape(-1, 8).T
    counts = (
        np.bincount(bin_offsets + values, minlength=n_texts * 256).reshape(-1, 256)
        for values in byte_columns
    )
    return (
        np.hstack(
            [
                np.packbits(count @ _BITS_OF_BYTE > thresholds, axis=1)
                for count in counts
            ]
        )
        .view(np.int64)
        .ravel()
    )
