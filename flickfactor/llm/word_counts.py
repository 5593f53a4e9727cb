"""A corpus-level word unigram model with add-one smoothing, used as the baseline for other language models.

A text is tokenized into its ASCII-lowercased words followed by one end token. The vocabulary grows with the corpus, so
only the most frequent words, up to a fixed size, are broadcast. They cover most tokens in any text. The remaining words
are looked up with a join, so every count is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)

from flickfactor import limits
from flickfactor.llm.texts import (
    Words,
    list_array,
    make_text_udf,
    struct_array,
    sanitize_text,
    expand_struct,
)
from flickfactor.operators.frames import bigint_lit
from flickfactor.operators.joins import HotKeys
from flickfactor.sources.scratch import materialize, materialize_observed

_CHUNK_BYTES = 8 << 20
_BYTES_PER_ENTRY = 12


@dataclass(frozen=True)
class WordCounts:
    """A (word, n) frequency table with its vocabulary size, total word count and text count (one end token each)."""

    table: DataFrame
    n_distinct_words: int
    n_words: int
    n_texts: int

    @classmethod
    def of(cls, docs: DataFrame) -> "WordCounts":
        """Count the words in the ``text`` column. Null text is treated as empty, and rows are not deduplicated."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = pc.ascii_split_whitespace(pc.ascii_lower(batch[0])).flatten()
                yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])

        counts = docs.select(sanitize_text("text")).mapInArrow(
            count_words, "word string, n bigint"
        )
        counts = (
            counts.filter(col("word") != "").groupBy("word").agg(F.sum("n").alias("n"))
        )
        table, totals = materialize_observed(
            counts, "words", distinct=count("*"), words=F.sum("n")
        )
        return cls(table, totals["distinct"], totals["words"] or 0, docs.count())

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

        ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens, where c is a token's count, N the number of
        training tokens and V the vocabulary size. A token is known if c > 0. A null text has only the end token.
        """
        frequent_words, rare_words = self._split_by_frequency()
        broadcast = docs.sparkSession.sparkContext.broadcast(frequent_words)

        def compute_word_stats(texts: pa.Array) -> pa.Array:
            words = Words.of(pc.ascii_lower(texts))
            counts = (
                broadcast.value["n"]
                .take(pc.index_in(words.distinct, broadcast.value["word"]))
                .fill_null(0)
                .to_numpy()
            )
            is_rare = (counts == 0)[words.codes]
            n_rare = np.bincount(words.owners[is_rare], minlength=len(texts))
            return struct_array(
                n_words=np.bincount(words.owners, minlength=len(texts)),
                logs=np.bincount(
                    words.owners, np.log10(counts + 1)[words.codes], len(texts)
                ).astype(np.float64),
                rare=list_array(words.distinct.take(words.codes[is_rare]), n_rare),
            )

        stats_udf = make_text_udf(
            compute_word_stats,
            "n_words bigint, logs double, rare array<string>",
            _CHUNK_BYTES,
        )
        rows = docs.withColumn("text", stats_udf("text")).select(
            struct("*").alias("row")
        )
        rows = materialize(
            rows.withColumn("number", monotonically_increasing_id()), "tallies"
        )
        unresolved = rows.select("number", explode("row.text.rare").alias("word"))
        # A word that is rare in the training corpus may still be a hot key in the texts being scored.
        rare_stats = (
            HotKeys(unresolved, ["word"])
            .join(unresolved, rare_words)
            .groupBy("number")
            .agg(
                count("*").alias("n_found"),
                F.sum(log10(col("n") + 1)).alias("found_logs"),
            )
        )
        compact_row = col("row").withField("text.rare", size("row.text.rare"))
        rows = (
            rows.withColumn("row", compact_row)
            .join(rare_stats, "number", "left")
            .fillna(0, ["n_found", "found_logs"])
        )

        has_end_token = int(self.n_texts > 0)
        stats = col("row.text")
        n_train = self.n_words + self.n_texts
        log_denominator = math.log10(
            n_train + self.n_distinct_words + has_end_token + 1
        )
        log_count_sum = stats["logs"] + col("found_logs") + math.log10(self.n_texts + 1)
        scores = struct(
            (stats["n_words"] + 1).alias("n_tokens"),
            (stats["n_words"] - stats["rare"] + col("n_found") + has_end_token).alias(
                "n_known"
            ),
            bigint_lit(n_train).alias("train_tokens"),
            (log_count_sum - (stats["n_words"] + 1) * log_denominator).alias(
                "base_score"
            ),
        )
        scored = rows.select(col("row").withField("text", scores).alias("row")).select(
            "row.*"
        )
        return expand_struct(scored, col("text")).drop("text")

    def _split_by_frequency(self) -> tuple[pa.Table, DataFrame]:
        """Split the vocabulary into frequent words to broadcast and rare words to join.

        The frequent words are capped at a quarter of the broadcast limit because tasks also build an index on them.
        """
        bucket = floor(4 * log2("n"))
        size_bytes = F.sum(octet_length("word") + _BYTES_PER_ENTRY)
        buckets = (
            self.table.groupBy(bucket.alias("band"))
            .agg(size_bytes)
            .toArrow()
            .sort_by([("band", "descending")])
        )
        overflow = buckets[0].to_numpy()[
            np.cumsum(buckets[1].to_numpy())
            > limits.MAX_BROADCAST_BYTES.of(self.table) // 4
        ]
        is_frequent = bucket > int(overflow.max(initial=-1))
        return self.table.filter(
            is_frequent
        ).toArrow().combine_chunks(), self.table.filter(~is_frequent)
