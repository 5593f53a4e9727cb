"""Deduplicate chat logs and format them as training text.

Chat logs often save a conversation again after every reply, which would overrepresent its early turns in training. A
rolling hash over each conversation's turns identifies all of its prefixes, and an anti-join drops conversations that
are a prefix of a longer one. Deduplication uses only hashes; the text is shuffled once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    length,
    lit,
    max_by,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from flickfactor.operators.joins import HotKeys, join_lookup, hint_shuffle_join
from flickfactor.operators.ranking import with_running_total, with_row_number
from flickfactor.sources.scratch import materialize

UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, role, ``divider``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    divider: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render conversations from rows of (conv_id, turn, role, text), dropping any that is a prefix of a longer one.

    Returns (conv_id, part, n_turns, n_copies, text, trained_spans). Identical conversations are deduplicated to the
    smallest ``conv_id`` and counted in ``n_copies``. To bound row size, a conversation with more than
    ``turns_per_part`` turns is split into several rows, numbered by ``part`` from 0. Each span is the character range
    of a trained role's text and closing marker, from ``start`` (inclusive) to ``end`` (exclusive).

    Turn numbers are used only for ordering. Nulls sort first, and ties are broken by role and then by the SHA-256 of
    the text. Duplicate rows count once. A null role becomes "unknown" and a null text becomes empty. Rows with a null
    ``conv_id`` are dropped. Template markers inside the text are not escaped.
    """
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    message = struct("turn", role.alias("role"), text.alias("text"))
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id", message.alias("said"), _key(message).alias("key")
    )
    # Only turns beyond the first part need their key for the lookup join.
    overflow_key = when(col("position") > turns_per_part, col("key"))
    prefixes = materialize(
        _with_prefix_hashes(turns.drop("said")).withColumn("key", overflow_key),
        "prefixes",
    )

    def get_part_index(position_col: str) -> Column:
        return floor((col(position_col) - 1) / turns_per_part).cast("int")

    overflow_turns = prefixes.select(
        "conv_id", "key", get_part_index("position").alias("part")
    ).filter("part > 0")
    keyed_turns = transform(
        collect_set("said"),
        lambda x: struct(_key(x).alias("key"), x["text"].alias("text")),
    )
    parts = (
        join_lookup(
            turns, materialize(overflow_turns, "parts"), ["conv_id", "key"], "left"
        )
        .groupBy("conv_id", coalesce("part", lit(0)).alias("part"))
        .agg(sort_array(keyed_turns).alias("turns"))
    )
    output_parts = _find_maximal_conversations(prefixes).withColumn(
        "part", explode(sequence(lit(0), get_part_index("n_turns")))
    )
    return _render(
        parts.join(
            hint_shuffle_join(output_parts.drop("n_turns")), ["conv_id", "part"]
        ),
        template,
    )


def _key(message: Column) -> Column:
    """Build the key used to sort and deduplicate a conversation's turns, with a digest in place of the text."""
    digest = unhex(sha2(message["text"], 256))
    return struct(
        message["turn"].alias("turn"),
        message["role"].alias("role"),
        digest.alias("digest"),
    )


def _with_prefix_hashes(turn_keys: DataFrame) -> DataFrame:
    """Deduplicate (conv_id, key) rows and add ``position``, ``term`` and ``prefix`` columns.

    ``term`` is a 96-bit hash of a turn and its position, and ``prefix`` is the running sum of the terms. Most
    conversations need a single window. Those too long for one task get the same values, computed in slices.
    """
    hash_cols = ("position", "key.role", "key.digest")
    turn_hash = xxhash64(*hash_cols).cast("decimal(19)") * (1 << 32) + F.hash(
        *hash_cols
    )
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hot_keys = HotKeys(turn_keys, ["conv_id"])
    regular_turns, hot_turns = hot_keys.separate(turn_keys)
    numbered = (
        regular_turns.repartition("conv_id")
        .distinct()
        .withColumn("position", count("*").over(running_window))
    )
    prefixes = numbered.withColumn("prefix", F.sum(turn_hash).over(running_window))
    if hot_keys.count:
        numbered = materialize(
            with_row_number(
                materialize(hot_turns.distinct(), "turns"), ["conv_id"], ["key"]
            ),
            "turns",
        )
        prefixes = prefixes.unionByName(
            with_running_total(numbered, ["conv_id"], ["position"], turn_hash, "prefix")
        )
    return prefixes.withColumn("term", turn_hash)


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return (conv_id, n_turns, n_copies) for each distinct conversation that is not a prefix of a longer one."""
    conversations = (
        prefixes.groupBy("conv_id")
        .agg(max_by("prefix", "position").alias("prefix"), count("*").alias("n_turns"))
        .groupBy("prefix")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.max("n_turns").alias("n_turns"),
            count("*").alias("n_copies"),
        )
    )
    proper_prefixes = (
        prefixes.filter("position > 1")
        .select((col("prefix") - col("term")).alias("prefix"))
        .distinct()
    )
    return conversations.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.opening), turn["key"]["role"], lit(template.divider))

    def render_turn(turn: Column) -> Column:
        return concat(render_header(turn), turn["text"], lit(template.closing))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + length(render_turn(turn))
        span = struct(
            (acc["end"] + length(render_header(turn))).alias("start"), end.alias("end")
        )
        is_trained = turn["key"]["role"] == template.trained_role
        spans = when(is_trained, array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    initial_state = struct(lit(0), array()).cast(
        "struct<end: int, spans: array<struct<start: int, end: int>>>"
    )
    return parts.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        "n_copies",
        array_join(transform("turns", render_turn), "").alias("text"),
        aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )
