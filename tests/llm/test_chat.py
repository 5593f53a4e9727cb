"""Test snapshot deduplication and rendering against a brute-force reference. All chat turns are synthetic."""

import random

from pyspark.sql.functions import lit

from flickfactor.llm.chat import ChatTemplate, format_conversations
from tests.support import assert_same_rows, configured, make_df, to_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(opening="[", divider=":", closing="]")


def test_drops_snapshots_that_are_prefixes_of_a_longer_conversation(spark):
    turns = [("user", "Héllo 🙂"), ("assistant", "Hi."), ("user", "Bye")]
    rows = [
        (n_turns, turn, *turns[turn])
        for n_turns in (1, 2, 3)
        for turn in range(n_turns)
    ]
    ((*metadata, text, (span,)),) = to_tuples(
        format_conversations(make_df(spark, rows, TURNS_SCHEMA))
    )
    assert metadata == [3, 0, 3, 1]
    assert text == "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
    )
    assert text[span["start"] : span["end"]] == "Hi.<|im_end|>\n"


def test_handles_nulls_ties_and_duplicate_turns(spark):
    rows = [
        *[(1, 5, "user", "b")] * 3,
        (1, 5, "assistant", None),
        (1, None, None, "a"),
        (None, 0, "user", "lost"),
        (2, 0, "user", "x" * 2_000_000),
    ]
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"key": lit("clash"), "part": lit("clash")}
    )
    expected = [
        (1, "[unknown:a][assistant:][user:b]"),
        (2, f"[user:{'x' * 2_000_000}]"),
    ]
    assert_same_rows(
        format_conversations(turns_df, MINIMAL_TEMPLATE).select("conv_id", "text"),
        expected,
    )


def test_maximal_conversations_match_brute_force(spark, either_limits, scalable_plans):
    rng = random.Random(0)
    messages = [("user", "a"), ("assistant", "a"), ("assistant", "bc")]
    conversations = [
        tuple(rng.choices(messages, k=rng.randint(1, 5))) for _ in range(200)
    ]
    long_conv = tuple(rng.choices(messages, k=400))
    conversations += [long_conv[:399], long_conv, long_conv[:7]]
    rows = [
        (n, n + 10 * turn, *message)
        for n, conv in enumerate(conversations)
        for turn, message in enumerate(conv)
    ]
    expected = [
        (
            n,
            start // 4,
            len(part),
            conversations.count(conv),
            "".join(f"[{role}:{text}]" for role, text in part),
        )
        for n, conv in enumerate(conversations)
        if conversations.index(conv) == n
        and not any(
            other != conv and other[: len(conv)] == conv for other in conversations
        )
        for start in range(0, len(conv), 4)
        for part in [conv[start : start + 4]]
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = to_tuples(
            format_conversations(
                make_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA),
                MINIMAL_TEMPLATE,
                turns_per_part=4,
            )
        )
    assert_same_rows([row[:-1] for row in actual], expected)
    for *_, text, spans in actual:
        replies = [
            turn.removeprefix("assistant:")
            for turn in text.split("[")
            if turn.startswith("assistant")
        ]
        assert [text[span["start"] : span["end"]] for span in spans] == replies
