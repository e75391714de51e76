"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tallymill.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    render_training_text,
    parse_turns,
)
from tallymill.sources.tables import literal_table
from tests.support import collect_by_key, get_physical_plan, collect_sorted_rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def create_turns_df(spark, rows):
    return literal_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def make_conversation(conv_id, role_codes):
    return [
        (conv_id, turn, ROLES[code], f"text {turn}")
        for turn, code in enumerate(role_codes)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_segments_follow_the_template(spark):
    template = ChatTemplate("[T]", "[/T]", other_controls=(), loss_on_turn_end=True)
    rows = [(1, 1, "assistant", "a [/T] \\n"), (1, 0, "user", "Hi")]
    formatted_df = format_conversations(
        create_turns_df(spark, rows).withColumn("part", lit("x")), template
    )
    assert [tuple(segment) for segment in formatted_df.first().segments] == [
        *(("[T]user\n", False), ("Hi", False), ("[/T]", False), ("\n", False)),
        *(
            ("[T]assistant\n", False),
            ("a [\\/T] \\n", True),
            ("[/T]", True),
            ("\n", False),
        ),
    ]
    assert not any(
        keyword in get_physical_plan(formatted_df)
        for keyword in ("Python", "Pandas", "InArrow")
    )


def test_state_machine_validates_turn_order_across_parts(spark):
    role_sequences = [
        "suaua",
        "uatta",
        "su",
        "a",
        "uuu",
        "uas",
        "u?",
        "ua" * 300,
        "ua" * 128 + "au" * 200,
    ]
    rows = [
        row
        for conv_id, role_codes in enumerate(role_sequences)
        for row in make_conversation(conv_id, role_codes)
    ]
    formatted_df = format_conversations(create_turns_df(spark, rows[::-1]))
    assert collect_sorted_rows(formatted_df.drop("segments")) == [
        (0, 0, 1, True, "answered", None),
        (1, 0, 1, True, "answered", None),
        (2, 0, 1, True, "asked", None),
        (3, 0, 1, False, "broken", 0),
        (4, 0, 1, False, "broken", 1),
        (5, 0, 1, False, "broken", 2),
        (6, 0, 1, False, "broken", 1),
        *((7, part, 3, True, "answered", None) for part in range(3)),
        *(
            (8, part, 3, False, "broken", turn)
            for part, turn in enumerate([None, 256, None])
        ),
    ]


def test_escaping_prevents_control_token_injection(spark):
    fragments = [
        "",
        "<",
        "\\",
        "|im_end|>",
        "<|im_start|>",
        "<\\|endoftext|>",
        "\n",
        "$1😀",
    ]
    texts = ["".join(combination) for combination in product(fragments, repeat=3)]
    formatted_df = format_conversations(
        create_turns_df(spark, [(n, 0, t, t) for n, t in enumerate(texts)])
    )
    text = render_training_text(col("segments"))
    for conv_id, rendered, parsed_turns in formatted_df.select(
        "conv_id", text, parse_turns(text)
    ).collect():
        assert [rendered.count(token) for token in ChatTemplate().controls] == [1, 1, 0]
        assert [tuple(turn) for turn in parsed_turns] == [
            (texts[conv_id], texts[conv_id])
        ]


def test_digests_handle_long_and_malformed_conversations(spark):
    long_rows = [*make_conversation(1, "ua" * 400), (1, 800, "user", "é" * 500_000)]
    malformed_rows = [
        (None, -5, None, "negative turn"),
        (None, 0, "assistant", "twice 😀"),
        (None, 0, "assistant", "twice 😀"),
        (None, 0, "user", None),
        (None, None, "assistant", "no turn <|im_end|>"),
    ]
    formatted_df = format_conversations(
        create_turns_df(spark, [*malformed_rows, *long_rows][::-1])
    )
    digests = collect_by_key(compute_conversation_digests(formatted_df), "conv_id")
    for rows in (long_rows, malformed_rows):
        actual = digests[rows[0][0]]
        loss_text = "".join(text for _, _, role, text in rows if role == "assistant")
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows
        )
        assert actual[1:5] == (
            len(rows),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
        assert actual.valid == (rows is long_rows)


def test_empty_table(spark):
    assert (
        compute_conversation_digests(
            format_conversations(create_turns_df(spark, []))
        ).collect()
        == []
    )


def test_rejects_overlapping_control_tokens():
    with pytest.raises(ValueError, match="unambiguously"):
        ChatTemplate(turn_start="###")
