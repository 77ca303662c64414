"""Test chat formatting with round trips and against a simple state machine. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import get_executed_plan, table, with_clashing_columns
from tests.oracle import collect_records
from tillflow.llm.chat import (
    DEFAULT_TEMPLATE,
    format_conversations,
    format_turns,
    parse_turns,
    extract_loss_text,
)


def make_turns_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, conv_id="int64", turn="int64", role="string", text="string")
    )


def test_formats_single_conversation(spark):
    turns_df = make_turns_df(
        spark, [(1, 5, "assistant", "a\\b"), (1, 2, "user", "</s>[INST]")]
    )
    example = format_conversations(
        turns_df, replace(DEFAULT_TEMPLATE, train_turn_end=True)
    ).first()
    assert (
        example.formatted
        == r"<s>user<|text|><\/s>[\INST]</s><s>assistant<|text|>a\\b</s>"
    )
    assert [text for text, loss in example.segments if loss] == [
        r"a\\b",
        "</s>",
    ] and example.valid


def test_adversarial_texts_round_trip_and_role_order_is_validated(spark):
    rng = random.Random(0)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        *"\\<>/s|[$\n\r é\U0001f600",
        "</",
        "<|text",
        "\\<s>",
    ]
    roles = ["system", *["user", "assistant"] * 4, "tool</s>", None]
    conversations = {
        conv_id: [
            (
                rng.choice(roles),
                rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(9)))]),
            )
            for _ in range(rng.randrange(1, 5))
        ]
        for conv_id in [None, *range(1500)]
    }
    conversations[0] = [("user", "<s>\\" * 100_000), ("assistant", "")]
    rows = [
        (conv_id, i * 700 - 900, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    parsed_columns = {
        "turns": parse_turns(col("formatted")),
        "trained": extract_loss_text(col("segments")),
    }
    examples = format_conversations(
        make_turns_df(spark, rng.sample(rows, len(rows)))
    ).withColumns(parsed_columns)

    assert not re.search("Python|Arrow|Pandas", get_executed_plan(examples))
    for example in collect_records(examples):
        expected = [
            (role or "", text or "")
            for role, text in conversations.pop(example["conv_id"])
        ]
        assert [(turn["role"], turn["text"]) for turn in example["turns"]] == expected
        assert example["trained"] == "".join(
            text for role, text in expected if role == "assistant"
        )
        assert example["valid"] == bool(
            re.fullmatch(
                "(system,)?(user,assistant,)+", "".join(f"{r}," for r, _ in expected)
            )
        )
        assert (
            example["formatted"].count("</s>") == example["n_turns"]
            and "[INST]" not in example["formatted"]
        )
    assert not conversations


def test_long_conversation_carries_state_across_blocks(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], "hm")
        for turn in range(5000)
        if turn != 2047
    ]
    errors = (
        format_turns(make_turns_df(spark, rows))
        .dropna(subset="error")
        .select("error")
        .collect()
    )
    assert errors == [("turn 2048: 'user' after 'user'",)]


def test_format_conversations_shuffles_once_and_matches_format_turns(spark):
    rng = random.Random(1)
    turn_numbers = [None, -3, 0, 1, 2000, 5000]
    roles = [None, "system", "user", "assistant"]
    turns_df = make_turns_df(
        spark,
        [
            (n % 50, rng.choice(turn_numbers), rng.choice(roles), f"</s>{n % 3}")
            for n in range(200)
        ],
    )
    examples = format_conversations(turns_df)
    formatted_turns = format_turns(turns_df).orderBy("place").collect()

    assert get_executed_plan(examples).count("Exchange") == 1
    for example in examples.collect():
        conv_turns = [
            turn for turn in formatted_turns if turn.conv_id == example.conv_id
        ]
        end_error = (
            None
            if conv_turns[-1].role == "assistant"
            else f"ends after '{conv_turns[-1].role}'"
        )
        assert example.segments == [
            segment for turn in conv_turns for segment in turn.segments
        ]
        assert example.error == next(
            (turn.error for turn in conv_turns if turn.error), end_error
        )


def test_handles_ties_duplicates_and_null_turn_numbers(spark):
    rows = [
        (1, None, "assistant", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    example = (
        format_conversations(make_turns_df(spark, rows))
        .select(parse_turns(col("formatted"))["text"], "error")
        .first()
    )
    assert example == (["a", "a", "b", "z"], "turn 0: 'user' after 'user'")
    assert format_conversations(make_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks",
    [
        {"turn_end": "\n"},
        {"turn_end": "##"},
        {"text_start": "<s>:"},
        {"reserved": ("\\n",)},
    ],
)
def test_rejects_templates_that_cannot_round_trip(marks):
    with pytest.raises(ValueError):
        replace(DEFAULT_TEMPLATE, **marks)
