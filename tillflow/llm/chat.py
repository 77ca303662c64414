"""Format conversations for supervised training from a declarative template, using only built-in DataFrame functions.

A finite-state machine validates the role order, with the previous role as its state. Each turn is emitted as text
segments with a loss mask flag. Control strings inside a text are escaped with a backslash, so message content can't
inject a turn and the formatted text can be parsed back losslessly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    flatten,
    floor,
    format_string,
    isnull,
    lag,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

START_STATE = "(start)"
_ESCAPE = "\\"
_TURNS_PER_BLOCK = 1_024
_TURN_ORDER = ("number", "role", "text", "turn")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    ``transitions`` maps :data:`START_STATE` and each role to the roles that may follow it, and ``final`` lists the
    roles that may end a conversation. The loss covers the text of the ``trained`` roles and, if ``train_turn_end`` is
    set, their end delimiter. ``reserved`` lists additional strings to escape, such as a tokenizer's special tokens.
    """

    turn_start: str
    text_start: str
    turn_end: str
    transitions: Mapping[str, tuple[str, ...]]
    final: tuple[str, ...]
    trained: tuple[str, ...]
    train_turn_end: bool = False
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        for left, right in product(self.controls[:3], repeat=2):
            if (
                any(left.endswith(right[:size]) for size in range(1, len(right)))
                or left != right
                and left in right
            ):
                raise ValueError(
                    f"The marks {left!r} and {right!r} overlap, so turns could not be read back."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings: the three delimiters followed by the reserved strings."""
        return self.turn_start, self.text_start, self.turn_end, *self.reserved


DEFAULT_TEMPLATE = ChatTemplate(
    turn_start="<s>",
    text_start="<|text|>",
    turn_end="</s>",
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    },
    final=("assistant",),
    trained=("assistant",),
    reserved=("[INST]", "[/INST]", "<|endoftext|>"),
)


def escape(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Insert a backslash after every backslash and after the first character of every control string."""
    control_patterns = [
        rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in template.controls
    ]
    return regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format each (``conv_id``, ``turn``, ``role``, ``text``) row into ``segments``, with any transition ``error``.

    Turns are validated in blocks, each starting from the previous block's final state, so conversations can be of any
    length. ``place`` is the sort key: turn number with nulls last, then role and text. Ties and duplicate rows are
    kept. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns
    are ignored.
    """
    block = floor(col("number") / _TURNS_PER_BLOCK).alias("block")
    turns = _fill_nulls(turns).select(
        struct("conv_id", block).alias("part"), *_TURN_ORDER
    )

    exit_states = turns.groupBy("part").agg(
        F.max(struct("number", "role"))["role"].alias("state")
    )
    entry_state = lag("state").over(
        Window.partitionBy("part.conv_id").orderBy("part.block")
    )
    entry_states = exit_states.select("part", entry_state.alias("entry")).dropna(
        subset="entry"
    )

    block_window = Window.partitionBy("part").orderBy(*_TURN_ORDER)
    state = coalesce(lag("role").over(block_window), col("entry"), lit(START_STATE))
    sort_key = struct("part.block", row_number().over(block_window).alias("step"))
    turns_with_state = turns.join(entry_states, "part", "left").withColumns(
        {"state": state, "place": sort_key}
    )

    error = _transition_error(col("state"), col("role"), col("turn"), template)
    segments = _build_segments(col("role"), col("text"), template).alias("segments")
    return turns_with_state.select(
        "part.conv_id", "place", "turn", "role", segments, error.alias("error")
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Build one training example per conversation: ``n_turns``, ``segments``, ``formatted``, ``valid`` and ``error``.

    Conversations with an invalid role order are still formatted, and ``error`` reports the first violation. Nulls, ties
    and duplicates are handled as in :func:`format_turns`. The raw texts are shuffled once, and the state machine is
    folded over each conversation's turns. Each example must fit in one row; use :func:`format_turns` for longer ones.
    """
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns")
    segments = flatten(
        transform(
            "turns", lambda turn: _build_segments(turn["role"], turn["text"], template)
        )
    )
    grouped = _fill_nulls(turns).groupBy("conv_id").agg(sorted_turns)
    return grouped.withColumns(
        {"segments": segments, "error": _first_transition_error(col("turns"), template)}
    ).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        "segments",
        array_join("segments.text", "").alias("formatted"),
        isnull("error").alias("valid"),
        "error",
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        body = substring_index(turn, template.turn_start, -1)
        role, text = (
            unescape(substring_index(body, template.text_start, side))
            for side in (1, -1)
        )
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        array_remove(split(formatted, rf"\Q{template.turn_end}\E"), ""), parse_turn
    )


def extract_loss_text(segments: Column) -> Column:
    """Concatenate and unescape the text of all segments included in the loss."""
    return unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _fill_nulls(turns: DataFrame) -> DataFrame:
    """Replace null roles and texts with empty strings, and add a ``number`` column that sorts null turns last."""
    turn_number = coalesce(col("turn").cast("bigint"), lit(2**63 - 1)).alias("number")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    return turns.select("conv_id", "turn", turn_number, role, text)


def _transition_error(
    state: Column, role: Column, turn: Column, template: ChatTemplate
) -> Column:
    """Return an error message if the transition from ``state`` to ``role`` is invalid, otherwise null."""
    map_args = [
        lit(arg)
        for source, roles in template.transitions.items()
        for arg in (source, list(roles))
    ]
    is_allowed = array_contains(try_element_at(create_map(*map_args), state), role)
    return when(
        ~is_allowed.eqNullSafe(True),
        format_string("turn %s: '%s' after '%s'", turn, role, state),
    )


def _first_transition_error(turns: Column, template: ChatTemplate) -> Column:
    """Run the state machine over sorted turns and return the first error, or null if they are valid."""

    def make_accumulator(state: Column, error: Column) -> Column:
        return struct(state.alias("state"), error.alias("error"))

    def step(acc: Column, turn: Column) -> Column:
        turn_error = _transition_error(
            acc["state"], turn["role"], turn["turn"], template
        )
        return make_accumulator(turn["role"], coalesce(acc["error"], turn_error))

    def finish(acc: Column) -> Column:
        end_error = when(
            ~acc["state"].isin(*template.final),
            format_string("ends after '%s'", acc["state"]),
        )
        return coalesce(acc["error"], end_error)

    return aggregate(
        turns,
        make_accumulator(lit(START_STATE), lit(None).cast("string")),
        step,
        finish,
    )


def _build_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    is_trained = role.isin(*template.trained)
    segments = (
        (
            concat(
                lit(template.turn_start),
                escape(role, template),
                lit(template.text_start),
            ),
            lit(False),
        ),
        (escape(text, template), is_trained),
        (lit(template.turn_end), is_trained & lit(template.train_turn_end)),
    )
    return array(
        *[
            struct(content.alias("text"), loss.alias("loss"))
            for content, loss in segments
        ]
    )
