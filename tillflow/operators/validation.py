"""Decode topic messages, validate them against their topic's schema and convert rejected ones to dead letters.

These functions are stateless and never raise on bad input, so they work in both batch and streaming jobs.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Sequence
from datetime import timedelta
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    regexp_substr,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from tillflow.functions.documents import (
    Steps,
    apply_steps,
    field_text,
    has_type,
    is_json,
    is_unambiguous_string,
    parse_fields,
    variant_to_text,
)
from tillflow.functions.measures import LATE_AFTER, exceeds, micros_between
from tillflow.functions.values import as_kind, is_below, is_whole
from tillflow.operators.constraints import explode_violations
from tillflow.operators.relational import select_with_pushdown_barrier
from tillflow.topics import ENVELOPE_FIELDS, EVENT_TOPICS, Field, FieldType, Topic

POSITION_COLUMNS = ("topic", "partition_no", "msg_offset")
ARRIVAL_TYPE = "struct<arrival_ts: timestamp, topic: string, partition_no: int, msg_offset: bigint>"

# Violations of these rules are producer schema errors; all other failures are classified as unexpected.
SCHEMA_RULES = ("object", "required", "type", "enum", "minimum")
SCHEMA_FAILURE = "schema_validation"
OTHER_FAILURE = "unexpected_error"

# Fields whose JSON type can rarely be inferred from their text alone: numbers, booleans and optional fields.
_VARIANT_FIELDS = {
    field.name
    for topic in EVENT_TOPICS
    for field in topic.declared_fields
    if field.kind.json_type != "string" or not (field.required or field.nullable)
}


def arrival_position() -> Column:
    """Return a message's arrival-order sort key. Only duplicate deliveries of the same message share a value."""
    return struct("arrival_ts", *POSITION_COLUMNS)


@cache
def _build_decoding_steps(names: tuple[str, ...]) -> Steps:
    raw_text = col("msg_value").cast("string")
    is_utf8 = col("is_utf8")
    message = col("msg_text")
    variant_names = [name for name in names if name in _VARIANT_FIELDS]
    parse_error = when(is_json(message), "object").otherwise("json")
    return [
        {"is_utf8": is_valid_utf8(raw_text)},
        {"msg_text": when(is_utf8, raw_text).otherwise(make_valid_utf8(raw_text))},
        *parse_fields(
            message,
            as_text=[name for name in names if name not in variant_names],
            as_variant=variant_names,
        ),
        {"decode_error": when(~is_utf8, "utf8").when(isnull("document"), parse_error)},
    ]


def decode(messages_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse the named fields of each message into ``document``, where numbers and booleans are variants.

    ``msg_text`` is the full value with invalid bytes replaced. ``decode_error`` is null for a JSON object, ``utf8``
    for invalid bytes, ``json`` for a missing or malformed value and ``object`` for JSON of another type.
    """
    return apply_steps(messages_df, _build_decoding_steps(tuple(names)))


def _passes_fast_check(field: Field) -> Column:
    """Build a cheap check that rejects every invalid value and accepts nearly every valid one."""
    name = field.name
    text = field_text(field.name)
    is_valid = text.isin(*field.choices) if field.choices else col(name).isNotNull()
    if field.may_be_empty:
        is_valid |= text == ""
    if field.minimum is not None:
        is_valid &= ~is_below(text, field.minimum)
    if name in _VARIANT_FIELDS:
        value = col("document")[name]
        is_valid &= has_type(value, field.kind.json_type)
        return is_valid if field.required else value.isNull() | is_valid
    if field.kind is FieldType.TEXT and not field.choices:
        is_valid = is_unambiguous_string(text)
    return is_valid if field.required else text.isNull() | is_valid


def _first_violation(field: Field) -> Column:
    """Return ``<field>:<rule>`` for the first rule that the field violates, or null if it is valid."""
    name = field.name
    text = field_text(field.name)
    value = try_variant_get("suspect", f"$.{name}", "variant")
    violation = when(value.isNull(), f"{name}:required" if field.required else None)
    if field.nullable:
        violation = violation.when(text.isNull(), None)
    violation = violation.when(~has_type(value, field.kind.json_type), f"{name}:type")
    if field.kind is FieldType.INT:
        violation = violation.when(~is_whole(text), f"{name}:type")
    if field.choices:
        violation = violation.when(~text.isin(*field.choices), f"{name}:enum")
    if field.minimum is not None:
        violation = violation.when(is_below(text, field.minimum), f"{name}:minimum")
    if field.may_be_empty:
        violation = violation.when(text == "", None)
    return (
        violation
        if field.kind is FieldType.TEXT
        else violation.when(col(name).isNull(), f"{name}:format")
    )


@cache
def _build_validation_steps(topics: tuple[Topic, ...]) -> Steps:
    """Build steps that cast all fields, then fully parse and validate only the messages that fail the fast check."""
    topics_by_field = defaultdict(list)
    for topic in topics:
        for field in topic.declared_fields:
            topics_by_field[field].append(topic.name)

    def fast_check_all(fields: Sequence[Field]) -> Column:
        return reduce(operator.and_, map(_passes_fast_check, fields))

    fields_valid = coalesce(
        *[
            when(col("topic") == topic.name, fast_check_all(topic.fields))
            for topic in topics
        ]
    )
    skip_full_check = isnotnull("decode_error") | (
        fast_check_all(ENVELOPE_FIELDS) & fields_valid
    )
    errors = [
        when(col("topic").isin(*names), _first_violation(field))
        for field, names in topics_by_field.items()
    ]
    decode_error = concat(lit("$:"), "decode_error")
    return [
        {
            field.name: as_kind(field_text(field.name), field.kind)
            for field in topics_by_field
        },
        {"in_doubt": ~skip_full_check.eqNullSafe(True)},
        {"suspect": when(col("in_doubt"), try_parse_json("msg_text"))},
        {
            "violations": coalesce(
                decode_error, when(col("in_doubt"), concat_ws(",", *errors)), lit("")
            )
        },
    ]


def validate(
    messages_df: DataFrame,
    topics: Sequence[Topic] = EVENT_TOPICS,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Validate the given topics' messages and extract their envelope and any extra ``fields`` as typed columns.

    ``violations`` is a comma-separated list of ``<field>:<rule>`` pairs; it is empty for an accepted message.
    """
    field_names = sorted(
        {field.name for topic in topics for field in topic.declared_fields}
    )
    subscribed_df = messages_df.filter(
        col("topic").isin(*[topic.name for topic in topics])
    )
    validated_df = apply_steps(
        decode(subscribed_df, field_names), _build_validation_steps(tuple(topics))
    )
    passthrough = [
        name for name in messages_df.columns if name not in ("msg_key", "msg_value")
    ]
    outputs = ["violations", "event_id", "event_timestamp", "schema_version", *fields]
    return select_with_pushdown_barrier(
        validated_df, [*passthrough, "msg_text"], outputs
    )


def is_accepted() -> Column:
    """Return whether a validated message has no violations."""
    return col("violations") == ""


def accepted_events(
    messages_df: DataFrame, topics: Sequence[Topic], fields: Sequence[str]
) -> DataFrame:
    """Return the valid messages with their topic, ``arrival``, ``event_timestamp`` and the named fields."""
    accepted_df = validate(messages_df, topics, fields).filter(is_accepted())
    return accepted_df.select(
        "topic", arrival_position().alias("arrival"), "event_timestamp", *fields
    )


def violation_rows(validated_df: DataFrame) -> DataFrame:
    """Return one row per message and invalid field, deduplicating redeliveries."""
    return explode_violations(validated_df, "field_name", *POSITION_COLUMNS).distinct()


def arrival_delays(
    validated_df: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Compute the arrival delay of each accepted delivery. Late events are flagged, not dropped."""
    delay = micros_between("event_timestamp", "arrival_ts")
    return validated_df.filter(is_accepted()).select(
        *POSITION_COLUMNS,
        "event_id",
        "event_timestamp",
        "arrival_ts",
        delay.alias("delay_micros"),
        exceeds(delay, late_after).alias("is_late"),
    )


def dead_letters(validated_df: DataFrame) -> DataFrame:
    """Wrap each rejected delivery in a dead-letter envelope with its source position and failure reason.

    A payload that violates its schema is preserved as sent, so that it can be repaired and replayed. Any other
    payload is stored as text under ``raw``.
    """
    schema_violation = regexp_substr(
        "violations", lit(f"[^,]+:({'|'.join(SCHEMA_RULES)})")
    )
    violates_schema = schema_violation.isNotNull()
    failure_class = when(violates_schema, SCHEMA_FAILURE).otherwise(OTHER_FAILURE)
    cause = coalesce(schema_violation, substring_index("violations", ",", 1))
    raw_event_id = try_variant_get(try_parse_json("msg_text"), "$.event_id", "variant")
    raw_payload = to_json(
        struct(col("msg_text").alias("raw")), {"ignoreNullFields": "false"}
    )
    return validated_df.filter(~is_accepted()).select(
        col("topic").alias("source_topic"),
        "partition_no",
        "msg_offset",
        when(
            violates_schema & has_type(raw_event_id, "string"),
            variant_to_text(raw_event_id),
        ).alias("event_id"),
        col("arrival_ts").alias("event_timestamp"),
        failure_class.alias("failure_class"),
        concat_ws(":", failure_class, cause).alias("failure_reason"),
        when(violates_schema, col("msg_text")).otherwise(raw_payload).alias("payload"),
    )
