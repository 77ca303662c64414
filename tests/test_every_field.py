"""Test every declared field with every kind of value against a pure Python reference implementation."""

from __future__ import annotations

import json
import random
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.builders import (
    MISSING,
    RawJson,
    make_payload,
    make_log_df,
    make_log_row,
    make_message,
    make_message_df,
    make_uuid,
)
from tests.oracle import collect_records
from tillflow.operators import staging, validation
from tillflow.topics import EVENT_TOPICS, ORDERS, Field, FieldType

# Synthetic JSON values, most of which are invalid for most fields.
INPUT_VALUES = [
    MISSING,
    *map(
        RawJson,
        'null true false [] [1] {} {"a":"b"} 0 1 7 -1 2.5 -0.001 2147483648 10000000000'.split(),
    ),
    *(
        RawJson(json.dumps(text))
        for text in [
            "",
            " ",
            "7",
            "-2.345",
            "1e1",
            "07",
            "true",
            "True",
            "null",
            "[1]",
            'é"\n',
        ]
    ),
    *map(
        RawJson,
        "1.10 1e2 -0 12345678901234567.1 1e-400 -1e-400 1e400 2500E-2 0.0e-99999".split(),
    ),
    *map(
        RawJson, '1.00000000000000000001e0 1.00499999999999999999e0 "1e-10000"'.split()
    ),
    RawJson("1.004" + "9" * 50),
    *(
        RawJson(json.dumps(text))
        for text in ["USD", "usd", "PLACED", "CARD", "PENDING", make_uuid(1).upper()]
    ),
    *(
        RawJson(json.dumps(text))
        for text in [
            "2024-02-29",
            "2024-02-30",
            "2024-02-29 23:00:00.1234567-01:30",
            "2024",
        ]
    ),
]
INVALID = object()


def parse_input(raw_value):
    return (
        None
        if raw_value is MISSING
        else json.loads(raw_value, parse_float=Decimal, parse_int=Decimal)
    )


def is_whole(number: Decimal) -> bool:
    return number == number.to_integral_value()


def expected_staged_value(field: Field, raw_value):
    """Return the value staging should produce, or INVALID if the input cannot be cast."""
    value = parse_input(raw_value)
    if value is None or (value == "" and field.may_be_empty):
        return field.default
    text = value if isinstance(value, str) else raw_value
    is_number = re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", text)
    try:
        match field.kind:
            case FieldType.TEXT:
                return text
            case FieldType.BOOLEAN if text in ("true", "false"):
                return text == "true"
            case FieldType.INT if (
                is_number and is_whole(Decimal(text)) and abs(Decimal(text)) < 2**31
            ):
                return int(Decimal(text))
            case FieldType.MONEY if is_number and abs(Decimal(text)) < Decimal(
                "9999999999.995"
            ):
                return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            case FieldType.UUID if text.lower() == make_uuid(1):
                return text.lower()
            case FieldType.DATE:
                return date.fromisoformat(text)
            case FieldType.TIME:
                timestamp = datetime.fromisoformat(text)
                return (
                    timestamp.astimezone(UTC).replace(tzinfo=None)
                    if timestamp.tzinfo
                    else timestamp
                )
    except ValueError:
        pass
    return INVALID


def expected_violation(field: Field, raw_value) -> str | None:
    """Return the validation rule the value violates, or None if it is valid."""
    value = parse_input(raw_value)
    if raw_value is MISSING:
        return "required" if field.required else None
    if value is None:
        return None if field.nullable else "type"
    expected_type = {
        FieldType.INT: Decimal,
        FieldType.MONEY: Decimal,
        FieldType.BOOLEAN: bool,
    }.get(field.kind, str)
    if not isinstance(value, expected_type) or (
        field.kind is FieldType.INT and not is_whole(value)
    ):
        return "type"
    if field.choices and value not in field.choices:
        return "enum"
    if field.minimum is not None and value < field.minimum:
        return "minimum"
    return "format" if expected_staged_value(field, raw_value) is INVALID else None


def test_validation_matches_reference(spark):
    cases = [
        (topic, field, raw_value)
        for topic in EVENT_TOPICS
        for field in topic.declared_fields
        for raw_value in INPUT_VALUES
    ]
    messages = [
        make_message(topic, value=make_payload(topic, **{field.name: raw_value}))
        for topic, field, raw_value in cases
    ]
    violations_by_offset = dict(
        validation.validate(make_message_df(spark, messages))
        .select("msg_offset", "violations")
        .collect()
    )
    for (_, field, raw_value), message in zip(cases, messages):
        rule = expected_violation(field, raw_value)
        assert violations_by_offset[message["msg_offset"]] == (
            f"{field.name}:{rule}" if rule else ""
        ), (field.name, raw_value)


@pytest.mark.parametrize("topic", EVENT_TOPICS, ids=lambda topic: topic.entity)
def test_staging_matches_reference(spark, topic):
    cases = [(field, raw_value) for field in topic.fields for raw_value in INPUT_VALUES]
    rows = [
        make_log_row(topic, **{field.name: raw_value}) for field, raw_value in cases
    ]
    staged_by_event_id = {
        row["event_id"]: row
        for row in collect_records(
            staging.parse_payloads(make_log_df(spark, rows), topic)
        )
    }
    for (field, raw_value), row in zip(cases, rows):
        staged_row = staged_by_event_id[row["event_id"]]
        expected = expected_staged_value(field, raw_value)
        if expected is INVALID:
            assert staged_row["bad_fields"] == field.name, (field.name, raw_value)
        else:
            assert (staged_row["bad_fields"], staged_row[field.name]) == (
                "",
                expected,
            ), (field.name, raw_value)


def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark):
    # Synthetic payloads built from random bytes near UTF-8 range boundaries.
    rng = random.Random(2)
    boundary_bytes = b"a\x00\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\x90\xff"
    values = [
        b"{" + bytes(rng.choices(boundary_bytes, k=rng.randrange(1, 6)))
        for _ in range(3000)
    ]
    messages = [make_message(ORDERS, value=value) for value in values]
    dead_letters_df = validation.dead_letters(
        validation.validate(make_message_df(spark, messages))
    )
    dead_letters_by_offset = {
        row["msg_offset"]: row for row in collect_records(dead_letters_df)
    }
    for value, message in zip(values, messages):
        dead_letter = dead_letters_by_offset[message["msg_offset"]]
        text = value.decode(errors="replace")
        assert json.loads(dead_letter["payload"]) == {"raw": text}, value
        assert (
            dead_letter["failure_reason"]
            == f"unexpected_error:$:{'json' if text.encode() == value else 'utf8'}"
        ), value
