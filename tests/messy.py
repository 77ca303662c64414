"""Generate a synthetic, deliberately corrupted export. Low-cardinality IDs and timestamps make collisions likely."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from tests.builders import (
    MISSING,
    RawJson,
    day_timestamp,
    make_payload,
    make_log_row,
    make_message,
    make_uuid,
)
from tillflow.topics import (
    EVENT_TOPICS,
    INVENTORY,
    ORDERS,
    PAYMENTS,
    Field,
    FieldType,
    Topic,
)

_TOPICS = [*EVENT_TOPICS, ORDERS, ORDERS, PAYMENTS, PAYMENTS, INVENTORY]
_TEXT_VALUES = {
    "user_id": [
        *(f"USR-{i}" for i in range(30)),
        *["USR-0000"] * 8,
        "usr-1",
        " USR-1",
        "",
        "USR-😀",
        "USR-ｚ",
    ],
    "product_id": [*(f"PRD-{i}" for i in range(24)), *["PRD-1"] * 10, "PRD-PRD-9", ""],
    "order_id": [*(f"ORD-{i}" for i in range(90)), *["ORD-1"] * 20, ""],
    "payment_id": [f"PAY-{i}" for i in range(150)],
    "shipment_id": [f"SHP-{i}" for i in range(70)],
    "sku": [f"SKU-{i}" for i in range(90)],
    "email": [
        *(f"u{i}@shop.example" for i in range(60)),
        " U1@Shop.Example",
        "é@x",
        "É@x",
        "nope",
        "",
    ],
    "category": ["Audio", "audio", "Garden", "Unknown", "ALL"],
    "country": ["US", "DE", "ALL"],
    "warehouse_id": ["WH-1", "WH-2"],
}
_EDGE_CASE_VALUES = {
    FieldType.TEXT: [17, True, "", " placed ", "usd", 'say "é"\n\\'],
    FieldType.INT: [
        "3",
        RawJson("1.0"),
        RawJson("1e1"),
        -2,
        0,
        1.5,
        15.9,
        2**31,
        "two",
        " 3",
        True,
        [1],
    ],
    FieldType.MONEY: [
        "12.50",
        "1500",
        -3.005,
        0.005,
        999.999,
        RawJson("1.2e3"),
        9999999999.995,
        1e10,
        "1,5",
        "",
        {"a": 1},
    ],
    FieldType.BOOLEAN: ["true", "false", "TRUE", 1],
    FieldType.DATE: ["", "2024-02-30", "1/2/2024", "2024-01-05T00:00:00Z", 20240105],
    FieldType.TIME: [
        "",
        "2024-01-05",
        "2024-01-07 23:30:00.1234567-05:30",
        "2024",
        "2024-01-05T24:00:00",
        "soon",
    ],
}
_INVALID_PAYLOADS = [
    "",
    "null",
    "17",
    "[{}]",
    '"{}"',
    "{bad",
    '{"a": 1} x',
    '{"a": NaN}',
    "{'a': 1}",
    '{"a": 1,}',
]


def _random_value(rng: random.Random, field: Field, corruption_rate: float) -> object:
    if rng.random() < corruption_rate:
        return rng.choice(
            [None, None, MISSING, MISSING, *_EDGE_CASE_VALUES[field.kind]]
        )
    typical_values = {
        FieldType.TEXT: field.choices
        or _TEXT_VALUES.get(field.name, ["Alpha", "Beta"]),
        FieldType.INT: [1, 2, 5, 15, 16, 40],
        FieldType.MONEY: [0, 10, 19.99, 50, 50, 1000, 1000.5, 2400],
        FieldType.BOOLEAN: [True, False],
        FieldType.DATE: [
            day_timestamp(day).date().isoformat() for day in (10, 45, 57, 70)
        ],
        FieldType.TIME: [
            f"{day_timestamp(day).isoformat()}+00:00"
            for day in (8, 9.5, 10, 12.25, 44, 45.5, 50)
        ],
    }
    return rng.choice(typical_values[field.kind])


def _random_fields(rng: random.Random, topic: Topic, corruption_rate: float) -> dict:
    return {
        field.name: _random_value(rng, field, corruption_rate) for field in topic.fields
    }


def _generate_log_rows(rng: random.Random) -> list[dict]:
    rows = {}
    for _ in range(1300):
        topic = rng.choice(_TOPICS)
        event_time = day_timestamp(rng.randrange(1, 58, 2))
        ingestion_time = min(
            event_time + timedelta(minutes=rng.choice([0, 30, 31, -5, 20_000])),
            day_timestamp(57.75),
        )
        payload = (
            rng.choice([*_INVALID_PAYLOADS, "{}"]) if rng.random() < 0.03 else None
        )
        event_id = make_uuid(rng.randrange(700))
        row = make_log_row(
            topic,
            event_time,
            landed=ingestion_time,
            event_id=event_id,
            payload=payload,
            **_random_fields(rng, topic, 0.1),
        )
        rows[event_id, row["ingestion_date"]] = row | (
            {"topic_name": "heartbeats"} if rng.random() < 0.01 else {}
        )
    return list(rows.values())


def _generate_messages(rng: random.Random, log: list[dict]) -> list[dict]:
    last_day_ids = [
        row["event_id"]
        for row in log
        if row["ingestion_date"] == day_timestamp(57).date()
    ]
    rows = []
    for offset in range(0, 2700, 3):
        topic = rng.choice(_TOPICS)
        arrival_time = day_timestamp(rng.choice([58, 58, 61])) + timedelta(
            minutes=rng.randrange(-40, 40, 4)
        )
        event_time = rng.choice(
            [
                arrival_time - timedelta(minutes=rng.choice([0, 30, 31, -2])),
                day_timestamp(58),
                day_timestamp(3),
            ]
        )
        event_id = rng.choice(
            [rng.choice(last_day_ids), make_uuid(rng.randrange(700, 900)).upper()]
        )
        envelope = rng.choice(
            [{}] * 20
            + [{"schema_version": 2}, {"schema_version": "1.1"}, {"event_id": "7"}]
        )
        value = (
            rng.choice([*_INVALID_PAYLOADS, None, b'{"a": "\xff"}'])
            if rng.random() < 0.05
            else MISSING
        )
        fields = {"event_id": event_id} | envelope | _random_fields(rng, topic, 0.05)
        row = make_message(
            topic, event_time, arrived=arrival_time, value=value, **fields
        )
        row |= {"partition_no": rng.randrange(2), "msg_offset": offset}
        rows.append(
            row
            | (
                {"topic": rng.choice(["dlq_events", "heartbeats"])}
                if rng.random() < 0.04
                else {}
            )
        )
    rows += rng.sample(rows, 120)
    rng.shuffle(rows)
    return rows


def _generate_dead_letters(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(200):
        topic = rng.choice(_TOPICS)
        event_id = make_uuid(rng.randrange(650, 780)).upper()
        fields = _random_fields(rng, topic, 0.04)
        corrupted_field = rng.choice(topic.fields).name
        if isinstance(fields[corrupted_field], int | float):
            fields[corrupted_field] = str(fields[corrupted_field]).lower()
        elif type(fields[corrupted_field]) is str:
            fields[corrupted_field] = f" {fields[corrupted_field].lower()}"
        payload = (
            rng.choice(_INVALID_PAYLOADS)
            if rng.random() < 0.05
            else make_payload(topic, event_id=event_id, **fields)
        )
        rows.append(
            {
                "event_id": rng.choice([event_id, None]),
                "event_timestamp": day_timestamp(rng.choice([5, 6, 57.5, 57.99, 58])),
                "source_topic": rng.choice([topic.name] * 20 + ["heartbeats"]),
                "failure_reason": rng.choice(
                    ["schema_validation:a", "schema_validation:b", "unexpected_error:a"]
                ),
                "payload": payload,
            }
        )
    return rows + rows[:20]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    log = _generate_log_rows(rng)
    audit_columns = {
        "is_active": True,
        "created_at": day_timestamp(-90),
        "updated_at": day_timestamp(43),
    }
    return {
        "events_raw": log,
        "topic_messages": _generate_messages(rng, log),
        "dead_letters": _generate_dead_letters(rng),
        "stored_users": [
            {
                "user_sk": 7**i,
                "user_id": f"USR-{3 * i}",
                "email": "old@shop.example",
                "full_name": "Old",
            }
            | audit_columns
            for i in range(14)
        ],
        "stored_products": [
            {
                "product_sk": i - 3,
                "product_id": f"PRD-{3 * i}",
                "sku": "SKU-1",
                "product_name": "Old",
            }
            | {"unit_price": Decimal(5), **audit_columns}
            for i in range(10)
        ],
        "stored_metrics": [
            {
                "metric_id": 5**i,
                "metric_name": f"metric_{i % 2}",
                "metric_value": Decimal(i),
            }
            | {
                "metric_timestamp": day_timestamp(-(i % 3)),
                "created_at": day_timestamp(0),
            }
            for i in range(15)
        ],
        "payment_reviews": [
            {
                "review_id": i,
                "payment_id": f"PAY-{rng.randrange(170)}",
                "reviewed_ts": day_timestamp(50),
            }
            | {"is_fraud": rng.choice([True, False, False, None])}
            for i in range(200)
        ],
    }
