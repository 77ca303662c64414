"""Test data builders for events, log rows, messages and full exports. All people, ids and amounts are synthetic."""

from __future__ import annotations

import itertools
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillflow.topics import (
    INVENTORY,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPPING,
    USERS,
    Topic,
)

MISSING = object()

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_MONEY = pa.decimal128(12, 2)
_AUDIT_TIMESTAMPS = {"created_at": _TIME, "updated_at": _TIME}
ARROW_SCHEMAS = {
    "events_raw": dict.fromkeys(
        ["event_id", "topic_name", "payload", "schema_version", "source_service"], _TEXT
    )
    | {
        "event_timestamp": _TIME,
        "ingestion_date": pa.date32(),
        "ingestion_ts": _TIME,
        **_AUDIT_TIMESTAMPS,
    },
    "topic_messages": {
        "msg_offset": pa.int64(),
        "topic": _TEXT,
        "partition_no": pa.int32(),
    }
    | {"msg_key": pa.binary(), "msg_value": pa.binary(), "arrival_ts": _TIME},
    "dead_letters": dict.fromkeys(
        ["event_id", "source_topic", "failure_reason", "payload"], _TEXT
    )
    | {"event_timestamp": _TIME},
    "stored_users": dict.fromkeys(
        ["user_id", "email", "full_name", "city", "country"], _TEXT
    )
    | {
        "user_sk": pa.int64(),
        "signup_ts": _TIME,
        "is_active": pa.bool_(),
        **_AUDIT_TIMESTAMPS,
    },
    "stored_products": dict.fromkeys(
        ["product_id", "sku", "product_name", "category"], _TEXT
    )
    | {
        "product_sk": pa.int64(),
        "unit_price": _MONEY,
        "is_active": pa.bool_(),
        **_AUDIT_TIMESTAMPS,
    },
    "stored_metrics": {
        "metric_id": pa.int64(),
        "metric_name": _TEXT,
        "metric_value": pa.decimal128(18, 2),
    }
    | {"metric_timestamp": _TIME, "created_at": _TIME},
    "payment_reviews": {
        "review_id": pa.int64(),
        "payment_id": _TEXT,
        "is_fraud": pa.bool_(),
        "reviewed_ts": _TIME,
    },
}

_VALID_VALUES = {
    ORDERS: ("ORD-1", "USR-1", "PRD-1", 1, 50, 50, "USD", "PLACED"),
    PAYMENTS: ("PAY-1", "ORD-1", "USR-1", 50, "USD", "CARD", "SUCCESS"),
    USERS: (
        "USR-1",
        "one@shop.example",
        "Test Person",
        "Testville",
        "US",
        "2023-06-01T00:00:00Z",
        True,
    ),
    PRODUCTS: ("PRD-1", "SKU-1", "Lamp", "Lighting", 50, True),
    SHIPPING: (
        "SHP-1",
        "ORD-1",
        "Testpost",
        "SHIPPED",
        "2024-01-09",
        "2024-01-02T00:00:00Z",
        None,
    ),
    INVENTORY: ("PRD-1", "SKU-1", "WH-1", 40, 20),
}
_id_counter = itertools.count(1_000_000)


class RawJson(str):
    """A JSON fragment inserted into a payload verbatim, such as ``1e1``."""


def day_timestamp(day: float) -> datetime:
    """Convert a day number to a UTC timestamp: 1 is the start of 2024-01-01 and 1.5 is noon on that day."""
    return datetime(2023, 12, 31) + timedelta(days=day)


def make_uuid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012d}"


def make_payload(
    topic: Topic, event_time: datetime = day_timestamp(1), **overrides
) -> str:
    """Build a JSON event payload from valid defaults and field overrides. Pass ``MISSING`` to omit a field."""
    fields = {
        "event_id": make_uuid(next(_id_counter)),
        "event_timestamp": f"{event_time.isoformat()}Z",
    }
    fields |= (
        dict(zip(topic.field_names, _VALID_VALUES[topic], strict=True)) | overrides
    )
    members = [
        f"{json.dumps(name)}: {value if isinstance(value, RawJson) else json.dumps(value, ensure_ascii=False)}"
        for name, value in fields.items()
        if value is not MISSING
    ]
    return "{" + ", ".join(members) + "}"


def make_log_row(
    topic: Topic,
    event_time: datetime = day_timestamp(1),
    *,
    landed: datetime | None = None,
    event_id: str | None = None,
    payload: str | None = None,
    **overrides,
) -> dict:
    event_id = event_id or make_uuid(next(_id_counter))
    landed = landed or event_time
    return {
        "event_id": event_id,
        "topic_name": topic.name,
        "event_timestamp": event_time,
        "ingestion_date": landed.date(),
        "payload": (
            make_payload(topic, event_time, event_id=event_id, **overrides)
            if payload is None
            else payload
        ),
        "schema_version": "1.0",
        "source_service": topic.name.replace("_events", "_service"),
        **dict.fromkeys(["ingestion_ts", "created_at", "updated_at"], landed),
    }


def make_message(
    topic: Topic,
    event_time: datetime = day_timestamp(1),
    *,
    arrived: datetime | None = None,
    value: object = MISSING,
    **overrides,
) -> dict:
    value = make_payload(topic, event_time, **overrides) if value is MISSING else value
    return {
        "msg_offset": next(_id_counter),
        "topic": topic.name,
        "partition_no": 0,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "arrival_ts": arrived or event_time,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(ARROW_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_log_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, "events_raw", rows)


def make_message_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, "topic_messages", rows)


def add_export_file(folder: Path, table_name: str, rows: list[dict]) -> str:
    """Append the rows as one Parquet file to a table in the export folder, and return the table's path."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Streaming queries ignore hidden files, so writing to one and renaming it prevents partial reads.
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(table_dir / f"part-{next(_id_counter)}.parquet")
    return str(table_dir)


def write_export(folder: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write all seven tables, splitting each round-robin across ``files`` files. Omitted tables are written empty."""
    for table_name in ARROW_SCHEMAS:
        for part in range(files):
            add_export_file(folder, table_name, tables.get(table_name, [])[part::files])
    return str(folder)
