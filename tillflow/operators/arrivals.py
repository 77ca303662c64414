"""Upserts that take insert-only columns from a key's first message and the remaining columns from its latest.

Each row tracks the arrival positions of its first and last message. This makes merging order-independent and
idempotent, so batch sizes, redeliveries and restarts cannot change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    replace,
    struct,
    to_date,
)

from tillflow.operators.validation import ARRIVAL_TYPE, arrival_position, is_accepted
from tillflow.topics import DEFAULT_SCHEMA_VERSION

ARRIVAL_COLUMNS = ("first_arrival", "last_arrival")
ARRIVAL_SCHEMA = f"first_arrival {ARRIVAL_TYPE}, last_arrival {ARRIVAL_TYPE}"
LOG_KEY = ("event_id", "ingestion_date")


def arrival_audit_columns() -> list[Column]:
    """Return the audit timestamp and arrival position columns for a row derived from a single message."""
    timestamps = [
        col("arrival_ts").alias(name) for name in ("created_at", "updated_at")
    ]
    return timestamps + [arrival_position().alias(name) for name in ARRIVAL_COLUMNS]


def merge_by_arrival_order(
    rows: DataFrame,
    key_columns: Sequence[str],
    insert_only_columns: Sequence[str],
    update_columns: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Merge rows by key, taking ``insert_only_columns`` from the earliest and ``update_columns`` from the latest.

    Rows with null arrival positions were stored before any message arrived, so they sort first.
    """
    earliest = min_by(
        struct(*insert_only_columns, "created_at", "first_arrival"),
        struct("first_arrival"),
    )
    latest = max_by(
        struct(*update_columns, "updated_at", "last_arrival"), struct("last_arrival")
    )
    merged = rows.groupBy(*key_columns).agg(
        earliest.alias("earliest"), latest.alias("latest"), *extra_aggs
    )
    return merged.select("*", "earliest.*", "latest.*").drop("earliest", "latest")


def log_rows(validated: DataFrame) -> DataFrame:
    """Convert accepted messages to raw log rows, using arrival time as ingestion time so retries are deterministic."""
    return validated.filter(is_accepted()).select(
        "event_id",
        to_date("arrival_ts").alias("ingestion_date"),
        col("topic").alias("topic_name"),
        "event_timestamp",
        col("msg_text").alias("payload"),
        coalesce("schema_version", lit(DEFAULT_SCHEMA_VERSION)).alias("schema_version"),
        replace("topic", lit("_events"), lit("_service")).alias("source_service"),
        col("arrival_ts").alias("ingestion_ts"),
        *arrival_audit_columns(),
    )


def combine_log_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate events per ingestion date, keeping the latest content and the original ingestion metadata."""
    ingestion_columns = ("topic_name", "source_service", "ingestion_ts")
    content_columns = ("event_timestamp", "payload", "schema_version")
    return merge_by_arrival_order(rows, LOG_KEY, ingestion_columns, content_columns)
