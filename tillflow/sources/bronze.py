"""Bronze layer tables: the raw event log, dead letters, late events and analyst fraud reviews."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tillflow.operators.arrivals import (
    ARRIVAL_COLUMNS,
    ARRIVAL_SCHEMA,
    LOG_KEY,
    combine_log_rows,
)
from tillflow.operators.validation import POSITION_COLUMNS
from tillflow.sources.exports import LOG_SCHEMA, FRAUD_REVIEW_SCHEMA
from tillflow.sources.lake import Lake
from tillflow.sources.tables import KeyedTable, Table

# Partition by date first because it is part of the key: an upsert only affects the dates of its incoming rows.
LOG_PARTITION_COLUMNS = ("ingestion_date", "topic_name")

_ENVELOPE_SCHEMA = """source_topic string, partition_no int, msg_offset bigint, event_id string,
    event_timestamp timestamp, failure_class string, failure_reason string, payload string, announced boolean"""
_LATE_EVENT_SCHEMA = """topic string, partition_no int, msg_offset bigint, event_id string,
    event_timestamp timestamp, arrival_ts timestamp, delay_micros bigint"""


def log_table(lake: Lake, **options) -> KeyedTable:
    """Return the raw log table, with one row per event ID and ingestion date across all topics."""
    options |= {"combine": combine_log_rows, "partition_by": LOG_PARTITION_COLUMNS}
    return lake.keyed_table(
        "bronze.events_raw", f"{LOG_SCHEMA}, {ARRIVAL_SCHEMA}", LOG_KEY, **options
    )


def scan_log(
    lake: Lake, topic: str | None = None, day: date | None = None
) -> DataFrame:
    """Read the raw log, optionally pruning partitions by topic, ingestion date or both."""
    df = log_table(lake).read().drop(*ARRIVAL_COLUMNS)
    if topic is not None:
        df = df.filter(col("topic_name") == topic)
    if day is not None:
        df = df.filter(col("ingestion_date") == day)
    return df


def dead_letter_table(lake: Lake) -> KeyedTable:
    """Return the dead-letter table, with one envelope per rejected message.

    ``announced`` marks records also published to the dead-letter topic. Imported records have no offset
    and are kept unchanged.
    """
    key = ("source_topic", "partition_no", "msg_offset")
    return lake.keyed_table(
        "bronze.dead_letters", _ENVELOPE_SCHEMA, key, keyless=isnull("msg_offset")
    )


def unannounced_letters(lake: Lake) -> DataFrame:
    """Return dead letters that were not published to the dead-letter topic."""
    return dead_letter_table(lake).read().filter(~col("announced").eqNullSafe(True))


def verdict_table(lake: Lake) -> Table:
    """Return the table of analyst payment reviews used as training labels for the fraud model."""
    return lake.table("bronze.payment_reviews", FRAUD_REVIEW_SCHEMA)


def late_event_table(lake: Lake) -> KeyedTable:
    """Return the table with one row per accepted late-arriving message. These events are also in the raw log."""
    return lake.keyed_table("bronze.late_events", _LATE_EVENT_SCHEMA, POSITION_COLUMNS)
