"""Maintenance jobs for the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from tillflow.operators.staging import find_unreadable_events
from tillflow.sources.bronze import LOG_PARTITION_COLUMNS
from tillflow.sources.exports import LOG_SCHEMA
from tillflow.sources.lake import Lake


def quarantine_unreadable(log: DataFrame, target: Lake) -> DataFrame:
    """Store the rows that staging cannot read, with their payloads, as ``quarantine.unreadable_events``."""
    return target.table("quarantine.unreadable_events").replace(
        find_unreadable_events(log)
    )


def deduplicate_redeliveries(log: DataFrame) -> DataFrame:
    """Deduplicate by event ID, topic and payload, keeping the earliest row and recording the count in ``copies``.

    Payloads are compared in full, so corrections and reused IDs are preserved. The log has one row per ID and day,
    which bounds the size of each group.
    """
    dedup_keys = ("event_id", "topic_name", "payload")
    non_key_columns = struct(*[name for name in log.columns if name not in dedup_keys])
    aggregated = log.groupBy(*dedup_keys).agg(
        min_by(non_key_columns, "ingestion_date").alias("earliest"),
        count("*").alias("copies"),
        F.max("ingestion_date").alias("last_ingestion_date"),
    )
    return aggregated.select(*dedup_keys, "earliest.*", "copies", "last_ingestion_date")


def compact_log(log: DataFrame, target: Lake) -> DataFrame:
    """Write the deduplicated log to ``bronze.events_compacted``, with the same partitioning as the raw log."""
    schema = f"{LOG_SCHEMA}, copies bigint, last_ingestion_date date"
    return target.table(
        "bronze.events_compacted", schema, LOG_PARTITION_COLUMNS
    ).replace(deduplicate_redeliveries(log))
