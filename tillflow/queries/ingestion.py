"""Batch jobs for message validation, dead-letter handling and the raw event log."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, json_object_keys, size

from tillflow.operators import validation
from tillflow.operators.arrivals import log_rows
from tillflow.operators.staging import stage_events
from tillflow.plans import upkeep
from tillflow.plans.catch_up import CurrentState, changed_log_rows
from tillflow.plans.erasure import erase_closed_accounts
from tillflow.plans.replay import replay_dead_letters
from tillflow.session import materialize, run_concurrently, new_scratch_path
from tillflow.sources.brokers import FolderBroker, as_messages
from tillflow.sources.bronze import dead_letter_table, log_table, scan_log
from tillflow.sources.exports import read_export, read_log
from tillflow.sources.lake import Lake
from tillflow.topics import ENVELOPE_FIELDS, ORDERS, PAYMENTS, SHIPPING, Topic


def _read_validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate(read_export(spark, data_dir, "topic_messages"))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each topic schema rule that a message violates."""
    return validation.violation_rows(_read_validated_messages(spark, data_dir))


def dead_letter_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dead-letter record for every rejected message and return the dead-letter table."""
    table = dead_letter_table(Lake.scratch(spark, "dead-letters"))
    table.upsert(
        validation.dead_letters(_read_validated_messages(spark, data_dir)), "export"
    )
    return table.read().drop("announced")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted message's arrival delay and whether it exceeds 30 minutes."""
    return validation.arrival_delays(
        _read_validated_messages(spark, data_dir)
    ).distinct()


def bronze_partition_scan(
    spark: SparkSession,
    data_dir: str,
    topic: str = PAYMENTS.name,
    day: date | None = date(2024, 2, 2),
) -> DataFrame:
    """Write the log partitioned by day and topic, then read one topic for one or all days with partition pruning."""
    lake = Lake.scratch(spark, "log")
    log_table(lake).seed(read_log(spark, data_dir))
    events = scan_log(lake, topic, day)
    data_columns = (
        "event_timestamp",
        "payload",
        "schema_version",
        "source_service",
        "ingestion_ts",
    )
    return events.select("event_id", "topic_name", "ingestion_date", *data_columns)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated log and return its rows with their delivery counts."""
    compacted = upkeep.compact_log(
        read_log(spark, data_dir), Lake.scratch(spark, "compaction")
    )
    return compacted.drop(
        "payload", "schema_version", "source_service", "created_at", "updated_at"
    )


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log, dead letters and users with closed accounts' PII erased, and return the erasure report."""
    tables = [
        read_export(spark, data_dir, name)
        for name in ("events_raw", "dead_letters", "stored_users")
    ]
    return erase_closed_accounts(*tables, Lake.scratch(spark, "erasure"))


def unreadable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine log rows that staging cannot parse and return them with their invalid fields."""
    return upkeep.quarantine_unreadable(
        read_log(spark, data_dir), Lake.scratch(spark, "quarantine")
    ).drop("payload")


def publish_events(
    spark: SparkSession, data_dir: str, topic: Topic = SHIPPING
) -> DataFrame:
    """Publish a topic's staged events to a file-based broker, then read back and return the decoded messages."""
    fields = (*ENVELOPE_FIELDS[:2], *topic.fields)
    events = stage_events(read_log(spark, data_dir), topic).select(
        *[field.name for field in fields]
    )
    broker = FolderBroker(new_scratch_path(spark, topic.name))
    broker.publish(as_messages(events, topic.name))

    message_json = col("msg_value").cast("string")
    return broker.read(spark).select(
        "topic",
        col("msg_key").cast("string"),
        size(json_object_keys(message_json)).alias("field_count"),
        inline(array(from_json(message_json, events.schema))),
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead letters, then republish and return the events that are missing from the log."""
    lake = Lake.scratch(spark, "replay")
    dead_letters = read_export(spark, data_dir, "dead_letters")
    return replay_dead_letters(
        dead_letters,
        read_log(spark, data_dir),
        FolderBroker(lake.path("topics.replayed")),
        lake,
    )


def silver_orders_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current order state, apply unconsumed messages incrementally and return the changes."""
    log = read_log(spark, data_dir)
    order_state = CurrentState(Lake.scratch(spark, "catch-up"), ORDERS)
    tasks = {
        "rebuild": partial(order_state.rebuild, log),
        "incoming": partial(
            materialize, log_rows(_read_validated_messages(spark, data_dir))
        ),
    }
    incoming = run_concurrently(spark, tasks)["incoming"]
    changes = order_state.catch_up(
        changed_log_rows(log, incoming, ORDERS), "export"
    ).dropna(subset="order_id")
    return changes.select(
        "order_id",
        "change_type",
        col("before.order_status").alias("previous_status"),
        "after.*",
    )
