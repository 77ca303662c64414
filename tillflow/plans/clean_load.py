"""Scheduled job that upserts the latest state of every entity from the raw log into five clean tables.

Unlike a full refresh, it never deletes rows. It also maintains audit timestamps, fills missing descriptive
attributes with defaults and enforces constraints.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tillflow.operators.constraints import (
    CONSTRAINTS,
    check_column_constraints,
    raise_if_rejected,
)
from tillflow.operators.merge import LOAD_ACTION, upsert
from tillflow.operators.staging import sift, split_by_readability
from tillflow.operators.star import as_silver
from tillflow.plans.loads import (
    LoadResult,
    ValidationResult,
    find_completed_load,
    quarantine_table,
    screen,
)
from tillflow.plans.settled import SnapshotBackedLog
from tillflow.session import materialize_compressed, materialize_keys, map_concurrently
from tillflow.sources.exports import AUDIT_COLUMNS
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table, format_run_label
from tillflow.topics import (
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPPING,
    USERS,
    WAREHOUSE_TOPICS,
    Topic,
)

CLEAN_SCHEMAS = {
    USERS: """user_id string, email string, full_name string, city string, country string, signup_ts timestamp,
        is_active boolean, event_timestamp timestamp""",
    PRODUCTS: """product_id string, sku string, product_name string, category string, unit_price decimal(12,2),
        is_active boolean, event_timestamp timestamp""",
    ORDERS: """order_id string, user_id string, product_id string, quantity int, unit_price decimal(12,2),
        total_amount decimal(12,2), currency string, order_status string, order_timestamp timestamp,
        source_event_id string""",
    PAYMENTS: """payment_id string, order_id string, user_id string, amount decimal(12,2), currency string,
        payment_method string, payment_status string, payment_timestamp timestamp, source_event_id string""",
    SHIPPING: """shipment_id string, order_id string, carrier string, shipping_status string,
        estimated_delivery_date date, shipped_timestamp timestamp, delivered_timestamp timestamp,
        source_event_id string""",
}

# Defaults for null descriptive attributes in the clean tables.
DEFAULT_VALUES = {
    USERS: {"email": "unknown@example.com", "full_name": "Unknown User"},
    PRODUCTS: {"product_name": "Unknown Product"},
    SHIPPING: {"carrier": "UNKNOWN", "shipping_status": "PENDING"},
}


def clean_table(lake: Lake, topic: Topic) -> Table:
    """Return the clean table for a topic's entity."""
    return lake.table(
        f"clean.{_clean_table_name(topic)}",
        f"{CLEAN_SCHEMAS[topic]}, {AUDIT_COLUMNS}, {LOAD_ACTION} string",
    )


def _clean_table_name(topic: Topic) -> str:
    return f"{topic.entity}_clean"


def to_clean_schema(entities: DataFrame, topic: Topic) -> DataFrame:
    """Conform current entities to their clean table's schema and fill in default values."""
    lineage_columns = (
        ["source_event_id"] if "source_event_id" in CONSTRAINTS[topic].unique else []
    )
    silver = as_silver(
        entities.withColumnRenamed("event_id", "source_event_id"),
        topic,
        *lineage_columns,
    )
    return silver.fillna(DEFAULT_VALUES.get(topic, {}))


def _nullify_overwritten_values(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Null out the values an upsert will overwrite (nearly the whole table) to avoid shuffling them."""
    retained_keys = materialize_keys(
        existing.select(key).join(incoming.select(key), key, "left_anti").distinct()
    )
    flagged = existing.join(retained_keys.withColumn("is_kept", lit(True)), key, "left")
    is_retained = col("is_kept") | isnull(key)
    masked_columns = {
        name: when(is_retained, col(name)) for name in incoming.columns if name != key
    }
    return flagged.withColumns(masked_columns).drop("is_kept")


def load_clean_tables(
    log: DataFrame,
    target: Lake,
    clock: datetime,
    strict: bool = False,
    topics: Sequence[Topic] = WAREHOUSE_TOPICS,
    settled_before: datetime | None = None,
) -> list[LoadResult]:
    """Upsert the current entities from ``log``: users and products first, then orders, payments and shipments.

    Entities that violate a constraint and unreadable log rows are quarantined. With ``strict``, any violation raises
    :class:`ConstraintViolationError` and leaves the affected table unchanged. A retry with the same ``clock`` loads
    only the tables that have not completed.

    With ``settled_before``, rows ingested before that cutoff are parsed only if they have changed since the last run
    with this option, which is rare once a day has been fully ingested. The option does not affect the result.
    """
    label = format_run_label(clock)
    tables = {topic: clean_table(target, topic) for topic in topics}
    loads = {
        topic: find_completed_load(target, _clean_table_name(topic), table, label)
        for topic, table in tables.items()
    }
    pending_topics = [topic for topic in topics if loads[topic] is None]
    snapshot_log = (
        SnapshotBackedLog(log, target, pending_topics, settled_before)
        if settled_before and pending_topics
        else None
    )

    def validate(topic: Topic) -> ValidationResult:
        parsed = (
            snapshot_log.sift(topic)
            if snapshot_log
            else materialize_compressed(sift(log, topic))
        )
        entities, unreadable = split_by_readability(parsed)
        quarantine_table(target, f"{_clean_table_name(topic)}_unreadable").replace(
            unreadable, label
        )
        candidates = to_clean_schema(entities, topic)
        checked = check_column_constraints(
            candidates, CONSTRAINTS[topic], tables[topic].read(), materialize_keys
        )
        return cache_stack.enter_context(
            screen(checked, target, _clean_table_name(topic), label)
        )

    def publish(topic: Topic) -> LoadResult:
        accepted, rejected = validation_results[topic]
        if strict:
            raise_if_rejected({_clean_table_name(topic): rejected})
        existing = tables[topic].read()
        key = CONSTRAINTS[topic].key
        if tables[topic].exists():
            existing = _nullify_overwritten_values(existing, accepted, key)
        merged = upsert(existing, accepted, key, clock)
        return LoadResult(
            _clean_table_name(topic), tables[topic].replace(merged, label), rejected
        )

    with ExitStack() as cache_stack:
        validation_results = map_concurrently(target.spark, validate, pending_topics)
        for topic_group in ((USERS, PRODUCTS), (ORDERS, PAYMENTS, SHIPPING)):
            loads |= map_concurrently(
                target.spark,
                publish,
                [topic for topic in topic_group if topic in validation_results],
            )
    return list(loads.values())
