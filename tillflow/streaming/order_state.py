"""Incrementally maintain the state of each order from new log rows, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.staging import VERSION_ORDER, stage_events
from tillflow.sources.lake import Lake
from tillflow.sources.tables import KeyedTable
from tillflow.streaming.consumer import start_consumer
from tillflow.topics import ORDERS

_VALUE_COLUMNS = ("user_id", "product_id", "quantity", "total_amount", "order_status")
_SCHEMA = """order_id string, user_id string, product_id string, quantity int, total_amount decimal(12,2),
    order_status string, event_timestamp timestamp, event_id string, first_timestamp timestamp, versions bigint,
    ingestion_ts timestamp, ingestion_date date"""


def _merge_order_states(rows: DataFrame) -> DataFrame:
    """Merge partial order states, keeping the version columns so a late, older event can't overwrite newer values."""
    states_df = rows.groupBy("order_id").agg(
        F.max(struct(*VERSION_ORDER, *_VALUE_COLUMNS)).alias("latest"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.sum("versions").alias("versions"),
    )
    return states_df.select("order_id", "latest.*", "first_timestamp", "versions")


def _order_state_table(lake: Lake) -> KeyedTable:
    return lake.keyed_table(
        "live.orders", _SCHEMA, ORDERS.key, combine=_merge_order_states
    )


def read_order_state(lake: Lake) -> DataFrame:
    """Return each order's current values, source event, earliest event timestamp and version count."""
    column_mapping = {
        "event_timestamp": "order_timestamp",
        "event_id": "source_event_id",
    }
    return (
        _order_state_table(lake)
        .read()
        .drop("ingestion_ts", "ingestion_date")
        .withColumnsRenamed(column_mapping)
    )


def start_order_state(
    log_stream_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the consumer that upserts a stream of log rows into ``live.orders``. Each batch reads only its own rows."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        events_df = stage_events(batch_df, ORDERS).dropna(subset="order_id")
        states_df = events_df.withColumns(
            {"first_timestamp": col("event_timestamp"), "versions": lit(1)}
        )
        _order_state_table(lake).upsert(_merge_order_states(states_df), label)

    orders_df = log_stream_df.filter(col("topic_name") == ORDERS.name).select(
        *VERSION_ORDER, "topic_name", "payload"
    )
    return start_consumer(lake, "order_state", orders_df, process_batch, every)
