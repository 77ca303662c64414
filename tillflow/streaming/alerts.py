"""Generate fraud and low-stock alerts directly from their source topics, storing one alert per event."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators import alerts
from tillflow.operators.arrivals import ARRIVAL_SCHEMA
from tillflow.operators.relational import assign_ids
from tillflow.operators.validation import POSITION_COLUMNS
from tillflow.session import cached, run_concurrently
from tillflow.sources.brokers import Broker
from tillflow.sources.exports import AUDIT_COLUMNS
from tillflow.sources.lake import Lake
from tillflow.sources.tables import KeyedTable
from tillflow.streaming.consumer import start_consumer
from tillflow.topics import INVENTORY, PAYMENTS

# Each write gets its own ID range, so new IDs can be assigned without reading existing alerts.
_IDS_PER_WRITE = 10**11

_FRAUD_SCHEMA = f"""event_id string, alert_id bigint, order_id string, user_id string, amount decimal(12,2),
    risk_score decimal(5,2), reason string, event_timestamp timestamp, {AUDIT_COLUMNS}, {ARRIVAL_SCHEMA}"""
_STOCK_SCHEMA = f"""event_id string, alert_id bigint, product_id string, sku string, stock_level int,
    threshold int, warehouse_id string, alert_message string, event_timestamp timestamp, {AUDIT_COLUMNS},
    {ARRIVAL_SCHEMA}"""
_SKIPPED_SCHEMA = "topic string, partition_no int, msg_offset bigint, arrival_ts timestamp, skip_reason string"


def fraud_alert_table(lake: Lake) -> KeyedTable:
    """Return the fraud alert table, with one scored alert per high-value payment event."""
    return lake.keyed_table(
        "bronze.fraud_alerts",
        _FRAUD_SCHEMA,
        ["event_id"],
        combine=alerts.combine_fraud_alerts,
    )


def stock_alert_table(lake: Lake) -> KeyedTable:
    """Return the stock alert table, with one alert per low-stock reading. Alerts are never retracted."""
    return lake.keyed_table(
        "bronze.inventory_alerts",
        _STOCK_SCHEMA,
        ["event_id"],
        combine=alerts.combine_stock_alerts,
    )


def skipped_message_table(lake: Lake, group: str) -> KeyedTable:
    """Return the table of messages skipped by an alert consumer, each with its invalid field or error."""
    return lake.keyed_table(
        f"quarantine.skipped_by_{group}", _SKIPPED_SCHEMA, POSITION_COLUMNS
    )


def start_fraud_alerts(
    broker: Broker,
    lake: Lake,
    threshold: float = alerts.FRAUD_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Start the consumer that alerts on every payment at or above ``threshold``."""
    messages_df = broker.subscribe(lake.spark, [PAYMENTS.name])
    detect_alerts = partial(alerts.screen_payments, threshold=threshold)
    return _start_alert_consumer(
        lake, "fraud_alerts", messages_df, detect_alerts, fraud_alert_table(lake), every
    )


def start_stock_alerts(
    broker: Broker,
    lake: Lake,
    threshold: int = alerts.LOW_STOCK_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Start the consumer that alerts on every stock level at or below ``threshold``."""
    messages_df = broker.subscribe(lake.spark, [INVENTORY.name])
    detect_alerts = partial(alerts.screen_stock_readings, threshold=threshold)
    return _start_alert_consumer(
        lake,
        "inventory_alerts",
        messages_df,
        detect_alerts,
        stock_alert_table(lake),
        every,
    )


def _start_alert_consumer(
    lake: Lake,
    group: str,
    messages_df: DataFrame,
    detect_alerts: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    every: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(detect_alerts(batch_df)) as candidates_df:
            is_valid = col("skip_reason").isNull()
            alerts_df = table.combine(
                candidates_df.filter(is_valid).withColumn("alert_id", lit(0))
            )
            write_count = table.next_load_number() - 1
            alerts_df = assign_ids(
                alerts_df, "alert_id", table.key, above=write_count * _IDS_PER_WRITE
            )
            writes = {
                "alerts": partial(table.upsert, alerts_df, label),
                "skipped": partial(
                    skipped_message_table(lake, group).upsert,
                    candidates_df.filter(~is_valid),
                    label,
                ),
            }
            run_concurrently(lake.spark, writes)

    return start_consumer(lake, group, messages_df, process_batch, every)
