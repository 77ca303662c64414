"""Run each streaming consumer on the exported messages until caught up, with ``batch_size`` files per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.arrivals import ARRIVAL_COLUMNS
from tillflow.operators.metrics import total_revenue
from tillflow.operators.relational import union_all
from tillflow.plans.end_to_end import run_end_to_end
from tillflow.plans.importing import import_tables
from tillflow.plans.operation import run_scheduled_pipeline
from tillflow.queries.clocks import (
    LOADS_WHILE_STREAMING,
    MONITORING_STARTED,
    TOPICS_DRAINED,
)
from tillflow.queries.merges import get_new_metrics
from tillflow.queries.warehouse import daily_revenue
from tillflow.session import map_concurrently
from tillflow.sources.brokers import FolderBroker, stream_parquet
from tillflow.sources.bronze import log_table, scan_log
from tillflow.sources.exports import LOG_SCHEMA, get_export_path, read_export, read_log
from tillflow.sources.lake import Lake
from tillflow.streaming import alerts
from tillflow.streaming.ingest import start_ingestion
from tillflow.streaming.live_revenue import revenue_table, start_live_revenue
from tillflow.streaming.monitor import MONITORED_TOPICS, start_monitor
from tillflow.streaming.order_state import read_order_state, start_order_state
from tillflow.streaming.payment_match import match_table, start_payment_match
from tillflow.streaming.positions import position_table, start_position_tracking
from tillflow.streaming.silence import silence_table, start_silence_monitor
from tillflow.streaming.velocity import start_velocity_alerts, velocity_alert_table
from tillflow.topics import EVENT_TOPIC_NAMES


def exported_topics(data_dir: str, batch_size: int | None = None) -> FolderBroker:
    """Return a broker backed by the exported messages."""
    return FolderBroker(get_export_path(data_dir, "topic_messages"), batch_size)


def bronze_ingest_stream(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Ingest unconsumed messages into a copy of the raw log and return the updated log."""
    lake = Lake.scratch(spark, "ingestion")
    log_table(lake).seed(read_log(spark, data_dir))
    start_ingestion(exported_topics(data_dir, batch_size), lake).awaitTermination()
    return scan_log(lake)


def fraud_alert_stream(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Generate alerts for large payments in unconsumed messages and return the alert table."""
    lake = Lake.scratch(spark, "fraud-alerts")
    alerts.start_fraud_alerts(
        exported_topics(data_dir, batch_size), lake
    ).awaitTermination()
    return alerts.fraud_alert_table(lake).read().drop(*ARRIVAL_COLUMNS)


def inventory_alert_stream(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Generate low-stock alerts from unconsumed messages and return the alert table."""
    lake = Lake.scratch(spark, "stock-alerts")
    alerts.start_stock_alerts(
        exported_topics(data_dir, batch_size), lake
    ).awaitTermination()
    return alerts.stock_alert_table(lake).read().drop(*ARRIVAL_COLUMNS)


def metrics_monitor_stream(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Write the four per-minute metrics to a copy of the metrics table and return the new rows."""
    lake = Lake.scratch(spark, "monitor")
    import_tables(lake, data_dir, ["stored_metrics"])
    dlq_df = read_export(spark, data_dir, "dead_letters")
    revenue = total_revenue(daily_revenue(spark, data_dir))
    start_monitor(
        exported_topics(data_dir, batch_size), lake, lambda: dlq_df, lambda _: revenue
    ).awaitTermination()
    return get_new_metrics(lake, data_dir)


def topic_silence_stream(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Return inactivity gaps longer than ten minutes for each event topic."""
    lake = Lake.scratch(spark, "silences")
    start_silence_monitor(
        exported_topics(data_dir, batch_size), lake
    ).awaitTermination()
    return silence_table(lake).read()


def scheduled_operation(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Run ingestion, three batch loads and monitoring, and return the new metrics from the loads and the monitor."""
    lake = Lake.scratch(spark, "operation")
    import_tables(
        lake,
        data_dir,
        [
            "events_raw",
            "dead_letters",
            "stored_users",
            "stored_products",
            "stored_metrics",
        ],
    )
    run_scheduled_pipeline(
        exported_topics(data_dir, batch_size), lake, LOADS_WHILE_STREAMING
    )
    return get_new_metrics(lake, data_dir)


def consumer_positions_stream(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Run two independent consumer groups, one from the earliest offset and one later, and return their positions."""
    lake = Lake.scratch(spark, "positions")
    broker = exported_topics(data_dir, batch_size)
    groups = {
        "bronze": (EVENT_TOPIC_NAMES, None),
        "monitoring": (MONITORED_TOPICS, MONITORING_STARTED),
    }

    def run_consumer_group(group: str) -> DataFrame:
        start_position_tracking(broker, lake, group, *groups[group]).awaitTermination()
        return position_table(lake, group).read()

    return union_all(map_concurrently(spark, run_consumer_group, groups).values())


def order_state_stream(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Stream the raw log into the order state table and return that table."""
    lake = Lake.scratch(spark, "order-state")
    log = stream_parquet(
        spark, get_export_path(data_dir, "events_raw"), LOG_SCHEMA, batch_size
    )
    start_order_state(log, lake).awaitTermination()
    return read_order_state(lake)


def live_revenue_stream(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Return hourly revenue per currency from unconsumed payment messages, net of refunds and corrections."""
    lake = Lake.scratch(spark, "live-revenue")
    start_live_revenue(exported_topics(data_dir, batch_size), lake).awaitTermination()
    return revenue_table(lake).read()


def order_payment_match_stream(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Match each order placed in unconsumed messages to its first successful payment within 30 minutes."""
    lake = Lake.scratch(spark, "payment-match")
    start_payment_match(exported_topics(data_dir, batch_size), lake).awaitTermination()
    return match_table(lake).read()


def payment_velocity_stream(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Return alerts for payers in unconsumed messages who made three or more payments within ten minutes."""
    lake = Lake.scratch(spark, "velocity")
    start_velocity_alerts(
        exported_topics(data_dir, batch_size), lake
    ).awaitTermination()
    return velocity_alert_table(lake).read()


def end_to_end_run(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Ingest unconsumed messages, refresh and test the warehouse, and return row counts per layer."""
    lake = Lake.scratch(spark, "end-to-end")
    import_tables(lake, data_dir, ["events_raw", "dead_letters"])
    return run_end_to_end(
        exported_topics(data_dir, batch_size), lake, TOPICS_DRAINED
    ).layer_counts
