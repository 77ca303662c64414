"""Check that streaming consumers recover from mid-batch failures without data loss or duplicates."""

from __future__ import annotations

import json
import logging
import time
from collections import Counter
from datetime import UTC, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import (
    add_export_file,
    day_timestamp,
    make_df,
    make_message,
    make_uuid,
)
from tests.faults import stopped_before_writing
from tests.messy import generate_messy_tables
from tests.oracle import assert_same_rows, collect_records
from tillflow.operators.arrivals import ARRIVAL_COLUMNS
from tillflow.operators.star import build_silver
from tillflow.plans.catch_up import CurrentState
from tillflow.sources.brokers import (
    FolderBroker,
    KafkaBroker,
    from_kafka_records,
    stream_parquet,
)
from tillflow.sources.bronze import (
    dead_letter_table,
    late_event_table,
    log_table,
    scan_log,
)
from tillflow.sources.exports import LOG_SCHEMA, MESSAGE_SCHEMA, read_log
from tillflow.sources.metric_store import MetricTable
from tillflow.streaming import (
    alerts,
    ingest,
    live_revenue,
    monitor,
    order_state,
    positions,
    silence,
)
from tillflow.streaming.payment_match import match_table, start_payment_match
from tillflow.streaming.velocity import start_velocity_alerts, velocity_alert_table
from tillflow.topics import EVENT_TOPIC_NAMES, INVENTORY, ORDERS, PAYMENTS


@pytest.fixture
def interrupted(tmp_path):
    """Stream the messy table in two batches, injecting a write failure into the second and then restarting."""

    def run_with_restart(start_query, failing_table, table="topic_messages"):
        rows = generate_messy_tables(seed=7)[table]
        path = add_export_file(tmp_path, table, rows[::2])
        start_query(path).awaitTermination()
        add_export_file(tmp_path, table, rows[1::2])
        with stopped_before_writing(failing_table):
            start_query(path).awaitTermination()
        start_query(path).awaitTermination()

    return run_with_restart


def test_ingestion_resumes(spark, lake, messy, interrupted):
    log_table(lake).seed(read_log(spark, messy.data_dir))
    interrupted(
        lambda path: ingest.start_ingestion(FolderBroker(path), lake),
        "bronze.events_raw",
    )
    expected_log = messy.result("bronze_ingest_stream")
    expected_partition = [
        row
        for row in expected_log
        if (row["topic_name"], row["ingestion_date"])
        == (ORDERS.name, day_timestamp(57).date())
    ]
    assert_same_rows(
        collect_records(scan_log(lake, ORDERS.name, day_timestamp(57).date())),
        expected_partition,
    )

    log_table(lake).compact()
    assert_same_rows(collect_records(scan_log(lake)), expected_log)
    dead_letters = collect_records(dead_letter_table(lake).read())
    assert_same_rows(
        dead_letters,
        messy.result("rejected_messages"),
        ignore=("failure_reason", "payload", "announced"),
    )
    expected_late = messy.select(
        "SELECT * EXCLUDE (is_late) FROM late_arrivals WHERE is_late", "late_arrivals"
    )
    assert_same_rows(collect_records(late_event_table(lake).read()), expected_late)


def test_incremental_current_orders_match_full_rebuild(spark, lake, messy, interrupted):
    log_table(lake).seed(read_log(spark, messy.data_dir))
    interrupted(
        lambda path: ingest.start_ingestion(
            FolderBroker(path), lake, keep_current=[ORDERS]
        ),
        "current.orders",
    )
    assert_same_rows(
        collect_records(CurrentState(lake, ORDERS).read()),
        collect_records(build_silver(scan_log(lake), ORDERS)),
    )


@pytest.mark.parametrize(
    ("start", "table", "fragile_table", "statement"),
    [
        (
            alerts.start_fraud_alerts,
            alerts.fraud_alert_table,
            "quarantine.skipped_by_fraud_alerts",
            "fraud_alerts",
        ),
        (
            alerts.start_stock_alerts,
            alerts.stock_alert_table,
            "bronze.inventory_alerts",
            "stock_alerts",
        ),
        (
            live_revenue.start_live_revenue,
            live_revenue.revenue_table,
            "state.payments",
            "live_revenue_stream",
        ),
        (
            start_payment_match,
            match_table,
            "live.payment_matches",
            "order_payment_match_stream",
        ),
        (
            start_velocity_alerts,
            velocity_alert_table,
            "live.velocity_alerts",
            "payment_velocity_stream",
        ),
    ],
    ids=["fraud", "stock", "revenue", "match", "velocity"],
)
def test_consumer_resumes(
    lake, messy, interrupted, start, table, fragile_table, statement
):
    interrupted(lambda path: start(FolderBroker(path), lake), fragile_table)
    table(lake).compact()
    assert_same_rows(
        collect_records(table(lake).read()),
        messy.result(statement),
        ignore=("alert_id", *ARRIVAL_COLUMNS),
    )


def test_order_state_resumes(spark, lake, messy, interrupted):
    def start_query(path):
        return order_state.start_order_state(
            stream_parquet(spark, path, LOG_SCHEMA), lake
        )

    interrupted(start_query, "live.orders", table="events_raw")
    assert_same_rows(
        collect_records(order_state.read_order_state(lake)),
        messy.result("order_state_stream"),
    )


def test_position_tracking_resumes(lake, messy, interrupted):
    def start_query(path):
        return positions.start_position_tracking(
            FolderBroker(path), lake, "bronze", EVENT_TOPIC_NAMES
        )

    interrupted(start_query, "monitoring.positions_of_bronze")
    expected = [
        row
        for row in messy.result("consumer_positions_stream")
        if row["group_name"] == "bronze"
    ]
    assert_same_rows(
        collect_records(positions.position_table(lake, "bronze").read()), expected
    )


def wait_for_result(query, get_result, expected):
    """Poll ``get_result`` until it returns ``expected``, failing if the query stops or the timeout expires first."""
    deadline = time.monotonic() + 120
    while (
        (actual := get_result()) != expected
        and query.isActive
        and time.monotonic() < deadline
    ):
        time.sleep(0.5)
    assert actual == expected, query.exception()


def test_monitor_defers_incomplete_minute_and_emits_idle_minutes_without_input(
    spark, lake, tmp_path
):
    def publish(*minutes):
        messages = [
            make_message(ORDERS, day_timestamp(2) + timedelta(minutes=minute))
            for minute in minutes
        ]
        return FolderBroker(add_export_file(tmp_path, "topic_messages", messages))

    def get_lag_values():
        metrics_df = (
            MetricTable(lake).read().filter("metric_name = 'lag_monitoring_simulation'")
        )
        return [
            row.metric_value for row in metrics_df.orderBy("metric_timestamp").collect()
        ]

    dead_letters_df = make_df(spark, "dead_letters", [])
    now = Mock(return_value=day_timestamp(2) + timedelta(minutes=1.2))
    options = {"target_rate": 3, "every": "1 second", "now": now}
    query = monitor.start_monitor(
        publish(0, 0, 0, 0, 1),
        lake,
        lambda: dead_letters_df,
        lambda _: Decimal(0),
        **options,
    )
    try:
        wait_for_result(query, get_lag_values, [0])
        now.return_value += timedelta(minutes=3)
        wait_for_result(query, get_lag_values, [0, 2, 3, 3])
        publish(1.5)
        wait_for_result(query, get_lag_values, [0, 1, 3, 3])
    finally:
        query.stop()


def test_silence_monitor_resumes(lake, messy, interrupted):
    interrupted(
        lambda path: silence.start_silence_monitor(FolderBroker(path), lake),
        "monitoring.silences",
    )
    assert_same_rows(
        collect_records(silence.silence_table(lake).read()),
        messy.result("topic_silence_stream"),
    )


def test_silence_monitor_opens_gap_without_input_and_closes_it_on_new_message(
    lake, tmp_path
):
    def publish(minute):
        return FolderBroker(
            add_export_file(
                tmp_path,
                "topic_messages",
                [make_message(ORDERS, day_timestamp(2) + timedelta(minutes=minute))],
            )
        )

    def get_order_silences():
        records = collect_records(
            silence.silence_table(lake).read().filter("topic = 'orders_events'")
        )
        return [
            (row["resumed_at"], row["silent_micros"] / 60e6, row["status"])
            for row in records
        ]

    now = Mock(return_value=day_timestamp(2) + timedelta(minutes=11))
    query = silence.start_silence_monitor(publish(0), lake, every="1 second", now=now)
    try:
        wait_for_result(query, get_order_silences, [(None, 11, "warn")])
        now.return_value += timedelta(minutes=29)
        wait_for_result(query, get_order_silences, [(None, 40, "error")])
        publish(30)
        wait_for_result(
            query,
            get_order_silences,
            [(day_timestamp(2) + timedelta(minutes=30), 30, "warn")],
        )
    finally:
        query.stop()


def test_batch_writes_one_file_per_partition_and_deduplicates_late_events(
    lake, tmp_path, caplog
):
    messages = [
        make_message(topic, day_timestamp(day))
        for topic in (ORDERS, PAYMENTS)
        for day in (1, 2)
        for _ in range(50)
    ]
    messages += [make_message(ORDERS, day_timestamp(1), arrived=day_timestamp(1.5))] * 2
    with caplog.at_level(logging.INFO, "tillflow"):
        ingest.start_ingestion(
            FolderBroker(add_export_file(tmp_path, "topic_messages", messages)), lake
        ).awaitTermination()
    assert (
        list(
            Counter(
                Path(file).parent for file in log_table(lake).uncombined().inputFiles()
            ).values()
        )
        == [1] * 4
    )
    assert "1 accepted events came more than" in caplog.text


def test_alert_upsert_preserves_id_and_insert_only_columns(lake, tmp_path):
    def publish_and_get_alerts(event_time, amount, stock_level):
        messages = [
            make_message(PAYMENTS, event_time, event_id=make_uuid(1), amount=amount),
            make_message(PAYMENTS, event_time, amount=5000),
        ]
        messages.append(
            make_message(
                INVENTORY, event_time, event_id=make_uuid(1), stock_level=stock_level
            )
        )
        broker = FolderBroker(add_export_file(tmp_path, "topic_messages", messages))
        alerts.start_fraud_alerts(broker, lake).awaitTermination()
        alerts.start_stock_alerts(broker, lake).awaitTermination()
        tables = (alerts.fraud_alert_table(lake), alerts.stock_alert_table(lake))
        return [
            table.read().filter(f"event_id = '{make_uuid(1)}'").first()
            for table in tables
        ]

    first_fraud_alert, first_stock_alert = publish_and_get_alerts(
        day_timestamp(1), 1000, 10
    )
    publish_and_get_alerts(day_timestamp(2), 1800, 3)
    fraud_alert, stock_alert = publish_and_get_alerts(
        day_timestamp(3), "unreadable", 50
    )
    assert (fraud_alert.alert_id, fraud_alert.amount, fraud_alert.risk_score) == (
        first_fraud_alert.alert_id,
        1000,
        90,
    )
    assert (stock_alert.alert_id, stock_alert.stock_level) == (
        first_stock_alert.alert_id,
        3,
    )
    assert stock_alert.alert_message == "Low stock detected for PRD-1: 10"
    skipped_df = alerts.skipped_message_table(lake, "fraud_alerts").read()
    assert [row.skip_reason for row in skipped_df.collect()] == ["amount"]


def test_rejected_messages_can_be_published_to_dead_letter_topic(spark, lake, tmp_path):
    broker = FolderBroker(
        add_export_file(
            tmp_path,
            "topic_messages",
            [make_message(ORDERS, event_id=make_uuid(1), quantity=0)],
        )
    )
    ingest.start_ingestion(broker, lake, announce_to=broker).awaitTermination()

    source_message, dlq_message = broker.read(spark).orderBy("msg_offset").collect()
    envelope = json.loads(dlq_message.msg_value)
    assert (dlq_message.topic, dlq_message.msg_key.decode()) == (
        "dlq_events",
        make_uuid(1),
    )
    assert envelope["failure_reason"] == "schema_validation:quantity:minimum"
    assert envelope["payload"] == json.loads(source_message.msg_value)


def test_kafka_reader_options_and_record_schema(spark):
    broker = KafkaBroker(
        "broker.example:9092", batch_size=500, options={"failOnDataLoss": "true"}
    )
    assert broker.reader_options(["a", "b"]) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "failOnDataLoss": "true",
    }
    assert (
        broker.reader_options(["a"], since=day_timestamp(1).replace(tzinfo=UTC))[
            "startingTimestamp"
        ]
        == "1704067200000"
    )

    connector_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(spark.createDataFrame([], connector_schema))
    assert messages_df.dtypes == spark.createDataFrame([], MESSAGE_SCHEMA).dtypes
