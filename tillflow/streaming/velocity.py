"""Alert on users who make several payment attempts within a few minutes.

Each attempt must be counted exactly once, however late it arrives, so attempts are stored by window rather than held
in watermarked state. Each micro-batch recomputes only the affected windows and reads only their date partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, to_date
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.validation import accepted_events
from tillflow.sources.brokers import Broker
from tillflow.sources.lake import Lake
from tillflow.sources.tables import KeyedTable
from tillflow.streaming.consumer import start_consumer
from tillflow.topics import PAYMENTS

_WINDOW_KEY = ("window_date", "user_id", "window_start")
_ATTEMPT_KEY = (*_WINDOW_KEY, "payment_id")
_ATTEMPT_SCHEMA = """window_date date, user_id string, window_start timestamp, payment_id string, failed boolean,
    amount decimal(12,2)"""
_ALERT_SCHEMA = """user_id string, window_start timestamp, payments bigint, failed_payments bigint,
    max_amount decimal(12,2)"""


def velocity_alert_table(lake: Lake) -> KeyedTable:
    """Return the alert table, with one row per user and window that has too many distinct payments."""
    return lake.keyed_table(
        "live.velocity_alerts", _ALERT_SCHEMA, ["user_id", "window_start"]
    )


def _deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy(*_ATTEMPT_KEY).agg(
        bool_or("failed").alias("failed"), F.max("amount").alias("amount")
    )


def start_velocity_alerts(
    broker: Broker,
    lake: Lake,
    min_payments: int = 3,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Start the consumer that alerts on ``min_payments`` or more payments by one user in a sliding window."""
    attempts_table = lake.keyed_table(
        "state.payment_attempts",
        _ATTEMPT_SCHEMA,
        _ATTEMPT_KEY,
        combine=_deduplicate_attempts,
        partition_by=["window_date"],
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        events = accepted_events(
            batch, [PAYMENTS], ["payment_id", "user_id", "amount", "payment_status"]
        )
        windowed = events.withColumn(
            "window_start", F.window("event_timestamp", window, slide)["start"]
        ).withColumns(
            {
                "window_date": to_date("window_start"),
                "failed": col("payment_status") == "FAILED",
            }
        )
        upserted = attempts_table.upsert(_deduplicate_attempts(windowed), label)
        affected_attempts = attempts_table.lookup(upserted.select(*_WINDOW_KEY))
        counts = affected_attempts.groupBy("user_id", "window_start").agg(
            count("*").alias("payments"),
            count_if("failed").alias("failed_payments"),
            F.max("amount").alias("max_amount"),
        )
        velocity_alert_table(lake).upsert(
            counts.filter(col("payments") >= min_payments), label
        )

    return start_consumer(
        lake,
        "velocity_alerts",
        broker.subscribe(lake.spark, [PAYMENTS.name]),
        process_batch,
        every,
    )
