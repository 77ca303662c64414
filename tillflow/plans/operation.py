"""Orchestrate ingestion, both scheduled loads and the monitor over the topics' backlog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillflow.functions.measures import money_total, is_successful_payment
from tillflow.functions.values import in_utc, instant
from tillflow.operators.metrics import TARGET_EVENTS_PER_MINUTE
from tillflow.plans.clean_load import load_clean_tables
from tillflow.plans.star_load import load_star, star_table
from tillflow.sources.brokers import Broker
from tillflow.sources.bronze import log_table, unannounced_letters
from tillflow.sources.lake import Lake
from tillflow.sources.tables import format_run_label
from tillflow.streaming.ingest import start_ingestion
from tillflow.streaming.monitor import start_monitor
from tillflow.topics import PAYMENTS


def log_as_of(lake: Lake, cutoff: datetime) -> DataFrame:
    """Read the raw log, excluding messages that arrived at or after ``cutoff`` unless they are already compacted."""
    return log_table(lake).read_without(
        col("last_arrival.arrival_ts") >= instant(cutoff)
    )


def run_scheduled_pipeline(
    broker: Broker,
    lake: Lake,
    run_times: Sequence[datetime],
    target_rate: int = TARGET_EVENTS_PER_MINUTE,
) -> None:
    """Ingest new messages, load the clean tables and star schema at each run time, and compute per-minute metrics.

    Each load sees exactly the messages that arrived before its run time. A minute's revenue comes from the last load
    before that minute ends. Every step tracks its progress, so repeating the call resumes an interrupted run.
    """
    start_ingestion(broker, lake, compact=False).awaitTermination()

    revenue_by_run: dict[datetime, Decimal] = {}
    for run_time in sorted(map(in_utc, run_times)):
        midnight = run_time.replace(hour=0, minute=0, second=0, microsecond=0)
        load_clean_tables(
            log_as_of(lake, run_time), lake, run_time, settled_before=midnight
        )
        load_star(lake, lake, run_time)
        payments = star_table(lake, PAYMENTS).written_by(format_run_label(run_time))
        revenue_by_run[run_time] = (
            payments.filter(is_successful_payment())
            .agg(money_total("amount"))
            .first()[0]
        )

    def get_revenue_as_of(timestamp: Column) -> Column:
        return coalesce(
            *[
                when(instant(run_time) < timestamp, revenue_by_run[run_time])
                for run_time in reversed(revenue_by_run)
            ],
            lit(0),
        )

    start_monitor(
        broker, lake, partial(unannounced_letters, lake), get_revenue_as_of, target_rate
    ).awaitTermination()
