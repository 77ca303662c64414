"""Alert while an event topic receives no messages, and close the alert when messages resume.

Each topic's arrivals are stored as *sessions* in which no gap exceeds the threshold. There is one more session than
gaps, so the state stays small regardless of traffic volume. A message read late only extends, merges or adds sessions.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.measures import exceeds, micros_between
from tillflow.functions.values import instant
from tillflow.operators.checks import ERROR_AFTER, WARN_AFTER
from tillflow.sources.brokers import Broker
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table
from tillflow.streaming.consumer import start_consumer, wall_clock, with_heartbeat
from tillflow.topics import EVENT_TOPIC_NAMES

_SESSION_SCHEMA = "topic string, first timestamp, last timestamp"
_SILENCE_SCHEMA = "topic string, silent_from timestamp, resumed_at timestamp, silent_micros bigint, status string"


def silence_table(lake: Lake) -> Table:
    """Return the table with one row per topic and silence. ``resumed_at`` is null while a silence is ongoing."""
    return lake.table("monitoring.silences", _SILENCE_SCHEMA)


def extend_sessions(
    sessions: DataFrame, messages: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Merge new messages into each topic's sessions.

    Messages are pre-aggregated into time buckets of length ``max_gap``, so no bucket can hide a longer gap.
    """
    bucket = floor(
        unix_micros("arrival_ts") / max(max_gap // timedelta(microseconds=1), 1)
    )
    bounds = F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last")
    intervals = sessions.unionByName(
        messages.groupBy("topic", bucket).agg(*bounds).select(*sessions.columns)
    )

    topic_window = Window.partitionBy("topic").orderBy("first", "last")
    previous_end = F.max("last").over(
        topic_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", exceeds(micros_between(previous_end, "first"), max_gap)
    )
    grouped = flagged.withColumn("spell", count_if("opens").over(topic_window)).groupBy(
        "topic", "spell"
    )
    return grouped.agg(F.min("first").alias("first"), F.max("last").alias("last")).drop(
        "spell"
    )


def detect_silences(
    sessions: DataFrame,
    warn_after: timedelta,
    error_after: timedelta,
    until: datetime | None,
) -> DataFrame:
    """Return the gaps longer than ``warn_after`` before, between and after each topic's sessions.

    The monitored period runs from the first arrival on any topic to the last, or to ``until`` if that is later.
    """
    end = F.max("last") if until is None else greatest(F.max("last"), instant(until))
    bounds = sessions.agg(array(F.min("first"), end).alias("edges")).select(
        explode("edges").alias("first")
    )
    topic_bounds = bounds.select(
        explode(lit(list(EVENT_TOPIC_NAMES))).alias("topic"), "first"
    )
    intervals = sessions.unionByName(topic_bounds, allowMissingColumns=True).groupBy(
        "topic", "first"
    )
    intervals = intervals.agg(F.max("last").alias("last"))

    silent_from = lag(coalesce("last", "first")).over(
        Window.partitionBy("topic").orderBy("first")
    )
    duration = col("silent_micros")
    gaps = intervals.select(
        "topic",
        silent_from.alias("silent_from"),
        when(col("last").isNotNull(), col("first")).alias("resumed_at"),
        micros_between(silent_from, "first").alias("silent_micros"),
    )
    status = when(exceeds(duration, error_after), "error").otherwise("warn")
    return gaps.filter(exceeds(duration, warn_after)).withColumn("status", status)


def start_silence_monitor(
    broker: Broker,
    lake: Lake,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
    every: str | None = None,
    now: Callable[[], datetime] = wall_clock,
) -> StreamingQuery:
    """Start the consumer that keeps ``monitoring.silences``. Every delivery counts, valid or not.

    If it keeps running, the watch lasts until ``now``, so an outage shows even while nothing arrives at all.
    """
    state_table = lake.table("state.topic_spells", _SESSION_SCHEMA)

    def process_batch(batch: DataFrame, label: str) -> None:
        sessions = state_table.replace_once(
            lambda existing: extend_sessions(existing, batch, warn_after), label
        )
        silence_table(lake).replace(
            detect_silences(
                sessions, warn_after, error_after, now() if every else None
            ),
            label,
        )

    messages = broker.subscribe(lake.spark, EVENT_TOPIC_NAMES).select(
        "topic", "arrival_ts"
    )
    return start_consumer(
        lake, "silence_watch", with_heartbeat(messages), process_batch, every
    )
