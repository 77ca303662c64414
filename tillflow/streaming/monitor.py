"""Monitor all topics and record per-minute throughput, shortfall, failure and revenue metrics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.values import in_utc
from tillflow.operators.metrics import (
    MINUTE_METRICS,
    MINUTES_PER_DAY,
    TARGET_EVENTS_PER_MINUTE,
    epoch_minute,
    minute_readings,
)
from tillflow.session import cached
from tillflow.sources.brokers import Broker
from tillflow.sources.lake import Lake
from tillflow.sources.metric_store import ID_STEP, MONITOR, MetricTable
from tillflow.sources.tables import KeyedTable
from tillflow.streaming.consumer import start_consumer, wall_clock, with_heartbeat
from tillflow.topics import DEAD_LETTER_TOPIC, EVENT_TOPIC_NAMES

MONITORED_TOPICS = (*EVENT_TOPIC_NAMES, DEAD_LETTER_TOPIC)

_MINUTE_SCHEMA = "minute bigint, deliveries bigint, dead_deliveries bigint, first_id bigint, revenue decimal(18,2)"
_IDS_PER_MINUTE = len(MINUTE_METRICS) * ID_STEP


def _minute_table(lake: Lake) -> KeyedTable:
    """Return the table of per-minute counts used for metrics. A minute's IDs and revenue are first-write-wins."""

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("minute").agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("dead_deliveries").alias("dead_deliveries"),
            min_by("first_id", "load").alias("first_id"),
            min_by("revenue", "load").alias("revenue"),
        )

    return lake.keyed_table(
        "state.monitored_minutes", _MINUTE_SCHEMA, ["minute"], combine=merge_counts
    )


def _count_per_minute(messages_df: DataFrame) -> DataFrame:
    return messages_df.groupBy(epoch_minute("arrival_ts").alias("minute")).agg(
        count("*").alias("deliveries"),
        count_if(col("topic") == DEAD_LETTER_TOPIC).alias("dead_deliveries"),
    )


class _MinuteRange(NamedTuple):
    """The inclusive range of minutes affected by a batch, and the next available metric ID."""

    first: int
    last: int
    free_id: int


def _get_minute_range(
    counts_df: DataFrame,
    minutes_df: DataFrame,
    next_id: Column,
    current_minute: int | None,
) -> _MinuteRange | None:
    """Return the batch's range, extended to the stored minutes to fill idle gaps and finalize a deferred minute."""
    bounds = (F.min("minute").alias("first"), F.max("minute").alias("last"))
    stored_subquery = minutes_df.agg(
        struct(*bounds, F.max("first_id").alias("first_id"))
    ).scalar()
    batch_range, stored_range, free_id = (
        counts_df.agg(struct(*bounds)).select("*", stored_subquery, next_id).first()
    )
    is_new_minute = current_minute is not None and (
        stored_range.last is None or current_minute > stored_range.last
    )
    endpoints = [
        minute
        for minute in (*batch_range, current_minute if is_new_minute else None)
        if minute is not None
    ]
    if not endpoints:
        return None
    if stored_range.first is None:
        return _MinuteRange(min(endpoints), max(endpoints), free_id)
    return _MinuteRange(
        min(*endpoints, stored_range.last),
        max(*endpoints, stored_range.first),
        max(free_id, stored_range.first_id + _IDS_PER_MINUTE),
    )


def _fill_missing_minutes(
    counts_df: DataFrame,
    minute_range: _MinuteRange,
    revenue: Callable[[Column], Column | Decimal],
) -> DataFrame:
    minute = col("minute")
    filled_df = (
        counts_df.sparkSession.range(minute_range.first, minute_range.last + 1)
        .toDF("minute")
        .join(counts_df, "minute", "left")
    )
    first_id = minute_range.free_id + (minute - minute_range.first) * _IDS_PER_MINUTE
    total_revenue = lit(revenue(timestamp_seconds((minute + 1) * 60)))
    return filled_df.fillna(0).withColumns(
        {"first_id": first_id, "revenue": total_revenue}
    )


def start_monitor(
    broker: Broker,
    lake: Lake,
    dead_letters: Callable[[], DataFrame],
    revenue: Callable[[Column], Column | Decimal],
    target_rate: int = TARGET_EVENTS_PER_MINUTE,
    since: datetime | None = None,
    every: str | None = None,
    now: Callable[[], datetime] = wall_clock,
) -> StreamingQuery:
    """Start the consumer that writes four metrics per minute, from the first arrival to the last.

    All messages are counted, including duplicate and invalid ones, and idle minutes have a count of 0. Each batch calls
    ``dead_letters`` for rejected records that aren't on the dead-letter topic, and ``revenue`` for the total at the end
    of a minute. A long-running monitor writes each minute once it has ended according to ``now``, even if no messages
    arrive. Late messages for a minute that was already written update its metrics in place.
    """
    minute_table = _minute_table(lake)
    metric_table = MetricTable(lake)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        current_minute = int(in_utc(now()).timestamp() // 60) if every else None
        written_df = minute_table.written_by(label)
        if written_df is None:
            with cached(_count_per_minute(batch_df)) as counts_df:
                minute_range = _get_minute_range(
                    counts_df,
                    minute_table.read(),
                    metric_table.next_id(MONITOR),
                    current_minute,
                )
                if minute_range is None:
                    return
                written_df = minute_table.upsert(
                    _fill_missing_minutes(counts_df, minute_range, revenue), label
                )
        write_metrics(written_df.agg(F.min("minute")).first()[0], current_minute, label)

    def write_metrics(
        start_minute: int, current_minute: int | None, label: str
    ) -> None:
        midnight = start_minute - start_minute % MINUTES_PER_DAY
        minute = col("minute")
        counts_df = minute_table.read().filter(minute >= midnight)
        # Only the latest minute can safely be deferred until it ends, because later ranges always include it.
        is_in_progress = minute.eqNullSafe(current_minute) & (
            minute == counts_df.agg(F.max(minute)).scalar()
        )
        dead_letters_df = dead_letters().filter(
            col("event_timestamp") >= timestamp_seconds(lit(midnight * 60))
        )
        metrics_df = minute_readings(
            counts_df.filter(~is_in_progress) if every else counts_df,
            dead_letters_df,
            target_rate,
            ID_STEP,
        )
        metric_table.monitored.upsert(
            metrics_df.filter(epoch_minute("metric_timestamp") > start_minute), label
        )

    messages_df = broker.subscribe(lake.spark, MONITORED_TOPICS, since).select(
        "topic", "arrival_ts"
    )
    return start_consumer(
        lake, "monitor", with_heartbeat(messages_df), process_batch, every
    )
