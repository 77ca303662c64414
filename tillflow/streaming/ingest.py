"""Validate messages from the event topics, write valid events to the raw log and dead-letter the rest."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_parse_json
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.measures import LATE_AFTER
from tillflow.operators.arrivals import log_rows
from tillflow.operators.validation import (
    POSITION_COLUMNS,
    arrival_delays,
    dead_letters,
    validate,
)
from tillflow.plans.catch_up import CurrentState, changed_log_rows
from tillflow.session import cached, materialize, map_concurrently
from tillflow.sources.brokers import Broker, as_messages
from tillflow.sources.bronze import dead_letter_table, late_event_table, log_table
from tillflow.sources.lake import Lake
from tillflow.streaming.consumer import run_after_termination, start_consumer
from tillflow.topics import DEAD_LETTER_TOPIC, EVENT_TOPIC_NAMES, Topic

logger = logging.getLogger(__name__)


def to_dead_letter_messages(dead_letters_df: DataFrame) -> DataFrame:
    """Convert dead-letter records to messages for the dead-letter topic, with the payload as nested JSON."""
    payload = try_parse_json("payload").alias("payload")
    envelopes_df = dead_letters_df.select(
        "event_id", "event_timestamp", "source_topic", "failure_reason", payload
    )
    return as_messages(envelopes_df, DEAD_LETTER_TOPIC)


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a batch with too few partitions. The shuffle costs less than validating with low parallelism."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *POSITION_COLUMNS)
        if 0 < 4 * df.rdd.getNumPartitions() <= cores
        else df
    )


def start_ingestion(
    broker: Broker,
    lake: Lake,
    every: str | None = None,
    late_after: timedelta = LATE_AFTER,
    announce_to: Broker | None = None,
    keep_current: Sequence[Topic] = (),
    compact: bool = True,
) -> StreamingQuery:
    """Start the consumer that ingests events into the raw log. The broker sets the batch size.

    Each batch is validated once and writes are append-only, so batch cost doesn't grow with the log. Late events
    are never dropped; they are counted and also recorded in ``bronze.late_events``. If ``announce_to`` is set,
    rejected messages are also published to that broker's dead-letter topic with at-least-once delivery. For each topic
    in ``keep_current``, the :class:`CurrentState` is built if missing and then updated incrementally with every batch.
    If ``compact`` is false, the log retains every individual message and can still be read as of any arrival time.
    """
    raw_log = log_table(lake) if compact else log_table(lake, compact_every=math.inf)
    states = [
        CurrentState(lake, topic, stays_open=every is not None)
        for topic in keep_current
    ]
    for state in states:
        if not state.exists():
            state.rebuild(raw_log.read())

    def write_valid_events(validated_df: DataFrame, label: str) -> None:
        log_rows_df = (
            materialize(log_rows(validated_df)) if states else log_rows(validated_df)
        )
        # Update current state first: it needs the log rows that this batch is about to overwrite.
        for state in states:
            state.catch_up(
                changed_log_rows(raw_log.uncombined(), log_rows_df, state.topic), label
            )
        raw_log.upsert(log_rows_df, label)

    def write_dead_letters(validated_df: DataFrame, label: str) -> None:
        dead_letters_df = dead_letters(validated_df).withColumn(
            "announced", lit(announce_to is not None)
        )
        dead_letters_df = dead_letter_table(lake).upsert(dead_letters_df, label)
        if announce_to is not None:
            announce_to.publish(to_dead_letter_messages(dead_letters_df.distinct()))

    def write_late_events(validated_df: DataFrame, label: str) -> None:
        late_df = late_event_table(lake).upsert(
            arrival_delays(validated_df, late_after).filter("is_late"), label
        )
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "%d accepted events came more than %s late",
                late_df.distinct().count(),
                late_after,
            )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(validate(_repartition_across_cores(batch_df))) as validated_df:
            # Populate the cache first, or the concurrent steps would each repeat validation on different executors.
            validated_df.write.format("noop").mode("append").save()
            map_concurrently(
                lake.spark,
                lambda step: step(validated_df, label),
                [write_valid_events, write_dead_letters, write_late_events],
            )

    query = start_consumer(
        lake,
        "ingestion",
        broker.subscribe(lake.spark, EVENT_TOPIC_NAMES),
        process_batch,
        every,
    )
    for state in states:
        run_after_termination(query, state.close)
    return query
