"""Join the order and payment streams to find orders that weren't paid within the timeout.

A stream-stream outer join requires a watermark, so it would drop late messages, and it could not update a match when
an earlier order placement arrives. Instead, the consumer stores both sides partitioned by day: a placement under its
event date, and a payment under every date on which a matching order could have been placed. Each batch recomputes
matches for its orders in the affected partitions only, and the row from the earliest day is kept for each order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    sequence,
    to_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.measures import exceeds, micros_between, is_successful_payment
from tillflow.operators.relational import (
    first_per_key,
    join_parent,
    last_per_key,
    mark_for_shuffle_reuse,
)
from tillflow.operators.validation import ARRIVAL_TYPE, accepted_events
from tillflow.sources.brokers import Broker
from tillflow.sources.lake import Lake
from tillflow.sources.tables import KeyedTable
from tillflow.streaming.consumer import start_consumer
from tillflow.topics import ORDERS, PAYMENTS

PAYMENT_TIMEOUT = timedelta(minutes=30)

# Per day and order: one row per successful payment timestamp, plus a placement row with a null ``paid_at``.
_DAILY_KEY = ["day", "order_id"]
_EVENT_KEY = (*_DAILY_KEY, "paid_at")
_EVENT_SCHEMA = f"""day date, order_id string, paid_at timestamp, event_timestamp timestamp, arrival {ARRIVAL_TYPE},
    payment_id string, amount decimal(12,2)"""
_MATCH_SCHEMA = """order_id string, placed_at timestamp, paid_in_time boolean, payment_id string, paid_at timestamp,
    amount decimal(12,2)"""


def match_table(lake: Lake) -> KeyedTable:
    """Return the match table: one row per placed order, with its first on-time successful payment, if any."""

    def deduplicate_matches(df: DataFrame) -> DataFrame:
        return last_per_key(
            df.withColumn("lead", -unix_micros("placed_at")),
            ORDERS.key,
            ["lead", "load"],
        )

    return lake.keyed_table(
        "live.payment_matches", _MATCH_SCHEMA, ORDERS.key, combine=deduplicate_matches
    )


def _get_earliest_events(steps: DataFrame) -> DataFrame:
    sort_columns = ["event_timestamp", "arrival"]
    return first_per_key(
        steps, _EVENT_KEY, sort_columns, [*sort_columns, "payment_id", "amount"]
    )


def _match_orders_to_payments(steps: DataFrame, within: timedelta) -> DataFrame:
    is_payment = col("paid_at").isNotNull()
    delay_micros = micros_between("placed_at", "paid_at")
    orders_df = steps.filter(~is_payment).select(
        *_DAILY_KEY, col("event_timestamp").alias("placed_at")
    )
    payments_df = join_parent(steps.filter(is_payment), orders_df, _DAILY_KEY, "inner")
    on_time_df = payments_df.filter(
        (delay_micros >= 0) & ~exceeds(delay_micros, within)
    )
    first_payments_df = first_per_key(
        on_time_df, _DAILY_KEY, ["paid_at"], ["payment_id", "paid_at", "amount"]
    )
    return orders_df.join(first_payments_df, _DAILY_KEY, "left").withColumn(
        "paid_in_time", is_payment
    )


def start_payment_match(
    broker: Broker,
    lake: Lake,
    within: timedelta = PAYMENT_TIMEOUT,
    every: str | None = None,
) -> StreamingQuery:
    """Start the consumer that keeps ``live.payment_matches``. Either side may come first; refunds undo nothing."""
    table_options = {"combine": _get_earliest_events, "partition_by": ["day"]}
    event_table = lake.keyed_table(
        "state.order_steps", _EVENT_SCHEMA, _EVENT_KEY, **table_options
    )
    fields = ["order_id", "order_status", "payment_id", "amount", "payment_status"]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        is_payment = col("topic") == PAYMENTS.name
        events_df = accepted_events(batch_df, [ORDERS, PAYMENTS], fields)
        events_df = events_df.filter(
            when(is_payment, is_successful_payment()).otherwise(
                col("order_status") == "PLACED"
            )
        )
        paid_at = when(is_payment, col("event_timestamp"))
        days = sequence(
            to_date(coalesce(paid_at - within, "event_timestamp")),
            to_date("event_timestamp"),
        )
        written_df = event_table.upsert(
            _get_earliest_events(
                events_df.withColumns({"paid_at": paid_at, "day": explode(days)})
            ),
            label,
        )
        affected_df = mark_for_shuffle_reuse(
            event_table.lookup(written_df.select(*_DAILY_KEY))
        )
        match_table(lake).upsert(_match_orders_to_payments(affected_df, within), label)

    messages_df = broker.subscribe(lake.spark, [ORDERS.name, PAYMENTS.name])
    return start_consumer(lake, "payment_match", messages_df, process_batch, every)
