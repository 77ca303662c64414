"""Maintain hourly revenue per currency, adjusting for refunds and corrections.

Payment updates can arrive arbitrarily late, so no watermark can finalize an hour. Spark's state store keeps each
payment's latest message and every hourly bucket it has contributed to. Each batch upserts its payments' entries in
those buckets and recomputes the bucket totals, reading only the affected day partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_trunc,
    explode,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.measures import MONEY_TOTAL, money_total, is_successful_payment
from tillflow.operators.relational import last_per_key
from tillflow.operators.validation import accepted_events
from tillflow.sources.brokers import Broker
from tillflow.sources.lake import Lake
from tillflow.sources.tables import KeyedTable
from tillflow.streaming.consumer import start_consumer
from tillflow.topics import PAYMENTS

_REVENUE_KEY = ("hour_start", "currency")
_REVENUE_SCHEMA = (
    f"hour_start timestamp, currency string, payments bigint, revenue {MONEY_TOTAL}"
)
# A null amount marks a retracted entry.
_REVENUE_ENTRY_SCHEMA = "day date, hour_start timestamp, currency string, payment_id string, amount decimal(12,2)"


def revenue_table(lake: Lake) -> KeyedTable:
    """Return the revenue table, with one row per hour and currency that has a successful payment."""

    def merge_totals(df: DataFrame) -> DataFrame:
        return last_per_key(df, _REVENUE_KEY, ["load"]).filter(col("payments") > 0)

    return lake.keyed_table(
        "live.revenue", _REVENUE_SCHEMA, _REVENUE_KEY, combine=merge_totals
    )


def _revenue_bucket() -> Column:
    """Return the (hour, currency) bucket for a successful payment, or null otherwise."""
    return when(
        is_successful_payment(),
        struct(date_trunc("hour", "event_timestamp").alias("hour_start"), "currency"),
    )


def start_live_revenue(
    broker: Broker, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the consumer that maintains ``live.revenue`` from valid payment messages."""
    entry_key = ("day", *_REVENUE_KEY, "payment_id")
    entry_table = lake.keyed_table(
        "state.payments", _REVENUE_ENTRY_SCHEMA, entry_key, partition_by=["day"]
    )

    def process_batch(payments_df: DataFrame, label: str) -> None:
        amount = when(
            col("account") == col("latest.account"), col("latest.amount")
        ).alias("amount")
        entries_df = payments_df.withColumn("account", explode("accounts")).select(
            "account.*", "payment_id", amount
        )
        entries_df = entry_table.upsert(
            entries_df.withColumn("day", to_date("hour_start")), label
        )
        affected_buckets = entry_table.lookup(
            entries_df.select("day", *_REVENUE_KEY)
        ).groupBy(*_REVENUE_KEY)
        totals_df = affected_buckets.agg(
            count("amount").alias("payments"), money_total("amount").alias("revenue")
        )
        revenue_table(lake).upsert(totals_df, label)

    fields = ["payment_id", "amount", "currency", "payment_status"]
    events_df = accepted_events(
        broker.subscribe(lake.spark, [PAYMENTS.name]), [PAYMENTS], fields
    )
    latest = F.max(
        struct(
            "event_timestamp", "arrival", _revenue_bucket().alias("account"), "amount"
        )
    ).alias("latest")
    states_df = events_df.groupBy("payment_id").agg(
        latest, collect_set(_revenue_bucket()).alias("accounts")
    )
    return start_consumer(
        lake, "live_revenue", states_df, process_batch, every, output_mode="update"
    )
