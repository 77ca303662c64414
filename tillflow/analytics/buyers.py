"""Approximate distinct buyer counts over any date range, using daily HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    to_date,
    when,
)

from tillflow.operators.staging import stage_events
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table
from tillflow.topics import ORDERS

# 2^14 buckets: at most 16 KB per day, for a standard error of 0.8%.
_LG_CONFIG_K = 14


def buyer_sketch_table(lake: Lake) -> Table:
    """Return the table that stores the output of :func:`daily_buyer_sketches`."""
    return lake.table(
        "summaries.daily_buyers", "date_day date, order_events bigint, buyers binary"
    )


def daily_buyer_sketches(log_df: DataFrame) -> DataFrame:
    """Return the daily count of order events with a non-null user ID and an HLL sketch of those users."""
    # Add a prefix because sketches ignore empty strings, but an empty ID must still count as a user.
    buyer_key = concat(lit("user:"), "user_id")
    return (
        stage_events(log_df, ORDERS)
        .dropna(subset="user_id")
        .groupBy(to_date("event_timestamp").alias("date_day"))
        .agg(
            count("*").alias("order_events"),
            hll_sketch_agg(buyer_key, _LG_CONFIG_K).alias("buyers"),
        )
    )


def estimate_distinct_buyers(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate distinct buyers from ``start_date`` to ``end_date`` inclusive, without scanning the event log."""
    in_range_df = sketches_df.filter(col("date_day").between(start_date, end_date))
    return in_range_df.agg(hll_sketch_estimate(hll_union_agg("buyers"))).first()[0]


def estimate_rolling_buyers(
    sketches_df: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each day with a sketch, estimate distinct buyers over windows of ``window_sizes`` days ending on that day."""
    day_offset = col("age")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(day_offset < size, col("buyers")))
        ).alias(f"buyers_{size}d")
        for size in window_sizes
    ]
    return (
        sketches_df.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_sizes) - 1)))
        )
        .groupBy(date_add("date_day", day_offset).alias("date_day"))
        .agg(
            F.max(when(day_offset == 0, col("order_events"))).alias("order_events"),
            *estimates,
        )
        .dropna(subset="order_events")
    )
