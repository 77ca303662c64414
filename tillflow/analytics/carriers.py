"""On-time delivery and transit time metrics per carrier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, when

from tillflow.functions.measures import MICROS_PER_HOUR, micros_between, week_start
from tillflow.operators.relational import join_parent
from tillflow.operators.sequences import (
    range_partition,
    sum_before,
    with_running_aggregates,
)
from tillflow.operators.staging import get_latest_events
from tillflow.topics import SHIPPING

_GROUP_KEYS = ["carrier", "ship_week"]
_COUNT_COLUMNS = ("shipments", "delivered", "on_time", "overdue")


def transit_micros() -> Column:
    """Return a shipment's transit time in microseconds, or null if it is undelivered or the duration is negative."""
    transit = micros_between("shipped_timestamp", "delivered_timestamp")
    return when(transit >= 0, transit)


def carrier_performance(log_df: DataFrame, today: date) -> DataFrame:
    """Compute shipment counts, on-time counts and exact transit time percentiles per carrier and ship week.

    Spark's exact percentile holds an entire group in memory. A cumulative count over the sorted transit times is used
    to find the target rank instead, which scales even when the data is skewed toward one carrier.
    """
    is_delivered = col("shipping_status").eqNullSafe("DELIVERED")
    due_date = col("estimated_delivery_date")
    transit = when(is_delivered, transit_micros())
    transit_counts_df = (
        get_latest_events(
            log_df,
            SHIPPING,
            *[name for name in SHIPPING.field_names if name != "order_id"],
        )
        .dropna(subset="shipped_timestamp")
        .fillna({"carrier": "UNKNOWN"})
        .groupBy(
            "carrier",
            week_start("shipped_timestamp").alias("ship_week"),
            transit.alias("transit"),
        )
        .agg(
            count("*").alias("shipments"),
            count(transit).alias("delivered"),
            count_if(
                transit.isNotNull() & (to_date("delivered_timestamp") <= due_date)
            ).alias("on_time"),
            count_if(~is_delivered & (due_date < today)).alias("overdue"),
        )
    )
    partitioned_df = range_partition(transit_counts_df, _GROUP_KEYS, ["transit"])
    ranked_df = with_running_aggregates(
        partitioned_df, _GROUP_KEYS, ["transit"], faster=sum_before(col("delivered"))
    )
    group_totals_df = partitioned_df.groupBy(*_GROUP_KEYS).agg(
        F.sum("delivered").alias("all_delivered")
    )

    def percentile_hours(percentile: int) -> Column:
        reaches_rank = 100 * (col("faster") + col("delivered")) >= percentile * col(
            "all_delivered"
        )
        return F.min(when(reaches_rank, col("transit"))) / MICROS_PER_HOUR

    return (
        join_parent(ranked_df, group_totals_df, _GROUP_KEYS, "inner")
        .groupBy(*_GROUP_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            percentile_hours(50).alias("median_hours"),
            percentile_hours(90).alias("p90_hours"),
        )
    )
