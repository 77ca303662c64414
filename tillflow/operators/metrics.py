"""Pipeline metrics as (name, value, timestamp) rows, and table-level summaries."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    greatest,
    inline,
    lit,
    struct,
    timestamp_seconds,
    to_date,
    unix_seconds,
    zeroifnull,
)

from tillflow.functions.measures import MONEY_TOTAL, money_total, is_successful_payment
from tillflow.functions.values import instant
from tillflow.operators.marts import PREVIEW_ROWS
from tillflow.operators.relational import literal_rows, top_rows, union_all

METRIC_VALUE = "decimal(18,2)"
TARGET_EVENTS_PER_MINUTE = 600
MINUTES_PER_DAY = 24 * 60

# The metrics that the monitor records every minute.
MINUTE_METRICS = (
    "events_processed_per_minute",
    "lag_monitoring_simulation",
    "failed_events",
    "total_revenue",
)


def daily_kpis(
    fact_orders: DataFrame, fact_payments: DataFrame, run_time: datetime
) -> DataFrame:
    """Compute two metrics for the run date: the successful payment total and the order count across all statuses."""
    run_date = to_date(instant(run_time))
    daily_payments_df = fact_payments.filter(
        is_successful_payment() & (col("payment_date") == run_date)
    )
    metric_dfs = {
        "daily_revenue": daily_payments_df.agg(money_total("amount")),
        "daily_orders": fact_orders.filter(col("order_date") == run_date).agg(
            F.count("*")
        ),
    }
    return union_all(
        metric_df.toDF("value").select(
            lit(name).alias("metric_name"),
            col("value").cast(METRIC_VALUE).alias("metric_value"),
            instant(run_time).alias("metric_timestamp"),
            instant(run_time).alias("created_at"),
        )
        for name, metric_df in metric_dfs.items()
    )


def total_revenue(daily_revenue: DataFrame) -> Decimal:
    """Return the all-time total of successful payments, or 0 if none. The daily mart is cheap to query often."""
    return daily_revenue.agg(money_total("revenue")).first()[0]


def epoch_minute(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return floor(unix_seconds(timestamp) / 60)


def minute_readings(
    minutes_df: DataFrame, dead_letters: DataFrame, target_rate: int, id_step: int
) -> DataFrame:
    """Compute four metrics per minute, timestamped at its end, with ids ``id_step`` apart from its ``first_id``.

    ``minutes_df`` has one row per ``minute`` with its ``deliveries``, ``dead_deliveries`` and ``revenue``. Failures
    are cumulative from midnight and cover both the dead-letter topic and the stored ``dead_letters``. Inputs are
    pre-aggregated by minute, so each daily window partition has at most 1,440 rows.
    """
    dlq_df = dead_letters.groupBy(epoch_minute("event_timestamp").alias("minute")).agg(
        F.count("*").alias("letters")
    )
    daily_window = Window.partitionBy(floor(col("minute") / MINUTES_PER_DAY)).orderBy(
        "minute"
    )
    failed_total = F.sum(zeroifnull("letters") + zeroifnull("dead_deliveries")).over(
        daily_window
    )
    counts_df = (
        minutes_df.join(dlq_df, "minute", "full")
        .withColumn("failed", failed_total)
        .dropna(subset="first_id")
    )

    shortfall = greatest(target_rate - col("deliveries"), lit(0))
    values = (col("deliveries"), shortfall, col("failed"), col("revenue"))
    metrics = [
        struct(
            (col("first_id") + index * id_step).alias("metric_id"),
            lit(name).alias("metric_name"),
            value.cast(METRIC_VALUE).alias("metric_value"),
        )
        for index, (name, value) in enumerate(zip(MINUTE_METRICS, values, strict=True))
    ]
    end_ts = timestamp_seconds((col("minute") + 1) * 60)
    return counts_df.select(
        inline(array(*metrics)),
        end_ts.alias("metric_timestamp"),
        end_ts.alias("created_at"),
    )


def latest_metrics(metrics: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the ``count`` most recent metric rows."""
    return top_rows(
        metrics, [desc("metric_timestamp"), "metric_name", "metric_id"], count
    )


# Candidate monetary columns for a table's total, in priority order.
_AMOUNT_COLUMNS = (
    "total_amount",
    "amount",
    "unit_price",
    "revenue",
    "lifetime_value",
    "gross_sales",
)


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the sum of its main monetary column (null if it has none)."""

    def select_amounts(name: str, df: DataFrame) -> DataFrame:
        amount = next(
            (col(column) for column in _AMOUNT_COLUMNS if column in df.columns),
            lit(None),
        )
        return df.select(
            lit(name).alias("table_name"), lit(1).alias("row"), amount.alias("amount")
        )

    seeds = [{"table_name": name} for name in tables]
    seed_df = literal_rows(
        next(iter(tables.values())).sparkSession,
        seeds,
        "table_name string, row int, amount int",
    )
    grouped = union_all(
        [seed_df, *(select_amounts(name, df) for name, df in tables.items())]
    ).groupBy("table_name")
    return grouped.agg(
        F.count("row").alias("row_count"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"),
    )
