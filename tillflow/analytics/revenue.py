"""Revenue rollups by segment, daily sales and revenue restatements."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    to_date,
    when,
    zeroifnull,
)

from tillflow.functions.measures import MONEY_TOTAL, money_total, is_successful_payment
from tillflow.functions.values import instant
from tillflow.operators.relational import join_parent, last_per_key
from tillflow.operators.staging import VERSION_ORDER, get_latest_events, stage_events
from tillflow.operators.star import UNKNOWN, filter_booked_orders, get_booked_orders
from tillflow.topics import ORDERS, PAYMENTS, PRODUCTS, USERS, Topic


def revenue_rollup(log_df: DataFrame) -> DataFrame:
    """Roll up revenue by currency, buyer country and product category, with subtotals labeled ``ALL``.

    Currencies aren't converted, so there is no grand total. Each order has one country and one category, so order
    counts are additive; only buyers need a distinct count per level.
    """
    paid_df = (
        get_latest_events(
            log_df, PAYMENTS, "order_id", "amount", "currency", "payment_status"
        )
        .filter(is_successful_payment())
        .groupBy("order_id", "currency")
        .agg(F.sum("amount").alias("revenue"), count("*").alias("payments"))
    )
    sales_df = join_parent(paid_df, get_booked_orders(log_df), "order_id", "inner")
    sales_df = join_parent(
        sales_df, get_latest_events(log_df, USERS, "country"), "user_id", "left"
    )
    sales_df = join_parent(
        sales_df, get_latest_events(log_df, PRODUCTS, "category"), "product_id", "left"
    )

    rollup_cols = ["currency", "country", "category"]
    totals_df = (
        sales_df.fillna(UNKNOWN, rollup_cols[1:])
        .groupingSets([rollup_cols[:depth] for depth in (3, 2, 1)], *rollup_cols)
        .agg(
            (lit(3) - grouping("country") - grouping("category")).alias("depth"),
            money_total("revenue").alias("revenue"),
            F.sum("payments").alias("payments"),
            count("*").alias("orders"),
            count_distinct("user_id").alias("buyers"),
        )
    )
    return totals_df.fillna("ALL", rollup_cols[1:]).select(
        "depth", *rollup_cols, "revenue", "payments", "orders", "buyers"
    )


def revenue_restatement(log_df: DataFrame, published_at: datetime) -> DataFrame:
    """Compare daily revenue as of ``published_at`` with its current value, for days that had ended by then."""
    cutoff = instant(published_at)
    is_before = col("is_before")

    def build_before_after_snapshots(topic: Topic, *columns: str) -> DataFrame:
        snapshot_flags = when(
            col("ingestion_ts") < cutoff, lit([True, False])
        ).otherwise(lit([False]))
        versions_df = stage_events(log_df, topic).withColumn(
            "is_before", explode(snapshot_flags)
        )
        return last_per_key(
            versions_df, [*topic.key, "is_before"], VERSION_ORDER, columns
        )

    orders_df = filter_booked_orders(
        build_before_after_snapshots(ORDERS, "user_id", "product_id")
    ).select("order_id", "is_before")
    payments_df = build_before_after_snapshots(
        PAYMENTS, "order_id", "event_timestamp", "amount", "payment_status"
    )
    payments_df = payments_df.withColumn("date_day", to_date("event_timestamp"))
    payments_df = payments_df.filter(
        is_successful_payment() & (col("date_day") < to_date(cutoff))
    )
    payment_amounts_df = (
        join_parent(payments_df, orders_df, ["order_id", "is_before"], "left_semi")
        .groupBy("date_day", "payment_id")
        .agg(
            F.max(when(is_before, col("amount"))).alias("before"),
            F.max(when(~is_before, col("amount"))).alias("after"),
        )
    )
    amount_before = col("before")
    amount_after = col("after")
    return payment_amounts_df.groupBy("date_day").agg(
        money_total(amount_before).alias("revenue_before"),
        money_total(amount_after).alias("revenue_after"),
        (money_total(amount_after) - money_total(amount_before))
        .cast(MONEY_TOTAL)
        .alias("revenue_change"),
        count_if(amount_before.isNull()).alias("payments_added"),
        count_if(amount_after.isNull()).alias("payments_removed"),
        count_if(amount_before != amount_after).alias("payments_changed"),
    )


def calendar_sales(
    calendar_df: DataFrame, fact_orders_df: DataFrame, daily_revenue_df: DataFrame
) -> DataFrame:
    """Return order counts and revenue for every calendar day, zero-filling missing days so charts have no gaps."""
    daily_orders_df = fact_orders_df.groupBy(col("order_date").alias("date_day")).agg(
        count("*").alias("orders")
    )
    daily_sales_df = calendar_df.join(daily_orders_df, "date_day", "left").join(
        daily_revenue_df, "date_day", "left"
    )
    return daily_sales_df.select(
        *calendar_df.columns,
        zeroifnull("orders").alias("orders"),
        zeroifnull("revenue").cast(MONEY_TOTAL).alias("revenue"),
    )
