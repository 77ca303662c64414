"""Order funnel, payment reconciliation and price audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tillflow.functions.measures import MONEY_TOTAL, is_successful_payment
from tillflow.operators.sequences import (
    last_before,
    range_partition,
    with_running_aggregates,
)
from tillflow.operators.staging import (
    VERSION_ORDER,
    get_latest_events,
    get_earliest_events,
    stage_events,
)
from tillflow.topics import ORDERS, PAYMENTS, PRODUCTS, SHIPPING


def order_funnel(log_df: DataFrame) -> DataFrame:
    """Count orders per placement date that were ever paid, then shipped and delivered, and those currently cancelled.

    Each topic is reduced to one row per order first, so the joins are one-to-one and co-partitioned.
    """
    orders_df = (
        stage_events(log_df, ORDERS)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            to_date(F.min("event_timestamp")).alias("placed_date"),
            max_by(col("order_status") == "CANCELLED", struct(*VERSION_ORDER)).alias(
                "is_cancelled"
            ),
        )
    )
    paid_df = (
        stage_events(log_df, PAYMENTS)
        .filter(is_successful_payment())
        .select("order_id")
        .distinct()
        .withColumn("is_paid", lit(True))
    )
    shipped_df = (
        stage_events(log_df, SHIPPING)
        .filter(col("shipping_status").isin("SHIPPED", "IN_TRANSIT", "DELIVERED"))
        .groupBy("order_id")
        .agg(bool_or(col("shipping_status") == "DELIVERED").alias("is_delivered"))
    )
    return (
        orders_df.join(paid_df.join(shipped_df, "order_id", "left"), "order_id", "left")
        .groupBy("placed_date")
        .agg(
            count("*").alias("orders"),
            count("is_paid").alias("paid"),
            count("is_delivered").alias("shipped"),
            count_if("is_delivered").alias("delivered"),
            count_if("is_cancelled").alias("cancelled"),
        )
    )


def reconcile_payments(log_df: DataFrame) -> DataFrame:
    """Reconcile each order's amount due with the amount paid and classify the outcome."""
    orders_df = get_latest_events(
        log_df, ORDERS, "order_status", "total_amount", "currency"
    ).dropna(subset="order_id")
    paid_currency = when(is_successful_payment(), col("currency"))
    payments_df = (
        get_latest_events(
            log_df, PAYMENTS, "order_id", "amount", "currency", "payment_status"
        )
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("payments"),
            F.sum(when(is_successful_payment(), col("amount"))).alias("paid"),
            F.sum(when(col("payment_status") == "REFUNDED", col("amount"))).alias(
                "refunded"
            ),
            # If any payment currency differs from the order's, either the min or the max must differ too.
            F.min(paid_currency).alias("least_currency"),
            F.max(paid_currency).alias("greatest_currency"),
        )
    )
    amount_paid = zeroifnull("paid").cast(MONEY_TOTAL)
    amount_due = when(
        col("order_status") != "CANCELLED", col("total_amount")
    ).otherwise(0)
    balance = (amount_paid - amount_due).cast(MONEY_TOTAL)
    outcome = (
        when(col("order_status").isNull(), "no_order")
        .when(balance == 0, "settled")
        .when(balance > 0, "overpaid")
        .when(amount_paid == 0, "unpaid")
        .otherwise("underpaid")
    )
    currency_mismatch = (col("least_currency") != col("currency")) | (
        col("greatest_currency") != col("currency")
    )
    return orders_df.join(payments_df, "order_id", "full").select(
        "order_id",
        "order_status",
        "total_amount",
        zeroifnull("payments").alias("payments"),
        amount_paid.alias("paid_amount"),
        zeroifnull("refunded").cast(MONEY_TOTAL).alias("refunded_amount"),
        balance.alias("balance"),
        outcome.alias("outcome"),
        currency_mismatch.eqNullSafe(True).alias("currency_mismatch"),
    )


def audit_prices(log_df: DataFrame) -> DataFrame:
    """Compare each order's initial price with the catalog price in effect when it was placed.

    This is an as-of join. Orders and price changes are unioned into one timeline per product and the latest price is
    forward-filled, which avoids a many-to-many join between a popular product's orders and its price history.
    """
    orders_df = get_earliest_events(
        log_df, ORDERS, "product_id", "event_timestamp", "quantity", "unit_price"
    )
    prices_df = stage_events(log_df, PRODUCTS).dropna(subset="product_id")
    prices_df = prices_df.select(
        "product_id", *VERSION_ORDER, col("unit_price").alias("list_price")
    )
    # Price changes have a null order_id and nulls sort first, so a change applies to orders with the same timestamp.
    order_cols = ["event_timestamp", "order_id", *VERSION_ORDER[1:]]
    timeline_df = range_partition(
        orders_df.unionByName(prices_df, allowMissingColumns=True),
        PRODUCTS.key,
        order_cols,
    )
    priced_df = with_running_aggregates(
        timeline_df,
        PRODUCTS.key,
        order_cols,
        catalog_price=last_before(col("list_price")),
    )

    price_diff = col("unit_price") - col("catalog_price")
    verdict = (
        when(price_diff == 0, "match")
        .when(price_diff < 0, "below")
        .when(price_diff > 0, "above")
        .otherwise("no_price")
    )
    return priced_df.dropna(subset="order_id").select(
        "order_id",
        "product_id",
        col("event_timestamp").alias("placed_at"),
        "quantity",
        "unit_price",
        "catalog_price",
        (col("quantity") * price_diff).cast("decimal(24,2)").alias("price_gap"),
        verdict.alias("verdict"),
    )
