"""Reporting marts built on the star schema. Amounts are summed without currency conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    zeroifnull,
)

from tillflow.functions.measures import MONEY_TOTAL, exact_ratio, is_successful_payment
from tillflow.operators.relational import top_rows
from tillflow.operators.sequences import with_rank

PREVIEW_ROWS = 10


def daily_revenue(fact_payments: DataFrame) -> DataFrame:
    """Aggregate successful payments into daily revenue, paid orders and average payment. Days with none are omitted."""
    order_totals = (
        fact_payments.filter(is_successful_payment())
        .groupBy(col("payment_date").alias("date_day"), "order_id")
        .agg(F.sum("amount").alias("paid"), F.count("*").alias("payments"))
    )
    revenue = F.sum("paid").cast(MONEY_TOTAL)
    return order_totals.groupBy("date_day").agg(
        revenue.alias("revenue"),
        F.count("order_id").alias("total_orders"),
        (revenue / F.sum("payments")).cast("decimal(16,6)").alias("avg_order_value"),
    )


def customer_lifetime_value(fact_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum successful payments on each customer's orders, regardless of payer. The total is null if there are none.

    Payments are pre-aggregated by order, so the join is one-to-one and cannot fan out.
    """
    order_totals = (
        payments.filter(is_successful_payment())
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid"))
    )
    return (
        fact_orders.join(order_totals, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum("paid").cast(MONEY_TOTAL).alias("lifetime_value"),
            F.count("order_id").alias("total_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def product_sales(fact_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Compute units sold and gross sales for each ordered product, including cancelled orders."""
    sales = fact_orders.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("total_amount").alias("gross_sales"),
    )
    return sales.join(dim_products, "product_id").select(
        "product_id", "product_name", "units_sold", "gross_sales"
    )


def top_selling_products(fact_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Rank all rows of :func:`product_sales` by units sold, breaking ties by product id."""
    return with_rank(
        product_sales(fact_orders, dim_products),
        "sales_rank",
        [-col("units_sold"), "product_id"],
    )


def conversion_rate(fact_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Compute each customer's successful payment count, on any order, as a percentage of their own order count."""
    order_counts = fact_orders.groupBy("user_id").agg(
        F.count("*").alias("order_events")
    )
    payment_counts = (
        fact_payments.filter(is_successful_payment())
        .groupBy("user_id")
        .agg(F.count("*").alias("payments"))
    )
    paid_orders = zeroifnull("payments")
    return order_counts.join(payment_counts, "user_id", "left").select(
        "user_id",
        "order_events",
        paid_orders.alias("paid_orders"),
        exact_ratio(100 * paid_orders, col("order_events"), "decimal(18,2)").alias(
            "conversion_rate_pct"
        ),
    )


def recent_revenue(revenue: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the most recent days of :func:`daily_revenue`."""
    return top_rows(revenue, [desc("date_day")], count)


def top_customers(
    lifetime_values: DataFrame, count: int = PREVIEW_ROWS, nulls_last: bool = False
) -> DataFrame:
    """Return the customers with the highest lifetime value. Nulls (no payments) sort first unless ``nulls_last``."""
    descending = desc_nulls_last if nulls_last else desc_nulls_first
    return top_rows(lifetime_values, [descending("lifetime_value"), "user_id"], count)


def top_products(sales: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top products by units sold."""
    return top_rows(sales.drop("sales_rank"), [desc("units_sold"), "product_id"], count)


def conversion_preview(conversion: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return a deterministic preview of :func:`conversion_rate`, ordered by user id."""
    return top_rows(conversion, ["user_id"], count)
