"""Warehouse queries: staging views, silver tables, star schema, marts and mart previews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tillflow.analytics import revenue
from tillflow.functions.values import instant
from tillflow.operators import marts, metrics, star
from tillflow.operators.relational import mark_for_shuffle_reuse, union_all
from tillflow.operators.staging import get_latest_events
from tillflow.plans import catalog, refresh
from tillflow.plans.inventory_load import load_inventory_fact
from tillflow.queries.clocks import FIRST_RUN, LAST_RUN
from tillflow.sources.exports import read_export, read_log
from tillflow.sources.lake import Lake
from tillflow.topics import ORDERS, PAYMENTS, PRODUCTS, SHIPPING, USERS


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable order events as typed columns."""
    return refresh.staging_view(read_log(spark, data_dir), ORDERS)


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable payment events as typed columns."""
    return refresh.staging_view(read_log(spark, data_dir), PAYMENTS)


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable user events as typed columns."""
    return refresh.staging_view(read_log(spark, data_dir), USERS)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable product catalog events as typed columns."""
    return refresh.staging_view(read_log(spark, data_dir), PRODUCTS)


def stg_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable shipping events as typed columns."""
    return refresh.staging_view(read_log(spark, data_dir), SHIPPING)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each order."""
    return star.build_silver(read_log(spark, data_dir), ORDERS)


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each payment."""
    return star.build_silver(read_log(spark, data_dir), PAYMENTS)


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current profile of each user."""
    return star.build_silver(read_log(spark, data_dir), USERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each product."""
    return star.build_silver(read_log(spark, data_dir), PRODUCTS)


def silver_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each shipment."""
    return star.build_silver(read_log(spark, data_dir), SHIPPING)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension, with placeholder rows for users who have orders but no profile."""
    log = read_log(spark, data_dir)
    return star.dim_users(
        star.build_silver(log, USERS), get_latest_events(log, ORDERS, "user_id")
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with placeholder rows for ordered products missing from the catalog."""
    log = read_log(spark, data_dir)
    return star.dim_products(
        star.build_silver(log, PRODUCTS), get_latest_events(log, ORDERS, "product_id")
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table from current orders that reference both a user and a product."""
    return star.order_facts(star.filter_booked_orders(silver_orders(spark, data_dir)))


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact table from current payments with a matching order in ``fact_orders``."""
    log = read_log(spark, data_dir)
    return _booked_payments(log, star.get_booked_orders(log))


def _booked_payments(log: DataFrame, orders: DataFrame) -> DataFrame:
    return star.filter_by_orders(
        star.payment_facts(star.build_silver(log, PAYMENTS)), orders
    )


def fact_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipping fact table from current shipments with a matching order in ``fact_orders``."""
    log = read_log(spark, data_dir)
    return star.filter_by_orders(
        star.shipping_facts(star.build_silver(log, SHIPPING)),
        star.get_booked_orders(log),
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, paid order count and average payment amount per day."""
    return marts.daily_revenue(fact_payments(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value and first and last order dates."""
    log = read_log(spark, data_dir)
    orders = star.get_booked_orders(log, "event_timestamp").withColumn(
        "order_date", to_date("event_timestamp")
    )
    return marts.customer_lifetime_value(
        orders, get_latest_events(log, PAYMENTS, "order_id", "amount", "payment_status")
    )


def _orders_and_products(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    orders = mark_for_shuffle_reuse(
        star.get_booked_orders(log, "quantity", "total_amount")
    )
    return orders, star.dim_products(star.build_silver(log, PRODUCTS), orders)


def top_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ordered products by units sold."""
    return marts.top_selling_products(*_orders_and_products(read_log(spark, data_dir)))


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's successful payments as a percentage of their orders."""
    log = read_log(spark, data_dir)
    orders = mark_for_shuffle_reuse(star.get_booked_orders(log))
    return marts.conversion_rate(orders, _booked_payments(log, orders))


def recent_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent days with revenue."""
    return marts.recent_revenue(daily_revenue(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by lifetime value, with nulls (no payments) sorted first and then last."""
    clv_df = mark_for_shuffle_reuse(customer_lifetime_value(spark, data_dir))
    return union_all(
        marts.top_customers(clv_df, nulls_last=nulls_last).select(
            lit(ordering).alias("ordering"), "*"
        )
        for ordering, nulls_last in (("nulls_first", False), ("nulls_last", True))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold."""
    return marts.top_products(
        marts.product_sales(*_orders_and_products(read_log(spark, data_dir)))
    )


def conversion_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates for the first ten customers, ordered by ID."""
    return marts.conversion_preview(conversion_rate(spark, data_dir))


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent monitoring metric records."""
    return metrics.latest_metrics(read_export(spark, data_dir, "stored_metrics"))


def calendar_sales(
    spark: SparkSession, data_dir: str, clock: datetime = LAST_RUN
) -> DataFrame:
    """Join the date dimension to daily orders and revenue, including days with no sales."""
    gold = refresh.preview_star(read_log(spark, data_dir), clock)
    return revenue.calendar_sales(
        gold["dim_date"],
        gold["fact_orders"],
        marts.daily_revenue(gold["fact_payments"]),
    )


def warehouse_refresh(
    spark: SparkSession, data_dir: str, clock: datetime = LAST_RUN
) -> DataFrame:
    """Run a full refresh of all twenty models and return a summary of the published models."""
    lake = Lake.scratch(spark, "refresh")
    return refresh.describe_models(
        refresh.refresh_warehouse(read_log(spark, data_dir), lake, clock)
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and register the models in the SQL catalog for both scheduled runs, then return column metadata."""
    log = read_log(spark, data_dir)
    lake = Lake.scratch(spark, "catalog")
    for clock, snapshot in (
        FIRST_RUN,
        log.filter(col("ingestion_ts") < instant(FIRST_RUN)),
    ), (LAST_RUN, log):
        refresh.refresh_warehouse(snapshot, lake, clock)
        catalog.register_models(lake)
    return catalog.describe_columns(spark)


def fact_inventory_daily(
    spark: SparkSession, data_dir: str, clock: datetime = LAST_RUN
) -> DataFrame:
    """Write and return closing stock levels and values per product, warehouse and day."""
    return load_inventory_fact(
        read_log(spark, data_dir), Lake.scratch(spark, "inventory-fact"), clock
    )
