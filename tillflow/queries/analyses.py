"""Business and operational analyses of an exported event log."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import (
    accounts,
    backtest,
    buyers,
    carriers,
    customers,
    inventory,
    orders,
    revenue,
    statuses,
    traffic,
)
from tillflow.queries.clocks import FIRST_RUN, TODAY
from tillflow.sources.exports import read_export, read_log
from tillflow.sources.lake import Lake


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment, shipping and delivery funnel for each day's new orders."""
    return orders.order_funnel(read_log(spark, data_dir))


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total with the amount paid."""
    return orders.reconcile_payments(read_log(spark, data_dir))


def order_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price charged on each order with the catalog price at order time."""
    return orders.audit_prices(read_log(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transitions and their durations for orders, payments and shipments."""
    return statuses.status_transitions(read_log(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by currency, country and category, with subtotals."""
    return revenue.revenue_rollup(read_log(spark, data_dir))


def revenue_restatement(
    spark: SparkSession, data_dir: str, published_at: datetime = FIRST_RUN
) -> DataFrame:
    """Return changes to published daily revenue caused by late events, refunds and corrections."""
    return revenue.revenue_restatement(read_log(spark, data_dir), published_at)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user profile history with one row per validity period (SCD Type 2)."""
    return customers.user_history(read_log(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly cohort of first-time buyers who order again in later weeks."""
    return customers.cohort_retention(read_log(spark, data_dir))


def carrier_performance(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return on-time performance, overdue shipments and transit times per carrier and week."""
    return carriers.carrier_performance(read_log(spark, data_dir), today)


def inventory_position(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each product's stock level and days of supply."""
    return inventory.inventory_position(read_log(spark, data_dir), today)


def low_stock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each low-stock period with its start, lowest stock level and recovery."""
    return inventory.low_stock_episodes(read_log(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that pay for each other's orders or share an email address."""
    return accounts.linked_accounts(read_log(spark, data_dir))


def fraud_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate fraud risk from accounts with large payments to their counterparties."""
    return accounts.propagate_risk(read_log(spark, data_dir))


def fraud_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fraud alert, reporting detected and missed fraud at every possible threshold."""
    return backtest.threshold_backtest(
        read_log(spark, data_dir), read_export(spark, data_dir, "payment_reviews")
    )


def daily_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested, late and rejected events per day and topic, with the top rejection reason."""
    return traffic.daily_reject_rate(
        read_log(spark, data_dir), read_export(spark, data_dir, "dead_letters")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types observed in payloads."""
    return traffic.schema_drift(read_log(spark, data_dir))


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of ingestion latency per topic and day."""
    return traffic.ingest_delay(read_log(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent user, product and order keys in each topic."""
    return traffic.hot_keys(read_log(spark, data_dir))


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily buyer sketches and estimate daily, 7-day and 28-day distinct buyers from the sketches alone."""
    table = buyers.buyer_sketch_table(Lake.scratch(spark, "buyers"))
    return buyers.estimate_rolling_buyers(
        table.replace(buyers.daily_buyer_sketches(read_log(spark, data_dir)))
    )
