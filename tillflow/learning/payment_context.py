"""Payment enrichment and features shared by the fraud and anomaly models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, log1p

from tillflow.operators.relational import join_parent, mark_for_shuffle_reuse
from tillflow.operators.staging import get_latest_events
from tillflow.topics import ORDERS, PAYMENTS, USERS


def enrich_payments(event_log: DataFrame) -> DataFrame:
    """Return current payments with the order's owner, product, attempt and failure counts, and payer signup time."""
    payment_cols = (
        "order_id",
        "user_id",
        "amount",
        "payment_method",
        "payment_status",
        "event_timestamp",
    )
    payments = mark_for_shuffle_reuse(
        get_latest_events(event_log, PAYMENTS, *payment_cols)
    ).dropna(subset="payment_id")
    attempts = payments.groupBy("order_id").agg(
        count("*").alias("order_attempts"),
        count_if(col("payment_status") == "FAILED").alias("order_failures"),
    )
    orders = get_latest_events(
        event_log, ORDERS, "user_id", "product_id"
    ).withColumnRenamed("user_id", "owner_id")
    with_order = join_parent(
        payments, attempts.join(orders, "order_id", "left"), "order_id", "left"
    )
    with_payer = join_parent(
        with_order, get_latest_events(event_log, USERS, "signup_ts"), "user_id", "left"
    )
    return with_payer.fillna({"order_attempts": 1, "order_failures": 0})


def log_amount() -> Column:
    """Return ``log1p(amount)``, which is roughly normally distributed. Negative amounts are clipped to 0."""
    return log1p(greatest(col("amount").cast("double"), lit(0.0)))


def is_third_party_payment() -> Column:
    """Return whether the payer differs from the order's owner; false if either is null."""
    return (col("user_id") != col("owner_id")).eqNullSafe(True)
