"""Fraud and low-stock alert rules.

Alerts intentionally skip schema validation: a large payment should be reviewed even if its currency is misspelled.
Each rule returns the messages that trigger an alert, plus unprocessable messages tagged with a ``skip_reason``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    regexp_replace,
    when,
)

from tillflow.functions.documents import field_text, has_type
from tillflow.functions.measures import risk_score
from tillflow.functions.values import as_int, as_money, as_time, as_uuid, is_number
from tillflow.operators.arrivals import arrival_audit_columns, merge_by_arrival_order
from tillflow.operators.relational import select_with_pushdown_barrier
from tillflow.operators.validation import POSITION_COLUMNS, decode

FRAUD_THRESHOLD = 1000.0
LOW_STOCK_THRESHOLD = 15


def _filter_alert_candidates(
    decoded: DataFrame,
    is_benign: Column,
    required_columns: dict[str, Column],
    extra_columns: list[Column],
) -> DataFrame:
    """Filter out benign messages and set ``skip_reason`` on those with a decode error or a null required column."""
    required_columns = required_columns | {
        "event_id": as_uuid(field_text("event_id")),
        "event_timestamp": as_time(field_text("event_timestamp")),
    }
    skip_reason = coalesce(
        "decode_error", *[when(col(name).isNull(), name) for name in required_columns]
    )
    is_benign = isnull("decode_error") & is_benign.eqNullSafe(True)
    columns = [
        *required_columns,
        *extra_columns,
        skip_reason.alias("skip_reason"),
        is_benign.alias("harmless"),
    ]
    screened = select_with_pushdown_barrier(
        decoded.withColumns(required_columns),
        [*POSITION_COLUMNS, "arrival_ts"],
        columns,
    )
    return (
        screened.filter(~col("harmless"))
        .drop("harmless")
        .select("*", *arrival_audit_columns())
    )


def screen_payments(
    messages: DataFrame, threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Score payments whose unrounded amount is at or above the threshold, regardless of status or currency."""
    if not threshold > 0:
        raise ValueError("The fraud threshold must be positive.")
    decoded = decode(
        messages,
        [
            "event_id",
            "event_timestamp",
            "order_id",
            "user_id",
            "amount",
            "payment_method",
        ],
    )
    amount_text = field_text("amount")
    decoded = decoded.withColumn(
        "unrounded", when(is_number(amount_text), amount_text.try_cast("double"))
    )
    unrounded = col("unrounded")
    # An amount just below the threshold can round to the same double, so compare as decimals to break the tie.
    is_just_below = (unrounded == threshold) & (
        amount_text.try_cast("decimal(38,26)") < Decimal(str(threshold))
    )
    extra_columns = [
        field_text("order_id").alias("order_id"),
        field_text("user_id").alias("user_id"),
        risk_score(unrounded, field_text("payment_method"), threshold).alias(
            "risk_score"
        ),
        lit(f"Payment above threshold {float(threshold)}").alias("reason"),
    ]
    is_benign = isnull("document.amount") | (unrounded < threshold) | is_just_below
    return _filter_alert_candidates(
        decoded, is_benign, {"amount": as_money(amount_text)}, extra_columns
    )


def combine_fraud_alerts(rows: DataFrame) -> DataFrame:
    """Deduplicate fraud alerts by event, updating only the score and keeping the original alert id and amount."""
    insert_only_columns = ("order_id", "user_id", "amount", "reason", "event_timestamp")
    return merge_by_arrival_order(
        rows,
        ["event_id"],
        insert_only_columns,
        ["risk_score"],
        F.min("alert_id").alias("alert_id"),
    )


def _parse_stock_level() -> Column:
    """Parse the stock level: default to 0, truncate numbers toward zero, and cast booleans and quoted integers."""
    value = col("document.stock_level")
    text = field_text("stock_level")
    integer_part = regexp_replace(text, r"\.\d+\z", "")
    return (
        when(value.isNull(), 0)
        .when(
            has_type(value, "number"), integer_part.try_cast("double").try_cast("int")
        )
        .when(has_type(value, "boolean"), (text == "true").cast("int"))
        .otherwise(as_int(text))
    )


def screen_stock_readings(
    messages: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Select stock readings at or below the threshold, regardless of the product's own reorder level."""
    decoded = decode(
        messages,
        [
            "event_id",
            "event_timestamp",
            "product_id",
            "sku",
            "warehouse_id",
            "stock_level",
        ],
    )
    required_columns = {
        "stock_level": _parse_stock_level(),
        "product_id": field_text("product_id"),
        "sku": field_text("sku"),
    }
    alert_message = concat(
        lit("Low stock detected for "),
        "product_id",
        lit(": "),
        col("stock_level").cast("string"),
    )
    extra_columns = [
        field_text("warehouse_id").alias("warehouse_id"),
        lit(threshold).alias("threshold"),
        alert_message.alias("alert_message"),
    ]
    return _filter_alert_candidates(
        decoded, col("stock_level") > threshold, required_columns, extra_columns
    )


def combine_stock_alerts(rows: DataFrame) -> DataFrame:
    """Deduplicate stock alerts by event, updating only the level and keeping the original alert id and message."""
    insert_only_columns = (
        "product_id",
        "sku",
        "threshold",
        "warehouse_id",
        "alert_message",
        "event_timestamp",
    )
    return merge_by_arrival_order(
        rows,
        ["event_id"],
        insert_only_columns,
        ["stock_level"],
        F.min("alert_id").alias("alert_id"),
    )
