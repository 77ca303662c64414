"""Current-state tables, dimensions and facts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    date_format,
    lit,
    month,
    quarter,
    replace,
    to_date,
    weekday,
    when,
    year,
)

from tillflow.functions.values import MONEY, instant
from tillflow.operators.relational import join_parent, last_per_key
from tillflow.operators.staging import (
    get_latest_events,
    get_latest_versions,
    stage_events,
)
from tillflow.topics import ORDERS, PAYMENTS, PRODUCTS, USERS, Topic

UNKNOWN = "Unknown"
CALENDAR_RADIUS_DAYS = 365

# The column holding the latest event's timestamp in each current-state table. Shipments have their own timestamps.
EVENT_TIME_COLUMNS = {
    USERS: "event_timestamp",
    PRODUCTS: "event_timestamp",
    ORDERS: "order_timestamp",
    PAYMENTS: "payment_timestamp",
}


def as_silver(entities_df: DataFrame, topic: Topic, *extra_columns: str) -> DataFrame:
    """Select the topic's fields, the event time and any ``extra_columns`` from the current entities."""
    event_time = (
        [col("event_timestamp").alias(EVENT_TIME_COLUMNS[topic])]
        if topic in EVENT_TIME_COLUMNS
        else []
    )
    return entities_df.select(*topic.field_names, *event_time, *extra_columns)


def build_silver(log_df: DataFrame, topic: Topic) -> DataFrame:
    """Build a topic's current-state table directly from the log."""
    return as_silver(get_latest_versions(stage_events(log_df, topic), topic.key), topic)


def placeholder_email(user_id: Column) -> Column:
    """Build a placeholder address for a user whose email is unknown."""
    return concat_ws("", user_id, lit("@unknown.local"))


def _with_placeholders(
    known_df: DataFrame, placeholders_df: DataFrame, topic: Topic
) -> DataFrame:
    """Return one row per id. A known row takes precedence over its placeholder if its ``standing`` is above 0."""
    candidates_df = known_df.unionByName(
        placeholders_df.withColumn("standing", lit(0)), allowMissingColumns=True
    )
    return last_per_key(candidates_df, topic.key, ["standing"], topic.field_names)


def dim_users(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the user dimension: all current users, plus placeholders for users with orders but no profile."""
    placeholders_df = orders.select(
        "user_id",
        placeholder_email(col("user_id")).alias("email"),
        col("user_id").alias("full_name"),
        lit(True).alias("is_active"),
    )
    return _with_placeholders(
        users.withColumn("standing", lit(1)), placeholders_df, USERS
    )


def dim_products(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the product dimension: all current products, plus placeholders for ordered products not in the catalog.

    A placeholder takes precedence over a record with an unknown category and a negative price.
    """
    placeholders_df = orders.select(
        "product_id",
        concat_ws("", lit("SKU-"), replace("product_id", lit("PRD-"))).alias("sku"),
        col("product_id").alias("product_name"),
        lit(UNKNOWN).alias("category"),
        lit(0).cast(MONEY).alias("unit_price"),
        lit(True).alias("is_active"),
    )
    priority = when(
        (col("category") == UNKNOWN) & (col("unit_price") < 0), -1
    ).otherwise(1)
    return _with_placeholders(
        products.withColumn("standing", priority), placeholders_df, PRODUCTS
    )


def dim_date(spark: SparkSession, run_time: datetime) -> DataFrame:
    """Build the date dimension from a year before the run date to a year after it. Monday is day 1."""
    day = date_add(to_date(instant(run_time)), col("id").cast("int"))
    return spark.range(
        -CALENDAR_RADIUS_DAYS, CALENDAR_RADIUS_DAYS + 1, numPartitions=1
    ).select(
        date_format(day, "yyyyMMdd").cast("int").alias("date_sk"),
        day.alias("date_day"),
        (weekday(day) + 1).alias("day_of_week"),
        month(day).alias("month"),
        quarter(day).alias("quarter"),
        year(day).alias("year"),
        (weekday(day) >= 5).alias("is_weekend"),
    )


def filter_booked_orders(orders: DataFrame) -> DataFrame:
    """Return the current orders that resolve to a user and a product.

    Placeholders ensure that every id referenced by an order exists in the dimensions, so no join is needed.
    """
    return orders.filter(col("user_id").isNotNull() & col("product_id").isNotNull())


def filter_by_orders(child_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the payments or shipments that belong to one of the given orders."""
    return join_parent(
        child_df, orders.select("order_id"), "order_id", "left_semi"
    ).select(*child_df.columns)


def order_facts(orders: DataFrame) -> DataFrame:
    """Project orders to the fact table schema, deriving ``order_date`` from the latest event."""
    order_date = to_date("order_timestamp").alias("order_date")
    return orders.select(
        "order_id",
        "user_id",
        "product_id",
        order_date,
        "quantity",
        "total_amount",
        "order_status",
    )


def payment_facts(payments: DataFrame) -> DataFrame:
    """Project payments to the fact table schema. ``user_id`` is the payer, who may differ from the order's user."""
    payment_date = to_date("payment_timestamp").alias("payment_date")
    return payments.select(
        "payment_id",
        "order_id",
        "user_id",
        payment_date,
        "amount",
        "payment_method",
        "payment_status",
    )


def shipping_facts(shipments: DataFrame) -> DataFrame:
    """Project shipments to the fact table schema."""
    return shipments.select(
        "shipment_id",
        "order_id",
        "shipping_status",
        "carrier",
        to_date("shipped_timestamp").alias("shipped_date"),
        to_date("delivered_timestamp").alias("delivered_date"),
    )


def get_booked_orders(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return the log's booked orders with their order, user and product ids and ``columns`` from their latest event."""
    return filter_booked_orders(
        get_latest_events(log_df, ORDERS, "user_id", "product_id", *columns)
    )
