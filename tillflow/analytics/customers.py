"""Customer profile history and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, struct

from tillflow.functions.measures import exact_ratio, money_total, week_start
from tillflow.operators.relational import last_per_key
from tillflow.operators.sequences import (
    last_before,
    next_after,
    range_partition,
    sum_before,
    with_running_aggregates,
)
from tillflow.operators.staging import VERSION_ORDER, stage_events
from tillflow.operators.star import get_booked_orders
from tillflow.session import materialize
from tillflow.topics import GUEST_USER_ID, USERS

TRACKED_ATTRIBUTES = ("email", "full_name", "city", "country", "is_active")


def user_history(log_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per period in which a user's tracked attributes were unchanged."""
    key_cols = USERS.key
    order_cols = ["valid_from"]
    profile = struct(*TRACKED_ATTRIBUTES)
    events_df = (
        stage_events(log_df, USERS)
        .dropna(subset="user_id")
        .withColumn("valid_from", col("event_timestamp"))
    )
    deduped_df = range_partition(
        last_per_key(
            events_df, [*key_cols, *order_cols], VERSION_ORDER, TRACKED_ATTRIBUTES
        ),
        key_cols,
        order_cols,
    )
    lagged_df = with_running_aggregates(
        deduped_df, key_cols, order_cols, previous=last_before(profile)
    )
    changes_df = materialize(
        lagged_df.filter(~profile.eqNullSafe(col("previous"))).drop("previous")
    )
    versions_df = with_running_aggregates(
        changes_df,
        key_cols,
        order_cols,
        earlier=sum_before(lit(1)),
        valid_to=next_after(col("valid_from")),
    )
    return versions_df.select(
        "user_id",
        (col("earlier") + 1).cast("int").alias("version_no"),
        *TRACKED_ATTRIBUTES,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def cohort_retention(log_df: DataFrame) -> DataFrame:
    """Compute weekly retention by first-order cohort, excluding guest and cancelled orders.

    Orders are pre-aggregated per user and week, so each window partition holds at most one row per calendar week.
    """
    orders_df = get_booked_orders(
        log_df, "event_timestamp", "total_amount", "order_status"
    )
    user_weeks_df = (
        orders_df.filter(
            (col("order_status") != "CANCELLED") & (col("user_id") != GUEST_USER_ID)
        )
        .groupBy("user_id", week_start("event_timestamp").alias("week"))
        .agg(F.sum("total_amount").alias("sales"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    cohort_activity_df = user_weeks_df.groupBy("cohort_week", weeks_since).agg(
        count("*").alias("active_users"), money_total("sales").alias("gross_sales")
    )
    # Every user in a cohort is active in its first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity_df.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        "gross_sales",
    ).withColumn(
        "retention_pct",
        exact_ratio(100 * col("active_users"), col("cohort_size"), "decimal(5,2)"),
    )
