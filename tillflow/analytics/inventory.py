"""Stock on hand and low-stock episodes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date, when, zeroifnull

from tillflow.functions.measures import exact_ratio
from tillflow.operators.alerts import LOW_STOCK_THRESHOLD
from tillflow.operators.relational import last_per_key, mark_for_shuffle_reuse
from tillflow.operators.sequences import (
    SLICE,
    range_partition,
    sum_before,
    with_running_aggregates,
)
from tillflow.operators.staging import VERSION_ORDER, stage_events
from tillflow.operators.star import get_booked_orders
from tillflow.topics import INVENTORY

DEMAND_DAYS = 14


def _get_stock_readings(log_df: DataFrame) -> DataFrame:
    return stage_events(log_df, INVENTORY).dropna(
        subset=[*INVENTORY.key, "stock_level"]
    )


def inventory_position(log_df: DataFrame, today: date) -> DataFrame:
    """Compute each product's latest stock across warehouses and its days of cover at trailing 14-day demand."""
    stock_df = (
        last_per_key(
            _get_stock_readings(log_df),
            INVENTORY.key,
            VERSION_ORDER,
            ["stock_level", "reorder_level"],
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("warehouses"),
            F.sum("stock_level").alias("stock_on_hand"),
            count_if(col("stock_level") <= col("reorder_level")).alias(
                "warehouses_to_reorder"
            ),
        )
    )
    is_recent = to_date("event_timestamp").between(
        today - timedelta(days=DEMAND_DAYS - 1), today
    )
    demand_df = (
        get_booked_orders(log_df, "event_timestamp", "quantity", "order_status")
        .filter(is_recent & (col("order_status") != "CANCELLED"))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    days_of_cover = exact_ratio(
        DEMAND_DAYS * col("stock_on_hand"), col("units"), "decimal(18,2)"
    )
    return stock_df.join(demand_df, "product_id", "left").select(
        *stock_df.columns,
        zeroifnull("units").alias("units_14d"),
        when(col("units") > 0, days_of_cover).alias("days_of_cover"),
    )


def low_stock_episodes(
    log_df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return each run of consecutive low readings per product and warehouse, with its lowest level and recovery time.

    This is a gaps-and-islands grouping. The low readings in a run and the reading that ends it are all preceded by
    the same number of above-threshold readings, so that running count serves as the group key.
    """
    key_cols = INVENTORY.key
    is_low = col("stock_level") <= threshold
    readings_df = range_partition(
        _get_stock_readings(log_df).select(*key_cols, *VERSION_ORDER, "stock_level"),
        key_cols,
        VERSION_ORDER,
    )
    episodes_df = (
        with_running_aggregates(
            readings_df, key_cols, VERSION_ORDER, run=sum_before((~is_low).cast("int"))
        )
        .groupBy(*key_cols, "run")
        .agg(
            F.min(SLICE).alias(SLICE),
            F.min("event_timestamp").alias("started_at"),
            F.min(when(~is_low, col("event_timestamp"))).alias("recovered_at"),
            count_if(is_low).alias("readings"),
            F.min("stock_level").alias("lowest_level"),
        )
        .filter(col("readings") > 0)
    )
    numbered_df = with_running_aggregates(
        mark_for_shuffle_reuse(episodes_df),
        key_cols,
        ["run"],
        earlier=sum_before(lit(1)),
    )
    episode_no = (col("earlier") + 1).cast("int").alias("episode_no")
    return numbered_df.select(
        *key_cols, episode_no, "started_at", "recovered_at", "readings", "lowest_level"
    )
