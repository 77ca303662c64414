"""Inventory fact table: closing stock per product, warehouse and day, valued at that day's catalog price."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    to_date,
    when,
)

from tillflow.functions.measures import MONEY_TOTAL
from tillflow.functions.values import instant
from tillflow.operators.relational import last_per_key
from tillflow.operators.staging import VERSION_ORDER, stage_events
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table, format_run_label
from tillflow.topics import INVENTORY, PRODUCTS

_SCHEMA = f"""product_id string, warehouse_id string, date_day date, stock_level int, read_at timestamp,
    stock_change bigint, unit_price decimal(12,2), stock_value {MONEY_TOTAL}"""


def inventory_fact_table(lake: Lake) -> Table:
    """Return the inventory fact table, partitioned by day."""
    return lake.table("star.fact_inventory_daily", _SCHEMA, ["date_day"])


def _daily_closing_values(
    events: DataFrame, key_columns: Sequence[str], value_column: str, run_date: Column
) -> DataFrame:
    """Return the last event per key and ``day``, with the ``previous`` closing value and the ``days`` it is valid for.

    Events are reduced to daily grain first, so even a hot key's window has at most one row per day.
    """
    dated = events.dropna(subset=[*key_columns, value_column]).withColumn(
        "day", to_date("event_timestamp")
    )
    daily = last_per_key(
        dated.filter(col("day") <= run_date),
        [*key_columns, "day"],
        VERSION_ORDER,
        [value_column, "event_timestamp"],
    )
    window = Window.partitionBy(*key_columns).orderBy("day")
    valid_days = sequence(
        "day", coalesce(date_sub(lead("day").over(window), 1), run_date)
    )
    return daily.withColumns(
        {"previous": lag(value_column).over(window), "days": valid_days}
    )


def daily_inventory(log: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row per product, warehouse and day, forward-filled from the first reading through ``run_time``."""
    run_date = to_date(instant(run_time))
    stock_level = col("stock_level")
    date_day = explode("days").alias("date_day")
    stock = _daily_closing_values(
        stage_events(log, INVENTORY), INVENTORY.key, "stock_level", run_date
    ).select("*", date_day)
    prices = _daily_closing_values(
        stage_events(log, PRODUCTS), PRODUCTS.key, "unit_price", run_date
    )
    stock_change = when(
        col("date_day") == col("day"), stock_level.cast("bigint") - col("previous")
    ).otherwise(0)
    return stock.join(
        prices.select("product_id", date_day, "unit_price"),
        ["product_id", "date_day"],
        "left",
    ).select(
        *INVENTORY.key,
        "date_day",
        stock_level,
        col("event_timestamp").alias("read_at"),
        stock_change.alias("stock_change"),
        "unit_price",
        (stock_level * col("unit_price")).cast(MONEY_TOTAL).alias("stock_value"),
    )


def load_inventory_fact(log: DataFrame, target: Lake, run_time: datetime) -> DataFrame:
    """Overwrite the whole fact table, because a late-arriving reading or price affects all subsequent days."""
    return inventory_fact_table(target).replace(
        daily_inventory(log, run_time), format_run_label(run_time)
    )
