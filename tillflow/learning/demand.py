"""Forecast one week of daily units ordered per product category.

Per-category series are too noisy to estimate trend and weekly seasonality, so both are fitted on shop-wide totals.
A category's level is a smoothed, recency-weighted median of its detrended, deseasonalized history. Orders are not
clipped: the median is robust to sale days and one-off bulk orders, but adapts quickly to a sustained level shift.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    lag,
    lit,
    log,
    median,
    percentile,
    pmod,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from tillflow.learning.store import save_model
from tillflow.operators.relational import join_parent
from tillflow.operators.staging import get_latest_events, get_earliest_events
from tillflow.operators.star import UNKNOWN
from tillflow.session import materialize
from tillflow.sources.lake import Lake
from tillflow.topics import ORDERS, PRODUCTS

MODEL_NAME = "demand"
HORIZON_DAYS = 7

_LEVEL_HALF_LIFE_DAYS = 10
_SEASONALITY_HALF_LIFE_DAYS = 56
# The trend is damped over roughly this many days, both backwards and forwards in time.
_TREND_WINDOW_DAYS = 56
_MIDDLE_QUANTILES = [0.4, 0.45, 0.5, 0.55, 0.6]
# ``percentile`` requires integer frequencies, so weights are scaled up. This is the weight of day 0.
_WEIGHT_SCALE = 10**9


@dataclass(frozen=True)
class TrendSeasonality:
    """Daily trend and day-of-week effects on log demand. Weekdays are indexed 0 to 6 from the forecast start."""

    growth: float
    weekday_effects: list[float]

    @classmethod
    def fit(cls, history: DataFrame) -> TrendSeasonality:
        """Fit with weighted medians over shop-wide daily totals, so each window holds at most one row per date."""
        day, log_units = col("day"), col("size")
        totals = history.groupBy(day).agg(log(F.sum("units")).alias("size")).dropna()
        totals = totals.withColumns(
            {
                "weekday": pmod(day, lit(7)),
                "weight": _decay_weight(_SEASONALITY_HALF_LIFE_DAYS),
            }
        )

        weekday_window = Window.partitionBy("weekday").orderBy(day)
        slope = (log_units - lag(log_units).over(weekday_window)) / (
            day - lag(day).over(weekday_window)
        )
        growth = (
            totals.withColumn("slope", slope)
            .agg(percentile("slope", 0.5, col("weight")))
            .first()[0]
            or 0.0
        )

        detrended = log_units - growth * day
        effects = totals.withColumn(
            "effect",
            detrended - median(detrended).over(Window.partitionBy(floor(day / 7))),
        )
        by_weekday = dict(
            effects.groupBy("weekday")
            .agg(percentile("effect", 0.5, col("weight")))
            .collect()
        )
        return cls(growth, [by_weekday.get(weekday, 0.0) for weekday in range(7)])

    def factor(self) -> Column:
        """Return the trend and seasonality multiplier for a row's ``day``."""
        day = col("day")
        trend = self.growth * _TREND_WINDOW_DAYS * tanh(day / _TREND_WINDOW_DAYS)
        return exp(trend + lit(self.weekday_effects)[pmod(day, lit(7))])


def _decay_weight(half_life: int) -> Column:
    return greatest(ceil(_WEIGHT_SCALE * F.pow(2.0, col("day") / half_life)), lit(1))


def _daily_units(event_log: DataFrame, start: date) -> DataFrame:
    """Sum ``units`` ordered by ``category`` and ``day``, where day 0 is ``start``."""
    orders = get_earliest_events(
        event_log, ORDERS, "product_id", "event_timestamp", "quantity"
    )
    day = datediff("event_timestamp", lit(start)).alias("day")
    per_product = orders.groupBy("product_id", day).agg(
        F.sum("quantity").alias("units")
    )
    return (
        join_parent(
            per_product,
            get_latest_events(event_log, PRODUCTS, "category"),
            "product_id",
            "left",
        )
        .fillna({"category": UNKNOWN})
        .groupBy("category", "day")
        .agg(F.sum("units").alias("units"))
    )


def _estimate_levels(history: DataFrame, model: TrendSeasonality) -> DataFrame:
    """Estimate each category's ``level``. Zero-demand days since its first order form one weighted observation."""
    adjusted_units = try_divide("units", model.factor()).alias("reading")
    observed = history.select(
        "category",
        "day",
        adjusted_units,
        _decay_weight(_LEVEL_HALF_LIFE_DAYS).alias("weight"),
    )
    total_weight = (1 - F.pow(2.0, F.min("day") / _LEVEL_HALF_LIFE_DAYS)) / (
        2 ** (1 / _LEVEL_HALF_LIFE_DAYS) - 1
    )
    zero_demand_weight = greatest(
        floor(_WEIGHT_SCALE * total_weight) - F.sum("weight"), lit(0)
    )
    zeros = observed.groupBy("category").agg(
        lit(0.0).alias("reading"), zero_demand_weight.alias("weight")
    )

    quantiles = percentile("reading", _MIDDLE_QUANTILES, col("weight"))
    mean = aggregate(quantiles, lit(0.0), lambda acc, x: acc + x) / len(
        _MIDDLE_QUANTILES
    )
    return (
        observed.drop("day")
        .unionByName(zeros)
        .groupBy("category")
        .agg(greatest(mean, lit(0.0)).alias("level"))
    )


def forecast_demand(event_log: DataFrame, lake: Lake, start: date) -> DataFrame:
    """Forecast the week beginning at ``start`` from all earlier orders, and include the actual units to date.

    The total absolute error is saved along with that of a seasonal naive baseline that repeats the previous week.
    """
    units = materialize(_daily_units(event_log, start))
    day = col("day")
    history = units.filter(day < 0)
    model = TrendSeasonality.fit(history)

    daily_totals = [
        F.sum(when(day == offset, col("units"))) for offset in range(-7, HORIZON_DAYS)
    ]
    forecast = materialize(
        _estimate_levels(history, model)
        .join(
            units.groupBy("category").agg(array(*daily_totals).alias("fortnight")),
            "category",
        )
        .withColumn("day", explode(lit(list(range(HORIZON_DAYS)))))
        .select(
            "category",
            date_add(lit(start), day).alias("date_day"),
            zeroifnull(col("fortnight")[day + 7]).alias("actual_units"),
            F.round(col("level") * model.factor(), 6).alias("forecast_units"),
            zeroifnull(col("fortnight")[day]).alias("week_before"),
        )
    )
    actual = col("actual_units")
    metrics = forecast.agg(
        F.sum(actual).alias("units"),
        F.sum(F.abs(actual - col("forecast_units"))).alias("error"),
        F.sum(F.abs(actual - col("week_before"))).alias("baseline_error"),
    )
    save_model(
        lake,
        MODEL_NAME,
        {"start": start.isoformat()} | asdict(model),
        metrics.first().asDict(),
    )
    return forecast.drop("week_before")
