"""Predict shipment transit time from the carrier, destination country and shipping weekday.

The effects are multiplicative, so the model is a ridge regression on log transit time. As a result it predicts
the median, which keeps the absolute error low. Coefficients are stored in a table, fitted with grouped
aggregations and joined at scoring time, so the model scales to any number of carriers and countries.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    expm1,
    greatest,
    inline,
    lit,
    log1p,
    percentile_approx,
    struct,
    weekday,
    zeroifnull,
)

from tillflow.analytics.carriers import transit_micros
from tillflow.functions.measures import MICROS_PER_HOUR
from tillflow.functions.values import instant, trimmed_ascii_upper
from tillflow.learning.store import load_parameters, save_model
from tillflow.operators.relational import join_parent
from tillflow.operators.staging import get_latest_events
from tillflow.session import materialize
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table
from tillflow.topics import ORDERS, SHIPPING, USERS

MODEL_NAME = "delivery_time"

# L2 regularization: shrinks each effect towards zero, as if it had this many extra shipments with zero residual.
_PRIOR_WEIGHT = 2
_BACKFIT_ITERATIONS = 3


def enrich_shipments(event_log: DataFrame) -> DataFrame:
    """Return the latest state of each dispatched shipment with the buyer's country and ``actual_hours``, if known."""
    shipments = get_latest_events(
        event_log,
        SHIPPING,
        "order_id",
        "carrier",
        "shipped_timestamp",
        "delivered_timestamp",
    )
    shipments = shipments.dropna(subset=["shipment_id", "shipped_timestamp"])
    shipments = join_parent(
        shipments, get_latest_events(event_log, ORDERS, "user_id"), "order_id", "left"
    )
    shipments = join_parent(
        shipments, get_latest_events(event_log, USERS, "country"), "user_id", "left"
    )
    return shipments.drop("order_id", "user_id").withColumn(
        "actual_hours", transit_micros() / MICROS_PER_HOUR
    )


def _features() -> dict[str, Column]:
    features = {
        "carrier": trimmed_ascii_upper(col("carrier")),
        "country": trimmed_ascii_upper(col("country")),
        "weekday": weekday("shipped_timestamp").cast("string"),
    }
    return {
        f"{name}_trait": concat_ws("=", lit(name), value)
        for name, value in features.items()
    }


def _effect_table(lake: Lake) -> Table:
    return lake.table(f"models.{MODEL_NAME}_effects", "trait string, effect double")


def _backfit(train_df: DataFrame) -> DataFrame:
    """Fit each feature in turn to the partial residuals of ``label``, after pre-aggregating by feature values."""
    features = _features()
    groups = (
        train_df.withColumns(features)
        .groupBy(*features)
        .agg(count("*").alias("n"), avg("label").alias("rest"))
    )
    groups = groups.withColumns({f"{name}_effect": lit(0.0) for name in features})
    for name in list(features) * _BACKFIT_ITERATIONS:
        window = Window.partitionBy(name)
        partial_residual = col("rest") + col(f"{name}_effect")
        effect = F.sum(col("n") * partial_residual).over(window) / (
            F.sum("n").over(window) + _PRIOR_WEIGHT
        )
        groups = groups.withColumns(
            {f"{name}_effect": effect, "rest": partial_residual - effect}
        )
    effects = [
        struct(col(name).alias("trait"), col(f"{name}_effect").alias("effect"))
        for name in features
    ]
    return (
        groups.select(inline(array(*effects)))
        .groupBy("trait")
        .agg(F.max("effect").alias("effect"))
    )


@dataclass(frozen=True)
class DeliveryModel:
    """Additive model of ln(1 + hours) with one effect per feature value, e.g. ``country=DE``. Unseen values add 0."""

    effects: DataFrame
    intercept: float
    median_hours: float

    @classmethod
    def fit(cls, train_df: DataFrame) -> DeliveryModel:
        """Fit the model on enriched shipments with non-null ``actual_hours``."""
        log_hours = log1p("actual_hours")
        summary = train_df.agg(avg(log_hours), expm1(percentile_approx(log_hours, 0.5)))
        mean, median = (value or 0.0 for value in summary.first())
        return cls(
            materialize(_backfit(train_df.withColumn("label", log_hours - mean))),
            mean,
            median,
        )

    @classmethod
    def load(cls, lake: Lake) -> DeliveryModel:
        """Load the most recently saved model."""
        parameters = load_parameters(lake, MODEL_NAME)
        return cls(
            _effect_table(lake).written_by(parameters.pop("version")), **parameters
        )

    def save(self, lake: Lake, metrics: dict[str, float]) -> None:
        """Write the effects table, then the parameters that reference its version."""
        version = uuid.uuid4().hex
        _effect_table(lake).replace(self.effects, version)
        parameters = {
            "version": version,
            "intercept": self.intercept,
            "median_hours": self.median_hours,
        }
        save_model(lake, MODEL_NAME, parameters, metrics)

    def predict(self, shipments: DataFrame) -> DataFrame:
        """Add ``predicted_hours`` to rows from :func:`enrich_shipments`."""
        features = _features()
        scored = shipments.withColumns(features)
        log_hours = lit(self.intercept)
        for name in features:
            scored = scored.join(
                self.effects.toDF(name, f"{name}_effect"), name, "left"
            )
            log_hours += zeroifnull(f"{name}_effect")
        return scored.select(
            *shipments.columns,
            greatest(expm1(log_hours), lit(0.0)).alias("predicted_hours"),
        )


def train_and_predict(event_log: DataFrame, lake: Lake, cutoff: datetime) -> DataFrame:
    """Train on shipments delivered before ``cutoff``, save the model, and score those shipped at or after it.

    The holdout mean absolute error is saved along with that of a baseline that always predicts the median.
    """
    shipments = materialize(enrich_shipments(event_log))
    actual = col("actual_hours")
    model = DeliveryModel.fit(
        shipments.filter(
            actual.isNotNull() & (col("delivered_timestamp") < instant(cutoff))
        )
    )
    predictions = model.predict(
        shipments.filter(col("shipped_timestamp") >= instant(cutoff))
    )
    predictions = predictions.select(
        "shipment_id", "carrier", actual, "predicted_hours"
    )
    metrics = predictions.agg(
        count(actual).alias("shipments"),
        avg(F.abs(actual - col("predicted_hours"))).alias("mean_error_hours"),
        avg(F.abs(actual - model.median_hours)).alias("baseline_error_hours"),
    )
    model.save(lake, metrics.first().asDict())
    return predictions
