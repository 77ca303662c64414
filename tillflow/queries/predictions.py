"""Train each model on the earlier part of an exported log and apply it to the rest."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.learning import (
    anomalies,
    delivery,
    demand,
    fraud,
    recommendations,
    segments,
)
from tillflow.queries.clocks import FIRST_RUN, LAST_FULL_WEEK, TODAY
from tillflow.sources.exports import read_export, read_log
from tillflow.sources.lake import Lake


def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_RUN
) -> DataFrame:
    """Train on reviewed payments before the cutoff and predict the fraud probability of each payment since."""
    reviews = read_export(spark, data_dir, "payment_reviews")
    return fraud.train_and_score(
        read_log(spark, data_dir), reviews, Lake.scratch(spark, "fraud-model"), cutoff
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's anomaly score relative to its payer and product, with the reason for the score."""
    return anomalies.anomaly_scores(read_log(spark, data_dir))


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_RUN
) -> DataFrame:
    """Return the predicted and actual transit time of each shipment dispatched since the cutoff."""
    return delivery.train_and_predict(
        read_log(spark, data_dir), Lake.scratch(spark, "delivery-model"), cutoff
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = LAST_FULL_WEEK
) -> DataFrame:
    """Return forecast and actual units per category for the seven days from ``start``."""
    return demand.forecast_demand(
        read_log(spark, data_dir), Lake.scratch(spark, "demand-model"), start
    )


def customer_segments(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute each customer's recency, order count and spend (RFM), and assign one of five segments."""
    return segments.segment_customers(
        read_log(spark, data_dir), Lake.scratch(spark, "segments"), today
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_RUN
) -> DataFrame:
    """Recommend five new products to each customer, using a model trained on orders before the cutoff."""
    lake = Lake.scratch(spark, "recommendations")
    return recommendations.recommend_products(read_log(spark, data_dir), lake, cutoff)
