"""Test that ML models beat their baselines on held-out data, can be reloaded, and handle edge cases and empty input."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tests.builders import day_timestamp, make_df, make_log_df, make_log_row
from tests.oracle import collect_records
from tillflow.learning import (
    anomalies,
    delivery,
    demand,
    fraud,
    recommendations,
    segments,
)
from tillflow.learning.payment_context import enrich_payments
from tillflow.learning.store import load_evaluation
from tillflow.queries import predictions
from tillflow.queries.clocks import FIRST_RUN, LAST_FULL_WEEK
from tillflow.session import materialize
from tillflow.sources.exports import read_export, read_log
from tillflow.topics import ORDERS, PRODUCTS

CUTOFF = FIRST_RUN.replace(tzinfo=None)


@pytest.fixture(params=["large_sample", "messy"])
def export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(request):
    """Return True for the realistic export. The messy export is random, so it cannot measure model accuracy."""
    return request.node.callspec.params["export"] == "large_sample"


@pytest.fixture
def log(spark, export):
    return read_log(spark, export.data_dir)


def area_under_curve(scores: dict[str, float], export) -> float:
    labels = export.select(
        "SELECT payment_id, bool_or(is_fraud) AS is_fraud FROM payment_reviews GROUP BY 1"
    )
    scored_labels = [row for row in labels if row["payment_id"] in scores]
    positive_scores = np.array(
        [scores[row["payment_id"]] for row in scored_labels if row["is_fraud"] is True]
    )
    negative_scores = np.array(
        [scores[row["payment_id"]] for row in scored_labels if row["is_fraud"] is False]
    )
    return float(np.mean((np.sign(positive_scores[:, None] - negative_scores) + 1) / 2))


def test_fraud_classifier(spark, lake, export, log, has_signal):
    scored_df = fraud.train_and_score(
        log, read_export(spark, export.data_dir, "payment_reviews"), lake, CUTOFF
    )
    scores = dict(scored_df.select("payment_id", "fraud_probability").collect())
    holdout_rows = [
        row
        for row in export.result("silver_payments")
        if row["payment_timestamp"] >= CUTOFF
    ]
    assert sorted(
        map(tuple, scored_df.select("payment_id", "amount").collect())
    ) == sorted(
        (row["payment_id"], row["amount"])
        for row in holdout_rows
        if row["payment_id"] is not None
    )
    assert all(0 <= score <= 1 for score in scores.values())

    reloaded_scores = dict(
        enrich_payments(log)
        .select("payment_id", fraud.FraudModel.load(lake).probability())
        .collect()
    )
    assert scores.items() <= reloaded_scores.items()
    if has_signal:
        metrics = load_evaluation(lake, fraud.MODEL_NAME)
        assert metrics["auc"] == pytest.approx(
            area_under_curve(scores, export), abs=0.002
        )
        assert metrics["auc"] > 0.85 > metrics["baseline_auc"]


def test_fraud_classifier_returns_constant_score_for_single_class_labels(
    spark, lake, messy
):
    labels_df = make_df(
        spark,
        "payment_reviews",
        [{"payment_id": f"PAY-{n}", "is_fraud": True} for n in range(150)],
    )
    scored_df = fraud.train_and_score(
        read_log(spark, messy.data_dir), labels_df, lake, CUTOFF
    )
    assert scored_df.select("fraud_probability").distinct().count() == 1


def test_anomaly_scores_detect_fraud_below_alert_threshold(export, log, has_signal):
    rows = collect_records(anomalies.anomaly_scores(log))
    assert Counter(row["payment_id"] for row in rows) == Counter(
        row["payment_id"]
        for row in export.result("silver_payments")
        if row["payment_id"] is not None
    )
    assert all(0 <= row["anomaly_score"] < math.inf for row in rows)
    if has_signal:
        below_threshold_scores = {
            row["payment_id"]: row["anomaly_score"]
            for row in rows
            if row["below_alert_threshold"]
        }
        assert area_under_curve(below_threshold_scores, export) > 0.8


def test_delivery_time_model(lake, export, log, has_signal):
    def get_delivery_hours(row):
        seconds = (
            row["delivered_timestamp"]
            and (row["delivered_timestamp"] - row["shipped_timestamp"]).total_seconds()
        )
        return None if seconds is None or seconds < 0 else seconds / 3600

    shipments = export.result("silver_shipping")
    shipped = [
        row
        for row in shipments
        if None not in (row["shipment_id"], row["shipped_timestamp"])
    ]
    rows = collect_records(delivery.train_and_predict(log, lake, CUTOFF))
    expected = {
        row["shipment_id"]: get_delivery_hours(row)
        for row in shipped
        if row["shipped_timestamp"] >= CUTOFF
    }
    assert {row["shipment_id"]: row["actual_hours"] for row in rows} == pytest.approx(
        expected
    )
    assert all(0 <= row["predicted_hours"] < math.inf for row in rows)

    reloaded_predictions_df = delivery.DeliveryModel.load(lake).predict(
        delivery.enrich_shipments(log)
    )
    reloaded_predictions_df = reloaded_predictions_df.select(
        "shipment_id", "predicted_hours"
    )
    assert {(row["shipment_id"], row["predicted_hours"]) for row in rows} <= set(
        reloaded_predictions_df.collect()
    )
    if has_signal:
        median_hours = median(
            get_delivery_hours(row)
            for row in shipped
            if get_delivery_hours(row) is not None
            and row["delivered_timestamp"] < CUTOFF
        )
        labeled_rows = [row for row in rows if row["actual_hours"] is not None]
        mae = fmean(
            abs(row["actual_hours"] - row["predicted_hours"]) for row in labeled_rows
        )
        assert mae < 0.75 * fmean(
            abs(row["actual_hours"] - median_hours) for row in labeled_rows
        )
        assert load_evaluation(lake, delivery.MODEL_NAME)[
            "mean_error_hours"
        ] == pytest.approx(mae)


def test_delivery_model_is_accurate_for_low_volume_carriers(spark):
    row_id = col("id")
    shipments_df = spark.range(200_200).select(
        when(row_id < 100, "slow")
        .when(row_id < 200, "fast")
        .otherwise("usual")
        .alias("carrier"),
        when(row_id < 100, 240.0)
        .when(row_id < 200, 4.0)
        .otherwise(30.0 + row_id % 7)
        .alias("actual_hours"),
        lit("US").alias("country"),
        timestamp_seconds(row_id * 40_000).alias("shipped_timestamp"),
    )
    predictions_df = (
        delivery.DeliveryModel.fit(shipments_df)
        .predict(shipments_df)
        .groupBy("carrier")
        .avg("predicted_hours")
    )
    assert dict(predictions_df.collect()) == pytest.approx(
        {"slow": 240, "fast": 4, "usual": 33}, rel=0.06
    )


# Synthetic demand scenarios. Each returns one day's orders as (product, quantity) pairs.
DEMAND_SCENARIOS = {
    "one category sells in bulk": lambda day, randint: [("A", 1)] * randint(295, 305)
    + [("B", randint(195, 205))],
    "demand rises for good": lambda day, randint: [("A", 5)]
    * (randint(-2, 2) + (70 if day >= 33 else 20)),
}


@pytest.mark.parametrize("shop", DEMAND_SCENARIOS)
def test_demand_forecast_handles_bulk_orders_and_level_shifts(spark, lake, shop):
    randint = random.Random(0).randint
    rows = [make_log_row(PRODUCTS, product_id=name, category=name) for name in "AB"]
    for day in range(1, 57):
        for i, (product, quantity) in enumerate(DEMAND_SCENARIOS[shop](day, randint)):
            rows.append(
                make_log_row(
                    ORDERS,
                    day_timestamp(day),
                    order_id=f"{day}-{i}",
                    product_id=product,
                    quantity=quantity,
                )
            )
    for row in demand.forecast_demand(
        make_log_df(spark, rows), lake, LAST_FULL_WEEK
    ).collect():
        assert row.forecast_units == pytest.approx(row.actual_units, rel=0.15)


def test_demand_forecast(lake, export, log, has_signal):
    sql = """SELECT coalesce(category, 'Unknown') AS category,
        first_orders.event_timestamp::DATE - DATE '2024-02-19' AS day, sum(quantity)::BIGINT AS units
        FROM first_orders LEFT JOIN silver_products USING (product_id) GROUP BY ALL"""
    daily_demand = export.select(sql, "first_orders", "silver_products")
    units = {(row["category"], row["day"]): row["units"] for row in daily_demand}
    forecast_keys = {
        (category, day_offset)
        for category, day in units
        if day < 0
        for day_offset in range(7)
    }

    rows = collect_records(demand.forecast_demand(log, lake, LAST_FULL_WEEK))
    actual = {
        (row["category"], (row["date_day"] - LAST_FULL_WEEK).days): row["actual_units"]
        for row in rows
    }
    assert actual == {key: units.get(key, 0) for key in forecast_keys}
    assert all(0 <= row["forecast_units"] < math.inf for row in rows)

    error = sum(abs(row["actual_units"] - row["forecast_units"]) for row in rows)
    baseline_error = sum(
        abs(actual[category, day] - units.get((category, day - 7), 0))
        for category, day in forecast_keys
    )
    metrics = load_evaluation(lake, demand.MODEL_NAME)
    assert (metrics["error"], metrics["baseline_error"]) == pytest.approx(
        (error, baseline_error)
    )
    assert error < baseline_error or not has_signal


def test_candidate_scoring_avoids_skew_and_does_not_broadcast_customers(spark):
    product = col("id") * 7 % 20_011
    columns = {
        "user_id": col("id") % 2_000,
        "product_id": md5(product.cast("string")),
        "category": product % 3,
    }
    purchases_df = spark.range(20_000).select(
        *[value.cast("string").alias(name) for name, value in columns.items()]
    )
    candidates_df = recommendations.score_candidates(
        materialize(purchases_df), 5
    ).withColumn("task", spark_partition_id())

    rows_per_task = Counter(row.task for row in candidates_df.collect())
    assert (
        max(rows_per_task.values())
        < 1.2 * rows_per_task.total() / spark.sparkContext.defaultParallelism
    )
    assert not re.search(
        r"BroadcastHashJoin \[shelf.*BuildLeft",
        str(candidates_df._jdf.queryExecution().executedPlan()),
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.fraud_classifier,
        predictions.payment_anomaly_scores,
        predictions.delivery_time_model,
        predictions.demand_forecast,
        predictions.customer_segments,
        predictions.product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty.data_dir).collect() == []
