"""Backtest the fraud alert rule against analyst labels at every candidate threshold, for threshold tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from tillflow.functions.measures import MONEY_TOTAL, money_total
from tillflow.functions.values import MONEY
from tillflow.operators.alerts import FRAUD_THRESHOLD
from tillflow.operators.relational import literal_rows
from tillflow.operators.sequences import (
    range_partition,
    sum_before,
    with_running_aggregates,
)
from tillflow.operators.staging import stage_events
from tillflow.topics import PAYMENTS


def threshold_backtest(
    log_df: DataFrame, labels_df: DataFrame, current_threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Compute alert counts, missed fraud, precision and recall at each distinct amount and at ``current_threshold``.

    Each payment uses the maximum amount across its versions and is labelled as fraud if any review marks it so.
    """
    events_df = stage_events(log_df, PAYMENTS).dropna(subset="payment_id")
    payments_df = events_df.groupBy("payment_id").agg(
        F.max("amount").alias("threshold")
    )
    labelled_df = payments_df.join(
        labels_df.groupBy("payment_id").agg(F.max("is_fraud").alias("fraud")),
        "payment_id",
        "left",
    )
    current_threshold_df = literal_rows(
        log_df.sparkSession, [{"threshold": current_threshold}], f"threshold {MONEY}"
    )

    is_fraud = col("fraud")
    order_cols = ["threshold"]
    count_exprs = {
        "payments": count("payment_id"),
        "frauds": count_if(is_fraud),
        "cleans": count_if(~is_fraud),
    }
    agg_exprs = count_exprs | {"loss": money_total(when(is_fraud, col("threshold")))}
    by_threshold = labelled_df.unionByName(
        current_threshold_df, allowMissingColumns=True
    ).groupBy("threshold")
    by_threshold = by_threshold.agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    partitioned_df = range_partition(
        by_threshold.withColumn("rule", lit("amount")), ["rule"], order_cols
    )
    cumulative_df = with_running_aggregates(
        partitioned_df,
        ["rule"],
        order_cols,
        **{f"{name}_below": sum_before(col(name)) for name in agg_exprs},
    )

    totals = dict(
        zip(count_exprs, partitioned_df.agg(*map(F.sum, count_exprs)).first())
    )
    alerts, true_positives, false_positives = (
        totals[name] - col(f"{name}_below") for name in count_exprs
    )
    return cumulative_df.select(
        "threshold",
        alerts.alias("alerts"),
        true_positives.alias("true_alerts"),
        false_positives.alias("false_alerts"),
        col("frauds_below").alias("missed_frauds"),
        col("loss_below").cast(MONEY_TOTAL).alias("missed_amount"),
        try_divide(true_positives, true_positives + false_positives).alias(
            "alert_precision"
        ),
        try_divide(true_positives, lit(totals["frauds"])).alias("fraud_recall"),
    )
