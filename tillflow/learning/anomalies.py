"""Unsupervised anomaly scoring for payments, to detect fraud below the alert threshold.

The score sums the surprisal (negative log-likelihood) of five features. Each payment is compared with leave-one-out
statistics for its payer or product, smoothed towards the global statistics for small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from tillflow.functions.measures import RISKIER_METHODS
from tillflow.learning.payment_context import (
    log_amount,
    enrich_payments,
    is_third_party_payment,
)
from tillflow.operators.alerts import FRAUD_THRESHOLD
from tillflow.operators.relational import join_parent
from tillflow.session import materialize

# Weight of the global prior, as a pseudo-count of payments per payer or product.
_PRIOR_WEIGHT = 5
# Amounts are modelled with Student's t, whose heavy tails keep an outlier from dominating the other features.
_DEGREES_OF_FREEDOM = 4


def _aggregate_group_stats(
    payments: DataFrame, group_key: str, stats_col: str
) -> DataFrame:
    value = col("size")
    stats = struct(
        count("*").alias("payments"),
        F.sum(value).alias("size"),
        F.sum(value * value).alias("square"),
        F.sum("riskier").alias("riskier"),
    )
    return payments.groupBy(group_key).agg(stats.alias(stats_col))


def _smoothed_leave_one_out_mean(
    stats_col: str, metric: str, row_value: Column, prior_mean: float
) -> Column:
    """Return a metric's group mean excluding the current payment, smoothed towards the prior."""
    other_count = zeroifnull(col(stats_col)["payments"] - 1)
    other_sum = zeroifnull(col(stats_col)[metric] - row_value)
    return (other_sum + _PRIOR_WEIGHT * prior_mean) / (other_count + _PRIOR_WEIGHT)


def _amount_surprisal(stats_col: str, priors: Row) -> Column:
    value = col("size")
    mean = _smoothed_leave_one_out_mean(stats_col, "size", value, priors.size)
    variance = greatest(
        _smoothed_leave_one_out_mean(stats_col, "square", value * value, priors.square)
        - mean * mean,
        lit(0.01),
    )
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(F.pow(value - mean, 2) / variance / _DEGREES_OF_FREEDOM)
    )


def _event_surprisal(indicator_col: str, probability: Column) -> Column:
    return -log(when(col(indicator_col) == 1, probability).otherwise(1 - probability))


def anomaly_scores(
    event_log: DataFrame, threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Return one row per current payment with each feature's surprisal, their sum and the top contributing feature."""
    features = {
        "size": log_amount(),
        "riskier": col("payment_method").isin(*RISKIER_METHODS).cast("int"),
        "third_party": is_third_party_payment().cast("int"),
    }
    base_cols = ("payment_id", "user_id", "product_id", "amount")
    payments = materialize(
        enrich_payments(event_log)
        .withColumns(features)
        .select(*base_cols, *features, "order_failures")
    )

    def smoothed_rate(name: str) -> Column:
        return ((zeroifnull(F.sum(name)) + 1) / (count("*") + 2)).alias(name)

    priors = payments.agg(
        zeroifnull(avg("size")).alias("size"),
        zeroifnull(avg(F.pow("size", 2))).alias("square"),
        *map(smoothed_rate, ("riskier", "third_party", "order_failures")),
    ).first()
    surprisals = {
        "payer_amount": _amount_surprisal("payer", priors),
        "product_amount": _amount_surprisal("product", priors),
        "method": _event_surprisal(
            "riskier",
            _smoothed_leave_one_out_mean(
                "payer", "riskier", col("riskier"), priors.riskier
            ),
        ),
        "third_party": _event_surprisal("third_party", lit(priors.third_party)),
        # Failures per order are modelled as geometric, so each additional failure adds the same surprisal.
        "retries": col("order_failures") * log1p(lit(1 / priors.order_failures)),
    }

    with_stats = join_parent(
        payments,
        _aggregate_group_stats(payments, "user_id", "payer"),
        "user_id",
        "left",
    )
    with_stats = join_parent(
        with_stats,
        _aggregate_group_stats(payments, "product_id", "product"),
        "product_id",
        "left",
    )
    scored = with_stats.select(
        *base_cols,
        *[value.alias(f"{name}_surprise") for name, value in surprisals.items()],
    )
    scores = {name: col(f"{name}_surprise") for name in surprisals}
    top_feature = greatest(
        *[
            struct(score.alias("size"), lit(name).alias("name"))
            for name, score in scores.items()
        ]
    )
    return scored.withColumns(
        {name + "_surprise": F.round(score, 6) for name, score in scores.items()}
        | {
            "anomaly_score": F.round(sum(scores.values()), 6),
            "main_reason": top_feature["name"],
            "below_alert_threshold": col("amount") < threshold,
        }
    )
