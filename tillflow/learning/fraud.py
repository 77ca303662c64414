"""Predict payment fraud probability with logistic regression trained on analyst verdicts."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
)

from tillflow.functions.measures import (
    MICROS_PER_HOUR,
    RISKIER_METHODS,
    micros_between,
    risk_score,
)
from tillflow.functions.values import instant
from tillflow.learning.payment_context import (
    log_amount,
    enrich_payments,
    is_third_party_payment,
)
from tillflow.learning.store import load_parameters, save_model
from tillflow.operators.alerts import FRAUD_THRESHOLD
from tillflow.session import materialize
from tillflow.sources.lake import Lake
from tillflow.topics import GUEST_USER_ID

MODEL_NAME = "fraud"
_SCORE_BINS = 10_000


def _features() -> dict[str, Column]:
    status = col("payment_status")
    flags = {
        "reaches_alert_threshold": col("amount") >= FRAUD_THRESHOLD,
        "riskier_method": col("payment_method").isin(*RISKIER_METHODS),
        "failed": status == "FAILED",
        "refunded": status == "REFUNDED",
        "pays_for_another": is_third_party_payment(),
        "guest": col("user_id") == GUEST_USER_ID,
        "new_account": micros_between("signup_ts", "event_timestamp")
        < 24 * MICROS_PER_HOUR,
        "order_failed_twice": col("order_failures") >= 2,
    }
    numeric_features = {
        "log_amount": log_amount(),
        "log_order_attempts": log("order_attempts"),
        "log_order_failures": log1p("order_failures"),
    }
    return numeric_features | {
        name: flag.eqNullSafe(True).cast("double") for name, flag in flags.items()
    }


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression coefficients for fraud. The default, untrained model predicts 0.5 for every payment."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> FraudModel:
        """Fit on enriched payments with an ``is_fraud`` label. Return the default model if either class is missing."""
        if labelled_df.select("is_fraud").distinct().count() < 2:
            return cls()
        features = _features()
        train_df = labelled_df.select(
            array_to_vector(array(*features.values())).alias("features"),
            col("is_fraud").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.005, maxIter=50, tol=1e-4).fit(train_df)
        return cls(
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
        )

    @classmethod
    def load(cls, lake: Lake) -> FraudModel:
        """Load the model most recently saved by :func:`train_and_score`."""
        return cls(**load_parameters(lake, MODEL_NAME))

    def probability(self) -> Column:
        """Return the fraud probability for a row from :func:`enrich_payments`."""
        features = _features()
        log_odds = sum(
            (weight * features[name] for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def labels(verdicts: DataFrame) -> DataFrame:
    """Label a payment as fraud if any analyst flagged it. Payments with only undecided verdicts are dropped."""
    return (
        verdicts.groupBy("payment_id")
        .agg(bool_or("is_fraud").alias("is_fraud"))
        .dropna()
    )


def compute_roc_auc(
    labelled_df: DataFrame, **scores: Column
) -> dict[str, float | None]:
    """Compute the ROC AUC of each score column. Scores must be in [0, 1], and ties count as half.

    Scores are bucketed into 10,000 bins, which bounds the size of the histogram collected to the driver.
    """
    buckets = array(
        *[F.round(score * _SCORE_BINS).cast("int") for score in scores.values()]
    )
    histogram = (
        labelled_df.select("is_fraud", posexplode(buckets).alias("score_no", "step"))
        .groupBy("score_no", "step")
        .agg(
            count_if("is_fraud").alias("frauds"),
            count_if(~col("is_fraud")).alias("honest"),
        )
        .collect()
    )
    metrics = {}
    for score_index, name in enumerate(scores):
        concordant_pairs = positives = negatives = 0
        for bucket in sorted(row for row in histogram if row.score_no == score_index):
            concordant_pairs += bucket.frauds * (negatives + bucket.honest / 2)
            positives = positives + bucket.frauds
            negatives = negatives + bucket.honest
        metrics[name] = (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        )
    return metrics


def train_and_score(
    event_log: DataFrame, verdicts: DataFrame, lake: Lake, cutoff: datetime
) -> DataFrame:
    """Train on labelled payments before ``cutoff``, save the model, and score all payments at or after it.

    Holdout labels are used only to compare the model's ROC AUC with that of the rule-based alert score.
    """
    payments = materialize(
        enrich_payments(event_log).join(labels(verdicts), "payment_id", "left")
    )
    is_before_cutoff = col("event_timestamp") < instant(cutoff)
    is_labelled = col("is_fraud").isNotNull()
    model = FraudModel.fit(payments.filter(is_before_cutoff & is_labelled))
    scored = payments.filter(~is_before_cutoff).withColumn(
        "fraud_probability", model.probability()
    )

    baseline = risk_score(
        greatest(col("amount").cast("double"), lit(0.0)),
        col("payment_method"),
        FRAUD_THRESHOLD,
    )
    metrics = compute_roc_auc(
        scored.filter(is_labelled),
        auc=col("fraud_probability"),
        baseline_auc=baseline / 100,
    )
    save_model(lake, MODEL_NAME, asdict(model), metrics)
    return scored.select("payment_id", "amount", "fraud_probability")
