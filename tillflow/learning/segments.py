"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from tillflow.learning.store import load_parameters, save_model
from tillflow.operators.star import get_booked_orders
from tillflow.session import cached, materialize, run_concurrently
from tillflow.sources.lake import Lake
from tillflow.topics import GUEST_USER_ID

MODEL_NAME = "customer_segments"
RFM_COLUMNS = ("recency_days", "orders", "spend")

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def compute_rfm(event_log: DataFrame, as_of_date: date) -> DataFrame:
    """Compute days since the last order, order count and total spend per customer, excluding the guest account."""
    orders = get_booked_orders(event_log, "event_timestamp", "total_amount").filter(
        col("user_id") != GUEST_USER_ID
    )
    return orders.groupBy("user_id").agg(
        datediff(lit(as_of_date), F.max("event_timestamp")).alias("recency_days"),
        F.count("*").alias("orders"),
        F.sum("total_amount").alias("spend"),
    )


def _log_features() -> list[Column]:
    return [log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS]


@dataclass(frozen=True)
class SegmentModel:
    """Standardization parameters for the log RFM features, and cluster centres in ascending order of spend."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]
    unexplained_variance: float = 0.0

    @classmethod
    def fit(cls, customers: DataFrame, num_segments: int) -> SegmentModel:
        """Fit on the output of :func:`compute_rfm`. Yields fewer segments if there are too few distinct customers."""
        count, means, stddevs = customers.agg(
            F.count("*"),
            array(*[zeroifnull(avg(value)) for value in _log_features()]),
            array(*[zeroifnull(stddev_pop(value)) for value in _log_features()]),
        ).first()
        scaler = cls(
            means,
            [stddev if stddev > 1e-12 else 0.0 for stddev in stddevs],
            [[0.0] * 3],
        )
        if not any(scaler.deviations):
            return scaler
        with cached(
            customers.select(array_to_vector(array(*scaler.point())).alias("features"))
        ) as train_df:
            jobs = {
                seed: partial(
                    KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit,
                    train_df,
                )
                for seed in _SEEDS
            }
            best_model = min(
                run_concurrently(customers.sparkSession, jobs).values(),
                key=lambda model: model.summary.trainingCost,
            )
        centres = sorted(
            (centre.tolist() for centre in best_model.clusterCenters()),
            key=lambda centre: centre[::-1],
        )
        total_sum_of_squares = count * sum(map(bool, scaler.deviations))
        return cls(
            means,
            scaler.deviations,
            centres,
            best_model.summary.trainingCost / total_sum_of_squares,
        )

    @classmethod
    def load(cls, lake: Lake) -> SegmentModel:
        """Load the model most recently saved by :func:`segment_customers`."""
        return cls(**load_parameters(lake, MODEL_NAME))

    def point(self) -> list[Column]:
        """Return a customer's standardized features. Zero-variance features are set to 0."""
        return [
            (value - mean) / stddev if stddev else lit(0.0)
            for value, mean, stddev in zip(
                _log_features(), self.means, self.deviations, strict=True
            )
        ]

    def segment(self) -> Column:
        """Return the index of the nearest cluster centre for a row from :func:`compute_rfm`."""
        features = self.point()

        def squared_distance(centre: list[float]) -> Column:
            return sum(
                F.pow(value - centre_value, 2)
                for value, centre_value in zip(features, centre, strict=True)
            )

        distances = [
            struct(
                squared_distance(centre).alias("distance"), lit(index).alias("segment")
            )
            for index, centre in enumerate(self.centres)
        ]
        return array_min(array(*distances))["segment"]


def segment_customers(
    event_log: DataFrame, lake: Lake, as_of_date: date, num_segments: int = 5
) -> DataFrame:
    """Fit the model, save it for scoring future customers, and assign each current customer to a segment."""
    customers = materialize(compute_rfm(event_log, as_of_date))
    model = SegmentModel.fit(customers, num_segments)
    save_model(
        lake,
        MODEL_NAME,
        asdict(model),
        {"unexplained_variance": model.unexplained_variance},
    )
    return customers.withColumn("segment", model.segment())
