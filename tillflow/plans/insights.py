"""Run an analysis or ML model on a lake's raw log and write the result to ``insights.<name>``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillflow.analytics import (
    accounts,
    buyers,
    carriers,
    customers,
    inventory,
    orders,
    revenue,
    traffic,
)
from tillflow.analytics.backtest import threshold_backtest
from tillflow.analytics.statuses import status_transitions
from tillflow.functions.values import in_utc
from tillflow.learning import (
    anomalies,
    delivery,
    demand,
    fraud,
    recommendations,
    segments,
)
from tillflow.sources.bronze import dead_letter_table, scan_log, verdict_table
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table


@dataclass(frozen=True)
class _InsightContext:
    log: DataFrame
    lake: Lake
    clock: datetime

    @property
    def today(self) -> date:
        return in_utc(self.clock).date()


def _active_buyers(run: _InsightContext) -> DataFrame:
    sketches = buyers.buyer_sketch_table(run.lake).replace(
        buyers.daily_buyer_sketches(run.log)
    )
    return buyers.estimate_rolling_buyers(sketches)


def _fraud_probabilities(run: _InsightContext) -> DataFrame:
    return fraud.train_and_score(
        run.log, verdict_table(run.lake).read(), run.lake, run.clock
    )


INSIGHTS: dict[str, Callable[[_InsightContext], DataFrame]] = {
    "order_funnel": lambda run: orders.order_funnel(run.log),
    "payment_reconciliation": lambda run: orders.reconcile_payments(run.log),
    "price_audit": lambda run: orders.audit_prices(run.log),
    "status_transitions": lambda run: status_transitions(run.log),
    "revenue_rollup": lambda run: revenue.revenue_rollup(run.log),
    "revenue_restatement": lambda run: revenue.revenue_restatement(run.log, run.clock),
    "user_history": lambda run: customers.user_history(run.log),
    "cohort_retention": lambda run: customers.cohort_retention(run.log),
    "active_buyers": _active_buyers,
    "carrier_performance": lambda run: carriers.carrier_performance(run.log, run.today),
    "inventory_position": lambda run: inventory.inventory_position(run.log, run.today),
    "low_stock_episodes": lambda run: inventory.low_stock_episodes(run.log),
    "linked_accounts": lambda run: accounts.linked_accounts(run.log),
    "risk_spread": lambda run: accounts.propagate_risk(run.log),
    "threshold_backtest": lambda run: threshold_backtest(
        run.log, verdict_table(run.lake).read()
    ),
    "reject_rate": lambda run: traffic.daily_reject_rate(
        run.log, dead_letter_table(run.lake).read()
    ),
    "schema_drift": lambda run: traffic.schema_drift(run.log),
    "ingest_delay": lambda run: traffic.ingest_delay(run.log),
    "hot_keys": lambda run: traffic.hot_keys(run.log),
    "fraud_probabilities": _fraud_probabilities,
    "payment_anomalies": lambda run: anomalies.anomaly_scores(run.log),
    "delivery_times": lambda run: delivery.train_and_predict(
        run.log, run.lake, run.clock
    ),
    "demand_forecast": lambda run: demand.forecast_demand(run.log, run.lake, run.today),
    "customer_segments": lambda run: segments.segment_customers(
        run.log, run.lake, run.today
    ),
    "recommendations": lambda run: recommendations.recommend_products(
        run.log, run.lake, run.clock
    ),
}


def insight_table(lake: Lake, name: str) -> Table:
    """Return the table holding the latest result of one of the :data:`INSIGHTS`."""
    return lake.table(f"insights.{name}")


def publish_insight(lake: Lake, name: str, run_time: datetime) -> DataFrame:
    """Compute, store and return one of the :data:`INSIGHTS`.

    ``run_time`` sets the as-of date for analyses, the publication time for a restatement and the training cutoff
    for models.
    """
    return insight_table(lake, name).replace(
        INSIGHTS[name](_InsightContext(scan_log(lake), lake, run_time))
    )
