"""End-to-end job that consumes new messages, generates alerts, and refreshes and tests the warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillflow.operators.metrics import table_totals
from tillflow.plans.quality import check_warehouse
from tillflow.plans.refresh import refresh_warehouse
from tillflow.session import run_concurrently
from tillflow.sources.brokers import Broker
from tillflow.sources.bronze import dead_letter_table, log_table, scan_log
from tillflow.sources.lake import Lake
from tillflow.streaming.alerts import (
    fraud_alert_table,
    start_fraud_alerts,
    start_stock_alerts,
    stock_alert_table,
)
from tillflow.streaming.ingest import start_ingestion

_VERIFIED_MODELS = ("fact_orders", "fact_payments", "fact_shipping", "daily_revenue")


@dataclass(frozen=True)
class RunOutcome:
    """Per-layer counts after a run, and the quality report (``None`` if the refresh was skipped)."""

    layer_counts: DataFrame
    quality_report: DataFrame | None


def layer_counts(lake: Lake) -> DataFrame:
    """Return row counts and amount totals for the main tables, as a sanity check that each layer is populated."""
    tables = {
        "events_raw": scan_log(lake),
        "dead_letters": dead_letter_table(lake).read(),
        "fraud_alerts": fraud_alert_table(lake).read(),
        "inventory_alerts": stock_alert_table(lake).read(),
    }
    gold_tables = {name: lake.table(f"gold.{name}") for name in _VERIFIED_MODELS}
    return table_totals(
        tables
        | {name: table.read() for name, table in gold_tables.items() if table.exists()}
    )


def run_end_to_end(
    broker: Broker | None,
    lake: Lake,
    run_time: datetime,
    skip_streams: bool = False,
    skip_refresh: bool = False,
) -> RunOutcome:
    """Drain the topics with three independent consumers, then refresh and test the warehouse.

    The refresh waits only for ingestion, not for the alert streams. A rerun without new messages changes no rows.
    """

    def ingest_and_refresh() -> DataFrame | None:
        if not skip_streams:
            start_ingestion(broker, lake).awaitTermination()
            log_table(lake).compact()
        return (
            None
            if skip_refresh
            else check_warehouse(
                refresh_warehouse(scan_log(lake), lake, run_time), lake
            )
        )

    tasks = {"warehouse": ingest_and_refresh}
    if not skip_streams:
        tasks["fraud"] = lambda: start_fraud_alerts(broker, lake).awaitTermination()
        tasks["stock"] = lambda: start_stock_alerts(broker, lake).awaitTermination()
    report = run_concurrently(lake.spark, tasks)["warehouse"]
    return RunOutcome(layer_counts(lake), report)
