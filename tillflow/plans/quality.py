"""The warehouse's data quality checks, and the jobs that run them and monitor the raw log's freshness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tillflow.functions.values import instant
from tillflow.operators.checks import (
    ERROR_AFTER,
    WARN_AFTER,
    Check,
    run_suite,
    check_source_freshness,
)
from tillflow.sources.bronze import scan_log
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table
from tillflow.topics import ORDER_STATUSES, PAYMENT_STATUSES

# Primary key column of each model.
_ID_COLUMNS = {
    "stg_orders": "event_id",
    "stg_payments": "event_id",
    "stg_users": "event_id",
    "stg_products": "event_id",
    "stg_shipping": "event_id",
    "dim_users": "user_id",
    "dim_products": "product_id",
    "dim_date": "date_day",
    "fact_orders": "order_id",
    "fact_payments": "payment_id",
    "fact_shipping": "shipment_id",
}

WAREHOUSE_SUITE = (
    *(
        Check(model, column, name)
        for model, column in _ID_COLUMNS.items()
        for name in ("not_null", "unique")
    ),
    Check("stg_users", "email", "not_null"),
    Check("stg_orders", "order_status", "accepted_values", values=ORDER_STATUSES),
    Check("stg_payments", "payment_status", "accepted_values", values=PAYMENT_STATUSES),
    Check("fact_orders", "user_id", "relationships", parent="dim_users"),
    Check("fact_orders", "product_id", "relationships", parent="dim_products"),
    Check("fact_payments", "order_id", "relationships", parent="fact_orders"),
    Check("fact_shipping", "order_id", "relationships", parent="fact_orders"),
)


class ChecksFailed(Exception):
    """Raised when at least one data quality check fails."""


def report_table(lake: Lake) -> Table:
    """Return the table holding the latest data quality report."""
    return lake.table("monitoring.quality_report")


def check_warehouse(
    models: Mapping[str, DataFrame],
    lake: Lake,
    suite: Sequence[Check] = WAREHOUSE_SUITE,
) -> DataFrame:
    """Run all checks, even if some fail, and store the report."""
    return report_table(lake).replace(run_suite(models, suite))


def require_passing(report: DataFrame) -> None:
    """Raise :class:`ChecksFailed` listing the report's error-level failures, if there are any."""
    failed_checks = report.filter("should_error").collect()
    if failed_checks:
        messages = [
            f"{row.check_name} on {row.model_name}.{row.column_name}: {row.failures}"
            for row in failed_checks
        ]
        raise ChecksFailed("; ".join(sorted(messages)))


def check_freshness(
    lake: Lake,
    run_time: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> Row:
    """Return the raw log's age and freshness status, regardless of which date partition holds the latest row.

    Parquet statistics prune row groups older than ``error_after``. They are scanned only if there are no newer rows.
    """
    log = scan_log(lake)
    recent = log.filter(col("ingestion_ts") >= instant(run_time - error_after))
    return check_source_freshness(
        log if recent.isEmpty() else recent, [run_time], warn_after, error_after
    ).first()
