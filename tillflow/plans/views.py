"""Expose a lake's tables as Spark SQL views."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillflow.operators.arrivals import ARRIVAL_COLUMNS
from tillflow.operators.merge import LOAD_ACTION
from tillflow.plans.catalog import register_models
from tillflow.plans.catch_up import CurrentState
from tillflow.plans.clean_load import clean_table
from tillflow.plans.insights import INSIGHTS, insight_table
from tillflow.plans.inventory_load import inventory_fact_table
from tillflow.plans.quality import report_table
from tillflow.plans.refresh import LAYERS, STAGING_MODELS, staging_view
from tillflow.plans.star_load import TABLE_NAMES, calendar_table, star_table
from tillflow.sources.bronze import dead_letter_table, late_event_table, scan_log
from tillflow.sources.lake import Lake
from tillflow.sources.metric_store import MetricTable
from tillflow.streaming.alerts import fraud_alert_table, stock_alert_table
from tillflow.streaming.live_revenue import revenue_table
from tillflow.streaming.order_state import read_order_state
from tillflow.streaming.payment_match import match_table
from tillflow.streaming.silence import silence_table
from tillflow.streaming.velocity import velocity_alert_table
from tillflow.topics import Topic


def get_view_readers(lake: Lake) -> dict[str, Callable[[], DataFrame]]:
    """Return a mapping from view name (``<layer>_<table>``) to the function that reads it."""

    def read_staging(topic: Topic) -> DataFrame:
        return staging_view(scan_log(lake), topic)

    def read_current_state(topic: Topic) -> DataFrame:
        return CurrentState(lake, topic).read()

    return {
        "bronze_events_raw": partial(scan_log, lake),
        "bronze_dead_letters": dead_letter_table(lake).read,
        "bronze_late_events": late_event_table(lake).read,
        "bronze_fraud_alerts": fraud_alert_table(lake).read,
        "bronze_inventory_alerts": stock_alert_table(lake).read,
        **{
            f"bronze_{name}": partial(read_staging, topic)
            for name, topic in STAGING_MODELS.items()
        },
        **{name: lake.table(f"silver.{name}").read for name in LAYERS["silver"]},
        **{f"gold_{name}": lake.table(f"gold.{name}").read for name in LAYERS["gold"]},
        **{
            f"current_{topic.entity}": partial(read_current_state, topic)
            for topic in TABLE_NAMES
        },
        **{
            f"clean_{topic.entity}": clean_table(lake, topic).read
            for topic in TABLE_NAMES
        },
        **{
            f"star_{name}": star_table(lake, topic).read
            for topic, name in TABLE_NAMES.items()
        },
        "star_dim_date": calendar_table(lake).read,
        "star_fact_inventory_daily": inventory_fact_table(lake).read,
        "live_orders": partial(read_order_state, lake),
        "live_revenue": revenue_table(lake).read,
        "live_payment_matches": match_table(lake).read,
        "live_velocity_alerts": velocity_alert_table(lake).read,
        **{f"insights_{name}": insight_table(lake, name).read for name in INSIGHTS},
        "monitoring_metrics": MetricTable(lake).read,
        "monitoring_silences": silence_table(lake).read,
        "monitoring_quality_report": report_table(lake).read,
    }


def run_sql(lake: Lake, statement: str) -> DataFrame:
    """Register the views a SQL statement references and run it. Full-refresh models are named ``<layer>.<model>``."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    if tokens & LAYERS.keys():
        register_models(lake)
    for name, reader in get_view_readers(lake).items():
        if name in tokens:
            reader().drop(LOAD_ACTION, *ARRIVAL_COLUMNS).createOrReplaceTempView(name)
    return lake.spark.sql(statement)
