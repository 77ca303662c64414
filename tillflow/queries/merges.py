"""Backfill the scheduled loads from an exported log and return either a table's final state or the load report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.operators.constraints import with_ancestors
from tillflow.operators.merge import LOAD_ACTION
from tillflow.operators.relational import max_id, union_all
from tillflow.plans.backfill import backfill
from tillflow.plans.clean_load import clean_table
from tillflow.plans.importing import import_tables
from tillflow.plans.loads import LoadResult, build_load_report
from tillflow.plans.reconcile import reconcile_star_schemas
from tillflow.plans.refresh import preview_star
from tillflow.plans.star_load import load_star_from, merge_into_star, star_table
from tillflow.queries.clocks import SCHEDULED_RUNS
from tillflow.sources.exports import read_export, read_log
from tillflow.sources.lake import Lake
from tillflow.sources.metric_store import MetricTable
from tillflow.topics import ORDERS, PAYMENTS, PRODUCTS, SHIPPING, USERS, Topic

_INITIAL_STATE_EXPORTS = ("stored_users", "stored_products", "stored_metrics")


def _build_clean_table(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    lake = Lake.scratch(spark, "clean-load")
    backfill(read_log(spark, data_dir), lake, SCHEDULED_RUNS, [topic])
    return clean_table(lake, topic).read().drop(LOAD_ACTION)


def _create_seeded_lake(
    spark: SparkSession, data_dir: str, exports: Sequence[str]
) -> Lake:
    lake = Lake.scratch(spark, "star-load")
    import_tables(lake, data_dir, exports)
    return lake


def _build_star_table(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    topics = with_ancestors(topic)
    lake = _create_seeded_lake(
        spark,
        data_dir,
        [f"stored_{dim.entity}" for dim in (USERS, PRODUCTS) if dim in topics],
    )
    backfill(
        read_log(spark, data_dir), lake, SCHEDULED_RUNS, topics, then=merge_into_star
    )
    return star_table(lake, topic).read().drop(LOAD_ACTION)


def get_new_metrics(lake: Lake, data_dir: str) -> DataFrame:
    """Return the rows appended to the lake's metrics table since it was imported."""
    max_imported_id = max_id(
        read_export(lake.spark, data_dir, "stored_metrics"), "metric_id"
    )
    new_metrics = MetricTable(lake).read().filter(col("metric_id") > max_imported_id)
    return new_metrics.select(
        "metric_name", "metric_timestamp", "metric_value", "metric_id"
    )


def _combine_load_reports(runs: Sequence[Sequence[LoadResult]]) -> DataFrame:
    return union_all(
        build_load_report(loads).select(lit(run_no).alias("run_no"), "*")
        for run_no, loads in enumerate(runs, start=1)
    )


def merge_users_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean user table, filling in missing emails and names."""
    return _build_clean_table(spark, data_dir, USERS)


def merge_products_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean product table, enforcing unique SKUs."""
    return _build_clean_table(spark, data_dir, PRODUCTS)


def merge_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean order table, recording each row's source event."""
    return _build_clean_table(spark, data_dir, ORDERS)


def merge_payments_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean payment table, recording each row's source event."""
    return _build_clean_table(spark, data_dir, PAYMENTS)


def merge_shipping_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean shipping table, filling in missing carriers and statuses."""
    return _build_clean_table(spark, data_dir, SHIPPING)


def merge_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incremental user dimension with stable surrogate keys."""
    return _build_star_table(spark, data_dir, USERS)


def merge_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incremental product dimension with stable surrogate keys."""
    return _build_star_table(spark, data_dir, PRODUCTS)


def merge_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incremental order fact table, excluding orders that reference unknown users or products."""
    return _build_star_table(spark, data_dir, ORDERS)


def merge_fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incremental payment fact table, excluding payments whose order is not loaded."""
    return _build_star_table(spark, data_dir, PAYMENTS)


def merge_fact_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incremental shipping fact table, excluding shipments whose order is not loaded."""
    return _build_star_table(spark, data_dir, SHIPPING)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue and order count that each run appends to the metrics table."""
    lake = _create_seeded_lake(spark, data_dir, _INITIAL_STATE_EXPORTS)
    backfill(
        read_log(spark, data_dir),
        lake,
        SCHEDULED_RUNS,
        with_ancestors(PAYMENTS),
        then=load_star_from,
    )
    return get_new_metrics(lake, data_dir)


def bronze_to_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inserted, updated and rejected rows per run for the five clean tables."""
    return _combine_load_reports(
        backfill(
            read_log(spark, data_dir), Lake.scratch(spark, "clean-load"), SCHEDULED_RUNS
        )
    )


def silver_to_gold_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inserted, updated and rejected rows per run for the incremental star schema and the metrics table."""
    lake = _create_seeded_lake(spark, data_dir, _INITIAL_STATE_EXPORTS)
    return _combine_load_reports(
        backfill(read_log(spark, data_dir), lake, SCHEDULED_RUNS, then=load_star_from)
    )


def refresh_merge_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between a full refresh and the incremental star schema."""
    log = read_log(spark, data_dir)
    lake = _create_seeded_lake(spark, data_dir, ["stored_users", "stored_products"])
    backfill(log, lake, SCHEDULED_RUNS, then=merge_into_star)
    return reconcile_star_schemas(preview_star(log, SCHEDULED_RUNS[-1]), lake)
