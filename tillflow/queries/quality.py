"""Data quality checks, source freshness and constraint validation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.operators import checks
from tillflow.operators.constraints import CONSTRAINTS
from tillflow.operators.relational import mark_for_shuffle_reuse, union_all
from tillflow.operators.staging import get_latest_events, stage_events
from tillflow.plans.gate import validate_and_publish
from tillflow.plans.quality import WAREHOUSE_SUITE
from tillflow.plans.refresh import STAGING_MODELS, preview_staging_and_star
from tillflow.queries.clocks import FRESHNESS_CHECKS, LAST_RUN
from tillflow.sources.exports import read_export, read_log
from tillflow.sources.lake import Lake
from tillflow.topics import (
    ORDER_STATUSES,
    ORDERS,
    PAYMENT_STATUSES,
    PAYMENTS,
    PRODUCTS,
    SHIPPING,
    USERS,
)


def _label_failures(failures: DataFrame, model: str, column: str) -> DataFrame:
    return failures.select(
        lit(model).alias("model_name"), lit(column).alias("column_name"), "*"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged events with a null entity ID, foreign key, email or SKU."""
    log = read_log(spark, data_dir)
    required_columns = {
        ORDERS: ("order_id", "user_id", "product_id"),
        PAYMENTS: ("payment_id", "order_id", "user_id"),
        USERS: ("user_id", "email"),
        PRODUCTS: ("product_id", "sku"),
        SHIPPING: ("shipment_id", "order_id"),
    }
    return union_all(
        checks.check_not_null(
            stage_events(log, topic), *required_columns[topic]
        ).select(
            lit(model).alias("model_name"), "column_name", "event_id", "ingestion_date"
        )
        for model, topic in STAGING_MODELS.items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event IDs in each staging model and duplicate SKUs among current products."""
    log = read_log(spark, data_dir)
    targets = [
        (model, stage_events(log, topic), "event_id")
        for model, topic in STAGING_MODELS.items()
    ]
    targets.append(("silver_products", get_latest_events(log, PRODUCTS, "sku"), "sku"))
    return union_all(
        _label_failures(checks.check_unique(df, column), model, column)
        for model, df, column in targets
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and payment statuses that are not among the accepted values."""
    log = read_log(spark, data_dir)
    targets = (
        ("stg_orders", stage_events(log, ORDERS), "order_status", ORDER_STATUSES),
        (
            "stg_payments",
            stage_events(log, PAYMENTS),
            "payment_status",
            PAYMENT_STATUSES,
        ),
    )
    return union_all(
        _label_failures(
            checks.check_accepted_values(df, column, accepted_values), model, column
        )
        for model, df, column, accepted_values in targets
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders, payments and shipments whose foreign keys reference a missing parent."""
    log = read_log(spark, data_dir)
    entities = {
        topic: (
            mark_for_shuffle_reuse(get_latest_events(log, topic, *rules.parents))
            if rules.parents
            else stage_events(log, topic)
        )
        for topic, rules in CONSTRAINTS.items()
    }
    failures = []
    for topic, rules in CONSTRAINTS.items():
        for column, parent in rules.parents.items():
            orphans = checks.check_relationships(
                entities[topic], column, entities[parent], column
            )
            orphans = orphans.select(col(rules.key).alias("child_id"), "from_field")
            failures.append(_label_failures(orphans, f"silver_{topic.entity}", column))
    return union_all(failures)


def quality_report(
    spark: SparkSession, data_dir: str, clock: datetime = LAST_RUN
) -> DataFrame:
    """Run the data quality suite on the models a full refresh would publish and report failures per check."""
    return checks.run_suite(
        preview_staging_and_star(read_log(spark, data_dir), clock), WAREHOUSE_SUITE
    )


def source_freshness(
    spark: SparkSession, data_dir: str, clocks: Sequence[datetime] = FRESHNESS_CHECKS
) -> DataFrame:
    """Check the freshness of the raw log as of each timestamp in ``clocks``."""
    return checks.check_source_freshness(read_log(spark, data_dir), clocks)


def constraint_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an all-or-nothing publish of the current entities and return any constraint violations that block it."""
    existing_dimensions = {
        USERS: read_export(spark, data_dir, "stored_users"),
        PRODUCTS: read_export(spark, data_dir, "stored_products"),
    }
    return validate_and_publish(
        read_log(spark, data_dir), Lake.scratch(spark, "gate"), existing_dimensions
    )
