"""Scheduled job that upserts the clean tables into the incremental star schema and appends daily KPIs.

These tables are in the ``star`` namespace, separate from the full-refresh tables in ``gold``. They have surrogate keys
and audit timestamps, and they reject orphan rows, whereas a full refresh creates placeholders for missing parents.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillflow.operators import star
from tillflow.operators.constraints import (
    CONSTRAINTS,
    check_foreign_keys,
    raise_if_rejected,
)
from tillflow.operators.merge import (
    LOAD_ACTION,
    find_new_rows,
    upsert,
    upsert_dimension,
)
from tillflow.operators.metrics import daily_kpis
from tillflow.operators.relational import union_all
from tillflow.plans.clean_load import clean_table
from tillflow.plans.loads import (
    LoadResult,
    ValidationResult,
    find_completed_load,
    screen,
)
from tillflow.session import map_concurrently, run_concurrently
from tillflow.sources.exports import (
    AUDIT_COLUMNS,
    PRODUCT_DIMENSION_SCHEMA,
    USER_DIMENSION_SCHEMA,
)
from tillflow.sources.lake import Lake
from tillflow.sources.metric_store import ID_STEP, LOADS, MetricTable
from tillflow.sources.tables import Table, format_run_label
from tillflow.topics import ORDERS, PAYMENTS, PRODUCTS, SHIPPING, USERS, Topic

TABLE_NAMES = {
    USERS: "dim_users",
    PRODUCTS: "dim_products",
    ORDERS: "fact_orders",
    PAYMENTS: "fact_payments",
    SHIPPING: "fact_shipping",
}
_SCHEMAS = {
    USERS: USER_DIMENSION_SCHEMA,
    PRODUCTS: PRODUCT_DIMENSION_SCHEMA,
    ORDERS: f"""order_id string, user_id string, product_id string, order_date date, quantity int,
        total_amount decimal(12,2), order_status string, {AUDIT_COLUMNS}""",
    PAYMENTS: f"""payment_id string, order_id string, user_id string, payment_date date, amount decimal(12,2),
        payment_method string, payment_status string, {AUDIT_COLUMNS}""",
    SHIPPING: f"""shipment_id string, order_id string, shipping_status string, carrier string, shipped_date date,
        delivered_date date, {AUDIT_COLUMNS}""",
}
_CALENDAR_SCHEMA = f"""date_sk int, date_day date, day_of_week int, month int, quarter int, year int,
    is_weekend boolean, {AUDIT_COLUMNS}"""
_SURROGATE_KEYS = {USERS: "user_sk", PRODUCTS: "product_sk"}
_FACT_BUILDERS = {
    ORDERS: star.order_facts,
    PAYMENTS: star.payment_facts,
    SHIPPING: star.shipping_facts,
}


def star_table(lake: Lake, topic: Topic) -> Table:
    """Return the incremental dimension or fact table for a topic's entity."""
    return lake.table(
        f"star.{TABLE_NAMES[topic]}", f"{_SCHEMAS[topic]}, {LOAD_ACTION} string"
    )


def calendar_table(lake: Lake) -> Table:
    """Return the append-only date dimension table."""
    return lake.table("star.dim_date", _CALENDAR_SCHEMA)


def load_dimension(
    clean: DataFrame, topic: Topic, target: Lake, clock: datetime
) -> LoadResult:
    """Upsert users or products into their dimension (SCD Type 1), preserving existing surrogate keys."""
    incoming = clean.select(*topic.field_names)

    def merge(existing: DataFrame) -> DataFrame:
        return upsert_dimension(
            existing, incoming, CONSTRAINTS[topic].key, _SURROGATE_KEYS[topic], clock
        )

    return LoadResult(
        TABLE_NAMES[topic],
        star_table(target, topic).replace_once(merge, format_run_label(clock)),
    )


def extend_calendar(target: Lake, clock: datetime) -> LoadResult:
    """Append any missing dates within a year of ``clock`` to the date dimension."""
    table = calendar_table(target)
    missing_dates = find_new_rows(
        table.read(), star.dim_date(target.spark, clock), "date_sk", clock
    )
    appended = table.append(missing_dates, format_run_label(clock))
    return LoadResult.of_append("dim_date", table.read(), appended, "date_sk")


def load_facts(
    clean: Mapping[Topic, DataFrame],
    target: Lake,
    clock: datetime,
    strict: bool = False,
) -> list[LoadResult]:
    """Upsert orders, payments and shipments, validating all foreign keys before writing any fact table.

    Orphan rows are quarantined and retried on the next run. With ``strict``, any orphan raises
    :class:`ConstraintViolationError` and no fact table changes. A retry reuses the validation results of any fact
    table that the run has already loaded.
    """
    spark = target.spark
    label = format_run_label(clock)
    child_topics = [topic for topic in (PAYMENTS, SHIPPING) if topic in clean]
    tables = {topic: star_table(target, topic) for topic in (ORDERS, *child_topics)}
    loads = {
        topic: find_completed_load(target, TABLE_NAMES[topic], table, label)
        for topic, table in tables.items()
    }
    parents = {topic: star_table(target, topic).read() for topic in (USERS, PRODUCTS)}

    def validate_fact(topic: Topic) -> ValidationResult:
        if completed_load := loads[topic]:
            return ValidationResult(completed_load.rows, completed_load.refused)
        foreign_keys = {
            column: parents[parent]
            for column, parent in CONSTRAINTS[topic].parents.items()
        }
        checked = check_foreign_keys(_FACT_BUILDERS[topic](clean[topic]), foreign_keys)
        return cache_stack.enter_context(
            screen(checked, target, TABLE_NAMES[topic], label)
        )

    def upsert_fact(topic: Topic) -> LoadResult:
        if loads[topic]:
            return loads[topic]
        merged = upsert(
            tables[topic].read(),
            validated[topic].accepted,
            CONSTRAINTS[topic].key,
            clock,
        )
        return LoadResult(
            TABLE_NAMES[topic],
            tables[topic].replace(merged, label),
            validated[topic].refused,
        )

    with ExitStack() as cache_stack:
        validated = {ORDERS: validate_fact(ORDERS)}
        # Validate payments and shipments against the keys that fact_orders will contain after the upsert.
        order_keys = [
            orders.select("order_id")
            for orders in (tables[ORDERS].read(), validated[ORDERS].accepted)
        ]
        parents[ORDERS] = union_all(order_keys).distinct()
        validated |= map_concurrently(spark, validate_fact, child_topics)
        if strict:
            raise_if_rejected(
                {
                    TABLE_NAMES[topic]: result.refused
                    for topic, result in validated.items()
                }
            )
        # Write orders first so that an interrupted run cannot leave orphaned payments or shipments.
        return [
            upsert_fact(ORDERS),
            *map_concurrently(spark, upsert_fact, child_topics).values(),
        ]


def append_kpis(target: Lake, clock: datetime) -> LoadResult:
    """Atomically append the run date's revenue and order count to the shared metrics table."""
    table = MetricTable(target)
    kpis = daily_kpis(
        star_table(target, ORDERS).read(), star_table(target, PAYMENTS).read(), clock
    )
    metric_id = table.next_id(LOADS) + when(
        col("metric_name") == "daily_orders", ID_STEP
    ).otherwise(0)
    appended = table.loaded.append(
        kpis.withColumn("metric_id", metric_id), format_run_label(clock)
    )
    return LoadResult.of_append("metrics", table.read(), appended, "metric_id")


def merge_into_star(
    clean: Mapping[Topic, DataFrame],
    target: Lake,
    clock: datetime,
    strict: bool = False,
) -> list[LoadResult]:
    """Load dimensions and then facts from the given clean tables."""
    dimensions = [topic for topic in _SURROGATE_KEYS if topic in clean]
    tasks = {
        topic: partial(load_dimension, clean[topic], topic, target, clock)
        for topic in dimensions
    }
    loads = list(run_concurrently(target.spark, tasks).values())
    return (
        loads + load_facts(clean, target, clock, strict) if ORDERS in clean else loads
    )


def load_star_from(
    clean: Mapping[Topic, DataFrame],
    target: Lake,
    clock: datetime,
    strict: bool = False,
) -> list[LoadResult]:
    """Load dimensions and calendar, then facts, then KPIs. A retry with the same ``clock`` skips completed writes."""
    tasks = {
        "calendar": partial(extend_calendar, target, clock),
        "star": partial(merge_into_star, clean, target, clock, strict),
    }
    results = run_concurrently(target.spark, tasks)
    return [results["calendar"], *results["star"], append_kpis(target, clock)]


def load_star(
    source: Lake, target: Lake, clock: datetime, strict: bool = False
) -> list[LoadResult]:
    """Run :func:`load_star_from` on the five clean tables stored in ``source``."""
    clean = {topic: clean_table(source, topic).read() for topic in TABLE_NAMES}
    return load_star_from(clean, target, clock, strict)
