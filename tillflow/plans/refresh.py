"""Rebuild the whole warehouse from the raw log: staging views, current state, star schema and marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tillflow.operators import marts, star
from tillflow.operators.metrics import table_totals
from tillflow.operators.relational import mark_for_shuffle_reuse
from tillflow.operators.staging import (
    get_latest_versions,
    split_by_readability,
    stage_events,
    to_typed_rows,
    find_unreadable_events,
)
from tillflow.session import materialize, map_concurrently, run_concurrently
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table
from tillflow.topics import EVENT_TOPICS, WAREHOUSE_TOPICS, Topic

Models = Mapping[str, DataFrame]

STAGING_MODELS = {f"stg_{topic.entity}": topic for topic in WAREHOUSE_TOPICS}
SILVER_MODELS = {f"silver_{topic.entity}": topic for topic in WAREHOUSE_TOPICS}
STAR_MODELS = (
    "dim_users",
    "dim_products",
    "dim_date",
    "fact_orders",
    "fact_payments",
    "fact_shipping",
)
MARTS: dict[str, Callable[[Models], DataFrame]] = {
    "daily_revenue": lambda gold: marts.daily_revenue(gold["fact_payments"]),
    "customer_lifetime_value": lambda gold: marts.customer_lifetime_value(
        gold["fact_orders"], gold["fact_payments"]
    ),
    "top_selling_products": lambda gold: marts.top_selling_products(
        gold["fact_orders"], gold["dim_products"]
    ),
    "conversion_rate": lambda gold: marts.conversion_rate(
        gold["fact_orders"], gold["fact_payments"]
    ),
}
LAYERS = {
    "bronze": (*STAGING_MODELS,),
    "silver": (*SILVER_MODELS,),
    "gold": (*STAR_MODELS, *MARTS),
}
LAYER_BY_MODEL = {name: layer for layer, names in LAYERS.items() for name in names}


def staging_columns(topic: Topic) -> list[str]:
    """Return the column names of a topic's staging model."""
    return ["event_id", "event_timestamp", "ingestion_ts", *topic.field_names]


def staging_view(log: DataFrame, topic: Topic) -> DataFrame:
    """Build a topic's staging model directly from the log."""
    return stage_events(log, topic).select(*staging_columns(topic))


def staging_views(log: DataFrame) -> dict[str, DataFrame]:
    """Build the five staging models directly from the log, keyed by name."""
    return {name: staging_view(log, topic) for name, topic in STAGING_MODELS.items()}


def model_table(lake: Lake, name: str) -> Table:
    """Return a model's backing table. A staging model is a view of that table's rows that have no ``fault``."""
    return lake.table(f"{LAYER_BY_MODEL[name]}.{name}")


def build_star_models(silver: Models, run_time: datetime) -> dict[str, DataFrame]:
    """Build the dimensions and facts from the current-state tables."""
    orders = silver["silver_orders"]
    booked_orders = star.filter_booked_orders(orders)
    return {
        "dim_users": star.dim_users(silver["silver_users"], orders),
        "dim_products": star.dim_products(silver["silver_products"], orders),
        "dim_date": star.dim_date(orders.sparkSession, run_time),
        "fact_orders": star.order_facts(booked_orders),
        "fact_payments": star.filter_by_orders(
            star.payment_facts(silver["silver_payments"]), booked_orders
        ),
        "fact_shipping": star.filter_by_orders(
            star.shipping_facts(silver["silver_shipping"]), booked_orders
        ),
    }


def preview_star(log: DataFrame, run_time: datetime) -> dict[str, DataFrame]:
    """Return the dimensions and facts that a refresh would publish, without writing anything."""
    return build_star_models(
        {
            name: mark_for_shuffle_reuse(star.build_silver(log, topic))
            for name, topic in SILVER_MODELS.items()
        },
        run_time,
    )


def preview_staging_and_star(
    log: DataFrame, run_time: datetime
) -> dict[str, DataFrame]:
    """Like :func:`preview_star`, but also return the staging models.

    Typed events are materialized to scratch storage so that they are parsed only once.
    """
    events = map_concurrently(
        log.sparkSession,
        lambda topic: materialize(stage_events(log, topic)),
        WAREHOUSE_TOPICS,
    )
    silver = {
        name: mark_for_shuffle_reuse(
            star.as_silver(get_latest_versions(events[topic], topic.key), topic)
        )
        for name, topic in SILVER_MODELS.items()
    }
    return {
        name: events[topic] for name, topic in STAGING_MODELS.items()
    } | build_star_models(silver, run_time)


def refresh_warehouse(
    log: DataFrame, target: Lake, run_time: datetime
) -> dict[str, DataFrame]:
    """Publish all twenty models and return them keyed by name.

    Each payload is parsed once into a typed table for its topic. The staging models are views over those tables,
    whose unreadable rows are written to ``quarantine.unreadable_<entity>``. All other models are fully overwritten,
    layer by layer. If a table's rebuild fails, its previous version remains readable.
    """
    models: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame) -> None:
        models[name] = model_table(target, name).replace(df)

    def publish_topic(topic: Topic) -> None:
        quarantine = target.table(f"quarantine.unreadable_{topic.entity}")
        view_name = f"stg_{topic.entity}"
        if view_name not in STAGING_MODELS:
            quarantine.replace(find_unreadable_events(log, (topic,)))
            return
        events, unreadable = split_by_readability(
            model_table(target, view_name).replace(to_typed_rows(log, topic))
        )
        models[view_name] = events.select(*staging_columns(topic))
        publish_silver = partial(
            publish,
            f"silver_{topic.entity}",
            star.as_silver(get_latest_versions(events, topic.key), topic),
        )
        run_concurrently(
            target.spark,
            {
                "silver": publish_silver,
                "quarantine": partial(quarantine.replace, unreadable),
            },
        )

    map_concurrently(target.spark, publish_topic, EVENT_TOPICS)
    star_models = build_star_models(models, run_time)
    map_concurrently(
        target.spark, lambda name: publish(name, star_models[name]), STAR_MODELS
    )
    map_concurrently(
        target.spark, lambda name: publish(name, MARTS[name](models)), MARTS
    )
    return {name: models[name] for name in LAYER_BY_MODEL}


def read_published_models(lake: Lake) -> dict[str, DataFrame]:
    """Read the twenty models published by the latest refresh."""
    models = {name: model_table(lake, name).read() for name in LAYER_BY_MODEL}
    for name, topic in STAGING_MODELS.items():
        models[name] = split_by_readability(models[name])[0].select(
            *staging_columns(topic)
        )
    return models


def describe_models(models: Models) -> DataFrame:
    """Return each model's layer, materialization (view or table), row count and amount total."""
    table_name = col("table_name")
    return table_totals(models).select(
        table_name.alias("model_name"),
        coalesce(
            *[when(table_name.isin(*names), layer) for layer, names in LAYERS.items()]
        ).alias("layer"),
        when(table_name.isin(*STAGING_MODELS), "view").otherwise("table").alias("kind"),
        "row_count",
        "amount_total",
    )
