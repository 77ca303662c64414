"""Tests for physical plan properties that jobs need in order to scale to much larger data volumes."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, md5, when

from tillflow.operators.relational import join_parent, last_per_key
from tillflow.queries import analyses, ingestion, quality, warehouse
from tillflow.sources.bronze import log_table, scan_log
from tillflow.sources.exports import read_log


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.parametrize(
    ("query", "topics"),
    [
        (warehouse.daily_revenue, 2),
        (warehouse.conversion_rate, 2),
        (warehouse.top_customers, 2),
        (warehouse.top_products, 2),
        (warehouse.calendar_sales, 2),
        (quality.check_relationships, 5),
        (analyses.revenue_rollup, 4),
        (analyses.revenue_restatement, 2),
        (analyses.approx_hot_keys, 6),
        (ingestion.late_arrivals, 1),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_each_topic_is_scanned_and_parsed_once_without_broadcast(
    spark, sample, nothing_is_small, query, topics
):
    plan = get_final_plan(query(spark, sample.data_dir))
    assert plan.count("FileScan") == plan.count("from_json") == topics
    assert (
        len(re.findall(r"PushedFilters: \[[^\]]*(EqualTo\(topic_name|In\(topic)", plan))
        == topics
    )
    assert not re.search("Python|Cartesian|Broadcast", plan)


def test_latest_state_uses_partial_aggregation_before_shuffle(spark, sample):
    plan = get_final_plan(warehouse.silver_orders(spark, sample.data_dir))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_max"
    )


def test_join_parent_splits_skewed_partitions(spark, settings, nothing_is_small):
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings(
        {f"spark.sql.adaptive.{name}": "20KB" for name in size_configs}
        | {"spark.sql.shuffle.partitions": "64"}
    )
    row_id = col("id")
    child_df = spark.range(90_000, numPartitions=8).select(
        when(row_id % 3 == 0, 0).otherwise(row_id).alias("key"),
        md5(row_id.cast("string")).alias("filler"),
    )
    parent_df = last_per_key(
        spark.range(90_000).select((row_id % 50_000).alias("key"), "id"),
        ["key"],
        ["id"],
    )

    assert "skew=true" in get_final_plan(
        join_parent(child_df, parent_df, "key", "left")
    )
    assert "skew=true" not in get_final_plan(child_df.join(parent_df, "key", "left"))


def test_scan_by_topic_and_date_prunes_partitions(spark, lake, messy, nothing_is_small):
    log_table(lake).seed(read_log(spark, messy.data_dir))
    plan = get_final_plan(scan_log(lake, "orders_events", date(2024, 1, 3)))
    partition_filters = re.search(r"PartitionFilters: \[(.*?)\]", plan)[1]
    assert (
        "= orders_events" in partition_filters and "= 2024-01-03" in partition_filters
    )


def test_refresh_summary_does_not_reparse_payloads(spark, messy):
    assert "from_json" not in get_final_plan(
        warehouse.warehouse_refresh(spark, messy.data_dir)
    )
