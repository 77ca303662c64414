"""Reconcile the fully refreshed star schema with the incrementally merged one, row by row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from tillflow.operators.merge import diff_by_key
from tillflow.operators.relational import union_all
from tillflow.plans.star_load import TABLE_NAMES, star_table
from tillflow.sources.lake import Lake


def reconcile_star_schemas(
    refreshed_models: Mapping[str, DataFrame], merged_lake: Lake
) -> DataFrame:
    """Return the IDs that exist in only one star schema or have different values, with the mismatched columns.

    Surrogate keys, audit timestamps and rows with a null ID are not compared.
    """
    left, right = col("left"), col("right")
    diff_type = (
        when(right.isNull(), "only_refresh")
        .when(left.isNull(), "only_merge")
        .otherwise("values")
    )
    reports = []
    for topic, name in TABLE_NAMES.items():
        (key,) = topic.key
        refreshed = refreshed_models[name]
        changed_columns = [
            when(~left[column].eqNullSafe(right[column]), column)
            for column in sorted(refreshed.columns)
            if column != key
        ]
        reports.append(
            diff_by_key(
                refreshed.dropna(subset=key), star_table(merged_lake, topic).read(), key
            ).select(
                lit(name).alias("table_name"),
                col(key).alias("entity_id"),
                diff_type.alias("difference"),
                when(diff_type == "values", concat_ws(",", *changed_columns)).alias(
                    "changed_columns"
                ),
            )
        )
    return union_all(reports)
