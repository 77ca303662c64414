"""Keyed upserts as pure functions of the target and source DataFrames, and table diffs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tillflow.functions.values import instant
from tillflow.operators.relational import assign_ids, max_id, mark_for_shuffle_reuse

# The action the latest load applied to a row: inserted, updated or kept.
LOAD_ACTION = "load_action"


def upsert(
    target_df: DataFrame, source_df: DataFrame, key: str, run_time: datetime
) -> DataFrame:
    """Insert new keys and overwrite matched rows, even with null or unchanged values. Never delete rows.

    Target columns missing from the source are preserved. Both sides have one row per key, so there is no key skew.
    """
    packed_source_df = source_df.select(
        key, struct(*source_df.columns).alias("incoming")
    )
    in_source = col("incoming").isNotNull()
    in_target = col("created_at").isNotNull()
    value_columns = {
        name: when(in_source, col("incoming")[name]).otherwise(col(name))
        for name in source_df.columns
        if name != key
    }
    audit_columns = {
        "created_at": coalesce("created_at", instant(run_time)),
        "updated_at": when(in_source, instant(run_time)).otherwise(col("updated_at")),
        LOAD_ACTION: when(~in_source, "kept")
        .when(in_target, "updated")
        .otherwise("inserted"),
    }
    return (
        target_df.join(packed_source_df, key, "full")
        .withColumns(value_columns | audit_columns)
        .drop("incoming")
    )


def upsert_dimension(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    surrogate_key: str,
    run_time: datetime,
) -> DataFrame:
    """Apply :func:`upsert` and assign each new row a surrogate key greater than all existing ones."""
    merged_df = mark_for_shuffle_reuse(upsert(target_df, source_df, key, run_time))
    is_new = col(surrogate_key).isNull()
    inserted_df = assign_ids(
        merged_df.filter(is_new),
        surrogate_key,
        [key],
        above=max_id(target_df, surrogate_key),
    )
    return merged_df.filter(~is_new).unionByName(inserted_df)


def find_new_rows(
    target_df: DataFrame, source_df: DataFrame, key: str, run_time: datetime
) -> DataFrame:
    """Return source rows whose key is not in the target, with audit columns, for an append-only table."""
    audit_columns = {"created_at": instant(run_time), "updated_at": instant(run_time)}
    return source_df.join(target_df, key, "left_anti").withColumns(audit_columns)


def diff_by_key(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ in any column of ``left_df``. Key and value comparisons are null-safe.

    Each side's values are returned in a struct named ``left`` or ``right``, which is null if that side lacks the key.
    """
    values = struct(*[name for name in left_df.columns if name != key])
    join_key = struct(key).alias("match")
    packed_left_df = left_df.select(join_key, values.alias("left"))
    joined_df = packed_left_df.join(
        right_df.select(join_key, values.alias("right")), "match", "full"
    )
    return joined_df.filter(~col("left").eqNullSafe(col("right"))).select(
        "match.*", "left", "right"
    )
