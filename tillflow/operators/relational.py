"""Relational operators that keep tasks balanced under key skew."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    from_json,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

ID_BUCKETS = 4096


def select_with_pushdown_barrier(
    df: DataFrame, passthrough: Sequence[str], columns: Sequence[Column | str]
) -> DataFrame:
    """Select ``passthrough`` and ``columns``, blocking predicate pushdown on ``columns``.

    The optimizer pushes a filter below a projection by inlining its expressions, which would parse a payload
    once per condition. It cannot push below a generator, and this one emits exactly one row per input row.
    Filters on the passthrough columns are still pushed down to the scan.
    """
    projected_df = df.select(*passthrough, *columns)
    return projected_df.select(
        *passthrough, inline(array(struct(*projected_df.columns[len(passthrough) :])))
    )


def mark_for_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Mark a shuffled DataFrame that a query references several times, so that its shuffle runs only once.

    Spark reuses a shuffle only when the plans below it are identical. This keeps each consumer's filters and
    projections above the shuffle.
    """
    return select_with_pushdown_barrier(df, [], df.columns)


def join_parent(
    child_df: DataFrame, parent_df: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Perform a many-to-one join on a potentially skewed join key.

    Adaptive query execution splits a skewed partition only if both sides read directly from a shuffle. A parent
    table just grouped by the join key would skip its shuffle and leave all children of the hot key in one task, so
    its partitioning is hidden from the planner. A parent table that turns out to be small is still broadcast.
    """
    return child_df.join(mark_for_shuffle_reuse(parent_df), on, how)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in ``keys_df``, joining on all of its columns."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys_df``, joining on all of its columns."""
    return _filter_by_keys(df, keys_df, "left_anti")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_keys = keys_df.columns
    lookup_df = keys_df.distinct().toDF(*[f"wanted_{name}" for name in join_keys])
    return df.join(
        lookup_df,
        [col(name).eqNullSafe(col(f"wanted_{name}")) for name in join_keys],
        how,
    )


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last row per key, with ``columns`` (default: all). All values come from that row, even nulls.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    return _pick_per_key(df, key, order, columns, F.max)


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key; see :func:`last_per_key`."""
    return _pick_per_key(df, key, order, columns, F.min)


def _pick_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [name for name in columns or df.columns if name not in key]
    selected_row = agg_func(
        struct(*order, *[name for name in value_columns if name not in order])
    ).alias("winner")
    return (
        df.groupBy(*key)
        .agg(selected_row)
        .select(*key, *[f"winner.{name}" for name in value_columns])
    )


def assign_ids(
    df: DataFrame, id_column: str, key: Sequence[str], above: Column | int
) -> DataFrame:
    """Assign unique ids greater than ``above`` to rows with distinct keys.

    Rows are numbered within hash buckets with interleaved ids, which balances the work across tasks. The ids
    depend only on the set of keys, so they are deterministic across task and job retries. There may be gaps.
    """
    bucket = pmod(xxhash64(*key), lit(ID_BUCKETS))
    row_no = row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint")
    return df.withColumn(id_column, (row_no - 1) * ID_BUCKETS + bucket + 1 + above)


def max_id(df: DataFrame, id_column: str) -> Column:
    """Return the maximum of an id column as a scalar subquery, with a lower bound of 0."""
    return df.agg(greatest(F.max(id_column), lit(0).cast("bigint"))).scalar()


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct non-null values of a low-cardinality column, such as a date."""
    return df.agg(collect_set(column)).first()[0]


def top_rows(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first ``count`` rows with a 1-based ``row_no``. Each task keeps only its local top ``count``."""
    row_no = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(count).select(row_no.alias("row_no"), "*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def literal_rows(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike ``createDataFrame``, reading it starts no Python workers."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
