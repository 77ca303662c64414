"""Skew-tolerant running totals and previous and next values per key.

A plain window sorts all rows of a key in one task, which fails when one product or account holds a third of
the table. Here rows are first range-partitioned by (key, order) into slices of roughly equal size. Windows run
within a slice, and a small summary propagates each key's state across slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillflow.session import cached, materialize

SLICE = "slice_no"


@dataclass(frozen=True)
class RunningAggregate:
    """A window function that can be evaluated across slice boundaries.

    ``summarize`` aggregates a key's values in one slice (given their sort keys), ``scan`` is applied both to the
    rows of a slice and to those summaries, and ``merge`` combines the two results.
    """

    value: Column
    summarize: Callable[[Column, Column], Column]
    scan: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of a key's preceding rows, which is 0 for its first row."""
    return RunningAggregate(
        value,
        summarize=lambda values, sort_key: F.sum(values),
        scan=lambda values, window: F.sum(values).over(_preceding_rows(window)),
        merge=lambda local_sum, carry: zeroifnull(local_sum) + zeroifnull(carry),
    )


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in a key's preceding rows."""
    return RunningAggregate(
        value,
        summarize=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        scan=lambda values, window: last(values, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        merge=coalesce,
    )


def next_after(value: Column) -> RunningAggregate:
    """Build an aggregate for the value in a key's next row (null for its last). ``value`` must never be null."""
    return RunningAggregate(
        value,
        summarize=min_by,
        scan=lambda values, window: lead(values).over(window),
        merge=coalesce,
    )


def range_partition(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows evenly by (key, order) and add a ``slice_no`` that is non-decreasing in that order.

    The partition boundaries are sampled, so the result is materialized: all downstream readers must see the same ones.
    """
    with cached(df):
        return materialize(
            df.repartitionByRange(*key, *order).withColumn(SLICE, spark_partition_id())
        )


def with_running_aggregates(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates to the output of :func:`range_partition`. The order is ascending, nulls first."""
    sort_key = struct(*order)
    summary_df = df.groupBy(SLICE, *key).agg(
        *[
            agg.summarize(agg.value, sort_key).alias(name)
            for name, agg in columns.items()
        ]
    )
    key_window = Window.partitionBy(*key).orderBy(SLICE)
    spans_slices = coalesce(
        lag(SLICE).over(key_window), lead(SLICE).over(key_window)
    ).isNotNull()
    carry = struct(
        *[agg.scan(col(name), key_window).alias(name) for name, agg in columns.items()]
    )
    join_key = struct(SLICE, *key)
    carry_df = summary_df.select(
        join_key.alias("piece"), when(spans_slices, carry).alias("carried")
    ).dropna()

    slice_window = Window.partitionBy(SLICE, *key).orderBy(*order)
    partial_df = df.withColumns(
        {name: agg.scan(agg.value, slice_window) for name, agg in columns.items()}
    )
    # Only a slice's first and last keys can span slices, so the broadcast has at most two rows per slice.
    joined_df = partial_df.join(broadcast(carry_df), join_key == col("piece"), "left")
    return joined_df.withColumns(
        {
            name: agg.merge(col(name), col("carried")[name])
            for name, agg in columns.items()
        }
    ).drop("piece", "carried")


def with_rank(
    df: DataFrame,
    rank_column: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 by ascending ``order``, globally or ``within`` groups, avoiding a single-task sort."""
    if not within:
        return _with_overall_rank(df, rank_column, order)
    keyed_df = df.withColumns(
        {"rank_group": struct(*within), "rank_position": struct(*order)}
    )
    partitioned_df = range_partition(keyed_df, ["rank_group"], ["rank_position"])
    counts_df = with_running_aggregates(
        partitioned_df, ["rank_group"], ["rank_position"], ahead=sum_before(lit(1))
    )
    return counts_df.select(*df.columns, (col("ahead") + 1).alias(rank_column))


def _with_overall_rank(
    df: DataFrame, rank_column: str, order: Sequence[Column | str]
) -> DataFrame:
    """Sort, number and materialize each slice, then offset its ranks by the row counts of the preceding slices."""
    # The lower 33 bits of this id are the row's index within its partition.
    index_columns = {
        SLICE: spark_partition_id(),
        rank_column: monotonically_increasing_id().bitwiseAND(2**33 - 1),
    }
    with cached(df):
        indexed_df = materialize(
            df.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .withColumns(index_columns)
        )
    slice_sizes = dict(indexed_df.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_no, 0)
            for slice_no in range(max(slice_sizes, default=0))
        ),
        initial=1,
    )
    offset_array = from_json(lit(str(list(offsets))), "array<bigint>")
    return indexed_df.withColumn(
        rank_column, col(rank_column) + offset_array[col(SLICE)]
    ).drop(SLICE)
