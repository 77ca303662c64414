"""Split ordered rows into contiguous shards of nearly equal byte size, using only DataFrame functions.

Rows are range-partitioned. Partition totals give each partition's starting byte and row offsets, and a window within
the partition completes the global prefix sums, which are split at equal intervals. No task processes the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from tillflow.llm.runtime import flatten_structs
from tillflow.operators.sequences import SLICE, range_partition

MAX_SHARDS = 1_000_000


def text_size(column: Column | str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 length plus one separator byte. A null text has size 1."""
    return zeroifnull(octet_length(column)).cast("bigint") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    order: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard``, and its zero-based ``slot`` and ``byte_offset`` within that shard.

    A row is assigned to the shard containing its midpoint, so shard sizes deviate from the target by at most the largest
    row, and a row larger than the target can leave shards empty. A ``size`` that is null or below 1 counts as 1. Nulls
    sort first in ``order``; tied and duplicate rows each get their own slot. Order by a hash of the text to keep
    identical texts adjacent. Other columns pass through, unless they share a name with a new column.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_SHARDS}.")
    size = greatest(size.cast("bigint"), lit(1))
    # Break ties by row hash to spread tied rows across partitions and keep their order deterministic on retries.
    sort_key = struct(
        struct(*order).alias("order"), xxhash64(to_json(struct("*"))).alias("tie")
    )
    keyed_rows = df.select(
        struct("*").alias("row"), size.alias("size"), sort_key.alias("position")
    )
    prefix_sums = _with_prefix_sums(range_partition(keyed_rows, [], ["position"]))

    doubled_midpoint = (2 * col("bytes_before") + col("size")).cast("decimal(20,0)")
    sharded = prefix_sums.withColumn(
        "shard",
        call_function("div", doubled_midpoint * num_shards, 2 * col("all_bytes")).cast(
            "int"
        ),
    )
    agg_exprs = F.min("rows_before").alias("first_row"), F.min("bytes_before").alias(
        "first_byte"
    )
    shard_starts = sharded.groupBy("shard").agg(*agg_exprs)
    slot = col("rows_before") - col("first_row")
    offset = col("bytes_before") - col("first_byte")
    new_fields = struct("shard", slot.alias("slot"), offset.alias("byte_offset"))
    return flatten_structs(
        sharded.join(broadcast(shard_starts), "shard").select(
            "row", new_fields.alias("added")
        )
    )


def _with_prefix_sums(partitioned: DataFrame) -> DataFrame:
    """Add ``bytes_before``, ``rows_before`` and ``all_bytes``. Only one row per partition is broadcast."""
    partition_totals = partitioned.groupBy(SLICE).agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    cumulative_window = Window.orderBy(SLICE)
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = partition_totals.select(
        SLICE,
        (F.sum("bytes").over(cumulative_window) - col("bytes")).alias("base_bytes"),
        (F.sum("rows").over(cumulative_window) - col("rows")).alias("base_rows"),
        F.sum("bytes").over(unbounded_window).alias("all_bytes"),
    )
    partition_window = (
        Window.partitionBy(SLICE)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(broadcast(partition_offsets), SLICE).select(
        "row",
        "size",
        "all_bytes",
        (col("base_bytes") + F.sum("size").over(partition_window) - col("size")).alias(
            "bytes_before"
        ),
        (col("base_rows") + row_number().over(partition_window) - 1).alias(
            "rows_before"
        ),
    )
