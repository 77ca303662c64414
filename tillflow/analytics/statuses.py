"""Status transitions and time in status for orders, payments and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from tillflow.functions.measures import MICROS_PER_HOUR, micros_between
from tillflow.operators.relational import union_all
from tillflow.operators.sequences import (
    SLICE,
    last_before,
    next_after,
    range_partition,
    sum_before,
    with_running_aggregates,
)
from tillflow.operators.staging import VERSION_ORDER, stage_events
from tillflow.session import materialize
from tillflow.topics import ORDERS, PAYMENTS, SHIPPING

STATUS_FIELDS = {
    ORDERS: "order_status",
    PAYMENTS: "payment_status",
    SHIPPING: "shipping_status",
}
_ENTITY_KEY = ("topic_name", "entity_id")


def _build_status_intervals(log_df: DataFrame) -> DataFrame:
    """Collapse an entity's consecutive same-status events into intervals, with the next status and ``micros`` until it.

    An interval's last event carries the next status, its timestamp and the cumulative event count. The start time
    comes from the previous interval's end boundary, or from the entity's first event for the first interval.
    """
    columns = [*_ENTITY_KEY, "status", *VERSION_ORDER]
    events_df = union_all(
        stage_events(log_df, topic)
        .select(lit(topic.name), *topic.key, status_col, *VERSION_ORDER)
        .toDF(*columns)
        .dropna()
        for topic, status_col in STATUS_FIELDS.items()
    )
    next_event = next_after(struct("status", "event_timestamp"))
    partitioned_df = range_partition(events_df, _ENTITY_KEY, VERSION_ORDER)
    sequenced_df = with_running_aggregates(
        partitioned_df,
        _ENTITY_KEY,
        VERSION_ORDER,
        earlier=sum_before(lit(1)),
        following=next_event,
    )

    is_interval_end = ~col("status").eqNullSafe(col("following.status"))
    prior_count = col("earlier")
    start = struct(
        prior_count.alias("so_far"), struct("status", "event_timestamp").alias("next")
    )
    end = struct((prior_count + 1).alias("so_far"), col("following").alias("next"))
    boundaries = inline(
        array_compact(array(when(prior_count == 0, start), when(is_interval_end, end)))
    )
    boundaries_df = materialize(
        sequenced_df.select(SLICE, *_ENTITY_KEY, "status", boundaries)
    )

    prev_boundary = last_before(struct("so_far", "next.event_timestamp"))
    return (
        with_running_aggregates(
            boundaries_df, _ENTITY_KEY, ["so_far"], opening=prev_boundary
        )
        .filter(col("so_far") > 0)
        .select(
            *_ENTITY_KEY,
            col("status").alias("from_status"),
            col("next.status").alias("to_status"),
            (col("so_far") - col("opening.so_far")).alias("events"),
            micros_between("opening.event_timestamp", "next.event_timestamp").alias(
                "micros"
            ),
        )
    )


def status_transitions(log_df: DataFrame) -> DataFrame:
    """Compute interval, entity and event counts and the mean and max duration per topic and status transition.

    An entity's last interval is open-ended, so its next status and duration are null.
    """
    total_micros = F.sum(col("micros").cast("decimal(20,0)")).cast("double")
    return (
        _build_status_intervals(log_df)
        .groupBy("topic_name", "from_status", "to_status")
        .agg(
            count("*").alias("stays"),
            count_distinct("entity_id").alias("entities"),
            F.sum("events").alias("events"),
            (total_micros / count("*") / MICROS_PER_HOUR).alias("mean_hours"),
            (F.max("micros") / MICROS_PER_HOUR).alias("max_hours"),
        )
    )
