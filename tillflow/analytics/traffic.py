"""Event traffic profiling: reject rates, ingestion latency, hot keys and schema drift."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    struct,
    to_date,
    when,
)

from tillflow.functions.documents import (
    apply_steps,
    parse_members,
    type_code,
    type_name,
)
from tillflow.functions.measures import LATE_AFTER, exact_ratio, exceeds, micros_between
from tillflow.operators.relational import union_all
from tillflow.operators.staging import stage_events
from tillflow.operators.validation import SCHEMA_FAILURE
from tillflow.topics import EVENT_TOPICS

MONITORED_KEYS = ("user_id", "product_id", "order_id")


def daily_reject_rate(log_df: DataFrame, dead_letters_df: DataFrame) -> DataFrame:
    """Count ingested, late and rejected events per day and topic, with the reject rate and top failure reason."""
    is_late = exceeds(micros_between("event_timestamp", "ingestion_ts"), LATE_AFTER)
    ingested_df = log_df.groupBy(
        col("ingestion_date").alias("date_day"), col("topic_name").alias("topic")
    ).agg(count("*").alias("landed"), count_if(is_late).alias("late"))
    reject_count = col("letters")
    reason = col("failure_reason")
    rejected_df = (
        dead_letters_df.distinct()
        .groupBy(
            to_date("event_timestamp").alias("date_day"),
            col("source_topic").alias("topic"),
            reason,
        )
        .agg(count("*").alias("letters"))
        .groupBy("date_day", "topic")
        .agg(
            F.sum(reject_count).alias("rejected"),
            F.sum(when(reason.startswith(f"{SCHEMA_FAILURE}:"), reject_count)).alias(
                "schema_rejects"
            ),
            min_by(reason, struct(-reject_count, reason)).alias("top_reason"),
        )
    )
    count_cols = ["landed", "late", "rejected", "schema_rejects"]
    reject_pct = exact_ratio(
        100 * col("rejected"), col("landed") + col("rejected"), "decimal(5,2)"
    )
    daily_counts_df = ingested_df.join(
        rejected_df, ["date_day", "topic"], "full"
    ).fillna(0, count_cols)
    return daily_counts_df.select(
        "date_day", "topic", *count_cols, reject_pct.alias("reject_pct"), "top_reason"
    )


def ingest_delay(log_df: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Estimate ingestion latency percentiles per topic and day, using sketches sized by ``relative_error``."""
    delay = micros_between("event_timestamp", "ingestion_ts")
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        delay,
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / relative_error),
    )
    # Clamp to the observed range: the sketch stores doubles, which lose precision for delays spanning centuries.
    percentile_cols = [
        least(greatest(estimates[index], F.min(delay)), F.max(delay)).alias(
            f"p{percentile}_micros"
        )
        for index, percentile in enumerate(percentiles)
    ]
    grouped = log_df.groupBy("topic_name", "ingestion_date")
    return grouped.agg(
        count("*").alias("events"), *percentile_cols, F.max(delay).alias("max_micros")
    )


def hot_keys(log_df: DataFrame, min_share: float = 0.0035) -> DataFrame:
    """Find user, product and order IDs whose estimated share of a topic's events is at least ``min_share``.

    Each task keeps a frequent-items sketch per topic and field, so only sketches are shuffled, regardless of key
    cardinality. The sketches are sized to keep the error below a tenth of ``min_share``.
    """
    key_values_df = union_all(
        stage_events(log_df, topic)
        .unpivot(
            [],
            [name for name in MONITORED_KEYS if name in topic.field_names],
            "field_name",
            "key_value",
        )
        .withColumn("topic_name", lit(topic.name))
        for topic in EVENT_TOPICS
    )
    max_hot_keys = math.ceil(1 / (0.9 * min_share))
    max_items_tracked = math.ceil(35 / min_share)
    frequent_items = call_function(
        "approx_top_k", col("key_value"), lit(max_hot_keys), lit(max_items_tracked)
    )
    return (
        key_values_df.dropna(subset="key_value")
        .groupBy("topic_name", "field_name")
        .agg(frequent_items.alias("frequent"), count("*").alias("total_events"))
        .select(
            "topic_name",
            "field_name",
            inline("frequent").alias("key_value", "estimated_events"),
            "total_events",
        )
        .filter(col("estimated_events") >= min_share * col("total_events"))
    )


def schema_drift(log_df: DataFrame) -> DataFrame:
    """Report each top-level payload field and JSON type, its first and last seen dates, and whether it is declared."""
    group_cols = ("topic_name", "schema_version")
    parsed_df = apply_steps(log_df, parse_members(col("payload")))
    # A plain explode would make the optimizer add a filter for empty maps, which would parse the payload twice more.
    daily_counts_df = (
        parsed_df.select(
            *group_cols,
            "ingestion_date",
            explode_outer("document").alias("field_name", "value"),
        )
        .dropna(subset="field_name")
        .groupBy(
            *group_cols,
            "field_name",
            type_code(col("value")).alias("code"),
            "ingestion_date",
        )
        .count()
    )
    declared_fields = [
        f"{topic.name}/{field.name}"
        for topic in EVENT_TOPICS
        for field in topic.declared_fields
    ]
    return (
        daily_counts_df.groupBy(
            *group_cols, "field_name", type_name(col("code")).alias("json_type")
        )
        .agg(
            F.sum("count").alias("occurrences"),
            F.min("ingestion_date").alias("first_seen"),
            F.max("ingestion_date").alias("last_seen"),
        )
        .withColumn(
            "declared",
            concat_ws("/", "topic_name", "field_name").isin(*declared_fields),
        )
    )
