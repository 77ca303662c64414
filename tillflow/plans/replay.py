"""Repair simple errors in dead letters and republish events missing from the log to their source topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lower,
    map_filter,
    map_keys,
    size,
    sort_array,
    struct,
    to_json,
    transform_values,
    try_parse_json,
    when,
)

from tillflow.functions.documents import (
    apply_steps,
    has_type,
    parse_members,
    variant_to_text,
)
from tillflow.functions.values import is_number, trimmed_ascii_upper
from tillflow.operators.relational import join_parent, last_per_key
from tillflow.operators.validation import is_accepted, validate
from tillflow.session import materialize, run_concurrently
from tillflow.sources.brokers import Broker
from tillflow.sources.lake import Lake
from tillflow.topics import EVENT_TOPIC_NAMES, EVENT_TOPICS, Field


def _repaired_value(name: Column, value: Column) -> Column:
    """Return the repaired value of a field, or null if no repair applies."""

    def is_matching_string_field(predicate: Callable[[Field], object]) -> Column:
        paths = [
            f"{topic.name}/{field.name}"
            for topic in EVENT_TOPICS
            for field in topic.fields
            if predicate(field)
        ]
        return concat_ws("/", "source_topic", name).isin(*paths) & has_type(
            value, "string"
        )

    text = variant_to_text(value)
    normalized = trimmed_ascii_upper(text)
    needs_normalization = is_matching_string_field(lambda field: field.choices) & (
        normalized != text
    )
    is_quoted = is_matching_string_field(lambda field: field.kind.json_type != "string")
    return when(needs_normalization, normalized.cast("variant")).when(
        is_quoted & (is_number(text) | text.isin("true", "false")), try_parse_json(text)
    )


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Add the repaired payload as ``msg_value`` and the names of the changed fields as ``repaired_fields``.

    Enum values are trimmed and uppercased, and quoted numbers and booleans are unquoted. Values are never
    inferred, and payloads that need no such repair are preserved verbatim.
    """
    document = col("document")
    repairs = col("repairs")
    repaired_json = to_json(
        transform_values(document, lambda name, value: coalesce(repairs[name], value))
    )
    repair_map = map_filter(
        transform_values(document, _repaired_value), lambda _, value: value.isNotNull()
    )
    return (
        apply_steps(dead_letters, parse_members(col("payload")))
        .withColumn("repairs", repair_map)
        .select(
            *dead_letters.columns,
            when(size(repairs) > 0, repaired_json)
            .otherwise(col("payload"))
            .alias("msg_value"),
            concat_ws(",", sort_array(map_keys(repairs))).alias("repaired_fields"),
        )
    )


def _find_missing_events(valid_df: DataFrame, log: DataFrame) -> DataFrame:
    """Return the latest valid dead letter for each event that is missing from the log."""
    latest = last_per_key(
        valid_df.withColumn("failed_at", col("letter.event_timestamp")),
        key=["event_id"],
        order=["failed_at", "topic", "letter.payload"],
        columns=[
            "topic",
            "event_timestamp",
            "failed_at",
            "repaired_fields",
            "msg_text",
        ],
    )
    # Semi-join the log against the small set of dead-letter IDs first to avoid shuffling the log's IDs.
    candidate_ids = valid_df.select("event_id").distinct()
    existing_ids = join_parent(
        log.select(lower("event_id").alias("event_id")),
        candidate_ids,
        "event_id",
        "left_semi",
    )
    return latest.join(existing_ids, "event_id", "left_anti")


def replay_dead_letters(
    dead_letters: DataFrame, log: DataFrame, broker: Broker, target: Lake
) -> DataFrame:
    """Republish dead letters that are valid after repair and missing from ``log``, and return those events.

    Dead letters are deduplicated by event ID, keeping the latest failure. Those that are still invalid overwrite
    ``quarantine.dead_letters``.
    """
    is_event_topic = col("source_topic").isin(*EVENT_TOPIC_NAMES)
    messages = repair_dead_letters(dead_letters.filter(is_event_topic)).select(
        struct(*dead_letters.columns).alias("letter"),
        col("source_topic").alias("topic"),
        "msg_value",
        "repaired_fields",
    )
    validated = materialize(validate(messages))

    def quarantine_invalid() -> None:
        invalid_df = (
            validated.filter(~is_accepted())
            .select("letter.*")
            .unionByName(dead_letters.filter(~is_event_topic))
        )
        target.table("quarantine.dead_letters").replace(invalid_df)

    def republish() -> DataFrame:
        recovered = materialize(
            _find_missing_events(validated.filter(is_accepted()), log)
        )
        key = col("event_id").cast("binary")
        value = col("msg_text").cast("binary")
        broker.publish(
            recovered.select("topic", key.alias("msg_key"), value.alias("msg_value"))
        )
        return recovered.drop("msg_text").withColumnRenamed("topic", "topic_name")

    return run_concurrently(
        target.spark, {"failing": quarantine_invalid, "recovered": republish}
    )["recovered"]
