"""Parse the raw log into typed events and deduplicate them to the current state of each entity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillflow.functions.documents import Steps, apply_steps, field_text, parse_fields
from tillflow.functions.values import as_kind
from tillflow.operators.relational import (
    select_with_pushdown_barrier,
    first_per_key,
    last_per_key,
    union_all,
)
from tillflow.topics import EVENT_TOPICS, FieldType, Topic

# The last two columns are the log's key, so no two versions of an entity tie.
VERSION_ORDER = ("event_timestamp", "ingestion_ts", "event_id", "ingestion_date")
UNREADABLE_COLUMNS = (
    "event_id",
    "ingestion_date",
    "topic_name",
    "bad_fields",
    "payload",
)


@cache
def _build_parsing_steps(topic: Topic) -> tuple[Steps, list[Column]]:
    """Build the steps that parse and cast a topic's payloads, and the output columns to select."""
    numeric_fields = [
        field.name for field in topic.fields if field.kind.json_type == "number"
    ]
    other_fields = [name for name in topic.field_names if name not in numeric_fields]
    steps = parse_fields(
        col("payload"), as_text=other_fields, as_variant=numeric_fields
    )
    steps.append(
        {
            field.name: as_kind(field_text(field.name), field.kind)
            for field in topic.fields
        }
    )

    outputs, cast_errors = [], {}
    for field in topic.fields:
        value = col(field.name)
        text = field_text(field.name)
        if field.kind is not FieldType.TEXT:
            is_present = text != "" if field.may_be_empty else text.isNotNull()
            cast_errors[field.name] = when(is_present & value.isNull(), field.name)
        if field.default is not None:
            value = coalesce(value, lit(field.default)).alias(field.name)
        outputs.append(value)

    bad_fields = concat_ws(",", *[cast_errors[name] for name in sorted(cast_errors)])
    return steps, [
        *outputs,
        when(isnull("document"), "$").otherwise(bad_fields).alias("bad_fields"),
    ]


def parse_payloads(log_df: DataFrame, topic: Topic) -> DataFrame:
    """Return a topic's log rows with its fields as typed columns, parsing each payload once.

    A missing or null field takes its default. ``bad_fields`` is empty for a readable row. Otherwise it lists
    the fields that failed to cast, or is ``$`` if the payload is not a JSON object.
    """
    steps, outputs = _build_parsing_steps(topic)
    return select_with_pushdown_barrier(
        apply_steps(log_df.filter(col("topic_name") == topic.name), steps),
        log_df.columns,
        outputs,
    )


def is_readable() -> Column:
    """Return whether a row from :func:`parse_payloads` parsed without errors."""
    return col("bad_fields") == ""


def stage_events(log_df: DataFrame, topic: Topic) -> DataFrame:
    """Return a topic's readable events with typed columns. Malformed rows are dropped rather than given defaults."""
    return (
        parse_payloads(log_df, topic)
        .filter(is_readable())
        .select(*VERSION_ORDER, *topic.field_names)
    )


def find_unreadable_events(
    log_df: DataFrame, topics: tuple[Topic, ...] = EVENT_TOPICS
) -> DataFrame:
    """Return the log rows that :func:`stage_events` drops, with their payloads and invalid fields."""
    return union_all(
        parse_payloads(log_df, topic).filter(~is_readable()).select(*UNREADABLE_COLUMNS)
        for topic in topics
    )


def get_latest_events(log_df: DataFrame, topic: Topic, *columns: str) -> DataFrame:
    """Return the latest staged event per entity. Pass only the required ``columns`` to reduce shuffle size."""
    return last_per_key(stage_events(log_df, topic), topic.key, VERSION_ORDER, columns)


def get_earliest_events(log_df: DataFrame, topic: Topic, *columns: str) -> DataFrame:
    """Return the earliest staged event per entity, excluding null keys."""
    return first_per_key(
        stage_events(log_df, topic).dropna(subset=topic.key),
        topic.key,
        VERSION_ORDER,
        columns,
    )


def to_typed_rows(log_df: DataFrame, topic: Topic) -> DataFrame:
    """Parse all of a topic's log rows. ``fault`` is set only for unreadable rows and contains their payload."""
    parse_error = when(~is_readable(), struct(*UNREADABLE_COLUMNS)).alias("fault")
    return parse_payloads(log_df, topic).select(
        *VERSION_ORDER, *topic.field_names, parse_error
    )


def get_latest_versions(events_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row per key in version order, with all columns."""
    # Grouping sorts by the first column, and a hash sorts much faster than ids with a common prefix.
    hashed_df = events_df.withColumn("key_hash", xxhash64(*key))
    return last_per_key(hashed_df, ["key_hash", *key], VERSION_ORDER).drop("key_hash")


def sift(
    log_df: DataFrame, topic: Topic, previous_df: DataFrame | None = None
) -> DataFrame:
    """Return a topic's latest row per entity and its unreadable rows in a single pass over the payloads.

    Jobs that write both persist this result and call :func:`split_by_readability`. Each unreadable row forms its own
    group, and only those rows have their payload shuffled. If given, ``previous_df``, the result for other rows of
    the same log, is merged in.
    """
    return get_latest_versions(
        _prepare_dedup_input(log_df, topic, previous_df), ["fault_key", *topic.key]
    ).drop("fault_key")


def deduplicate_subset_and_full(
    log_df: DataFrame,
    topic: Topic,
    in_subset: Column,
    previous_df: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`sift` for a subset of the log and for the full log in one shuffle, emitting shared rows once.

    Rows matching ``in_subset`` form the subset's result, and rows that are not ``superseded`` form the full result.
    """
    df = _prepare_dedup_input(log_df, topic, previous_df)
    key = ["fault_key", *topic.key]
    version = struct(*[name for name in df.columns if name not in key])
    subset_latest = F.max(when(in_subset, version))
    rest_latest = F.max(when(~in_subset, version))
    newer_version = when(
        subset_latest.isNull() | (rest_latest > subset_latest), rest_latest
    )
    latest_df = df.groupBy(*key).agg(
        array(subset_latest, newer_version).alias("winners")
    )
    exploded_df = latest_df.select(
        "*", posexplode("winners").alias("place", "winner")
    ).filter(isnotnull("winner"))
    is_superseded = (col("place") == 0) & col("winners")[1].isNotNull()
    return exploded_df.select(*topic.key, "winner.*", is_superseded.alias("superseded"))


def _prepare_dedup_input(
    log_df: DataFrame, topic: Topic, previous_df: DataFrame | None
) -> DataFrame:
    df = (
        to_typed_rows(log_df, topic)
        if previous_df is None
        else to_typed_rows(log_df, topic).unionByName(previous_df)
    )
    return df.withColumn(
        "fault_key", concat_ws("/", "fault.event_id", "fault.ingestion_date")
    )


def split_by_readability(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the result of :func:`sift` or :func:`to_typed_rows` into readable and unreadable rows."""
    parse_error = col("fault")
    return df.filter(parse_error.isNull()).drop("fault"), df.filter(
        parse_error.isNotNull()
    ).select("fault.*")
