"""Incrementally update a current-state table from changed log rows, without reparsing the log.

A correction can backdate an event, reassign it to another entity or invalidate it, so the stored latest version is
not enough to determine the new state. The job therefore also stores every typed version, partitioned by ingestion
date, and Spark's state store tracks which partitions contain each entity. The latest version is recomputed only for
affected entities, reading only their partitions. The result always matches a full rebuild.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, when

from tillflow.operators.arrivals import LOG_KEY, combine_log_rows
from tillflow.operators.merge import diff_by_key
from tillflow.operators.relational import (
    collect_distinct_values,
    join_parent,
    last_per_key,
    literal_rows,
    semi_join,
    anti_join,
)
from tillflow.operators.staging import (
    VERSION_ORDER,
    is_readable,
    parse_payloads,
    stage_events,
)
from tillflow.operators.star import as_silver
from tillflow.session import materialize, run_concurrently
from tillflow.sources.exports import LOG_SCHEMA
from tillflow.sources.lake import Lake
from tillflow.streaming.entity_days import EntityActivityStream
from tillflow.topics import Topic


def changed_log_rows(log: DataFrame, incoming: DataFrame, topic: Topic) -> DataFrame:
    """Return the topic's rows that upserting ``incoming`` into ``log`` would insert or update, with their new values.

    Only the partitions of the incoming rows are read. A message from any topic can overwrite a row with the same key.
    """
    existing = log.filter(
        col("ingestion_date").isin(collect_distinct_values(incoming, "ingestion_date"))
    )
    combined = incoming.withColumn("is_incoming", lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    is_affected = bool_or("is_incoming") & bool_or(col("topic_name") == topic.name)
    affected_keys = (
        combined.groupBy(*LOG_KEY)
        .agg(is_affected.alias("is_affected"))
        .filter("is_affected")
    )
    return combine_log_rows(
        join_parent(combined, affected_keys, list(LOG_KEY), "left_semi")
    )


def _schema_with_delete_flag(df: DataFrame) -> str:
    return ", ".join(
        [
            *(f"{column} {data_type}" for column, data_type in df.dtypes),
            "is_deleted boolean",
        ]
    )


def _drop_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~col("is_deleted").eqNullSafe(True))


class CurrentState:
    """A topic's current-state table, ``current.<entity>``, and the supporting tables for incremental updates.

    With ``stays_open``, the state store remains loaded between batches until :meth:`close` is called.
    """

    def __init__(self, lake: Lake, topic: Topic, stays_open: bool = False):
        self.lake, self.topic = lake, topic
        (self.key,) = topic.key
        empty_versions = stage_events(literal_rows(lake.spark, [], LOG_SCHEMA), topic)
        name = f"current.{topic.entity}"
        partition_columns = ["ingestion_date"]
        self._versions = lake.keyed_table(
            f"{name}_versions",
            _schema_with_delete_flag(empty_versions),
            LOG_KEY,
            partition_by=partition_columns,
        )
        self._state = lake.keyed_table(
            name,
            _schema_with_delete_flag(self._winners(empty_versions)),
            topic.key,
            combine=self._latest,
        )
        self._changes = lake.table(f"{name}_changes")
        self._days = EntityActivityStream(lake, topic, stays_open)

    def _latest(self, df: DataFrame) -> DataFrame:
        return _drop_deleted(last_per_key(df, self.topic.key, ["load"]))

    def _winners(self, versions: DataFrame) -> DataFrame:
        return as_silver(
            last_per_key(versions, self.topic.key, VERSION_ORDER), self.topic
        )

    def read(self) -> DataFrame:
        """Return the current state, one row per entity."""
        return self._state.read().drop("is_deleted")

    def exists(self) -> bool:
        """Return whether the table has been built."""
        return self._state.exists()

    def close(self) -> None:
        """Release the state store."""
        self._days.close()

    def rebuild(self, log: DataFrame) -> None:
        """Rebuild the table from the full log."""
        versions = self._versions.replace(stage_events(log, self.topic))
        self._days.add(versions)
        self._state.replace(self._winners(versions))

    def catch_up(self, changed_rows: DataFrame, label: str) -> DataFrame:
        """Apply new and corrected log rows and return the changed entities. Idempotent per label.

        Each row has a ``change_type`` and the ``before`` and ``after`` values, null for inserts and deletes respectively.
        """
        new_versions = materialize(self._as_versions(changed_rows))
        # Persist the changes first: a retry cannot recompute them once the tables have been updated.
        changes = self._changes.written_by(label) or self._changes.append(
            self._changes_from(new_versions), label
        )
        state_updates = changes.select(
            self.key, "after.*", col("after").isNull().alias("is_deleted")
        )
        writes = {
            "state": partial(self._state.upsert, state_updates, label),
            "versions": partial(self._versions.upsert, new_versions, label),
        }
        run_concurrently(self.lake.spark, writes)
        return changes

    def _as_versions(self, changed_rows: DataFrame) -> DataFrame:
        """Parse changed rows into versions, marking those now unreadable or in another topic as deleted."""
        payload = when(col("topic_name") == self.topic.name, col("payload"))
        topic_rows = changed_rows.withColumns(
            {"payload": payload, "topic_name": lit(self.topic.name)}
        )
        is_deleted = (~is_readable()).alias("is_deleted")
        return parse_payloads(topic_rows, self.topic).select(
            *VERSION_ORDER, *self.topic.field_names, is_deleted
        )

    def _changes_from(self, new_versions: DataFrame) -> DataFrame:
        log_keys = new_versions.select(*LOG_KEY)
        readable = _drop_deleted(new_versions)
        affected = materialize(
            _drop_deleted(self._versions.lookup(log_keys)).unionByName(readable)
        )
        partition_rows = self._versions.read().filter(
            col("ingestion_date").isin(self._days.add(affected))
        )
        existing = materialize(
            semi_join(_drop_deleted(partition_rows), affected.select(self.key))
        )
        latest = self._winners(anti_join(existing, log_keys).unionByName(readable))
        diff = diff_by_key(self._winners(existing), latest, self.key)
        before, after = col("left"), col("right")
        change_type = (
            when(before.isNull(), "insert")
            .when(after.isNull(), "delete")
            .otherwise("update")
        )
        return diff.select(
            self.key,
            change_type.alias("change_type"),
            before.alias("before"),
            after.alias("after"),
        )
