"""Snapshot the historical part of the log so that scheduled loads do not have to parse all of it.

Historical rows are expected not to change, but this is always verified. Each snapshot is labelled with its cutoff and
a checksum of its source rows. A late or corrected row before the cutoff changes the checksum and triggers a rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    count,
    every,
    when,
    xxhash64,
)

from tillflow.functions.values import in_utc, instant
from tillflow.operators.staging import VERSION_ORDER, sift, deduplicate_subset_and_full
from tillflow.session import materialize_compressed
from tillflow.sources.lake import Lake
from tillflow.sources.tables import format_run_label
from tillflow.topics import Topic


def _ingested_before(cutoff: datetime) -> Column:
    return col("ingestion_ts") < instant(cutoff)


class SnapshotBackedLog:
    """An event log that reads rows ingested before ``boundary`` from a stored snapshot per topic."""

    def __init__(
        self, log: DataFrame, lake: Lake, topics: Sequence[Topic], boundary: datetime
    ):
        self.log, self.boundary = log, in_utc(boundary)
        self.tables = {
            topic: lake.table(f"state.settled_{topic.entity}") for topic in topics
        }
        self.stored = {
            topic: label
            for topic, table in self.tables.items()
            if (label := table.last_label())
        }
        self.reach = {
            topic: datetime.fromisoformat(label.split("_")[0])
            for topic, label in self.stored.items()
        }

        cutoffs = sorted({self.boundary, *self.reach.values()})
        hashes = [
            when(_ingested_before(cutoff), xxhash64(*VERSION_ORDER, "payload"))
            for cutoff in cutoffs
        ]
        checksums = array(
            *[concat_ws("_", count(row_hash), bit_xor(row_hash)) for row_hash in hashes]
        )
        by_topic = log.filter(
            col("topic_name").isin([topic.name for topic in topics])
        ).groupBy("topic_name")
        stats = by_topic.agg(
            checksums, every(_ingested_before(self.boundary))
        ).collect()
        self.checksums = {
            (name, cutoff): value
            for name, values, _ in stats
            for cutoff, value in zip(cutoffs, values)
        }
        self.with_recent_rows = {
            name for name, _, all_before_boundary in stats if not all_before_boundary
        }

    def sift(self, topic: Topic) -> DataFrame:
        """Return the topic's deduplicated, materialized log, advancing its snapshot in the same shuffle and write."""
        table = self.tables[topic]
        remaining = self.log
        snapshot = None
        cutoff = self.reach.get(topic)
        if cutoff is not None and self.stored[topic] == self._label(topic, cutoff):
            snapshot = table.read().filter(_ingested_before(cutoff)).drop("superseded")
            remaining = remaining.filter(~_ingested_before(cutoff))
        if snapshot is None or cutoff < self.boundary:
            deduped = deduplicate_subset_and_full(
                remaining, topic, _ingested_before(self.boundary), snapshot
            )
            return (
                table.replace(deduped, self._label(topic, self.boundary))
                .filter("NOT superseded")
                .drop("superseded")
            )
        return (
            materialize_compressed(sift(remaining, topic, snapshot))
            if topic.name in self.with_recent_rows
            else snapshot
        )

    def _label(self, topic: Topic, cutoff: datetime) -> str:
        return (
            f"{format_run_label(cutoff)}_{self.checksums.get((topic.name, cutoff), 0)}"
        )
