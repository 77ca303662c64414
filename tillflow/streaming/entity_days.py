"""Track each entity's ingestion dates in Spark's state store, so that jobs can avoid scanning every date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.relational import collect_distinct_values
from tillflow.sources.brokers import stream_parquet
from tillflow.sources.lake import Lake
from tillflow.streaming.consumer import start_consumer
from tillflow.topics import Topic


class EntityActivityStream:
    """A stream that tracks ingestion dates per entity. With ``stays_open``, its state stays loaded between calls."""

    def __init__(self, lake: Lake, topic: Topic, stays_open: bool):
        self.lake = lake
        self.key = topic.key
        self.stays_open = stays_open
        self._group = f"{topic.entity}_days"
        self._query: StreamingQuery | None = None
        self._days: set[date] = set()

    def add(self, versions_df: DataFrame) -> list[date]:
        """Record entity versions and return every ingestion date on which those entities have a version."""
        self._days.clear()
        path = self.lake.path(f"state.{self._group}")
        activity_df = versions_df.select(*self.key, "ingestion_date")
        activity_df.distinct().write.mode("append").parquet(path)
        if self._query is None or not self._query.isActive:
            by_entity = stream_parquet(
                self.lake.spark, path, activity_df.schema.toDDL()
            ).groupBy(*self.key)
            days_df = by_entity.agg(collect_set("ingestion_date").alias("days"))
            every = "250 milliseconds" if self.stays_open else None
            self._query = start_consumer(
                self.lake,
                self._group,
                days_df,
                self._gather,
                every,
                output_mode="update",
            )
        if self.stays_open:
            # Wait twice: the first call may return after a trigger that listed the directory before the write.
            for _ in range(2):
                self._query.processAllAvailable()
        else:
            self._query.awaitTermination()
        return sorted(self._days)

    def close(self) -> None:
        """Stop the streaming query. The next call to :meth:`add` restarts it."""
        if self._query is not None:
            self._query.stop()

    def _gather(self, batch_df: DataFrame, label: str) -> None:
        self._days.update(
            collect_distinct_values(
                batch_df.select(explode("days").alias("day")), "day"
            )
        )
