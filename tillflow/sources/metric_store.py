"""Metrics table shared by the streaming monitor and the scheduled batch loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, lit

from tillflow.operators.relational import max_id
from tillflow.sources.exports import METRIC_SCHEMA
from tillflow.sources.lake import Lake

# IDs are interleaved between writers: the monitor uses even IDs and the batch loads use odd IDs.
ID_STEP = 2
MONITOR, LOADS = range(ID_STEP)


class MetricTable:
    """Metrics store with a shared ID sequence. Each writer has its own underlying table, allowing concurrent writes."""

    def __init__(self, lake: Lake):
        self.monitored = lake.keyed_table(
            "monitoring.metrics.monitored", METRIC_SCHEMA, ["metric_id"]
        )
        self.loaded = lake.table("monitoring.metrics.loaded", METRIC_SCHEMA)

    def read(self) -> DataFrame:
        """Return the union of imported, monitor and batch load metrics."""
        return self.loaded.read().unionByName(self.monitored.read())

    def seed(self, df: DataFrame) -> None:
        """Seed the table with existing metric records, which are never modified."""
        self.loaded.seed(df)

    def next_id(self, writer: int) -> Column:
        """Return the writer's next ID above the current maximum. Subsequent IDs increment by ``ID_STEP``."""
        current_max_id = max_id(self.read(), "metric_id")
        return (
            call_function("div", current_max_id + ID_STEP, lit(ID_STEP)) * ID_STEP
            + writer
        )
