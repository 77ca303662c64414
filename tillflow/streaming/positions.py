"""Track a consumer group's offsets for each topic partition."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.sources.brokers import Broker
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table
from tillflow.streaming.consumer import start_consumer

_SCHEMA = """group_name string, topic string, partition_no int, deliveries bigint, first_offset bigint,
    next_offset bigint, last_arrival_ts timestamp"""

# The state has only one row per topic partition, so avoid creating a state store for each of a cluster's
# thousands of shuffle partitions.
_STATE_PARTITIONS = 2


def position_table(lake: Lake, group: str) -> Table:
    """Return the group's offset table, with one row per topic partition it has consumed from."""
    return lake.table(f"monitoring.positions_of_{group}", _SCHEMA)


def start_position_tracking(
    broker: Broker,
    lake: Lake,
    group: str,
    topics: Sequence[str],
    since: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Consume ``topics`` as ``group``, starting from ``since`` or the earliest offset, and record its offsets."""
    session = lake.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", _STATE_PARTITIONS)
    offsets_df = (
        broker.subscribe(session, topics, since)
        .groupBy("topic", "partition_no")
        .agg(
            lit(group).alias("group_name"),
            count("*").alias("deliveries"),
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            F.max("arrival_ts").alias("last_arrival_ts"),
        )
    )
    write_offsets = position_table(lake, group).replace
    return start_consumer(
        lake,
        f"positions_of_{group}",
        offsets_df,
        write_offsets,
        every,
        output_mode="complete",
    )
