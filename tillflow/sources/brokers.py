"""Subscribe and publish to topics backed by Kafka or a directory of Parquet files.

Both backends use the same message schema, so every consumer runs unchanged on either.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
)

from tillflow.functions.values import in_utc, instant
from tillflow.session import configure
from tillflow.sources.exports import MESSAGE_SCHEMA
from tillflow.sources.folders import Folder

# By default, Spark omits null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class Broker(Protocol):
    """Publish/subscribe interface for a message broker."""

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], since: datetime | None = None
    ) -> DataFrame:
        """Stream the topics from the earliest offset, or from arrival time ``since`` (inclusive) if given."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows of ``topic``, ``msg_key`` and ``msg_value`` with at-least-once delivery."""


def as_messages(events: DataFrame, topic: str, key_col: str = "event_id") -> DataFrame:
    """Serialize each row as a keyed JSON message, preserving nulls and microsecond precision."""
    return events.select(
        lit(topic).alias("topic"),
        col(key_col).cast("binary").alias("msg_key"),
        to_json(struct("*"), _LOSSLESS_JSON_OPTIONS).cast("binary").alias("msg_value"),
    )


@dataclass(frozen=True)
class FolderBroker:
    """Broker backed by Parquet files. ``batch_size`` is the maximum number of files per micro-batch."""

    path: str
    batch_size: int | None = None
    partitions: int = 4

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], since: datetime | None = None
    ) -> DataFrame:
        messages = stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.batch_size)
        messages = messages.filter(col("topic").isin(*topics))
        return (
            messages
            if since is None
            else messages.filter(col("arrival_ts") >= instant(since))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the directory as a batch DataFrame."""
        return configure(spark).read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages after the highest existing offset, without a shuffle. Not safe for concurrent publishers."""
        spark = messages.sparkSession
        last_offset = 0
        if Folder(spark, self.path).has():
            last_offset = self.read(spark).agg(F.max("msg_offset")).first()[0] or 0
        messages.select(
            (monotonically_increasing_id() + last_offset + 1).alias("msg_offset"),
            "topic",
            pmod(F.hash("msg_key"), lit(self.partitions)).alias("partition_no"),
            "msg_key",
            "msg_value",
            current_timestamp().alias("arrival_ts"),
        ).write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaBroker:
    """Broker backed by the ``spark-sql-kafka`` connector. ``batch_size`` limits the messages per micro-batch."""

    servers: str
    batch_size: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(
        self, topics: Sequence[str], since: datetime | None = None
    ) -> dict[str, str]:
        """Build the Kafka source options for a subscription. Checkpointed offsets override the starting position."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
        }
        if since is None:
            options["startingOffsets"] = "earliest"
        else:
            options["startingTimestamp"] = str(int(in_utc(since).timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        if self.batch_size:
            options["maxOffsetsPerTrigger"] = str(self.batch_size)
        return options | dict(self.options)

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], since: datetime | None = None
    ) -> DataFrame:
        # Without minPartitions, each topic partition maps to a single task, regardless of skew.
        reader = configure(spark).readStream.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(
            reader.format("kafka").options(**self.reader_options(topics, since)).load()
        )

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }
        records = messages.select(
            "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**options | dict(self.options)).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        "topic",
        col("partition").alias("partition_no"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("arrival_ts"),
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_size: int | None = None
) -> DataFrame:
    """Stream a Parquet directory or single file, reading at most ``batch_size`` files per micro-batch."""
    reader = configure(spark).readStream.schema(schema)
    if batch_size:
        reader = reader.option("maxFilesPerTrigger", batch_size)
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        parent, separator, filename = str(path).rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return reader.parquet(str(path))
