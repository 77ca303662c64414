"""Shared helpers for running Structured Streaming consumers."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.sources.lake import Lake

logger = logging.getLogger(__name__)

# The first ``foreachBatch`` call in a process starts PySpark's callback server, and that setup is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Add a heartbeat source so that every trigger runs a micro-batch, even when there is no new data."""
    rate_df = (
        stream_df.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return stream_df.unionByName(
        rate_df.filter(lit(False)).select(), allowMissingColumns=True
    )


def start_consumer(
    lake: Lake,
    group: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler``, with a label that is stable across retries.

    The group's offsets are checkpointed in the lake and committed only after ``batch_handler`` returns. Table writes
    are idempotent per label, so retrying an interrupted batch completes it without duplicates. If ``every`` is set to
    a trigger interval such as ``"1 minute"``, the consumer runs until stopped; otherwise it processes the available
    data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, so labels stay unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}-{batch_id}")
        logger.debug("%s stored batch %d", group, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", lake.path(f"checkpoints.{group}")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _CALLBACK_SETUP_LOCK:
        writer = writer.foreachBatch(process_batch)
    return writer.start()


def run_after_termination(
    query: StreamingQuery, callback: Callable[[], object]
) -> None:
    """Run ``callback`` after the query terminates. The query's owner is responsible for reporting query failures."""

    def await_and_run() -> None:
        with suppress(StreamingQueryException):
            query.awaitTermination()
        callback()

    threading.Thread(target=await_and_run, daemon=True).start()
