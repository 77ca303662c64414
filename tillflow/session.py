"""Spark session configuration, shared scratch storage and concurrent submission of independent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

REQUIRED_SETTINGS = {
    # Use UTC for all day and hour boundaries and for timestamps without a time zone.
    "spark.sql.session.timeZone": "UTC",
    # Allow duplicate keys in JSON objects; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let AQE split skewed join partitions at runtime, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Tuning defaults, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Treat a join partition as skewed once it exceeds both twice the median size and the usual per-task size.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce small cached results to avoid writing one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached data is short-lived and mostly high-cardinality strings, so compression is costly and ineffective.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Streaming state never expires. RocksDB stores it on disk, and a micro-batch reads and writes only its own keys.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_BROADCAST_KEYS = 500_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that the library's results and query plans depend on, and return the session."""
    defaults = {
        name: value
        for name, value in PREFERRED_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (REQUIRED_SETTINGS | defaults).items():
        spark.conf.set(name, value)
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tillflow/{prefix}-{uuid.uuid4().hex}"


def get_table_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, or zstd if unset, since Spark's default compresses IDs and JSON poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    The result survives executor loss, has truncated lineage, and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize` with the table compression codec."""
    return materialize(rows, get_table_codec(rows.sparkSession))


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Materialize a typically small set of join keys, broadcasting it if small enough to avoid shuffling wide rows."""
    materialized_df = materialize(keys)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_KEYS
        else materialized_df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions in a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def map_concurrently[K, V](
    spark: SparkSession, action: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Apply an action to each item using :func:`run_concurrently` and return the results keyed by item."""
    return run_concurrently(spark, {item: partial(action, item) for item in items})


def run_concurrently[K, V](
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
