"""Helpers for running the corpus operators' Python code on executors and materializing intermediate results."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from tillflow.session import configure, materialize

BATCH_BYTES = 2**20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLING_BUCKETS = 2**40
_SHIP_PACKAGE_LOCK = threading.Lock()

type Batches = Iterator[pa.RecordBatch]


def prepare_session(spark: SparkSession) -> SparkSession:
    """Ship the package to the executors and cap the Arrow batch size to limit Python worker memory."""
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    package = Path(__file__).resolve().parents[1]
    archive = Path(
        SparkFiles.getRootDirectory(), "library", f"{package.name}-sources.zip"
    )
    with _SHIP_PACKAGE_LOCK:
        if package.is_dir() and not archive.exists():
            archive.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(archive, "w") as zip_file:
                for module in package.rglob("*.py"):
                    zip_file.writestr(
                        module.relative_to(package.parent).as_posix(),
                        module.read_bytes(),
                    )
            spark.sparkContext.addPyFile(str(archive))
    return spark


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Memory held by an idle worker still counts against the executor while other workers are running.
        pa.default_memory_pool().release_unused()

    prepare_session(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It returns a dict of output columns, which may have any number of rows."""
    return map_partitions(
        df, lambda batches: (pa.record_batch(func(batch)) for batch in batches), schema
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF."""
    prepare_session(spark)
    return arrow_udf(lambda *arrays: func(*arrays), return_type)


def write_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage so it survives executor loss, and clean up its shuffle files."""
    conf = configure(df.sparkSession).conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (via :func:`sanitize_text`) to avoid collisions with intermediate columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    return flatten_structs(df.select(struct("*").alias("row"), fields.alias("added")))


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs into columns, in that order. ``added`` takes precedence on name collisions."""
    added_names = {name.lower() for name in df.schema["added"].dataType.names}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_names], "added.*"
    )


def is_sampled(column: Column | str, fraction: Column | float, seed: int = 0) -> Column:
    """Return true for a deterministic, hash-based ``fraction`` of the values in ``column``."""
    return (
        pmod(xxhash64(column, lit(seed)), lit(_SAMPLING_BUCKETS))
        < lit(fraction) * _SAMPLING_BUCKETS
    )
