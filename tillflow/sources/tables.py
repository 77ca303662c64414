"""Parquet tables that support overwrite, append and upsert with concurrent readers.

Every write is a regular Spark write to a new numbered directory, ``load=<number>-<mode>-<label>``, and is committed
once Spark writes its ``_SUCCESS`` marker. A failed write is therefore never visible and leaves the table unchanged.
The label identifies the batch or run that wrote the directory, which lets a retry skip completed writes.
Loads are grouped into ``shelf=`` directories of 500 and only the newest are listed, so writes don't slow down as
history grows.

A table supports one writer at a time. Files are never modified or deleted; :meth:`Table.superseded` lists the
directories that a retention policy may expire.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64
from pyspark.sql.types import StructType

from tillflow.functions.values import in_utc
from tillflow.operators.relational import (
    collect_distinct_values,
    last_per_key,
    semi_join,
    anti_join,
)
from tillflow.session import get_table_codec, materialize_compressed, materialize_keys
from tillflow.sources.folders import Folder

# Load modes: full overwrite, partition overwrite and append.
_FULL = "full"
_PARTITIONS = "partitions"
_ADDED = "added"
_LOAD_NAME_PATTERN = re.compile(
    rf"load=(\d+)-({_FULL}|{_PARTITIONS}|{_ADDED})-([\w.-]*)"
)

LOADS_PER_SHELF = 500


class _Load(NamedTuple):
    number: int
    mode: str
    label: str

    @property
    def name(self) -> str:
        return f"shelf={self.number // LOADS_PER_SHELF:07d}/load={self.number:09d}-{self.mode}-{self.label}"


def format_run_label(clock: datetime) -> str:
    """Format a scheduled run's timestamp as an ISO 8601 label. Retries share the timestamp, and thus the label."""
    return f"{in_utc(clock):%Y%m%dT%H%M%S.%fZ}"


class Table:
    """A table that supports full overwrites and appends. If ``schema`` is omitted, it is inferred from the data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if schema else None
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes don't affect the returned DataFrame."""
        return self._scan([load.name for load in self._live_loads()]).drop("load")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.last_label() is not None

    def location(self) -> str:
        """Return the directory of the latest full load, which any Parquet reader can open."""
        for load in self._loads():
            if load.mode == _FULL and self._succeeded(load):
                return self.folder.child(load.name)
        raise FileNotFoundError(f"Nothing has been written to {self.folder.path} yet.")

    def last_label(self) -> str | None:
        """Return the label of the latest committed write, if any."""
        return next(
            (load.label for load in self._loads() if self._succeeded(load)), None
        )

    def written_by(self, label: str) -> DataFrame | None:
        """Return the rows of the latest committed write with this label, if it is among the last 500 writes."""
        for load in islice(self._loads(), LOADS_PER_SHELF):
            if load.label == label and self._succeeded(load):
                return self._scan([load.name]).drop("load")
        return None

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._write(rows, _FULL, label)

    def replace_once(
        self, transform: Callable[[DataFrame], DataFrame], label: str
    ) -> DataFrame:
        """Apply ``transform`` to the table, overwrite it and return the written rows. Idempotent per label."""
        written_df = self.written_by(label)
        return (
            self.replace(transform(self.read()), label)
            if written_df is None
            else written_df
        )

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` unless it already exists."""
        if not self.exists():
            self.replace(rows, "seed")

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Append ``rows`` and return the written rows. Idempotent per label."""
        written_df = self.written_by(label)
        return self._write(rows, _ADDED, label) if written_df is None else written_df

    def next_load_number(self) -> int:
        """Return a load number greater than that of every previous write, including failed ones."""
        return next((load.number for load in self._loads()), 0) + 1

    def superseded(self) -> list[str]:
        """List the directories of superseded and failed loads, which new readers don't need."""
        live_loads = self._live_loads()
        required_names = self._needed(live_loads)
        older_loads = [
            load
            for load in self._loads()
            if live_loads and load.number < live_loads[-1].number
        ]
        return [
            self.folder.child(load.name)
            for load in older_loads
            if load.name not in required_names
        ]

    def _needed(self, live_loads: list[_Load]) -> set[str]:
        return {load.name for load in live_loads}

    def _loads(self) -> Iterator[_Load]:
        """Yield all loads, newest first. Each ``shelf=`` directory is listed lazily."""
        for shelf_dir in reversed(self.folder.names()):
            for match in filter(
                None,
                map(
                    _LOAD_NAME_PATTERN.fullmatch, reversed(self.folder.names(shelf_dir))
                ),
            ):
                yield _Load(int(match[1]), match[2], match[3])

    def _succeeded(self, load: _Load) -> bool:
        return self.folder.has(load.name, "_SUCCESS")

    def _live_loads(self) -> list[_Load]:
        """Return committed loads from the latest full load onward, oldest first, excluding compacted appends."""
        live_loads, is_compacted = [], False
        for load in self._loads():
            if (is_compacted and load.mode == _ADDED) or not self._succeeded(load):
                continue
            live_loads.append(load)
            is_compacted = load.mode != _ADDED
            if load.mode == _FULL:
                break
        return live_loads[::-1]

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Reorder and cast columns to match the declared schema, filling missing columns with nulls."""
        return rows if self.schema is None else rows.to(self.schema)

    def _scan(
        self, dir_names: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given directories, including a ``load`` column that sorts in write order."""
        schema = schema or self.schema
        if not dir_names:
            if schema is None:
                raise FileNotFoundError(
                    f"Nothing has been written to {self.folder.path} yet."
                )
            return self._conform(self.spark.range(0).filter(lit(False))).withColumn(
                "load", lit("")
            )
        reader = self.spark.read.option("basePath", self.folder.path)
        paths = [self.folder.child(name) for name in dir_names]
        if schema is None:
            return reader.parquet(*paths).drop("shelf")
        read_schema = StructType([*schema]).add("load", "string")
        return reader.schema(read_schema).parquet(*paths).select(*read_schema.names)

    def _write(self, rows: DataFrame, mode: str, label: str) -> DataFrame:
        name = _Load(self.next_load_number(), mode, label).name
        if not _LOAD_NAME_PATTERN.fullmatch(name.partition("/")[2]):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        rows = self._conform(rows)
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partition_by).parquet(
            self.folder.child(name), compression=get_table_codec(self.spark)
        )
        return self._scan([name], rows.schema).drop("load")


class KeyedTable(Table):
    """A merge-on-read table with one row per key, for streams that must avoid a full rewrite on every batch.

    An upsert only appends the batch's rows. Readers use ``combine`` to merge them with the existing row for each key;
    the default is last-write-wins. The table is compacted every ``compact_every`` upserts. If the table is
    partitioned, the first partition column must be part of the key, and only changed partitions are merged or
    rewritten. An unpartitioned table is rewritten in full, so compaction also waits until the write count has grown
    by 25% since the last one, which keeps the amortized cost per batch constant. ``combine`` may drop keys only in
    unpartitioned tables. Existing rows that match the ``keyless`` predicate are never upserted and bypass the merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
        compact_every: float = 50,
        keyless: Column | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)
        self.combine = combine or (lambda rows: last_per_key(rows, self.key, ["load"]))
        self.compact_every = compact_every
        self.keyless = lit(False) if keyless is None else keyless

    def upsert(self, rows: DataFrame, label: str) -> DataFrame:
        """Upsert ``rows`` by key and return them as written, before merging. Idempotent per label."""
        written_df = self.append(rows, label)
        if self._is_due():
            self.compact()
        return written_df

    def read(self) -> DataFrame:
        """Return one row per key. Partitions without pending upserts are scanned directly and can be pruned."""
        unaffected_dirs, affected_dirs, pending_dirs = self._layout()
        if not pending_dirs:
            return self._scan(unaffected_dirs).drop("load")
        merged_df = self._merge(affected_dirs, self._scan(pending_dirs))
        return (
            self._scan(unaffected_dirs).drop("load").unionByName(merged_df)
            if unaffected_dirs
            else merged_df
        )

    def read_without(self, exclude_condition: Column) -> DataFrame:
        """Like :meth:`read`, but exclude pending upsert rows that match ``exclude_condition``.

        The merge is materialized once to temporary storage, so every use of the result is a plain scan.
        """
        unaffected_dirs, affected_dirs, pending_dirs = self._layout()
        merge = self._merge_repeated if self.partition_by else self._merge
        merged_df = materialize_compressed(
            merge(affected_dirs, self._scan(pending_dirs).filter(~exclude_condition))
        )
        return self._scan(unaffected_dirs).drop("load").unionByName(merged_df)

    def uncombined(self) -> DataFrame:
        """Return base rows and pending upserts in a single scan, without merging. Keys may be duplicated."""
        unaffected_dirs, affected_dirs, pending_dirs = self._layout()
        return self._scan([*unaffected_dirs, *affected_dirs, *pending_dirs])

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on its key columns, reading only the partitions it references."""
        df = self.uncombined()
        for partition_col in self.partition_by[:1]:
            df = df.filter(
                col(partition_col).isin(collect_distinct_values(keys_df, partition_col))
            )
        return self._combined(semi_join(df, keys_df))

    def compact(self) -> None:
        """Merge pending upserts and write the result, so that readers no longer have to merge them."""
        _, affected_dirs, pending_dirs = self._layout()
        if pending_dirs:
            self._write(
                self._merge(affected_dirs, self._scan(pending_dirs)),
                _PARTITIONS if self.partition_by else _FULL,
                "",
            )

    def _is_due(self) -> bool:
        """Return whether compaction is due. The last compaction is looked up only every ``compact_every`` writes."""
        last_write = self.next_load_number() - 1
        if last_write % self.compact_every:
            return False
        last_compaction = next(
            (
                load.number
                for load in self._loads()
                if load.mode != _ADDED and self._succeeded(load)
            ),
            0,
        )
        return bool(self.partition_by) or 4 * last_write >= 5 * last_compaction

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self._conform(self.combine(rows))

    def _merge(self, base_dirs: list[str], updates_df: DataFrame) -> DataFrame:
        if not base_dirs:
            return self._combined(updates_df)
        base_df = self._scan(base_dirs)
        keyed_df = base_df.filter(~self.keyless)
        keys_df = updates_df.select(*self.key)
        merged_df = self._combined(semi_join(keyed_df, keys_df).unionByName(updates_df))
        return (
            anti_join(keyed_df, keys_df)
            .unionByName(base_df.filter(self.keyless))
            .drop("load")
            .unionByName(merged_df)
        )

    def _merge_repeated(self, base_dirs: list[str], updates_df: DataFrame) -> DataFrame:
        """Like :meth:`_merge`, but pass through rows with a unique key. Hash collisions don't merge distinct keys."""
        df = self._scan(base_dirs).unionByName(updates_df)
        df = df.withColumn("key_hash", when(~self.keyless, xxhash64(*self.key)))
        duplicate_hashes_df = materialize_keys(
            df.groupBy("key_hash").count().filter("count > 1").select("key_hash")
        )
        unique_df = df.join(duplicate_hashes_df, "key_hash", "left_anti").select(
            *self.schema.names
        )
        return unique_df.unionByName(
            self._combined(
                df.join(duplicate_hashes_df, "key_hash", "left_semi").drop("key_hash")
            )
        )

    @staticmethod
    def _pending(live_loads: list[_Load]) -> list[str]:
        last_compaction = max(
            (load.number for load in live_loads if load.mode != _ADDED), default=0
        )
        return [load.name for load in live_loads if load.number > last_compaction]

    def _layout(self) -> tuple[list[str], list[str], list[str]]:
        """Return the base directories unaffected by pending upserts, those affected, and the upsert directories."""
        live_loads = self._live_loads()
        base_dirs = [load.name for load in live_loads if load.mode != _ADDED]
        pending_dirs = self._pending(live_loads)
        if not self.partition_by:
            return (
                ([], base_dirs, pending_dirs) if pending_dirs else (base_dirs, [], [])
            )
        latest_dirs = {
            partition: f"{load}/{partition}"
            for load in base_dirs
            for partition in self._partitions(load)
        }
        changed_partitions = {
            partition for load in pending_dirs for partition in self._partitions(load)
        }
        return (
            [
                folder
                for partition, folder in latest_dirs.items()
                if partition not in changed_partitions
            ],
            [
                folder
                for partition, folder in latest_dirs.items()
                if partition in changed_partitions
            ],
            pending_dirs,
        )

    def _partitions(self, load_dir: str) -> list[str]:
        return [
            name
            for name in self.folder.names(load_dir)
            if name.startswith(f"{self.partition_by[0]}=")
        ]

    def _needed(self, live_loads: list[_Load]) -> set[str]:
        # Retain the last upsert even after compaction: its label tells a restarted stream that the batch was committed.
        last_upsert = [load.name for load in self._loads() if load.mode == _ADDED][:1]
        return {
            "/".join(folder.split("/")[:2])
            for folders in (*self._layout(), last_upsert)
            for folder in folders
        }
