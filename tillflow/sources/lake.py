"""Data lake storage for a deployment's tables and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillflow.session import configure, new_scratch_path
from tillflow.sources.tables import KeyedTable, Table


@dataclass(frozen=True)
class Lake:
    """A data lake that maps ``<namespace>.<name>`` identifiers to ``<root>/<namespace>/<name>`` paths."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        configure(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Lake:
        """Create an empty lake in the cluster's shared scratch storage."""
        return cls(spark, new_scratch_path(spark, prefix))

    def path(self, name: str) -> str:
        """Return the directory of a table, checkpoint or model."""
        return "/".join([str(self.root).rstrip("/"), *name.split(".")])

    def table(
        self, name: str, schema: str | None = None, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return a table that supports full overwrites and appends."""
        return Table(self.spark, self.path(name), schema, partition_by)

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], **options
    ) -> KeyedTable:
        """Return a table that supports upserts by key. See :class:`KeyedTable` for options."""
        return KeyedTable(self.spark, self.path(name), schema, key, **options)
