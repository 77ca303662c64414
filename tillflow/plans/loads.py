"""Shared quarantine and reporting helpers for the scheduled loads."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tillflow.operators.constraints import is_valid
from tillflow.operators.merge import LOAD_ACTION
from tillflow.operators.relational import literal_rows, union_all
from tillflow.session import cached
from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table


def quarantine_table(lake: Lake, table_name: str) -> Table:
    """Return the table of rows rejected by the latest run. Each run revalidates all rows and overwrites it."""
    return lake.table(f"quarantine.{table_name}")


class ValidationResult(NamedTuple):
    """The rows that passed validation and the rows that were quarantined."""

    accepted: DataFrame
    refused: DataFrame


@contextmanager
def screen(
    checked: DataFrame, lake: Lake, table_name: str, label: str
) -> Iterator[ValidationResult]:
    """Quarantine rows with ``violations`` and yield the accepted and rejected rows.

    ``checked`` stays cached within the block so that validation runs only once.
    """
    with cached(checked):
        rejected = quarantine_table(lake, table_name).replace(
            checked.filter(~is_valid()), label
        )
        yield ValidationResult(checked.filter(is_valid()).drop("violations"), rejected)


@dataclass(frozen=True)
class LoadResult:
    """A table's rows after a run, each with its ``load_action``, and the rows the run rejected."""

    table_name: str
    rows: DataFrame
    refused: DataFrame | None = None

    @classmethod
    def of_append(
        cls, table_name: str, table: DataFrame, inserted: DataFrame, key: str
    ) -> LoadResult:
        """Build the result of an append-only load, where ``table`` already contains the ``inserted`` rows."""
        unchanged = table.join(inserted, key, "left_anti").withColumn(
            LOAD_ACTION, lit("kept")
        )
        return cls(
            table_name,
            unchanged.unionByName(inserted.withColumn(LOAD_ACTION, lit("inserted"))),
        )


def find_completed_load(
    lake: Lake, table_name: str, table: Table, label: str
) -> LoadResult | None:
    """Return the load completed by an earlier attempt of the same run, or ``None``."""
    loaded = table.written_by(label)
    return (
        None
        if loaded is None
        else LoadResult(
            table_name, loaded, quarantine_table(lake, table_name).written_by(label)
        )
    )


def build_load_report(loads: Iterable[LoadResult]) -> DataFrame:
    """Return each table's inserted, updated and quarantined row counts, and its total row count after the run."""
    loads = list(loads)
    placeholder_rows = [{"table_name": load.table_name} for load in loads]
    outcomes = [
        literal_rows(
            loads[0].rows.sparkSession,
            placeholder_rows,
            "table_name string, outcome string",
        )
    ]
    for load in loads:
        table_name = lit(load.table_name).alias("table_name")
        outcomes.append(load.rows.select(table_name, col(LOAD_ACTION).alias("outcome")))
        if load.refused is not None:
            outcomes.append(
                load.refused.select(table_name, lit("set_aside").alias("outcome"))
            )
    outcome = col("outcome")
    counts = [
        count_if(outcome == name).alias(name)
        for name in ("inserted", "updated", "set_aside")
    ]
    total_rows = count_if(outcome != "set_aside").alias("total_rows")
    return union_all(outcomes).groupBy("table_name").agg(*counts, total_rows)
