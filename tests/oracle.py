"""Helpers to compute expected results from the reference SQL and compare result sets exactly."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.queries import plain_sql
from tillflow.sources.exports import EXPORT_SCHEMAS


class Oracle:
    """An in-process DuckDB session over a directory of exported tables. Shared dependencies are materialized once."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.connection = duckdb.connect()
        self.computed: set[str] = set()
        for name in EXPORT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )

    def result(self, name: str) -> list[dict]:
        return self.select(f"SELECT * FROM {name}", name)

    def select(self, sql: str, *dependencies: str) -> list[dict]:
        for dependency in dependencies:
            for name, definition in plain_sql.resolve_definitions(dependency).items():
                if name not in self.computed:
                    self.connection.execute(f"CREATE TABLE {name} AS {definition}")
                    self.computed.add(name)
        return collect_records(self.connection.sql(sql).to_arrow_table())


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps as naive UTC datetimes regardless of the system time zone."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], ignore: tuple[str, ...] = ()
) -> None:
    """Assert that rows and their duplicate counts match exactly, ignoring row order and the columns in ``ignore``."""

    def count_rows(rows: list[dict]) -> Counter:
        return Counter(
            tuple(sorted(item for item in row.items() if item[0] not in ignore))
            for row in rows
        )

    extra = count_rows(actual) - count_rows(expected)
    missing = count_rows(expected) - count_rows(actual)
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {sorted(extra, key=repr)[:2]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )
