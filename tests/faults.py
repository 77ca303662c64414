"""Fault injection: fail a job at a specific write to simulate a process crash."""

from __future__ import annotations

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_before_writing(table: str):
    """Inject an error on writes to ``table`` (``<namespace>.<name>``) and assert that the block raises it."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path, *args, **kwargs):
        if f"/{table.replace('.', '/')}/" in path:
            raise OSError("made-up outage")
        return original_write(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_or_fail), pytest.raises(
        Exception, match="made-up outage"
    ):
        yield
