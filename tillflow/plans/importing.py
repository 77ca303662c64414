"""Bootstrap a lake from tables exported from an existing warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql.functions import substring_index

from tillflow.plans.star_load import star_table
from tillflow.session import map_concurrently
from tillflow.sources.bronze import dead_letter_table, log_table, verdict_table
from tillflow.sources.exports import read_export
from tillflow.sources.lake import Lake
from tillflow.sources.metric_store import MetricTable
from tillflow.topics import PRODUCTS, USERS

# Target table for each export.
_TARGETS = {
    "events_raw": log_table,
    "dead_letters": dead_letter_table,
    "stored_users": partial(star_table, topic=USERS),
    "stored_products": partial(star_table, topic=PRODUCTS),
    "stored_metrics": MetricTable,
    "payment_reviews": verdict_table,
}
IMPORTABLE = tuple(_TARGETS)


def import_tables(lake: Lake, data_dir: str, names: Sequence[str] = IMPORTABLE) -> None:
    """Import the named exports into the lake, skipping tables that have already been written."""

    def import_table(name: str) -> None:
        df = read_export(lake.spark, data_dir, name)
        if name == "dead_letters":
            df = df.withColumn(
                "failure_class", substring_index("failure_reason", ":", 1)
            )
        _TARGETS[name](lake).seed(df)

    map_concurrently(lake.spark, import_table, names)
