"""Data quality checks. Each ``check_`` function reports failures; :func:`run_suite` counts them for a whole suite."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tillflow.functions.measures import exceeds, micros_between
from tillflow.functions.values import instant
from tillflow.operators.relational import join_parent, literal_rows, union_all

WARN_AFTER = timedelta(minutes=10)
ERROR_AFTER = timedelta(minutes=30)


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null value in ``columns``, with the failing column in ``column_name``."""
    null_columns = array(*[when(col(name).isNull(), name) for name in columns])
    return df.select(explode(null_columns).alias("column_name"), "*").dropna(
        subset="column_name"
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values and their counts."""
    values = df.select(col(column).alias("unique_field")).filter(
        col("unique_field").isNotNull()
    )
    return (
        values.groupBy("unique_field")
        .agg(F.count("*").alias("n_records"))
        .filter(col("n_records") > 1)
    )


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return the non-null values that are not in ``values``, with their counts."""
    invalid_values = df.select(col(column).alias("value_field")).filter(
        ~col("value_field").isin(*values)
    )
    return invalid_values.groupBy("value_field").agg(F.count("*").alias("n_records"))


def check_relationships(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return child rows whose non-null foreign key has no matching parent, with the key copied to ``from_field``."""
    child_rows = child_df.withColumn("from_field", col(column)).filter(
        col("from_field").isNotNull()
    )
    parent_keys = parent_df.select(col(parent_column).alias("from_field")).distinct()
    return join_parent(child_rows, parent_keys, "from_field", "left_anti")


def check_source_freshness(
    log: DataFrame,
    check_times: Sequence[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the latest log row's age and freshness status at each check time. An empty log has status ``error``."""
    latest_load = log.agg(F.max("ingestion_ts").alias("max_loaded_at"))
    age = micros_between("max_loaded_at", "checked_at")
    status = when(age.isNull() | exceeds(age, error_after), "error").when(
        exceeds(age, warn_after), "warn"
    )
    return latest_load.select(
        explode(array(*map(instant, check_times))).alias("checked_at"), "*"
    ).withColumns(
        {
            "age_seconds": (age.cast("decimal(20,0)") / 1_000_000).cast(
                "decimal(18,6)"
            ),
            "status": status.otherwise("pass"),
        }
    )


@dataclass(frozen=True)
class Check:
    """A data quality check on a model's column. A ``parent`` model must have a column of the same name."""

    model: str
    column: str
    name: Literal["not_null", "unique", "accepted_values", "relationships"]
    values: tuple[str, ...] = ()
    parent: str | None = None

    def suspects(self) -> Column:
        """Return a predicate selecting the rows that could fail this check."""
        value = col(self.column)
        if self.name == "not_null":
            return value.isNull()
        return (
            ~value.isin(*self.values)
            if self.name == "accepted_values"
            else value.isNotNull()
        )


def run_suite(models: Mapping[str, DataFrame], suite: Sequence[Check]) -> DataFrame:
    """Return the failure count of every check, including passing checks, scanning each model once.

    All checks reduce to counting values, so they share one aggregation. Map-side partial aggregation prevents
    frequent values from causing skew.
    """
    entries_by_model = defaultdict(list)
    for check_no, check in enumerate(suite):
        entry_fields = (
            lit(check_no).alias("check_no"),
            col(check.column).cast("string").alias("value"),
        )
        entries_by_model[check.model].append(
            when(check.suspects(), struct(*entry_fields, lit(False).alias("in_parent")))
        )
        if check.parent:
            entries_by_model[check.parent].append(
                struct(*entry_fields, lit(True).alias("in_parent"))
            )

    value_counts = (
        union_all(
            models[model].select(inline(array(*entries)))
            for model, entries in entries_by_model.items()
        )
        .filter(col("check_no").isNotNull())
        .groupBy("check_no", "value")
        .agg(F.count("*").alias("rows"), bool_or("in_parent").alias("has_parent"))
    )
    failures_by_kind = {
        "not_null": F.sum("rows"),
        "unique": count_if(col("rows") > 1),
        "accepted_values": F.count("*"),
        "relationships": F.sum(when(~col("has_parent"), col("rows"))),
    }
    failure_counts = value_counts.groupBy("check_no").agg(
        *[count.alias(kind) for kind, count in failures_by_kind.items()]
    )

    check_metadata = literal_rows(
        failure_counts.sparkSession,
        [
            {
                "check_no": check_no,
                "model_name": check.model,
                "column_name": check.column,
                "check_name": check.name,
            }
            for check_no, check in enumerate(suite)
        ],
        "check_no int, model_name string, column_name string, check_name string",
    )
    failures = coalesce(
        *[when(col("check_name") == kind, col(kind)) for kind in failures_by_kind],
        lit(0),
    )
    return check_metadata.join(failure_counts, "check_no", "left").select(
        "model_name",
        "column_name",
        "check_name",
        failures.alias("failures"),
        (failures != 0).alias("should_warn"),
        (failures != 0).alias("should_error"),
    )
