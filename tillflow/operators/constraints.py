"""Not-null, unique and foreign key constraints, checked before loading because Parquet does not enforce them.

Checked rows get a ``violations`` column of comma-separated ``<column>:<rule>`` pairs, which is empty for valid rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    split,
    struct,
    substring_index,
    when,
)

from tillflow.operators.relational import join_parent
from tillflow.topics import ORDERS, PAYMENTS, PRODUCTS, SHIPPING, USERS, Topic


@dataclass(frozen=True)
class Constraints:
    """Constraints for a table already deduplicated by ``key``. The key must not be null."""

    key: str
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: Mapping[str, Topic] = field(default_factory=dict)


CONSTRAINTS = {
    USERS: Constraints("user_id"),
    PRODUCTS: Constraints("product_id", not_null=("sku",), unique=("sku",)),
    ORDERS: Constraints(
        "order_id",
        not_null=("user_id", "product_id"),
        unique=("source_event_id",),
        parents={"user_id": USERS, "product_id": PRODUCTS},
    ),
    PAYMENTS: Constraints(
        "payment_id",
        not_null=("order_id", "user_id"),
        unique=("source_event_id",),
        parents={"order_id": ORDERS},
    ),
    SHIPPING: Constraints(
        "shipment_id",
        not_null=("order_id",),
        unique=("source_event_id",),
        parents={"order_id": ORDERS},
    ),
}


def with_ancestors(topic: Topic) -> list[Topic]:
    """Return the topic and its transitive foreign key dependencies, parents first."""
    return [
        *(
            ancestor
            for parent in CONSTRAINTS[topic].parents.values()
            for ancestor in with_ancestors(parent)
        ),
        topic,
    ]


class ConstraintViolationError(Exception):
    """Raised when a strict load finds constraint violations. ``refused`` maps table names to the rejected rows."""

    def __init__(self, rejected: Mapping[str, DataFrame]):
        super().__init__(
            f"Rows break the constraints of {', '.join(rejected)}; they are in the quarantine."
        )
        self.refused = dict(rejected)


def raise_if_rejected(rejected: Mapping[str, DataFrame]) -> None:
    """Raise :class:`ConstraintViolationError` for any tables that have rejected rows."""
    non_empty = {name: df for name, df in rejected.items() if not df.isEmpty()}
    if non_empty:
        raise ConstraintViolationError(non_empty)


def is_valid() -> Column:
    """Return a predicate that is true for checked rows with no violations."""
    return col("violations") == ""


def check_column_constraints(
    df: DataFrame,
    constraints: Constraints,
    existing_df: DataFrame | None = None,
    materialize: Callable[[DataFrame], DataFrame] = lambda values: values,
) -> DataFrame:
    """Check the not-null and unique constraints.

    A value in a unique column conflicts if it belongs to more than one key across ``df`` and ``existing_df``. No key
    takes precedence, so every row with that value is flagged. The conflicting values pass through ``materialize``
    before being joined back to the rows, which lets a job persist them.
    """
    violation_exprs = [
        when(col(name).isNull(), f"{name}:not_null")
        for name in (constraints.key, *constraints.not_null)
    ]
    checked = df
    for name in constraints.unique:
        value_keys = df.select(name, constraints.key)
        if existing_df is not None:
            value_keys = value_keys.unionByName(
                existing_df.select(name, constraints.key)
            )
        # Wrap the key in a struct so that min and max do not ignore null keys.
        key_struct = struct(constraints.key)
        conflict_flags = value_keys.groupBy(name).agg(
            (F.min(key_struct) != F.max(key_struct)).alias(f"{name}_contested")
        )
        checked = join_parent(
            checked,
            materialize(conflict_flags.filter(col(f"{name}_contested"))),
            name,
            "left",
        )
        violation_exprs.append(when(col(f"{name}_contested"), f"{name}:unique"))
    return checked.select(
        *df.columns, concat_ws(",", *violation_exprs).alias("violations")
    )


def check_foreign_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Check that each foreign key value exists in its parent table, where the column must be unique.

    Rows that already have violations keep only those: they will not be loaded, so their foreign keys are irrelevant.
    """
    checked, violation_exprs = df, []
    for name, parent in parents.items():
        checked = join_parent(
            checked, parent.select(name, lit(True).alias(f"{name}_known")), name, "left"
        )
        violation_exprs.append(
            when(col(f"{name}_known").isNull(), f"{name}:foreign_key")
        )
    violations = concat_ws(",", *violation_exprs)
    if "violations" in df.columns:
        violations = when(is_valid(), violations).otherwise(col("violations"))
    return checked.select(
        *[name for name in df.columns if name != "violations"],
        violations.alias("violations"),
    )


def explode_violations(
    checked: DataFrame, name_column: str, *keep_columns: Column | str
) -> DataFrame:
    """Explode ``violations`` into one row per violation, split into ``name_column`` and ``rule``."""
    pairs = checked.filter(~is_valid()).select(
        *keep_columns, explode(split("violations", ",")).alias("pair")
    )
    parts = {
        name_column: substring_index("pair", ":", 1),
        "rule": substring_index("pair", ":", -1),
    }
    return pairs.withColumns(parts).drop("pair")
