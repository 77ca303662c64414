"""All-or-nothing load that publishes the current entities only if there are no constraint violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillflow.operators.constraints import (
    CONSTRAINTS,
    check_column_constraints,
    check_foreign_keys,
    is_valid,
    explode_violations,
)
from tillflow.operators.relational import union_all
from tillflow.operators.staging import get_latest_events
from tillflow.plans.clean_load import to_clean_schema
from tillflow.session import materialize, map_concurrently
from tillflow.sources.lake import Lake
from tillflow.topics import WAREHOUSE_TOPICS, Topic


def find_violations(
    candidates: Mapping[Topic, DataFrame], standing: Mapping[Topic, DataFrame]
) -> DataFrame:
    """Return one row per candidate and column that violates a constraint.

    A foreign key must reference an existing row in ``standing`` or a valid candidate. Rejections therefore cascade:
    the payments of a rejected order are also rejected.
    """
    valid_keys, violations = {}, []
    for topic in WAREHOUSE_TOPICS:
        constraints = CONSTRAINTS[topic]
        parent_keys = {
            column: valid_keys[parent] for column, parent in constraints.parents.items()
        }
        checked = check_foreign_keys(
            check_column_constraints(candidates[topic], constraints), parent_keys
        )
        valid_keys[topic] = checked.filter(is_valid()).select(constraints.key)
        if topic in standing:
            valid_keys[topic] = (
                valid_keys[topic]
                .union(standing[topic].select(constraints.key))
                .distinct()
            )
        id_columns = (
            lit(topic.entity).alias("table_name"),
            col(constraints.key).alias("entity_id"),
        )
        violations.append(explode_violations(checked, "column_name", *id_columns))
    return union_all(violations)


def validate_and_publish(
    log: DataFrame, target: Lake, standing: Mapping[Topic, DataFrame]
) -> DataFrame:
    """Publish the current entities as ``verified.<entity>`` if all are valid, and return the violations.

    Any violation blocks publishing for all entities. Violations are also written to ``quarantine.violations``.
    """

    def stage(topic: Topic) -> DataFrame:
        return materialize(to_clean_schema(get_latest_events(log, topic), topic))

    def publish(topic: Topic) -> None:
        target.table(f"verified.{topic.entity}").replace(candidates[topic])

    candidates = map_concurrently(target.spark, stage, WAREHOUSE_TOPICS)
    violations = target.table("quarantine.violations").replace(
        find_violations(candidates, standing)
    )
    if violations.isEmpty():
        map_concurrently(target.spark, publish, WAREHOUSE_TOPICS)
    return violations
