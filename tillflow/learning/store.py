"""Persist model parameters and holdout metrics as small tables in the lake.

Models are stored as plain parameters and applied as column expressions. Scoring therefore stays within Spark codegen
and needs no ML runtime. Earlier model versions are retained.
"""

from __future__ import annotations

import json
import logging
from typing import Any

from pyspark.sql.functions import lit

from tillflow.sources.lake import Lake
from tillflow.sources.tables import Table

logger = logging.getLogger(__name__)


def _model_table(lake: Lake, name: str) -> Table:
    return lake.table(f"models.{name}", "parameters string, evaluation string")


def save_model(
    lake: Lake, name: str, parameters: dict[str, Any], metrics: dict[str, Any]
) -> None:
    """Save a model's parameters and holdout metrics, and log the metrics."""
    logger.info("%s on held-out data: %s", name, metrics)
    columns = {
        "parameters": lit(json.dumps(parameters)),
        "evaluation": lit(json.dumps(metrics)),
    }
    _model_table(lake, name).replace(
        lake.spark.range(1, numPartitions=1).withColumns(columns)
    )


def load_parameters(lake: Lake, name: str) -> dict[str, Any]:
    """Load the parameters of the most recently saved model."""
    return _load_json_column(lake, name, "parameters")


def load_evaluation(lake: Lake, name: str) -> dict[str, Any]:
    """Load the holdout metrics of the most recently saved model."""
    return _load_json_column(lake, name, "evaluation")


def _load_json_column(lake: Lake, name: str, column: str) -> dict[str, Any]:
    row = _model_table(lake, name).read().first()
    if row is None:
        raise FileNotFoundError(f"No model named {name} has been saved in {lake.root}.")
    return json.loads(row[column])
