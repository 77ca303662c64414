from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_export
from tests.messy import generate_messy_tables
from tests.oracle import Oracle
from tillflow.session import configure
from tillflow.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return configure(session)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test, restoring the original values afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    """A realistic export."""
    return Oracle(str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def large_sample(data_root):
    """An export large enough to evaluate estimates and trained models."""
    return Oracle(str(data_root / "sf0.1"))


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """A small export with many nulls, ties, duplicate ids and malformed payloads, in three files per table."""
    return Oracle(
        write_export(
            tmp_path_factory.mktemp("messy"), files=3, **generate_messy_tables(seed=7)
        )
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """An export in which every table is empty."""
    return Oracle(write_export(tmp_path_factory.mktemp("empty")))
