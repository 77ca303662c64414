"""Tests for session configuration, scratch paths and concurrent actions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from unittest.mock import Mock

import pytest

from tillflow.session import configure, run_concurrently, new_scratch_path
from tillflow.sources.tables import format_run_label


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs://shared/checkpoints/")
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert first_path != second_path and first_path.startswith(
        "hdfs://shared/checkpoints/tillflow/job-"
    )
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session(master, None), "job")


def test_configure_enforces_required_settings_and_preserves_optional_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "9")
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "9"
    assert (
        session.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    )


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "bad": lambda: 1 / 0,
                "good": lambda: results.append(spark.range(3).count()),
            },
        )
    assert results == [3]


def test_run_label_is_timezone_independent():
    ist_time = datetime(2024, 1, 1, 5, 30, tzinfo=timezone(timedelta(hours=5.5)))
    assert format_run_label(ist_time) == format_run_label(datetime(2024, 1, 1))
    assert datetime.fromisoformat(format_run_label(ist_time)) == ist_time
