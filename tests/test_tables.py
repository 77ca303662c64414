"""Tests for table storage: atomic writes, idempotent retries, upserts and compaction."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from tillflow.operators.relational import literal_rows
from tillflow.sources import tables
from tillflow.sources.folders import Folder

SCHEMA = "day int, id string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: literal_rows(
        spark, [dict(zip(("day", "id", "value"), row)) for row in values], SCHEMA
    )


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_folder_lists_entries(spark, tmp_path):
    root = tmp_path / "odd, name}"
    for name in ("b=2", "a, b", "c}"):
        (root / name).mkdir(parents=True)
    folder = Folder(spark, str(root))
    assert folder.names() == ["a, b", "b=2", "c}"]
    assert folder.names("b=2") == folder.names("absent") == []


def test_new_table_is_empty_with_declared_schema(lake):
    table = lake.table("test.new", SCHEMA)
    assert not table.exists() and read_sorted_rows(table) == []
    assert table.read().dtypes == [("day", "int"), ("id", "string"), ("value", "int")]
    with pytest.raises(FileNotFoundError):
        lake.table("test.undeclared").read()


def test_failed_write_leaves_table_unchanged(spark, lake, rows):
    table = lake.table("test.atomic", SCHEMA)
    table.replace(rows((1, "a", 1)))
    day = when(col("id") == 7, raise_error("made-up failure")).otherwise(0)
    failing_df = spark.range(8).select(day.alias("day"))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df, "second")
    assert (
        read_sorted_rows(table) == [(1, "a", 1)] and table.written_by("second") is None
    )

    table.replace(table.read().withColumn("value", col("value") + 1), "second")
    assert read_sorted_rows(table) == [(1, "a", 2)]
    assert len(table.superseded()) == 2


def test_append_is_idempotent_per_label(lake, rows):
    table = lake.table("test.appended", SCHEMA)
    for label, value in (("one", 1), ("one", 2), ("two", 3)):
        table.append(rows((1, "a", value)), label)
    table.seed(rows((1, "too late", 0)))
    assert read_sorted_rows(table) == [(1, "a", 1), (1, "a", 3)]
    with pytest.raises(ValueError):
        table.append(rows(), "../elsewhere")


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_compaction_preserves_upsert_results(lake, rows, partition_by):
    table = lake.keyed_table(
        "test.keyed", SCHEMA, ["day", "id"], partition_by=partition_by, compact_every=3
    )
    table.seed(rows((1, "a", 1), (2, "a", 1), (2, None, 1)))
    expected = {(1, "a"): 1, (2, "a"): 1, (2, None): 1}
    for batch_id, change in enumerate(
        [(2, "a", None), (2, None, 5), (3, "b", 6), (2, "a", 7)]
    ):
        table.upsert(rows(change), f"batch-{batch_id}")
        expected[change[:2]] = change[2]
        assert read_sorted_rows(table) == sorted(
            [(*key, value) for key, value in expected.items()], key=repr
        )

    table.upsert(rows(), "empty")
    table.upsert(rows((2, "a", 99)), "batch-0")
    assert table.lookup(rows((2, "a", 0)).select("day", "id")).collect() == [
        (2, "a", 7)
    ]


def test_compaction_rewrites_only_changed_partitions(lake, rows):
    table = lake.keyed_table("test.days", SCHEMA, ["day", "id"], partition_by=["day"])
    table.seed(rows((1, "a", 1), (2, "a", 1)))
    for label in ("first", "last"):
        table.upsert(rows((2, label, 1)), label)
    table.compact()

    partition_folders = [Path(file).parent for file in table.read().inputFiles()]
    sources = {
        (folder.parent.name.split("-")[1], folder.name) for folder in partition_folders
    }
    assert sources == {("full", "day=1"), ("partitions", "day=2")}
    assert [folder.rsplit("-", 1)[1] for folder in table.superseded()] == ["first"]


def test_long_lived_table_lists_only_recent_directories_and_backs_off_compaction(
    lake, rows, monkeypatch
):
    monkeypatch.setattr(tables, "LOADS_PER_SHELF", 4)
    table = lake.keyed_table("test.aged", SCHEMA, ["id"], compact_every=1)
    listed_dirs = set()
    list_names = Folder.names
    for batch_id in range(14):
        table.upsert(rows((1, "a", batch_id)), f"batch-{batch_id}")
    compactions = Path(table.folder.path).glob("*/load=*-full-")
    assert sorted(int(load.name.strip("load=-full")) for load in compactions) == [
        2,
        4,
        6,
        9,
        13,
        18,
    ]

    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder, *subdirs: listed_dirs.update(subdirs)
        or list_names(folder, *subdirs),
    )
    table.upsert(rows((1, "a", 99)), "last")
    assert read_sorted_rows(table) == [(1, "a", 99)] and len(listed_dirs) <= 2


def test_upsert_splits_oversized_partition(spark, lake, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB"})
    table = lake.keyed_table("test.split", SCHEMA, ["day", "id"], partition_by=["day"])
    single_day_df = spark.range(20_000, numPartitions=4).selectExpr(
        "1 AS day", "md5(string(id)) AS id"
    )
    assert len(table.upsert(single_day_df, "large").inputFiles()) > 1
