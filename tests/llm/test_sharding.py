"""Tests for shard assignment against a global cumulative sum."""

from __future__ import annotations

import re
import zlib
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    clashing_columns_preserved,
    get_executed_plan,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.oracle import assert_same_rows, collect_records
from tillflow.llm import queries
from tillflow.llm.sharding import assign_shards, text_size


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_query_matches_reference_sql(spark, corpus_dir):
    sharded_df = queries.balanced_shards(spark, corpus_dir)
    expected = run_duckdb_query(
        corpus_dir,
        f"FROM ({queries.BALANCED_SHARDS_SQL}) JOIN documents USING (doc_id)",
    )
    for row in expected:
        row |= {
            "text_crc32": zlib.crc32(row["text"].encode()),
            "law": "bytes",
            "grown_shard": None,
        }
    assert_same_rows(
        collect_records(sharded_df),
        expected,
        ignore=("text", "lang", "source", "n_chars"),
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sharded_df))


def test_shards_are_contiguous_with_edge_cases_ties_and_duplicates(spark):
    rows = [
        (None if i % 50 == 0 else max(i, 700), "é" * (i % 300)) for i in range(2000)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 900), (5, "twice"), (5, "twice")]
    sharded_df = assign_shards(
        with_clashing_columns(make_documents_df(spark, rows)), 5, text_size()
    )
    actual = collect_records(
        sharded_df.withColumn("size", text_size()).orderBy("shard", "slot")
    )
    assert [row["doc_id"] or 0 for row in actual] == sorted(
        doc_id or 0 for doc_id, _ in rows
    ) and clashing_columns_preserved(actual)

    sizes = [row["size"] for row in actual]
    for _, shard_rows in groupby(actual, lambda row: row["shard"]):
        shard_bytes = 0
        for slot, row in enumerate(shard_rows):
            assert (row["slot"], row["byte_offset"]) == (slot, shard_bytes)
            shard_bytes += row["size"]
        assert abs(shard_bytes - sum(sizes) / 5) <= max(sizes)


def test_handles_fewer_rows_than_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 4, text_size()).collect() == []
    assert assign_shards(
        make_documents_df(spark, [(1, None)]), 4, lit(None)
    ).collect() == [(1, None, 2, 0, 0)]
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0, text_size())
