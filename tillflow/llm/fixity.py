"""Audit a replica of a web archive with Merkle trees.

Each file has its own tree, with record hashes as leaves. Internal nodes below the root cover byte ranges that grow
16-fold per level, and each node hashes the positions and digests of its children in order. Range boundaries are fixed,
so local corruption never regroups other records. An audit compares the roots, then descends only into mismatched
nodes, so shuffle size scales with the amount of corruption rather than the size of the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from tillflow.llm.runtime import write_to_scratch
from tillflow.llm.warc import hash_records
from tillflow.operators.relational import union_all

RANGE_BYTES = 2**16
FAN_OUT = 16
# Number of positions per parent node at each level. Records are level 0 and use their offset as their position.
_LEVEL_SPANS = (RANGE_BYTES, FAN_OUT, FAN_OUT, 2**62)
ROOT_LEVEL = len(_LEVEL_SPANS)


def build_merkle_trees(files: DataFrame) -> DataFrame:
    """Return all Merkle tree nodes for each (``warc_file``, ``content``). Store them to audit without the source files.

    Each node has a ``level``, ``position`` and ``digest``; leaves also have a ``length`` and ``record_id``. A null
    file name is treated as an empty string, and duplicate files count once.
    """
    nodes = write_to_scratch(
        hash_records(files)
        .fillna("", "warc_file")
        .withColumnRenamed("offset", "position")
    )
    levels = [nodes]
    for level in range(ROOT_LEVEL):
        children = to_json(sort_array(collect_set(struct("position", "digest"))))
        parents = nodes.groupBy(
            "warc_file", _parent_position(level).alias("parent")
        ).agg(sha2(children, 256).alias("digest"))
        nodes = parents.withColumnRenamed("parent", "position")
        levels.append(nodes.withColumns({"length": lit(None), "record_id": lit(None)}))
    return write_to_scratch(
        union_all(
            nodes.withColumn("level", lit(level)) for level, nodes in enumerate(levels)
        )
    )


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare two outputs of :func:`build_merkle_trees`, returning one row per intact file or mismatched record.

    The ``finding`` for an original record is ``shifted`` if the replica has the same bytes at another offset, else
    ``altered`` if it has different bytes at the same offset, else ``missing``. Any other replica record is
    ``unexpected``. If a file exists on only one side, each of its records is reported as missing or unexpected.
    """
    nodes = original.withColumn("expected", lit(True)).unionByName(
        replica.withColumn("expected", lit(False))
    )
    roots = _compare_nodes(nodes.filter(col("level") == ROOT_LEVEL))
    compared = roots
    for level in reversed(range(ROOT_LEVEL)):
        mismatched_parents = compared.filter(~col("agree")).select(
            "warc_file", col("position").alias("parent")
        )
        level_nodes = nodes.filter(col("level") == level).withColumn(
            "parent", _parent_position(level)
        )
        candidates = level_nodes.join(
            mismatched_parents, ["warc_file", "parent"], "left_semi"
        )
        compared = _compare_nodes(candidates)

    intact_files = roots.filter("agree").select(
        "warc_file", lit("intact").alias("finding"), "digest"
    )
    return _classify_differences(candidates).unionByName(
        intact_files, allowMissingColumns=True
    )


def _parent_position(level: int) -> Column:
    return call_function("div", col("position"), lit(_LEVEL_SPANS[level]))


def _compare_nodes(nodes: DataFrame) -> DataFrame:
    expected, actual = (
        F.max(when(col("expected") == side, col("digest"))) for side in (True, False)
    )
    digests_match = expected.eqNullSafe(actual).alias("agree")
    return nodes.groupBy("warc_file", "position").agg(
        digests_match, expected.alias("digest")
    )


def _classify_differences(records: DataFrame) -> DataFrame:
    """Classify the differences between original and replica records in mismatched ranges."""

    def exists_on_both_sides(*key_cols: str) -> Column:
        window = Window.partitionBy("warc_file", *key_cols)
        return F.min("expected").over(window) != F.max("expected").over(window)

    records = (
        records.repartition("warc_file")
        .distinct()
        .withColumn("intact", exists_on_both_sides("digest", "position"))
    )
    records = records.filter(~col("intact")).withColumn(
        "shifted", exists_on_both_sides("digest")
    )
    finding = (
        when(col("shifted"), "shifted")
        .when(exists_on_both_sides("position", "shifted"), "altered")
        .when(col("expected"), "missing")
        .otherwise("unexpected")
    )
    classified = records.withColumn("finding", finding).filter(
        col("expected") | (col("finding") == "unexpected")
    )
    return classified.select(
        "warc_file",
        col("position").alias("offset"),
        "length",
        "record_id",
        "finding",
        "digest",
    )
