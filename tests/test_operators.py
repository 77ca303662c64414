"""Test skew-resistant operators against brute-force results on data where one hot key holds a third of the rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.oracle import collect_records
from tillflow.operators import checks, graph, sequences
from tillflow.operators.checks import Check
from tillflow.operators.relational import assign_ids


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture
def many_slices(settings):
    """Disable AQE partition coalescing so small inputs span all shuffle partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_aggregates_span_partitions(spark, many_slices):
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]) for _ in range(900)
    ]
    amounts = [rng.randrange(-5, 9) if rng.random() < 0.01 else None for _ in keys]
    input_df = table(spark, key=keys, position=range(900), amount=amounts)
    partitioned_df = sequences.range_partition(input_df, ["key"], ["position"])
    rows = collect_records(
        sequences.with_running_aggregates(
            partitioned_df,
            ["key"],
            ["position"],
            total=sequences.sum_before(col("amount")),
            previous=sequences.last_before(col("amount")),
            following=sequences.next_after(col("position")),
        )
    )

    assert (
        len(rows) == 900
        and len({row[sequences.SLICE] for row in rows if row["key"] == "hot"}) >= 3
    )
    for row in rows:
        positions = [position for position, key in enumerate(keys) if key == row["key"]]
        preceding_amounts = [
            amounts[p]
            for p in positions
            if p < row["position"] and amounts[p] is not None
        ]
        assert row["total"] == sum(preceding_amounts)
        assert row["previous"] == (preceding_amounts[-1] if preceding_amounts else None)
        assert row["following"] == min(
            (p for p in positions if p > row["position"]), default=None
        )


def test_rank_has_no_gaps_even_if_most_rows_tie(spark, many_slices):
    units = [1 if i % 3 else i for i in range(600)]
    ranked_df = sequences.with_rank(
        table(spark, id=range(600), units=units), "rank", [-col("units"), "id"]
    )
    expected = sorted(range(600), key=lambda i: (-units[i], i))
    assert {row["rank"]: row["id"] for row in collect_records(ranked_df)} == dict(
        enumerate(expected, start=1)
    )


def test_ids_are_unique_and_independent_of_partitioning(spark):
    single_partition_ids, multi_partition_ids = (
        dict(
            assign_ids(
                spark.range(20_000, numPartitions=num_partitions),
                "sk",
                ["id"],
                above=2**40,
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_ids == multi_partition_ids
        and len(set(single_partition_ids.values())) == 20_000
        and min(single_partition_ids.values()) > 2**40
    )


def make_chain_and_hub_edges():
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(150)] + [(1000, 1001 + i) for i in range(150)]
    return (
        edges
        + [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)]
        + [(5, 5), (1, 0)]
    )


def test_connected_components_match_brute_force(spark):
    edges = make_chain_and_hub_edges()
    expected_components = {
        node: {node} for edge in edges if edge[0] != edge[1] for node in edge
    }
    for src, dst in edges:
        if src != dst:
            merged = expected_components[src] | expected_components[dst]
            expected_components.update(dict.fromkeys(merged, merged))

    nodes, neighbours = zip(*edges, (7000, None))
    actual_components = defaultdict(set)
    for row in graph.connected_components(
        table(spark, node=nodes, neighbour=neighbours)
    ).collect():
        actual_components[row.component].add(row.node)
    assert set(map(frozenset, actual_components.values())) == set(
        map(frozenset, expected_components.values())
    )


def test_score_propagation_matches_dense_linear_solve(spark):
    edges = [edge for edge in make_chain_and_hub_edges() if edge[0] != edge[1]]
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst in edges:
        adjacency[nodes.index(src), nodes.index(dst)] = adjacency[
            nodes.index(dst), nodes.index(src)
        ] = 1
    base_scores = np.array([99.0 * (node % 40 == 0) for node in nodes])
    expected = np.linalg.solve(
        np.eye(len(nodes)) - adjacency / adjacency.sum(axis=1, keepdims=True) / 2,
        base_scores / 2,
    )

    edges_df = graph.to_undirected(
        table(spark, **dict(zip(("node", "neighbour"), zip(*edges))))
    )
    rows = (
        graph.propagate_scores(
            edges_df, table(spark, node=nodes, base=base_scores).filter("base > 0")
        )
        .orderBy("node")
        .collect()
    )
    assert [row.value for row in rows] == pytest.approx(expected, abs=1e-8)
    assert [row.neighbours for row in rows] == adjacency.sum(axis=1).tolist()


def test_failure_counts_per_check_type(spark):
    child_df = table(spark, id=["a", "a", "a", "b", None, None])
    parent_df = table(spark, id=["b", "b", "c", None])
    suite = [
        Check("child", "id", "not_null"),
        Check("child", "id", "unique"),
        Check("child", "id", "accepted_values", values=("b",)),
        Check("child", "id", "relationships", parent="parent"),
        Check("parent", "id", "accepted_values", values=("b", "c")),
    ]
    rows = checks.run_suite({"child": child_df, "parent": parent_df}, suite).collect()
    report = {(row.model_name, row.check_name): row for row in rows}
    assert [report[check.model, check.name].failures for check in suite] == [
        2,
        1,
        1,
        3,
        0,
    ]
    assert [report[check.model, check.name].should_error for check in suite] == [
        True
    ] * 4 + [False]

    assert checks.check_not_null(child_df, "id").count() == 2
    assert checks.check_unique(child_df, "id").collect() == [("a", 3)]
    assert checks.check_accepted_values(child_df, "id", ["b"]).collect() == [("a", 3)]
    assert checks.check_relationships(child_df, "id", parent_df, "id").count() == 3
