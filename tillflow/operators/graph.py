"""Graph algorithms implemented as joins and aggregations over a DataFrame of (``node``, ``neighbour``) edges.

No step collects a node's adjacency list, so high-degree nodes are not a bottleneck. Iterations are materialized to
shared scratch space, which truncates lineage and limits recomputation after an executor loss to one iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillflow.operators.relational import join_parent
from tillflow.session import materialize, materialize_with_count

_STEPS_PER_CYCLE = 11
_MAX_CYCLES = 10


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each edge exactly once in each direction, dropping self-loops."""
    node = col("node")
    neighbour = col("neighbour")
    both_directions = array(
        struct(node, neighbour),
        struct(neighbour.alias("node"), node.alias("neighbour")),
    )
    return edges.filter(node != neighbour).select(inline(both_directions)).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every non-isolated ``node`` with the id of its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to the member of
    its neighbourhood with the smallest hash and relabels the edges. The graph shrinks by a constant factor each
    time, so even a long chain takes a logarithmic number of progressively cheaper iterations.
    """
    edges, edge_count = materialize_with_count(to_undirected(edges))
    contractions = []
    while edge_count:
        hashed_endpoints = [
            struct(
                xxhash64(endpoint, lit(len(contractions))), col(endpoint).alias("id")
            )
            for endpoint in edges.columns
        ]
        leaders = materialize(
            edges.groupBy("node").agg(
                F.min(least(*hashed_endpoints))["id"].alias("leader")
            )
        )
        contractions.append(leaders)
        relabelled = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, leaders), leaders
        )
        edges, edge_count = materialize_with_count(
            relabelled.filter(col("node") != col("neighbour")).distinct()
        )

    components = edges.select("node", col("neighbour").alias("component"))
    for leaders in reversed(contractions):
        resolved = join_parent(
            leaders, components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = resolved.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _relabel_and_reverse_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges.join(leaders, "node")
    return joined.select(
        col("neighbour").alias("node"), col("leader").alias("neighbour")
    )


def propagate_scores(
    edges: DataFrame, seeds: DataFrame, tolerance: float = 1e-8
) -> DataFrame:
    """Iteratively solve ``value = (base + mean neighbour value) / 2`` for every node.

    ``edges`` must come from :func:`to_undirected`; nodes missing from ``seeds`` have base 0. Plain fixed-point
    iteration only halves the error per step. Using reciprocal Chebyshev nodes as step sizes reduces it to about
    a quarter, halving the number of shuffles. Each cycle ends with a unit step, whose maximum change bounds the
    remaining error.
    """
    self_loops = edges.select("node").distinct().join(seeds, "node", "left")
    self_loops = self_loops.select(
        "node", col("node").alias("neighbour"), coalesce("base", lit(0.0)).alias("base")
    )
    all_edges = materialize(self_loops.unionByName(edges, allowMissingColumns=True))

    angles = [
        math.pi * (step + 0.5) / _STEPS_PER_CYCLE
        for step in range(_STEPS_PER_CYCLE // 2)
    ]
    step_sizes = [
        1 / (1 + sign * math.cos(angle) / 2) for angle in angles for sign in (1, -1)
    ] + [1.0]
    scores = all_edges.dropna(subset="base").select("node", col("base").alias("value"))
    for _ in range(_MAX_CYCLES):
        for step_size in step_sizes:
            scores = _relax(all_edges, scores, step_size)
        observation = Observation()
        scores = materialize(
            scores.observe(observation, F.max(F.abs("change")).alias("change")).drop(
                "change"
            )
        )
        if (observation.get["change"] or 0.0) <= tolerance:
            return scores
    raise ArithmeticError(f"The values did not settle to within {tolerance}.")


def _relax(edges: DataFrame, scores: DataFrame, step_size: float) -> DataFrame:
    """Apply one relaxation step to every score. Each node's self-loop carries its base score."""
    messages = join_parent(
        edges,
        scores.select(col("node").alias("neighbour"), "value"),
        "neighbour",
        "inner",
    )
    is_self_loop = col("base").isNotNull()
    current_score = F.max(when(is_self_loop, col("value")))
    residual = (
        F.max("base") + avg(when(~is_self_loop, col("value")))
    ) / 2 - current_score
    return messages.groupBy("node").agg(
        (current_score + step_size * residual).alias("value"),
        residual.alias("change"),
        F.max("base").alias("base"),
        count_if(~is_self_loop).alias("neighbours"),
    )
