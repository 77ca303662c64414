"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingle multisets.

1. Compute a BagMinHash signature for each text and split it into LSH bands. Exact duplicates are reduced to one text.
2. Assign texts that share a band to a *candidate group*, whose *leader* is their smallest id. Near duplicates share
   many bands with the same leader, so each text is shuffled about once rather than once per band or per pair.
3. Verify the exact multiset overlap within each group, emitting only the edges needed to span each component.
4. Split groups too large for one task into *tiles* that each include the leader. This resolves large groups of near
   duplicates in linear time. Prune members with too many exclusive shingles to reach the threshold, which resolves
   large groups that only share boilerplate. Compare the remaining members with all tiles, so no edge is missed.
5. Take the connected components of the verified edges as the clusters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    factorize,
    parent_indices,
    row_hashes,
    row_sums,
)
from tillflow.llm.bagminhash import ShingleBags, build_shingle_bags, compute_signatures
from tillflow.llm.runtime import select_id_and_text, map_batches, write_to_scratch
from tillflow.operators.graph import connected_components
from tillflow.operators.relational import join_parent

# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
_EPSILON = 1e-9


@dataclass(frozen=True)
class MatchingConfig:
    """Similarity and candidate generation settings for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_width) ** bands``: by default 6 in
    100,000 at the threshold and 3 in 10 million at 0.85. ``tile_shingles`` limits memory per task and ``tile_texts``
    limits comparisons per task; neither affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_width: int = 6
    tile_shingles: int = 1_000_000
    tile_texts: int = 256


def find_duplicate_clusters(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster's smallest id as ``class_id``, and ``is_duplicate`` (the two differ).

    Words are compared without normalization. A text shorter than a shingle matches only the same words; null and blank
    texts form one cluster. Duplicate rows get identical results. Texts that share the same smallest id belong to one
    cluster. Rows with a null id have no cluster and are never duplicates. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    digest = when(col("doc_id").isNotNull(), unhex(sha2("text", 256)))
    schema = "doc_id long, digest binary, shingles long, bands array<long>"
    signatures = write_to_scratch(
        map_batches(
            texts.withColumn("digest", digest),
            partial(_compute_signatures, matching=matching),
            schema,
        )
    )
    agg_exprs = (
        F.min("doc_id").alias("node"),
        first("shingles").alias("shingles"),
        first("bands").alias("bands"),
    )
    deduplicated = write_to_scratch(
        signatures.dropna(subset="digest").groupBy("digest").agg(*agg_exprs)
    )

    edges = _build_verified_edges(
        _find_candidate_groups(deduplicated),
        texts.withColumnRenamed("doc_id", "node"),
        matching,
    )
    components = write_to_scratch(connected_components(edges))
    cluster_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    clusters = deduplicated.join(
        join_parent(components, cluster_ids, "component", "inner"), "node", "left"
    )
    clusters = clusters.select("digest", coalesce("class_id", "node").alias("class_id"))
    is_duplicate = ~col("doc_id").eqNullSafe(col("class_id"))
    return signatures.join(clusters, "digest", "left").select(
        "doc_id", "class_id", is_duplicate.alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep the row with the smallest id per cluster (see :func:`find_duplicate_clusters`) and all rows with a null id.

    If several rows share a retained id, the one whose text sorts first is kept. Only those rows are ranked, and each
    task reduces them locally before the shuffle. All columns pass through.
    """
    join_key = col("doc_id").cast("bigint").alias("key")
    id_flags = (
        find_duplicate_clusters(docs, matching)
        .dropna(subset="doc_id")
        .groupBy(join_key)
    )
    id_flags = id_flags.agg(
        bool_and("is_duplicate").alias("goes"), (count("*") > 1).alias("repeats")
    )
    affected_ids = write_to_scratch(id_flags.filter(col("goes") | col("repeats")))

    keyed_docs = docs.select(struct("*").alias("row"), join_key)
    deduplicated = keyed_docs.join(affected_ids, "key", "left_anti")
    repeated_ids = affected_ids.filter(~col("goes"))
    if not repeated_ids.isEmpty():
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("row.text"))
        ranked = keyed_docs.join(repeated_ids, "key", "left_semi").withColumn(
            "copy", row_number
        )
        deduplicated = deduplicated.unionByName(
            ranked.filter(col("copy") == 1).drop("copy")
        )
    return deduplicated.select("row.*")


def _compute_signatures(batch: pa.RecordBatch, matching: MatchingConfig) -> dict:
    bags = build_shingle_bags(batch["text"], matching.shingle_words)
    bands = row_hashes(
        compute_signatures(bags, matching.bands * matching.band_width).reshape(
            -1, matching.band_width
        )
    )
    band_lists = to_list_array(
        bands.view(np.int64), np.arange(bags.size + 1) * matching.bands
    )
    return {
        "doc_id": batch["doc_id"],
        "digest": batch["digest"],
        "shingles": bags.totals(),
        "bands": band_lists,
    }


def _find_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``leader`` (smallest id) of each of its LSH buckets, excluding self-pairs."""
    node_bands = signatures.select("node", "shingles", explode("bands").alias("band"))
    leaders = node_bands.groupBy("band").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    candidates = join_parent(
        node_bands, leaders.filter(col("members") > 1).drop("members"), "band", "inner"
    )
    return write_to_scratch(
        candidates.filter(col("node") != col("leader"))
        .select("leader", "node", "shingles")
        .distinct()
    )


def _build_verified_edges(
    members: DataFrame, texts: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges with the same connectivity as all similar pairs within the groups."""
    tile_counts = write_to_scratch(_count_tiles(members, "tiles", matching))
    members = members.join(tile_counts, "leader")
    leaders = tile_counts.select(
        "leader", _explode_tiles("tiles").alias("tile"), col("leader").alias("node")
    )
    assignments = members.select(
        "leader", _assign_tile("tiles").alias("tile"), "node"
    ).unionByName(leaders)
    # Scan the corpus once for the candidates' texts, so later joins read only that subset.
    texts = write_to_scratch(texts.join(assignments.select("node").distinct(), "node"))
    edges = _verify_candidates(assignments, texts, matching)
    if not tile_counts.filter(col("tiles") > 1).isEmpty():
        edges = edges.unionByName(
            _build_cross_tile_edges(
                members.filter(col("tiles") > 1), edges, texts, matching
            )
        )
    return edges.select("node", "neighbour")


def _build_cross_tile_edges(
    members: DataFrame, edges: DataFrame, texts: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Compare members not connected to the leader within their tile against all members of their group."""
    texts = write_to_scratch(texts.join(members.select("node").distinct(), "node"))
    exclusive_counts = _count_exclusive_shingles(texts, matching.shingle_words)
    can_match = zeroifnull("private") <= (1 - matching.threshold + _EPSILON) * col(
        "shingles"
    )
    members = write_to_scratch(
        members.join(exclusive_counts, "node", "left")
        .filter(can_match)
        .select("leader", "node", "shingles")
    )
    leader_edges = edges.filter(col("neighbour") == col("leader"))
    unmatched = write_to_scratch(
        members.join(leader_edges, ["leader", "node"], "left_anti")
    )

    grid = write_to_scratch(
        _count_tiles(unmatched, "across", matching).join(
            _count_tiles(members, "down", matching), "leader"
        )
    )
    tile_id = (col("x") * col("down") + col("y")).alias("tile")
    unmatched = unmatched.join(grid, "leader").select(
        "*", _assign_tile("across").alias("x"), _explode_tiles("down").alias("y")
    )
    members = members.join(grid, "leader").select(
        "*", _explode_tiles("across").alias("x"), _assign_tile("down").alias("y")
    )
    return _verify_candidates(
        unmatched.unionByName(members).select("leader", tile_id, "node").distinct(),
        texts,
        matching,
    )


def _count_tiles(
    members: DataFrame, output_col: str, matching: MatchingConfig
) -> DataFrame:
    required_tiles = greatest(
        F.sum("shingles") / matching.tile_shingles, count("*") / matching.tile_texts
    )
    return members.groupBy("leader").agg(ceil(required_tiles).alias(output_col))


def _assign_tile(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _explode_tiles(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count each node's shingles that appear in no other input text."""

    def count_batch_shingles(batch: pa.RecordBatch) -> dict:
        bags = build_shingle_bags(batch["text"], shingle_words)
        codes, unique_indices = factorize(occurrences := bags.occurrences())
        nodes = batch["node"].take(parent_indices(bags.totals())[unique_indices])
        return {
            "shingle": occurrences[unique_indices].view(np.int64),
            "node": nodes,
            "holders": np.bincount(codes),
        }

    shingles = map_batches(
        texts, count_batch_shingles, "shingle long, node long, holders long"
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.sum("holders").alias("holders")
    )
    return (
        doc_frequencies.filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("private"))
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Link each ``node`` to the smallest node of its connected component within each (``leader``, ``tile``)."""

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        roots = _cluster_by_similarity(
            build_shingle_bags(tile["text"], matching.shingle_words),
            matching.threshold - _EPSILON,
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return (
            tile.select(["leader", "node"])
            .take(non_roots)
            .append_column("neighbour", tile["node"].take(roots[non_roots]))
        )

    tiles = assignments.join(texts, "node").groupBy("leader", "tile")
    return write_to_scratch(
        tiles.applyInArrow(build_tile_edges, "leader long, node long, neighbour long")
    )


def _cluster_by_similarity(bags: ShingleBags, threshold: float) -> np.ndarray:
    """Return, for each bag, the smallest index in its connected component of the similarity graph.

    Each visited bag is compared only with unvisited ones, so similar bags are never compared twice.
    """
    sizes = bags.totals()
    offsets = lengths_to_offsets(sizes)
    codes, unique_indices = factorize(bags.occurrences())
    can_match = (
        row_sums(np.bincount(codes)[codes] > 1, offsets, np.int64) >= threshold * sizes
    )
    unvisited, unvisited_codes = (
        np.flatnonzero(can_match),
        codes[np.repeat(can_match, sizes)],
    )

    roots = np.arange(bags.size)
    in_bag = np.zeros(len(unique_indices), bool)
    stack = []
    while len(unvisited):
        bag = stack.pop() if stack else unvisited[0]
        bag_codes = codes[offsets[bag] : offsets[bag + 1]]
        in_bag[bag_codes] = True
        overlap = row_sums(
            in_bag[unvisited_codes], lengths_to_offsets(sizes[unvisited]), np.int64
        )
        in_bag[bag_codes] = False
        is_similar = overlap >= threshold * (sizes[bag] + sizes[unvisited] - overlap)
        if is_similar.any():
            roots[unvisited[is_similar]] = roots[bag]
            stack.extend(
                neighbour
                for neighbour in unvisited[is_similar].tolist()
                if neighbour != bag
            )
            unvisited, unvisited_codes = (
                unvisited[~is_similar],
                unvisited_codes[np.repeat(~is_similar, sizes[unvisited])],
            )
    return roots
