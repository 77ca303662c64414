"""Tests for BagMinHash against exact weighted Jaccard similarity, and for clustering against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    clashing_columns_preserved,
    get_executed_plan,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.oracle import collect_records
from tillflow.llm import queries
from tillflow.llm.bagminhash import ShingleBags, build_shingle_bags, compute_signatures
from tillflow.llm.near_duplicates import (
    MatchingConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)


def count_shingles(text: str | None) -> Counter:
    words = (text or "").encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_clusters(rows: list[tuple]) -> dict[int, int]:
    bags = {
        doc_id: Counter(
            {hash(shingle): n for shingle, n in count_shingles(text).items()}
        )
        for doc_id, text in rows
    }
    sizes, clusters = {doc_id: bag.total() for doc_id, bag in bags.items()}, {
        doc_id: {doc_id} for doc_id in bags
    }
    for a, b in combinations(sorted(bags, key=sizes.get), 2):
        if 5 * sizes[a] >= 4 * sizes[b]:
            overlap = sum(
                min(bags[a][shingle], bags[b][shingle])
                for shingle in bags[a].keys() & bags[b].keys()
            )
            if 5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap):
                clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return {doc_id: min(cluster) for doc_id, cluster in clusters.items()}


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3, 1], [1, 3]),
        ([5], [7]),
        ([1000, 2, 17], [600, 9, 17]),
    ],
)
def test_register_match_rate_approximates_weighted_jaccard_similarity(left, right):
    weights = np.array([left, right])
    row, element = np.nonzero(weights)
    match_rates = []
    for trial in range(20):
        left_sig, right_sig = compute_signatures(
            ShingleBags(
                2, row, (element + 10 * trial).astype(np.uint64), weights[row, element]
            ),
            1024,
        )
        match_rates.append(np.mean(left_sig == right_sig))
    assert np.mean(match_rates) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.012
    )


def test_signature_is_independent_of_other_rows_in_batch():
    texts = ["", "la " * 999, generate_text(7, 0), generate_text(5000, 1)]
    batch_signatures = compute_signatures(build_shingle_bags(pa.array(texts), 5), 192)
    assert all(
        (compute_signatures(build_shingle_bags(pa.array([text]), 5), 192) == row).all()
        for text, row in zip(texts, batch_signatures)
    )


@pytest.mark.parametrize(
    "tile_shingles",
    [MatchingConfig().tile_shingles, 1_500],
    ids=["whole groups", "tiled groups"],
)
def test_clusters_match_brute_force(spark, tile_shingles):
    base = generate_text(200, 0)
    boilerplate = generate_text(100, 1)
    chain = [generate_text(300, 2)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], 0.017, seed))
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        *[base] * 30,
        *(replace_random_words(base, seed % 8 / 200, seed) for seed in range(80)),
    ]
    texts += [f"{boilerplate} {generate_text(30, seed)}" for seed in range(10, 50)]
    texts += [
        generate_text(104, 3),
        generate_text(84, 3),
        generate_text(104, 4),
        generate_text(83, 4),
        "la " * 104,
        "la " * 90,
        "la " * 40,
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))

    actual = find_duplicate_clusters(
        make_documents_df(spark, rows), MatchingConfig(tile_shingles=tile_shingles)
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_clusters(rows)
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in actual)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(200, 0)
    rows = [
        (4, text),
        (4, text),
        (9, replace_random_words(text, 0.01, 0)),
        (None, text),
        (None, text),
        (5, None),
        (6, ""),
    ]
    deduplicated = collect_records(
        drop_near_duplicates(with_clashing_columns(make_documents_df(spark, rows)))
    )
    assert Counter(row["doc_id"] for row in deduplicated) == {
        4: 1,
        None: 2,
        5: 1,
    } and clashing_columns_preserved(deduplicated)


def test_skips_window_ranking_when_ids_are_unique_or_null(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(
            spark,
            [
                (1, generate_text(50, 0)),
                (2, generate_text(50, 0)),
                *[(None, generate_text(50, 1))] * 300,
            ],
        )
    )
    assert "Window" not in get_executed_plan(deduplicated_df)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {1: 1, None: 300}


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    rows = [
        tuple(row.values())
        for row in run_duckdb_query(corpus_dir, "SELECT doc_id, text FROM documents")
    ]
    actual = (
        queries.near_duplicate_classes(spark, corpus_dir)
        .select("doc_id", "class_id")
        .collect()
    )
    assert dict(actual) == brute_force_clusters(rows) and len(actual) == len(rows)
