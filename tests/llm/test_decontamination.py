"""Test the distributed SVD against NumPy, and leak detection against injected leaks and a brute-force search."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    clashing_columns_preserved,
    generate_text,
    run_duckdb_query,
    table,
    with_clashing_columns,
)
from tests.oracle import collect_records
from tillflow.llm import decontamination, latent, queries
from tillflow.llm.decontamination import (
    LeakCriteria,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    lcs_length,
)
from tillflow.llm.latent import Passages, hash_to_feature, fit_latent_space


def make_benchmark_df(spark, rows):
    return table(spark, list(rows), item_id="int64", text="string", answer="string")


def test_latent_space_approximates_exact_svd(spark):
    texts = [
        generate_text(32, seed, language)
        for seed in range(100)
        for language in ("aa", "bb", "cc")
    ]
    space = fit_latent_space(
        make_documents_df(spark, enumerate(texts)),
        make_documents_df(spark, []),
        rank=12,
        power_iterations=3,
    )

    feature_ids, col_indices = np.unique(
        hash_to_feature(Passages.of(pa.array(texts)).hashes), return_inverse=True
    )
    weights = space.idf[feature_ids][col_indices].reshape(len(texts), 32)
    matrix = np.zeros((len(texts), len(feature_ids)))
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    np.add.at(matrix, (np.arange(len(col_indices)) // 32, col_indices), weights.ravel())
    basis = space.feature_vectors[feature_ids] / space.idf[feature_ids, None]
    assert basis.T @ basis == pytest.approx(np.eye(12), abs=1e-3)
    assert np.sum((matrix @ basis) ** 2) >= 0.85 * np.sum(
        np.linalg.svd(matrix, compute_uv=False)[:12] ** 2
    )


def test_latent_space_is_fit_on_every_text_in_large_corpus(spark):
    rare_words = [f"rare{i}" for i in range(100)]
    texts = [f"{word} {'common ' * 16_000}" for word in rare_words]
    space = fit_latent_space(
        make_documents_df(spark, enumerate(texts)), make_documents_df(spark, []), rank=4
    )
    assert (
        space.feature_vectors[hash_to_feature(Passages.of(pa.array(rare_words)).hashes)]
        .any(axis=1)
        .all()
    )


def test_distributed_gram_product_matches_dense_product(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefghij", k=length))
        for length in (0, 1, 17, 33, 300_000, 500)
    ]
    passages = Passages.of(pa.array(texts))
    np_rng = np.random.default_rng(0)
    idf = np.append(np_rng.uniform(1, 2, latent.FEATURES), 0).astype(np.float32)
    basis = np_rng.random((len(idf), 3), np.float32)

    features = np.hstack(
        [passages.halves[passages.first_half], passages.halves[passages.first_half + 1]]
    )
    feature_ids = np.unique(features)
    dense = (
        (features[:, :, None] == feature_ids).sum(axis=1)
        * idf[feature_ids]
        / np.linalg.norm(idf[features], axis=1)[:, None]
        / 2
    )
    matrix = latent._encode_half_passages(
        make_documents_df(spark, enumerate(texts * 2))
    ).selectExpr("*", "0.5D AS weight")
    product = latent.gram_product(matrix.repartition(3), idf, basis)
    assert product[feature_ids] == pytest.approx(
        dense.T @ dense @ basis[feature_ids], rel=1e-4
    )
    assert not np.delete(product, feature_ids, axis=0).any()


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(200):
        left, right = (rng.choices(range(4), k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(left) + 1)
        for value in right:
            prev_row, row = row, [0]
            for i, left_value in enumerate(left):
                row.append(
                    prev_row[i] + 1
                    if left_value == value
                    else max(row[-1], prev_row[i + 1])
                )
        position_masks = {
            value: sum(
                1 << i for i, left_value in enumerate(left) if left_value == value
            )
            for value in left
        }
        assert lcs_length(position_masks, len(left), right) == row[-1]


def test_detects_quotes_and_paraphrases_with_more_items_than_latent_dimensions(spark):
    items = {
        item_id: generate_text(15 + item_id % 70, 1000 + item_id)
        for item_id in range(600)
    }

    def swap_halves(text):
        words = text.split()
        return " ".join(words[len(words) // 2 :] + words[: len(words) // 2])

    transforms = [
        str,
        lambda text: text.upper().replace(" ", ",\n"),
        lambda text: replace_random_words(text, 0.2, 0),
        swap_halves,
    ]
    contaminated = {
        n: f"{generate_text(n % 50, n)} {transforms[n % 4](items[n])} {generate_text(n % 37, -n)}"
        for n in range(400)
    }
    clean = {n: generate_text(200, 5000 + n) for n in range(400, 900)}
    docs = make_documents_df(spark, (contaminated | clean).items())
    benchmark = make_benchmark_df(spark, items.items())
    leaks = set(
        find_leaks(docs, benchmark, LeakCriteria(block_bytes=150_000))
        .select("doc_id", "item_id")
        .collect()
    )

    assert (
        {(n, n) for n in contaminated if n % 4 < 2}
        <= leaks
        <= {(n, n) for n in contaminated}
    )
    assert all(
        sum((n, n) in leaks for n in contaminated if n % 4 == transform_index) >= 90
        for transform_index in (2, 3)
    )


def test_detects_short_items_embedded_in_longer_text(spark):
    items = {
        item_id: generate_text(5 + item_id % 16, 1000 + item_id)
        for item_id in range(2000)
    }
    quotes = {n: items[n] for n in range(400)}
    paraphrases = {
        n: replace_random_words(items[n], 0.1, n)
        for n in range(400, 800)
        if n % 16 >= 7
    }
    contaminated = {
        n: f"{generate_text(40 + n % 17, n)} {leak} {generate_text(40, -n - 1)}"
        for n, leak in (quotes | paraphrases).items()
    }
    leaks = find_leaks(
        make_documents_df(spark, contaminated.items()),
        make_benchmark_df(spark, items.items()),
    ).collect()
    assert {
        row.doc_id for row in leaks if row.item_id == row.doc_id
    } == contaminated.keys()


def test_detects_long_excerpts_and_ignores_short_ones(spark):
    items = {0: generate_text(59, 1000), 1: generate_text(300, 1001)}

    def get_excerpt(item_id, start, length):
        return " ".join(items[item_id].split()[start : start + length])

    excerpts = [
        get_excerpt(0, 0, 40),
        get_excerpt(1, 70, 100),
        get_excerpt(1, 25, 13),
        replace_random_words(get_excerpt(1, 32, 48), 0.2, 1),
        get_excerpt(1, 25, 12),
    ]
    texts = [
        f"{generate_text(50, n, 'bb')} {text} {generate_text(50, -n, 'bb')}"
        for n, text in enumerate(excerpts)
    ]
    docs = make_documents_df(
        spark, enumerate([*texts, get_excerpt(1, 25, 7), get_excerpt(1, 32, 7)])
    ).coalesce(1)
    leaks = {
        row.doc_id: row
        for row in find_leaks(docs, make_benchmark_df(spark, items.items())).collect()
    }
    assert {doc_id: row.item_id for doc_id, row in leaks.items()} == {
        0: 0,
        1: 1,
        2: 1,
        3: 1,
    }
    assert [leaks[n].lcs_share for n in range(3)] == [40 / 59, 100 / 300, 13 / 300]
    assert [
        texts[n].encode()[leaks[n].start : leaks[n].end].decode() for n in range(3)
    ] == excerpts[:3]


def test_detects_paraphrases_when_latent_space_is_fit_on_small_sample(
    spark, monkeypatch
):
    def fit_on_200_passages(docs, items):
        sample_space = fit_latent_space(
            docs.filter("doc_id < 22"), items.filter("item_id < 100")
        )
        return replace(
            fit_latent_space(docs, items), feature_vectors=sample_space.feature_vectors
        )

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_on_200_passages)
    items = {
        item_id: generate_text(10 + item_id % 5, 1000 + item_id)
        for item_id in range(500)
    }
    contaminated = {
        n: f"{generate_text(60 + n % 17, n)} {replace_random_words(item, 0.1, n)} {generate_text(60, -n - 1)}"
        for n, item in items.items()
    }
    leaks = find_leaks(
        make_documents_df(spark, contaminated.items()),
        make_benchmark_df(spark, items.items()),
    )
    assert set(leaks.select("doc_id", "item_id").collect()) == {
        (n, n) for n in contaminated
    }


def test_loose_paraphrase_requires_answer_and_edge_cases_are_not_flagged(spark):
    question = " ".join(f"asked{i}" for i in range(30))
    answer = "replied1 replied2"
    paraphrase = replace_random_words(question, 0.33, 0)
    quote = f"{generate_text(40_000, 1)} {question}"
    rows = [
        (1, f"{paraphrase} {answer}"),
        (1, f"{paraphrase} no idea"),
        (None, quote),
        (None, quote),
        (2, "too short"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 10)])
    )
    items = make_benchmark_df(
        spark,
        [
            (7, question, answer),
            (7, question, answer),
            (8, None),
            (None, ""),
            (9, "too short"),
        ],
    )

    actual = collect_records(flag_contaminated(docs, items))
    flagged = sorted(
        (row["text"], row["item_ids"]) for row in actual if row["contaminated"]
    )
    assert flagged == sorted([(rows[0][1], [7]), (quote, [7]), (quote, [7])])
    clean = collect_records(drop_contaminated(docs, items))
    assert (
        len(clean) + 3 == len(actual) == docs.count()
        and clashing_columns_preserved(clean)
        and clashing_columns_preserved(actual)
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(50, 0))]])
def test_empty_benchmark_flags_nothing(spark, rows):
    actual = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    ).collect()
    assert actual == [(*row, False, [], 0.0) for row in rows]


def test_benchmark_leaks_query_matches_brute_force_search(spark, corpus_dir):
    pairs_sql = "SELECT doc_id, item_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    expected = {tuple(row.values()) for row in run_duckdb_query(corpus_dir, pairs_sql)}
    actual = queries.benchmark_leaks(spark, corpus_dir).collect()
    assert {
        (row.doc_id, item_id) for row in actual for item_id in row.item_ids
    } == expected and len(expected) > 20
