"""Tests for substring deduplication against a brute-force index of all word n-grams."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    clashing_columns_preserved,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.oracle import assert_same_rows, collect_records
from tillflow.llm import queries
from tillflow.llm.substrings import remove_repeated_spans, find_repeated_spans


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_deduplicate(rows: list[tuple], window: int) -> Counter:
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[shift:] for shift in range(window))))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(split(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    result = Counter()
    for doc_id, text in rows:
        words = split(text)
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        result[
            doc_id,
            len(words),
            len(removed_indices),
            tuple(word for i, word in enumerate(words) if i not in removed_indices),
        ] += 1
    return result


def count_result_rows(result: list[dict]) -> Counter:
    return Counter(
        (row["doc_id"], row["n_words"], row["n_removed"], tuple(split(row["text"])))
        for row in result
    )


def test_matches_brute_force_on_duplicates_frequent_passages_and_edge_cases(spark):
    base = generate_text(300, 0)
    frequent_passage = generate_text(20, 1)
    long_text = generate_text(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        base.replace(" ", "\n\t "),
        base.upper(),
        long_text,
        replace_random_words(long_text, 0.01, 0),
    ]
    texts += [replace_random_words(base, 0.03, seed) for seed in range(40)]
    texts += [
        f"{generate_text(seed % 9, seed)} {frequent_passage} {generate_text(15, -seed)}"
        for seed in range(10, 90)
    ]
    texts += [" ".join(base.split()[50 : 50 + length]) for length in (12, 13, 14)]
    texts += [
        "la " * 500,
        "la " * 13,
        "la " * 12,
        f"{generate_text(30, 5)} {generate_text(30, 5)}",
    ]
    ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    rows = [
        *zip(ids, texts),
        (None, base),
        (2**62, base),
        (2**62, base),
        (2**62, frequent_passage),
        (2**62, None),
    ]
    rows += [(-(2**62), generate_text(40, 7)), (-(2**62), generate_text(50, 7))]

    result = collect_records(
        remove_repeated_spans(
            with_clashing_columns(make_documents_df(spark, rows)), shard_words=3_000
        )
    )
    assert count_result_rows(result) == brute_force_deduplicate(rows, 13)
    assert clashing_columns_preserved(result)
    assert {
        (row["doc_id"], row["text"]) for row in result if not row["n_removed"]
    } <= set(rows)


@pytest.mark.parametrize("window", [1, 8])
def test_matches_brute_force_on_small_repetitive_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "ab", "b"], k=rng.randrange(60))))
        for doc_id in range(120)
    ]
    assert count_result_rows(
        collect_records(
            remove_repeated_spans(make_documents_df(spark, rows), window, 500)
        )
    ) == brute_force_deduplicate(rows, window)


def test_spans_reference_source_document_and_removal_preserves_whitespace(spark):
    texts = [
        "one two three",
        "Title\n\none  two\nthree end,\tthe end ",
        "two three end,",
    ]
    docs = make_documents_df(spark, enumerate(texts, start=1))
    spans = find_repeated_spans(docs, window=3).drop("text_hash").collect()
    assert sorted(spans) == [(2, 1, 4, 1), (3, 0, 3, 2)]
    assert (
        dict(remove_repeated_spans(docs, window=3).select("doc_id", "text").collect())[
            2
        ]
        == "Title\n\nend,\tthe end "
    )


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_duckdb_query(corpus_dir, queries.REPEATED_PASSAGES_SQL)
    assert sum(row["n_removed"] for row in expected) > 10_000
    assert_same_rows(
        collect_records(queries.repeated_passages(spark, corpus_dir)), expected
    )
