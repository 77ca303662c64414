"""Test I-Match fingerprints against reference term sets."""

from __future__ import annotations

import math
import re
from collections import Counter
from statistics import fmean

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    clashing_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.oracle import collect_records
from tillflow.llm.fingerprints import (
    fingerprint_to_hex,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)

TEXTS = [generate_text(300, seed) for seed in range(400)]
IDF_RANGE = {"min_idf": 2.0, "max_idf": 5.5}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_documents_df(spark, enumerate(TEXTS)), **IDF_RANGE)


def test_first_digests_match_iff_lexicon_term_sets_match(spark, lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in set(text.split()))
    expected_terms = {
        term
        for term, n in doc_freqs.items()
        if IDF_RANGE["min_idf"] <= math.log(len(TEXTS) / n) <= IDF_RANGE["max_idf"]
    }
    assert lexicon.terms.count() == len(expected_terms) < len(doc_freqs)

    texts = [
        replace_random_words(text, 0.004, seed)
        for text in TEXTS[:20]
        for seed in range(8)
    ]
    texts += [", ".join(reversed(text.upper().split() * 2)) for text in TEXTS[:20]]
    actual = collect_records(
        with_fingerprint(make_documents_df(spark, enumerate(texts)), lexicon)
    )
    pairs = {
        (
            row["fingerprint"][0],
            frozenset(re.findall(r"\w+", row["text"].lower())) & expected_terms,
        )
        for row in actual
    }
    digests, term_sets = map(set, zip(*pairs))
    assert 20 < len(pairs) == len(digests) == len(term_sets) < len(texts)


def test_similarity_decreases_with_edit_fraction(spark, lexicon):
    edit_fractions = [0, 0.01, 0.1, 0.5, 1]
    rows = [
        (
            fraction,
            text,
            " ".join(
                other.split()[: round(300 * fraction)]
                + text.split()[round(300 * fraction) :]
            ),
        )
        for fraction in edit_fractions
        for text, other in zip(TEXTS[:30], TEXTS[30:])
    ]
    pairs = table(spark, rows, share="float64", text="string", changed="string")
    pairs = with_fingerprint(
        with_fingerprint(pairs, lexicon), lexicon, "changed", "other"
    )
    scores = pairs.select(
        "share", fingerprint_similarity("fingerprint", "other")
    ).collect()
    means = [
        fmean(score for row_fraction, score in scores if row_fraction == fraction)
        for fraction in edit_fractions
    ]
    assert means[0] == 1 and means[1] > 0.5 and means[-1] < 0.02
    assert all(mean > 1.2 * next_mean for mean, next_mean in zip(means, means[1:]))


def test_joined_lexicon_matches_broadcast_lexicon_including_edge_cases(spark, lexicon):
    joined_lexicon = build_lexicon(
        make_documents_df(spark, enumerate(TEXTS)), **IDF_RANGE, max_broadcast_terms=10
    )
    docs = with_clashing_columns(
        make_documents_df(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, *TEXTS[:9], TEXTS[0]]]
        )
    )
    hex_col = fingerprint_to_hex("fingerprint")
    results = [
        collect_records(with_fingerprint(docs, lex).withColumn("hex", hex_col))
        for lex in (lexicon, joined_lexicon)
    ]
    broadcast_hex, joined_hex = (
        {row["text"]: row["hex"] for row in result} for result in results
    )
    assert joined_lexicon.in_memory is None and broadcast_hex == joined_hex
    assert (
        broadcast_hex[None]
        == broadcast_hex[""]
        != broadcast_hex["x"]
        != broadcast_hex["12 34"]
    )
    assert all(
        len(result) == docs.count() and clashing_columns_preserved(result)
        for result in results
    )


def test_handles_empty_corpus(spark):
    lexicon = build_lexicon(make_documents_df(spark, []))
    assert with_fingerprint(make_documents_df(spark, []), lexicon).collect() == []
    null_text_df = with_fingerprint(make_documents_df(spark, [(1, None)]), lexicon)
    assert (
        null_text_df.select(
            fingerprint_similarity("fingerprint", "fingerprint")
        ).first()[0]
        == 1
    )
