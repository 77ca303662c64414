"""Test Kneser-Ney models against the textbook recursion, and language identification on held-out texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.llm.corpus import (
    make_documents_df,
    clashing_columns_preserved,
    generate_text,
    run_duckdb_query,
    table,
    with_clashing_columns,
)
from tests.oracle import collect_records
from tillflow.llm import queries
from tillflow.llm.kneser_ney import (
    CharacterModel,
    extract_character_ngrams,
    cross_entropies,
    probabilities,
)
from tillflow.llm.language import (
    drop_rejected,
    identify_languages,
    train_language_models,
)

TRAINED_LANGUAGES = ["aa", "bb", "cc"]


def make_labelled_df(spark, rows):
    return table(spark, rows, text="string", lang="string")


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (generate_text(3 + seed, seed, language), language)
        for language in TRAINED_LANGUAGES
        for seed in range(200)
    ]
    rows += [(None, "aa"), ("123", "no letters"), (generate_text(50, 0, "dd"), None)]
    return train_language_models(make_labelled_df(spark, rows), sample_bytes=80_000)


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_and_sum_to_one():
    text = generate_text(60, 0, "bb")
    padded = f"  {text} "
    ngrams = extract_character_ngrams(pa.array([f"1. {text.upper()}!!"]), order=3)
    counts = Counter(padded[start : start + 3] for start in range(len(padded) - 2))
    model = CharacterModel.estimate(ngrams.distinct, np.bincount(ngrams.codes))

    query_ngrams = [*counts, "xch", "scx", "xxe", "ж  "]
    actual = probabilities(
        [model], np.array([list(map(ord, ngram)) for ngram in query_ngrams], np.uint32)
    )[0]
    assert actual == pytest.approx(
        [reference_probability(counts, ngram) for ngram in query_ngrams], rel=1e-5
    )
    all_continuations = np.array(
        [(ord("s"), ord("c"), codepoint) for codepoint in range(2**16)], np.uint32
    )
    assert probabilities([model], all_continuations).sum() == pytest.approx(1, rel=1e-5)


def test_identifies_and_accepts_unseen_texts_in_trained_languages(spark, models):
    rows = [
        (generate_text(length, -length, language), language)
        for language in TRAINED_LANGUAGES
        for length in [*range(4, 80), 50_000]
    ]
    predictions = collect_records(
        identify_languages(make_labelled_df(spark, rows), models)
    )
    assert models.languages == TRAINED_LANGUAGES
    assert all(
        row["lang_pred"] == row["lang"]
        and 0.5 < row["score"] <= 1
        and not row["rejected"]
        for row in predictions
    )


def test_rejects_unknown_languages_and_texts_without_letters(spark, models):
    non_alpha_texts = [None, "", " 12 + 3 ", "\u0301"]
    unknown_lang_texts = [
        generate_text(30, 1, "dd"),
        "The quick brown fox jumps over the lazy dog, which was never taught.",
    ]
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            [
                (None, text)
                for text in [
                    *non_alpha_texts,
                    *unknown_lang_texts,
                    generate_text(20, -1),
                ]
            ],
        )
    )
    predictions = {
        row["text"]: row
        for row in collect_records(
            identify_languages(docs.withColumn("score", docs.text), models)
        )
    }
    assert all(
        (predictions[text]["lang_pred"], predictions[text]["score"]) == ("und", 0)
        for text in non_alpha_texts
    )
    assert all(
        predictions[text]["lang_pred"] in TRAINED_LANGUAGES
        for text in unknown_lang_texts
    )

    accepted = collect_records(drop_rejected(docs, models))
    assert [row["text"] for row in accepted] == [
        generate_text(20, -1)
    ] and clashing_columns_preserved(accepted)


def test_minimum_tolerance_overrides_lower_calibrated_value_unless_disabled(spark):
    train_df = make_labelled_df(
        spark, [(generate_text(100, seed), "aa") for seed in range(300)]
    )
    floored = train_language_models(train_df)
    calibrated = train_language_models(train_df, least_tolerance=0)
    assert (
        0
        < calibrated.tolerance
        == floored.calibrated_tolerance
        < floored.tolerance
        == 1.5
    )

    docs = make_documents_df(
        spark,
        [
            (1, generate_text(100, 0)),
            (2, f"{generate_text(100, -1)} {generate_text(3, 0, 'dd')}"),
        ],
    )
    assert sorted(row.doc_id for row in drop_rejected(docs, floored).collect()) == [
        1,
        2,
    ]
    assert [row.doc_id for row in drop_rejected(docs, calibrated).collect()] == [1]


def fit_character_model(texts: np.ndarray) -> CharacterModel:
    ngrams = extract_character_ngrams(pa.array(texts), order=4)
    return CharacterModel.estimate(ngrams.distinct, np.bincount(ngrams.codes))


def test_calibration_uses_out_of_fold_scores_for_every_text(spark):
    rows = [
        (generate_text(3 + seed % 40, seed, language), language)
        for language in TRAINED_LANGUAGES
        for seed in range(100)
    ]
    rows += [(generate_text(2, -seed), "bb") for seed in range(1, 4)]
    trained = train_language_models(
        make_labelled_df(spark, rows + rows[:50]), false_rejections=0.05
    )

    folds_df = (
        make_labelled_df(spark, rows)
        .distinct()
        .withColumn("fold", pmod(xxhash64("text", lit(1)), lit(5)))
    )
    texts, labels, folds = map(np.array, zip(*folds_df.collect()))
    entropies = np.empty((len(texts), len(TRAINED_LANGUAGES)))
    label_ids = np.searchsorted(TRAINED_LANGUAGES, labels)
    for fold in range(5):
        fold_models = [
            fit_character_model(texts[(folds != fold) & (labels == language)])
            for language in TRAINED_LANGUAGES
        ]
        entropies[folds == fold] = cross_entropies(
            fold_models,
            extract_character_ngrams(pa.array(texts[folds == fold]), order=4),
        )
    lengths = np.diff(extract_character_ngrams(pa.array(texts), order=4).bounds)
    is_correct = entropies.argmin(axis=1) == label_ids

    median_entropies = np.array(
        [
            np.median(entropies[is_correct & (label_ids == i), i])
            for i in range(len(TRAINED_LANGUAGES))
        ]
    )
    excess = (entropies.min(axis=1) - median_entropies[label_ids]) / np.sqrt(
        1 + 200 / lengths
    )
    assert trained.usual_bits == pytest.approx(median_entropies, abs=1e-4)
    assert trained.calibrated_tolerance == pytest.approx(
        np.quantile(excess[is_correct], 0.95, method="higher"), abs=2e-4
    )

    def log_likelihood(inverse_temperature: float) -> float:
        logits = -inverse_temperature * np.sqrt(lengths)[:, None] * entropies
        smoothing = 1 / (len(texts) + 2)
        targets = np.eye(len(TRAINED_LANGUAGES))[label_ids] * (
            1 - smoothing
        ) + smoothing / len(TRAINED_LANGUAGES)
        return (
            targets * (logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        ).sum()

    assert trained.sharpness == max(np.geomspace(0.01, 10, 61), key=log_likelihood)


def test_max_grams_keeps_most_frequent_ngrams_per_language(spark):
    train_df = make_labelled_df(spark, [("aaaabbbcccddd", "aa"), ("xy", "bb")])
    trained = train_language_models(train_df, order=1, max_grams=6)
    query_ngrams = np.array([[ord(character)] for character in "abcdxy ?"], np.uint32)
    retained_chars = [
        "".join(map(chr, query_ngrams[probs > probs[-1], 0]))
        for probs in probabilities(trained.models, query_ngrams)
    ]
    assert retained_chars == ["abc", "xy "]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], "und"), ([("?", "aa")], "und"), ([("same", "zz"), ("same", "yy")], "yy")],
)
def test_handles_empty_training_data_and_ties(spark, rows, expected):
    models = train_language_models(make_labelled_df(spark, rows))
    predictions = identify_languages(
        make_documents_df(spark, [(1, "same"), (2, "?")]), models
    ).orderBy("doc_id")
    assert predictions.select("lang_pred", "rejected").collect() == [
        (expected, False),
        ("und", True),
    ]
    assert identify_languages(make_documents_df(spark, []), models).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in run_duckdb_query(corpus_dir, "SELECT doc_id, lang FROM documents")
    }
    predictions = collect_records(queries.document_languages(spark, corpus_dir))
    held_out = [row for row in predictions if row["held_out"]]
    assert len(predictions) == len(labels) and 150 < len(held_out) < 250
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]] and not row["rejected"]
                for row in held_out
            ]
        )
        >= 0.99
    )
