"""Tests for the corpus pipeline on synthetic data with a case injected for each stage."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import rpad

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    clashing_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.oracle import collect_records
from tillflow.llm import decontamination, language
from tillflow.llm.kneser_ney import (
    CharacterModel,
    extract_character_ngrams,
    probabilities,
)
from tillflow.llm.latent import Passages, hash_to_feature, fit_latent_space


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(
    spark, data_dir, rows: list[tuple], benchmark_items: list[str | None]
) -> str:
    docs = table(
        spark,
        rows,
        doc_id="int64",
        text="string",
        lang="string",
        source="string",
        n_chars="int64",
    )
    with_clashing_columns(docs).write.parquet(str(data_dir / "documents.parquet"))
    benchmark = table(
        spark, list(enumerate(benchmark_items)), item_id="int64", text="string"
    )
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path, monkeypatch):
    clean = {doc_id: generate_text(200, doc_id) for doc_id in range(60)}
    benchmark_item = generate_text(30, 100)
    unique_text = generate_text(100, 101)
    injected = {
        100: generate_text(200, 0, "dd"),
        101: None,
        102: clean[1],
        103: replace_random_words(clean[2], 0.01, 0),
        104: f"{generate_text(60, 3)} {unique_text}",
        105: generate_text(60, 4),
        106: f"{generate_text(80, 102)} {benchmark_item}",
    }
    texts = clean | injected
    rows = [
        (n, text, None if n in injected else "aa", "made up", text and len(text))
        for n, text in texts.items()
    ]
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, docs, data_dir: stage_inputs.append(
            collect_records(docs)
        ) or stage(spark, docs, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokens = collect_records(
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, rows, [benchmark_item])
        )
    )

    remaining_ids = [
        sorted(row["doc_id"] for row in docs if row["doc_id"] in injected)
        for docs in stage_inputs[1:]
    ]
    assert remaining_ids == [
        [102, 103, 104, 105, 106],
        [104, 105, 106],
        [104, 106],
        [104],
    ]
    assert all(
        docs[0].keys() == stage_inputs[0][0].keys() and clashing_columns_preserved(docs)
        for docs in stage_inputs
    )
    assert all(row["n_chars"] == len(row["text"]) for row in stage_inputs[-1])
    expected = {
        doc_id: sha256_hex(text)
        for doc_id, text in (clean | {104: unique_text}).items()
    }
    assert {row["doc_id"]: row["decoded_sha256"] for row in tokens} == expected


def test_handles_unlabelled_corpus_of_edge_cases(spark, tmp_path):
    benchmark_item = generate_text(30, 0)
    retained_rows = [
        (1, generate_text(100, 1)),
        (2, generate_text(60_000, 2)),
        (3, "x"),
        (None, generate_text(100, 1)),
        (None, generate_text(100, 1)),
    ]
    dropped_rows = [
        retained_rows[0],
        (4, None),
        (5, ""),
        (6, "12 34"),
        (None, None),
        (None, f"{generate_text(50, 3)} {benchmark_item}"),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(*row, None, None, None) for row in retained_rows + dropped_rows],
        [benchmark_item, benchmark_item, None, ""],
    )
    tokens = (
        corpus_pipeline.run(spark, data_dir)
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    assert Counter(map(tuple, tokens)) == Counter(
        (doc_id, sha256_hex(text)) for doc_id, text in retained_rows
    )


def test_language_models_train_on_all_labelled_documents_of_large_corpus(
    spark, tmp_path, monkeypatch
):
    words = [chr(0x4E00 + i) * 3 for i in range(60)]
    trained = []
    original_train = language.train_language_models
    rows = [(doc_id, word, "aa") for doc_id, word in enumerate([*words, words[0]])]
    docs = table(spark, rows, doc_id="int64", text="string", lang="string")
    docs = docs.withColumn("text", rpad("text", 2**19, "."))

    monkeypatch.setattr(
        language,
        "train_language_models",
        lambda docs: trained.append(original_train(docs)) or trained[-1],
    )
    assert corpus_pipeline.keep_known_languages(
        spark, docs, str(tmp_path)
    ).count() == len(rows)
    ngrams = extract_character_ngrams(pa.array(words), order=4)
    expected = CharacterModel.estimate(ngrams.distinct, np.bincount(ngrams.codes))
    assert np.array_equal(
        *probabilities([*trained[0].models, expected], ngrams.distinct)
    )


def test_decontamination_fits_latent_space_on_all_input_documents(
    spark, tmp_path, monkeypatch
):
    benchmark_item = generate_text(30, 0)
    rare_words = [f"rare{i}" for i in range(100)]
    latent_spaces = []
    texts = [*(f"{word} {'common ' * 16_000}" for word in rare_words), benchmark_item]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(n, text, None, None, None) for n, text in enumerate(texts)],
        [benchmark_item],
    )

    def fit_and_record(docs, items):
        latent_spaces.append(fit_latent_space(docs, items))
        return latent_spaces[-1]

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_and_record)
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert sorted(
        doc_id for (doc_id,) in decontaminated_df.select("doc_id").collect()
    ) == list(range(100))
    assert (
        latent_spaces[0]
        .feature_vectors[hash_to_feature(Passages.of(pa.array(rare_words)).hashes)]
        .any(axis=1)
        .all()
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
