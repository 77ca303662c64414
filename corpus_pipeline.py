"""Corpus pipeline from raw documents to token ids: language filtering, deduplication, decontamination, tokenization.

Every stage processes full texts of any length and returns an empty DataFrame for empty input. All stages except the
last pass extra columns through, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size, struct

from tillflow.llm import bpe, decontamination, language, near_duplicates, substrings
from tillflow.llm.queries import VOCABULARY_FILE, read_table
from tillflow.llm.runtime import write_to_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages closely enough.

    The models are trained on all labelled documents. Rows without a ``lang`` and duplicate rows are scored like any
    other. Null and empty texts count as having no letters. If the corpus has no labels, any text with a letter is kept.
    """
    return language.drop_rejected(docs, language.train_language_models(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null and blank texts form one cluster, duplicate rows are kept once, and all rows with a null id are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that already occur in an earlier document, and drop documents that lose all their words.

    ``n_chars`` is recomputed. Null and blank texts and rows with a null id are left unchanged, and rows that share an
    id are not deduplicated against each other.
    """
    passthrough = struct("*").withField("text", lit(""))
    deduped = substrings.remove_repeated_spans(
        docs.select(passthrough.alias("document"), "doc_id", "text")
    )
    filtered = deduped.filter(
        (col("n_removed") < col("n_words")) | (col("n_words") == 0)
    )
    updated = (
        col("document")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    return filtered.select(updated.alias("document")).select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase an item from the benchmark table in ``sf_dir``.

    Null and empty texts are never flagged. Each row is checked independently, even if its id is null or duplicated.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and the SHA-256 digest of the decoded text.

    Produces one row per input row, even for null or duplicate ids. A null text is treated as empty and has no tokens.
    """
    vocabulary = bpe.load_vocabulary(VOCABULARY_FILE)
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return decoded.select(
        "doc_id", "token_ids", n_tokens, sha2("text", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_copy),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_to_scratch(stage(spark, docs, sf_dir))
    return docs
