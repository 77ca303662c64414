"""Queries that run the corpus operators with production settings, given a session and a directory of Parquet tables."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tillflow.llm import (
    bpe,
    chat,
    decontamination,
    language,
    licenses,
    near_duplicates,
    sharding,
    substrings,
)
from tillflow.llm.arrays import from_list_array
from tillflow.llm.runtime import make_arrow_udf, sanitize_text
from tillflow.session import configure
from tillflow.sources.exports import get_export_path

VOCABULARY_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory: ``documents``, ``benchmark``, ``pages`` or ``conversations``."""
    return configure(spark).read.parquet(get_export_path(data_dir, name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the number of words duplicated from earlier documents and a digest of the remaining words."""
    deduplicated = substrings.remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace(sanitize_text(), r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word, size = 13 AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def is_held_out() -> Column:
    """Return true for the 20% of documents held out from language model training for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    models = language.train_language_models(docs.filter(~is_held_out()))
    predictions = language.identify_languages(
        docs.select("doc_id", is_held_out().alias("held_out"), "text"), models
    )
    return predictions.drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it quotes or paraphrases."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    ).drop("text")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary(VOCABULARY_FILE)
    decoded = bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        make_arrow_udf(spark, _hash_token_ids, "string")("token_ids").alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def _hash_token_ids(id_lists: pa.ListArray) -> pa.Array:
    ids, offsets = from_list_array(id_lists)
    packed = ids.to_numpy().astype("<u4")
    digests = [
        hashlib.sha256(packed[start:end]).hexdigest()
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return pa.array(digests, pa.string())


def chat_digests(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and loss text, both parsed back from the formatted output."""
    parsed_columns = {
        "turns": chat.parse_turns(col("formatted")),
        "trained": chat.extract_loss_text(col("segments")),
    }
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    examples = chat.format_conversations(turns).withColumns(parsed_columns)
    return examples.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
        "error",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document declares and the locations of their notices."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs, licenses.train_license_model(docs)).drop("text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to 16 shards of nearly equal byte size."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select(
        "doc_id", sharding.text_size().alias("size"), checksum.alias("text_crc32")
    )
    assignments = sharding.assign_shards(doc_sizes, NUM_SHARDS, col("size"))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        *doc_sizes.columns, strategy, "shard", "slot", grown_shard, "byte_offset"
    )


BALANCED_SHARDS_SQL = f"""
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), cut AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * {NUM_SHARDS} // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM sized
)
SELECT *, row_number() OVER own - 1 AS slot, (sum(size) OVER own - size)::BIGINT AS byte_offset
FROM cut WINDOW own AS (PARTITION BY shard ORDER BY doc_id)
"""
