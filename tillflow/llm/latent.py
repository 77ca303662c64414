"""Latent semantic analysis of short passages using distributed randomised SVD (Halko, Martinsson and Tropp, 2011).

Passages are 32-term windows with a stride of 16. Feature hashing keeps the model size independent of the corpus. The
passage-by-feature TF-IDF matrix ``A`` is never collected: each task computes ``A'(A Q)`` for its own rows, Spark sums
the partial products, and only the tall-and-skinny result is factorised on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from tillflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    parent_indices,
    concat_ranges,
    find_runs,
)
from tillflow.llm.runtime import (
    Batches,
    map_batches,
    map_partitions,
    write_to_scratch,
    sanitize_text,
)
from tillflow.llm.words import Words, split_terms
from tillflow.operators.relational import union_all

FEATURES = 2**15
STRIDE = 16
_PADDING_INDEX = FEATURES
_OVERSAMPLING = 8
_HALVES_PER_TASK = 2**20
_HALVES_PER_BATCH = 2**14
_ROWS_PER_BATCH = 1024
_STRIPS = 32


@dataclass(frozen=True)
class Passages:
    """The passages in a batch of texts. Each spans two consecutive rows of ``halves``, which stores feature indices."""

    terms: Words
    hashes: np.ndarray
    halves: np.ndarray
    first_half: np.ndarray
    row: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Passages:
        """Split each text into overlapping passages, padding the last one. Texts without terms have no passages."""
        terms = split_terms(texts)
        hashes = terms.hashes()
        half_counts = np.where(
            terms.counts > 0, np.maximum(-(-terms.counts // STRIDE), 2), 0
        )
        half_offsets = lengths_to_offsets(half_counts)
        counts = np.maximum(half_counts - 1, 0)
        halves = np.full((half_offsets[-1], STRIDE), _PADDING_INDEX, np.int32)
        halves.ravel()[concat_ranges(half_offsets[:-1] * STRIDE, terms.counts)] = (
            hash_to_feature(hashes)
        )
        return cls(
            terms,
            hashes,
            halves,
            concat_ranges(half_offsets[:-1], counts),
            parent_indices(counts),
            concat_ranges(0, counts) * STRIDE,
        )


@dataclass(frozen=True)
class LatentSpace:
    """Per-feature ``idf`` weights and IDF-weighted right singular vectors.

    ``comparisons`` is the approximate number of (corpus passage, query passage) pairs.
    """

    idf: np.ndarray
    feature_vectors: np.ndarray
    comparisons: float

    def embed(self, passages: Passages) -> np.ndarray:
        """Project the passages' TF-IDF vectors. Each half is summed once and reused by overlapping passages."""
        half_vectors = _gather_sum_rows(self.feature_vectors, passages.halves)
        return half_vectors[passages.first_half] + half_vectors[passages.first_half + 1]


def hash_to_feature(term_hashes: np.ndarray) -> np.ndarray:
    """Map term hashes to feature indices."""
    return term_hashes.view(np.int64) & (FEATURES - 1)


def fit_latent_space(
    docs: DataFrame, queries: DataFrame, rank: int = 128, power_iterations: int = 2
) -> LatentSpace:
    """Fit a latent space to the ``text`` column of a corpus and its search queries.

    Frequencies are counted over all texts, and the SVD uses every passage of every distinct text. Both DataFrames get
    the same total weight, so that the space also discriminates between queries.
    """
    encoded_dfs = [
        write_to_scratch(_encode_half_passages(df)) for df in (docs, queries)
    ]
    doc_freqs = [_count_document_frequencies(df) for df in encoded_dfs]
    total_freqs = sum(doc_freqs)
    idf = np.append(np.log((total_freqs[-1] + 2) / (total_freqs[:-1] + 1)), 0).astype(
        np.float32
    )

    weighted_dfs = [
        df.withColumn("weight", lit(max(freqs[-1], 1.0) ** -0.5))
        for df, freqs in zip(encoded_dfs, doc_freqs)
    ]
    # Each task emits a full-size partial product regardless of its row count, so scale the task count to the input.
    parallelism = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        int(total_freqs[-1]) // _HALVES_PER_BATCH + 1,
    )
    matrix = union_all(weighted_dfs).coalesce(
        max(parallelism, math.ceil(total_freqs[-1] / _HALVES_PER_TASK))
    )
    basis = np.random.default_rng(0).standard_normal(
        (len(idf), rank + _OVERSAMPLING), np.float32
    )
    for _ in range(power_iterations + 1):
        basis = _left_singular_vectors(gram_product(matrix, idf, basis))
    return LatentSpace(
        idf,
        np.ascontiguousarray(basis[:, :rank] * idf[:, None]),
        doc_freqs[0][-1] * doc_freqs[1][-1],
    )


def gram_product(matrix: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A'(A basis)``. Rows of ``A`` are TF-IDF vectors of two adjacent ``halves``, with norm about ``weight``."""
    basis_bc = matrix.sparkSession.sparkContext.broadcast(basis * idf[:, None])

    def multiply_partition(batches: Batches) -> Batches:
        product = np.zeros(basis_bc.value.shape, np.float32)
        for batch in batches:
            halves, row_idx = _decode_half_passages(batch)
            squared_norms = np.square(idf)[halves].sum(axis=1)
            first_half = np.flatnonzero(row_idx[:-1] == row_idx[1:])
            scale = np.zeros(len(halves), np.float32)
            scale[first_half] = batch["weight"].to_numpy()[row_idx[first_half]] ** 2 / (
                squared_norms[first_half] + squared_norms[first_half + 1]
            )
            for start in range(0, len(halves), _HALVES_PER_BATCH):
                block = slice(start, start + _HALVES_PER_BATCH + 1)
                sums = _gather_sum_rows(basis_bc.value, halves[block])
                projected = (sums[:-1] + sums[1:]) * scale[block][:-1, None]
                sums[0], sums[1:] = 0, projected
                sums[:-1] += projected
                _scatter_add_rows(product, halves[block], sums)
        for col_idx, column in enumerate(product.T):
            yield pa.record_batch({"number": [col_idx], "values": [column.tobytes()]})

    def sum_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(idf))
        for batch in batches:
            total += (
                from_binary_array(batch["values"])[0]
                .view(np.float32)
                .reshape(len(batch), -1)
                .sum(axis=0, dtype=float)
            )
        yield pa.record_batch(
            {
                "number": batch["number"][:1],
                "values": [total.astype(np.float32).tobytes()],
            }
        )

    schema = "number long, values binary"
    columns = (
        map_partitions(matrix, multiply_partition, schema)
        .groupBy("number")
        .applyInArrow(sum_partial_products, schema)
    )
    product = np.zeros_like(basis)
    for col_idx, values in columns.collect():
        product[:, col_idx] = np.frombuffer(values, np.float32) * idf
    basis_bc.destroy()
    return product


def _encode_half_passages(df: DataFrame) -> DataFrame:
    """Encode each distinct text's half passages as uint16 feature indices, with its occurrence count in ``copies``."""

    def encode_batch(batch: pa.RecordBatch) -> dict:
        passages = Passages.of(batch["text"])
        counts = np.bincount(passages.row, minlength=len(batch))
        offsets = lengths_to_offsets(counts + (counts > 0)) * 2 * STRIDE
        halves = to_binary_array(
            passages.halves.astype(np.uint16).ravel().view(np.uint8), offsets
        )
        return {"text_hash": batch["text_hash"], "halves": halves}

    texts = df.select(sanitize_text().alias("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    encoded_df = map_batches(texts, encode_batch, "text_hash long, halves binary")
    return (
        encoded_df.groupBy("text_hash", "halves")
        .agg(count("*").alias("copies"))
        .drop("text_hash")
    )


def _decode_half_passages(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`_encode_half_passages` into feature indices and each half's source row index."""
    data, offsets = from_binary_array(batch["halves"])
    return data.view(np.uint16).reshape(-1, STRIDE), parent_indices(
        np.diff(offsets) // (2 * STRIDE)
    )


def _count_document_frequencies(encoded_df: DataFrame) -> np.ndarray:
    """Count the half passages containing each feature. The last element is the total number of half passages."""

    def count_partition(batches: Batches) -> Batches:
        doc_freqs = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            halves, row_idx = _decode_half_passages(batch)
            halves = np.sort(halves.astype(np.int32))
            copies = batch["copies"].to_numpy()[row_idx]
            weights = (np.diff(halves, prepend=-1) > 0) * copies[:, None]
            doc_freqs[:-1] += np.bincount(halves.ravel(), weights.ravel(), FEATURES)[
                :FEATURES
            ].astype(np.int64)
            doc_freqs[-1] += copies.sum()
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    counts_df = (
        map_partitions(encoded_df, count_partition, "feature long, holders long")
        .groupBy("feature")
        .agg(F.sum("holders"))
    )
    features, totals = (column.to_numpy() for column in counts_df.toArrow().columns)
    return np.bincount(features, totals, FEATURES + 1)


def _gather_sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the ``matrix`` rows selected by each row of ``indices``. Uses small blocks to stay within the CPU cache."""
    sums = np.empty((len(indices), matrix.shape[1]), np.float32)
    for start in range(0, len(indices), 64):
        matrix.take(indices[start : start + 64].T, axis=0).sum(
            axis=0, out=sums[start : start + 64]
        )
    return sums


def _scatter_add_rows(
    matrix: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> None:
    """Scatter-add ``updates`` into the ``matrix`` rows at ``indices``: the transpose of :func:`_gather_sum_rows`.

    The updates for each target row are split into chunks, and equal-sized chunks are summed in vectorised steps. Only
    full chunks can share both size and target, and each runs in its own step, so no step has duplicate targets.
    """
    counts = np.bincount(indices.ravel())
    source = np.argsort(indices.ravel(), kind="stable") // indices.shape[1]
    chunk_counts = -(-counts // _ROWS_PER_BATCH)
    target = parent_indices(chunk_counts)
    offset = concat_ranges(0, chunk_counts) * _ROWS_PER_BATCH
    starts = lengths_to_offsets(counts)[target] + offset
    sizes = np.minimum(counts[target] - offset, _ROWS_PER_BATCH)
    size_order = np.argsort(sizes, kind="stable")
    for size_group in np.split(size_order, find_runs(sizes[size_order])[0][1:]):
        size = sizes[size_group[0]]
        update_idx = source[starts[size_group] + np.arange(size)[:, None]]
        step = _ROWS_PER_BATCH // size
        for block_start in range(0, len(size_group), step):
            block = slice(block_start, block_start + step)
            matrix[target[size_group[block]]] += updates.take(
                update_idx[:, block], axis=0
            ).sum(axis=0)


def _left_singular_vectors(matrix: np.ndarray) -> np.ndarray:
    """Return left singular vectors by descending singular value, truncated to numerical rank. Overwrites its input."""
    blocks = np.array_split(matrix, _STRIPS)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block.astype(np.float64) for block in blocks)
    )
    component_idx = np.flatnonzero(eigenvalues > 1e-10 * eigenvalues.max(initial=0))[
        ::-1
    ]
    for block in blocks:
        block[:, : len(component_idx)] = block @ (
            eigenvectors[:, component_idx] / np.sqrt(eigenvalues[component_idx])
        )
    return matrix[:, : len(component_idx)]
