"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) is within a range, which excludes both stop words
and typos. A text's first digest hashes its distinct lexicon terms in sorted order, so it ignores word order, repetition
and out-of-lexicon terms. Changing a single term changes that digest, so additional digests are computed over random
lexicon subsets of decreasing size: large subsets tolerate small edits, and small subsets tolerate large edits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    log,
    lower,
    sha2,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find,
    mix64,
    concat_ranges,
    row_sums,
    salt_hashes,
    row_value_counts,
)
from tillflow.llm.runtime import (
    make_arrow_udf,
    map_batches,
    write_to_scratch,
    flatten_structs,
    sanitize_text,
)
from tillflow.llm.words import split_terms
from tillflow.operators.relational import join_parent

# Fraction of the lexicon sampled for each digest.
SUBSET_SHARES = np.geomspace(1, 1 / 1024, 64)
MIN_TERMS = 5


@dataclass(frozen=True)
class Lexicon:
    """A DataFrame of ``term`` hashes, also broadcast as a sorted array if it is small enough."""

    terms: DataFrame
    in_memory: Broadcast | None


def build_lexicon(
    docs: DataFrame,
    min_idf: float = 3.0,
    max_idf: float = 11.0,
    max_broadcast_terms: int = 4_000_000,
) -> Lexicon:
    """Build a lexicon of the terms whose IDF, ``ln(row count / document frequency)``, is within the given range.

    Null texts and duplicate rows are included in the counts. A lexicon larger than ``max_broadcast_terms`` is joined
    instead of broadcast, with identical results.
    """
    doc_freqs = map_batches(
        docs.select(sanitize_text().alias("text")),
        _count_document_frequencies,
        "term long, holders long",
    )
    idf = log(lit(docs.count()) / F.sum("holders")).alias("idf")
    terms = write_to_scratch(
        doc_freqs.groupBy("term")
        .agg(idf)
        .filter(col("idf").between(min_idf, max_idf))
        .select("term")
    )
    if terms.count() > max_broadcast_terms:
        return Lexicon(terms, None)
    return Lexicon(
        terms,
        docs.sparkSession.sparkContext.broadcast(
            _sorted_hashes(terms.toArrow()["term"])
        ),
    )


def with_fingerprint(
    df: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add or replace ``output_col`` with one digest per lexicon subset, null if the text has no term in that subset.

    Identical texts get identical fingerprints, and null text is treated as empty. A text with fewer than five lexicon
    terms is fingerprinted using all its terms, so that short texts don't all collide. Other columns are preserved.
    """
    spark = df.sparkSession
    lexicon_bc = lexicon.in_memory
    if lexicon_bc is not None:
        fingerprint_udf = make_arrow_udf(
            spark,
            lambda texts: _compute_fingerprints(texts, lexicon_bc.value),
            "array<long>",
        )
        return df.withColumn(output_col, fingerprint_udf(sanitize_text(text_col)))

    text = sanitize_text(col("row")[text_col])
    keyed_df = df.select(struct("*").alias("row")).withColumn("key", sha2(text, 256))
    terms = keyed_df.select(
        "key",
        explode(make_arrow_udf(spark, _term_lists, "array<long>")(text)).alias("term"),
    )
    matched_terms = (
        terms.join(lexicon.terms, "term")
        .groupBy("key")
        .agg(collect_set("term").alias("known"))
    )
    fingerprint_udf = make_arrow_udf(
        spark,
        lambda texts, term_lists: _compute_fingerprints(
            texts, _sorted_hashes(term_lists.flatten())
        ),
        "array<long>",
    )
    output_struct = struct(fingerprint_udf(text, "known").alias(output_col)).alias(
        "added"
    )
    return flatten_structs(
        join_parent(keyed_df, matched_terms, "key", "left").select("row", output_struct)
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching digests, ignoring those null on both sides. Two texts without terms score 1."""
    matches = zip_with(
        left, right, lambda a, b: when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    compared = array_compact(matches)
    return coalesce(
        try_divide(size(array_remove(compared, False)), size(compared)), lit(1.0)
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as colon-separated hexadecimal digests."""
    return lower(
        array_join(transform(fingerprint, lambda digest: F.hex(digest)), ":", "")
    )


def _sorted_hashes(terms: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.sort(terms.to_numpy().view(np.uint64))


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct terms, sorted by hash within each text."""
    terms = split_terms(texts)
    return row_value_counts(terms.hashes(), terms.bounds)[:2]


def _term_lists(texts: pa.Array) -> pa.ListArray:
    row_idx, terms = _distinct_terms(texts)
    return to_list_array(
        terms.view(np.int64),
        lengths_to_offsets(np.bincount(row_idx, minlength=len(texts))),
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> dict:
    terms, doc_freqs = np.unique(_distinct_terms(batch["text"])[1], return_counts=True)
    return {"term": terms.view(np.int64), "holders": doc_freqs}


def _compute_fingerprints(texts: pa.Array, lexicon: np.ndarray) -> pa.ListArray:
    row_idx, terms = _distinct_terms(texts)
    vocabulary, codes = np.unique(terms, return_inverse=True)
    in_lexicon = (find(lexicon, vocabulary) >= 0)[codes]
    term_mask = (
        in_lexicon
        | (np.bincount(row_idx[in_lexicon], minlength=len(texts)) < MIN_TERMS)[row_idx]
    )
    row_idx = row_idx[term_mask]
    codes = codes[term_mask]

    shape = len(texts), len(SUBSET_SHARES)
    digests = np.empty(shape, np.uint64)
    null_mask = np.empty(shape, bool)
    for subset, fraction in enumerate(SUBSET_SHARES):
        sampled_idx = np.flatnonzero(
            (salt_hashes(vocabulary, subset) >> 32 < int(fraction * 2**32))[codes]
        )
        counts = np.bincount(row_idx[sampled_idx], minlength=len(texts))
        positional_hashes = salt_hashes(
            vocabulary[codes[sampled_idx]], concat_ranges(0, counts)
        )
        digests[:, subset], null_mask[:, subset] = (
            mix64(row_sums(positional_hashes, lengths_to_offsets(counts))),
            counts == 0,
        )
    return to_list_array(
        pa.array(digests.ravel().view(np.int64), mask=null_mask.ravel()),
        np.arange(shape[0] + 1) * shape[1],
    )
