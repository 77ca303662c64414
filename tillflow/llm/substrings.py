"""Deduplicate substrings across documents using sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. A word is removed if a window covering it also occurs in a document
with a smaller id. A single automaton for all repeated passages would not fit on one machine, and scanning every
document on every shard would be quadratic in corpus size. So each span is routed to the only shard it can match:

1. A window's *marker* (minimizer) is the minimum hash of its half-window n-grams. Equal windows have equal markers, and
   adjacent windows usually share one, so only a quarter as many markers as windows are counted.
2. Each document is split into *excerpts* whose markers also occur in another document. Excerpts are routed by the
   first occurrence of their markers, which keeps a copied passage together. Windows with a very common marker are
   routed individually by their own text, and excerpts are deduplicated, so a hot phrase cannot skew a shard.
3. Each shard verifies repeated passages by exact comparison, compiles their phrases into automata and scans its
   excerpts with them. The matches are joined back to every document containing the excerpt.

Markers only determine where text is compared, so a hash collision adds a little work but never changes the result.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    factorize,
    from_list_array,
    parent_indices,
    concat_ranges,
    row_hashes,
    row_sums,
    find_runs,
    sliding_windows,
)
from tillflow.llm.runtime import (
    make_arrow_udf,
    select_id_and_text,
    map_batches,
    write_to_scratch,
    flatten_structs,
    sanitize_text,
)
from tillflow.llm.words import Words, split_words
from tillflow.operators.relational import join_parent

WINDOW_WORDS = 13
SHARD_WORDS = 100_000
COMMON_MARKER_THRESHOLD = 32
_WORDS_PER_ROUTE = 2_048
_PHRASES_PER_AUTOMATON = 8_000


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return the spans of each document that also occur in a document with a smaller ``doc_id``.

    Each row is a zero-based word range [``start``, ``end``) covered by windows that first occur in ``source_doc_id``.
    Spans may overlap. ``text_hash`` distinguishes different texts that share an id. ``shard_words`` is the average
    shard size and does not affect which words are covered.
    """
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    candidates = texts.withColumn("text_hash", xxhash64("text")).join(
        write_to_scratch(_find_candidate_spans(texts, window)), "doc_id"
    )
    schema = "doc_id long, text_hash long, start long, n_words long, route long, excerpt binary"
    excerpts = write_to_scratch(
        map_batches(candidates, partial(_extract_excerpts, window=window), schema)
    )
    num_shards = (excerpts.agg(F.sum("n_words")).first()[0] or 0) // shard_words + 1

    digest = unhex(sha2("excerpt", 256)).alias("digest")
    shard = pmod(coalesce("route", xxhash64("excerpt")), lit(num_shards)).alias("shard")
    distinct_excerpts = excerpts.groupBy(shard, "excerpt").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    matches = (
        distinct_excerpts.select("*", digest)
        .groupBy("shard")
        .applyInArrow(
            lambda table: _search_shard(table, window),
            "digest binary, offset long, length long, source_doc_id long",
        )
    )
    doc_matches = excerpts.select("doc_id", "text_hash", "start", digest).join(
        matches, "digest"
    )
    start = col("start") + col("offset")
    return doc_matches.filter(col("source_doc_id") < col("doc_id")).select(
        "doc_id",
        "text_hash",
        start.alias("start"),
        (start + col("length")).alias("end"),
        "source_doc_id",
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each row's ``text``.

    Adds ``n_words`` (the original word count) and ``n_removed``. Other columns pass through unless they share a name
    with these two. Each word is removed with its trailing whitespace; the remaining text is unchanged, including
    repeats within a document. Null text has no words and stays null. Rows that share an id are not deduplicated
    against each other, and rows with a null id are excluded from matching.
    """
    spans = find_repeated_spans(docs, window, shard_words).groupBy(
        "doc_id", "text_hash"
    )
    spans = write_to_scratch(
        spans.agg(collect_set(struct("start", "end")).alias("spans"))
    )
    df = docs.select(struct("*").alias("row"))
    text = sanitize_text("row.text")
    join_condition = (col("row.doc_id") == col("doc_id")) & (
        xxhash64(text) == col("text_hash")
    )
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession, _remove_spans, "text string, n_words long, n_removed long"
    )
    df = df.join(spans, join_condition, "left").select(
        "row", remove_spans_udf(text, "spans").alias("added")
    )
    deduped_text = when(col("added.n_removed") > 0, col("added.text")).otherwise(
        col("row.text")
    )
    row = col("row").withField("text", deduped_text)
    added = col("added").dropFields("text")
    return flatten_structs(df.select(row.alias("row"), added.alias("added")))


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Collect each document's spans whose marker also occurs in another document. Common markers get a null route."""
    markers = map_batches(
        texts,
        partial(_compute_marker_spans, window=window),
        "marker long, doc_id long, start int, windows int",
    )
    routing_key = xxhash64(F.min("doc_id"), floor(F.min("start") / _WORDS_PER_ROUTE))
    marker_stats = markers.groupBy("marker").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("recurs"),
        when(count("*") <= COMMON_MARKER_THRESHOLD, routing_key).alias("route"),
    )
    candidates = join_parent(
        markers, marker_stats.filter("recurs").drop("recurs"), "marker", "inner"
    )
    spans = sort_array(collect_list(struct("start", "windows", "route")))
    return candidates.groupBy("doc_id").agg(spans.alias("stretches"))


def _sliding_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of every window."""
    counts = np.maximum(words.counts - window + 1, 0)
    return parent_indices(counts), concat_ranges(words.bounds[:-1], counts)


def _compute_marker_spans(batch: pa.RecordBatch, window: int) -> dict:
    """Return one row per run of consecutive windows with the same marker."""
    words = split_words(batch["text"])
    ngram_size = (window + 1) // 2
    row, first_word = _sliding_windows(words, window)
    ngram_hashes = row_hashes(sliding_windows(words.hashes(), ngram_size))
    markers = reduce(
        np.minimum, sliding_windows(ngram_hashes, window - ngram_size + 1).T
    )[first_word]
    run_starts, run_lengths = find_runs(row, markers)
    return {
        "marker": markers[run_starts].view(np.int64),
        "doc_id": batch["doc_id"].take(row[run_starts]),
        "start": (first_word[run_starts] - words.bounds[row[run_starts]]).astype(
            np.int32
        ),
        "windows": run_lengths.astype(np.int32),
    }


def _extract_excerpts(batch: pa.RecordBatch, window: int) -> dict:
    """Extract whitespace-normalized text for each run of windows with the same route and each window without one."""
    words = split_words(batch["text"])
    spans, bounds = from_list_array(batch["stretches"])
    row = parent_indices(np.diff(bounds))
    start = spans.field("start").to_numpy()
    # Texts that share an id also receive each other's spans, which is harmless once clipped to the text length.
    counts = np.clip(
        words.counts[row] - window + 1 - start, 0, spans.field("windows").to_numpy()
    )
    span_idx = parent_indices(counts)
    first_word = concat_ranges(words.bounds[row] + start, counts)

    route = spans.field("route").take(span_idx)
    is_unrouted = route.is_null().to_numpy(zero_copy_only=False)
    window_idx = np.arange(len(first_word))
    run_starts, run_lengths = find_runs(
        first_word - window_idx,
        row[span_idx],
        route.fill_null(0).to_numpy(),
        np.where(is_unrouted, window_idx, -1),
    )
    row = row[span_idx[run_starts]]
    first_word = first_word[run_starts]
    n_words = run_lengths + window - 1

    data, word_bounds = words.single_spaced()
    normalized = data.tobytes()
    byte_ranges = zip(
        word_bounds[first_word].tolist(), word_bounds[first_word + n_words].tolist()
    )
    return {
        "doc_id": batch["doc_id"].take(row),
        "text_hash": batch["text_hash"].take(row),
        "start": first_word - words.bounds[row],
        "n_words": n_words,
        "route": route.take(run_starts),
        "excerpt": pa.array(
            [normalized[begin : end - 1] for begin, end in byte_ranges], pa.binary()
        ),
    }


def _search_shard(excerpts: pa.Table, window: int) -> pa.Table:
    """Find the shard's recurring phrases in its excerpts and merge adjacent matches from the same source."""
    words = split_words(excerpts["excerpt"])
    # Decode one character per byte, with a space on both sides of every word so phrases match whole words only.
    haystack = " " + words.data.tobytes().decode("latin-1")
    phrases = _find_recurring_phrases(
        words, excerpts["first"].to_numpy(), excerpts["last"].to_numpy(), window
    )
    match_batches = [np.empty((0, 2), np.int64)]
    for phrase_batch in batched(phrases, _PHRASES_PER_AUTOMATON):
        automaton = ahocorasick.Automaton()
        for begin, end, source in phrase_batch:
            automaton.add_word(haystack[begin : end + 2], source)
        automaton.make_automaton()
        match_batches.append(
            np.fromiter(automaton.iter(haystack), np.dtype((np.int64, 2)))
        )

    matches = np.concatenate(match_batches)
    match_end, source = matches[np.argsort(matches[:, 0])].T
    last_word = np.searchsorted(words.ends, match_end - 1)
    row = np.searchsorted(words.bounds, last_word, "right") - 1
    offset = last_word - window + 1 - words.bounds[row]
    row, offset, source = (column[offset >= 0] for column in (row, offset, source))

    run_starts, run_lengths = find_runs(
        row, source, np.cumsum(np.diff(offset, prepend=0) > window)
    )
    length = offset[run_starts + run_lengths - 1] + window - offset[run_starts]
    digest = excerpts["digest"].take(row[run_starts])
    return pa.table(
        {
            "digest": digest,
            "offset": offset[run_starts],
            "length": length,
            "source_doc_id": source[run_starts],
        }
    )


def _find_recurring_phrases(
    words: Words, min_doc_ids: np.ndarray, max_doc_ids: np.ndarray, window: int
) -> list[tuple[int, int, int]]:
    """Verify which passages occur in multiple documents and cover each with as few windows as possible.

    ``min_doc_ids`` and ``max_doc_ids`` are the smallest and largest ids of the documents containing each excerpt.
    Returns the byte range and source document id of every distinct phrase.
    """
    row, first_word = _sliding_windows(words, window)
    word_codes, _ = factorize(to_binary_array(*words.single_spaced()))
    window_bytes = sliding_windows(word_codes, window)[first_word].view(np.uint8)
    phrase_codes, unique_idx = factorize(
        to_binary_array(
            window_bytes.ravel(),
            np.arange(len(window_bytes) + 1) * window_bytes.shape[1],
        )
    )

    phrase_min_doc = min_doc_ids[row[unique_idx]]
    phrase_max_doc = max_doc_ids[row[unique_idx]]
    np.minimum.at(phrase_min_doc, phrase_codes, min_doc_ids[row])
    np.maximum.at(phrase_max_doc, phrase_codes, max_doc_ids[row])
    is_recurring = (phrase_min_doc < phrase_max_doc)[phrase_codes]
    phrase_codes = phrase_codes[is_recurring]

    run_starts, run_lengths = find_runs(
        first_word[is_recurring] - np.arange(len(phrase_codes)),
        phrase_min_doc[phrase_codes],
    )
    cover_mask = concat_ranges(0, run_lengths) % window == 0
    cover_mask[run_starts + run_lengths - 1] = True
    selected = np.unique(phrase_codes[cover_mask])
    start_word = first_word[unique_idx[selected]]
    return list(
        zip(
            words.starts[start_word].tolist(),
            words.ends[start_word + window - 1].tolist(),
            phrase_min_doc[selected].tolist(),
        )
    )


def _remove_spans(texts: pa.Array, span_lists: pa.ListArray) -> pa.StructArray:
    words = split_words(texts)
    spans, bounds = from_list_array(span_lists)
    word_offsets = np.repeat(words.bounds[:-1], np.diff(bounds))
    size = len(words.starts) + 1
    start_counts, end_counts = (
        np.bincount(word_offsets + spans.field(name).to_numpy(), minlength=size)
        for name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    text_ends = words.offsets[1:] - 1
    whitespace_ends = np.minimum(
        np.append(words.starts, len(words.data))[1:], np.repeat(text_ends, words.counts)
    )
    removed_bytes = np.where(is_removed, whitespace_ends - words.starts, 0)
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[
        concat_ranges(words.starts[is_removed], removed_bytes[is_removed])
    ] = False
    deduped_texts = to_binary_array(
        words.data[keep_mask],
        lengths_to_offsets(
            np.diff(words.offsets) - 1 - row_sums(removed_bytes, words.bounds)
        ),
    )
    columns = [
        deduped_texts.cast(pa.string()),
        words.counts,
        row_sums(is_removed, words.bounds, np.int64),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
