"""Inverted indexes for exact overlap with benchmark items. Unlike cosine similarity, they ignore surrounding text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillflow.llm.arrays import (
    lengths_to_offsets,
    find,
    concat_ranges,
    row_hashes,
    find_runs,
    sliding_windows,
    row_value_counts,
)
from tillflow.llm.latent import STRIDE, Passages, hash_to_feature

_MAX_HITS_PER_BATCH = 2**18
_FILTER_BITS = 20
_ROUNDING_TOLERANCE = 1e-5


def max_paraphrase_length(length: int | np.ndarray) -> int | np.ndarray:
    """Return the maximum length of a paraphrase: 1.5 times the item length, rounded down."""
    return length * 3 // 2


class TermIndex:
    """Finds every paraphrase-length window that may contain ``coverage`` of an item's IDF weight.

    Items are given as a flat array of term ``hashes`` and their per-item term ``counts``.
    An item's most common terms, up to half of ``coverage``, are assumed to be present everywhere and are not indexed.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        idf: np.ndarray,
        coverage: float,
        min_terms: int,
    ):
        (items, terms, _), widths = row_value_counts(
            hashes, lengths_to_offsets(counts)
        ), max_paraphrase_length(counts)
        terms = terms[np.lexsort((idf[hash_to_feature(terms)], items))]
        weights = idf[hash_to_feature(terms)].astype(float)
        weights /= np.bincount(items, weights)[items]
        (starts, sizes), cum_weights = find_runs(items), np.cumsum(weights)
        is_common = (
            cum_weights - np.repeat((cum_weights - weights)[starts], sizes)
            <= coverage / 2
        )
        self.needed = (
            coverage
            - np.bincount(items[is_common], weights[is_common], len(widths))
            - _ROUNDING_TOLERANCE
        )

        is_indexed = ~is_common & (counts[items] >= min_terms)
        self.item = items[is_indexed]
        self.weight = weights[is_indexed]
        self.widths = widths
        self.terms = _HashLookup(terms[is_indexed])
        self.code = find(self.terms.keys, terms[is_indexed])

    def search(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, approximate start term within the text) for each candidate match."""
        positions, codes = self.terms.locate(passages.hashes)
        positions = positions[np.argsort(codes)]
        offsets = lengths_to_offsets(np.bincount(codes, minlength=len(self.terms.keys)))
        hit_counts = np.diff(offsets)[self.code]
        batch_ids = (
            lengths_to_offsets(np.bincount(self.item, hit_counts).astype(np.int64))[
                self.item
            ]
            // _MAX_HITS_PER_BATCH
        )
        for start, size in zip(*find_runs(batch_ids)):
            entries = np.arange(start, start + size)
            hit_positions = positions[
                concat_ranges(offsets[self.code[entries]], hit_counts[entries])
            ]
            yield from self._heavy_stretches(
                passages.terms.bounds,
                np.repeat(entries, hit_counts[entries]),
                hit_positions,
            )

    def _heavy_stretches(
        self, offsets: np.ndarray, entries: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple]:
        keys = self.item[entries] << 32 | positions
        order = np.argsort(keys)
        keys = keys[order]
        entries = entries[order]
        positions = positions[order]
        items = self.item[entries]
        rows = np.searchsorted(offsets, positions, "right") - 1
        ends = np.searchsorted(
            keys,
            items << 32 | np.minimum(positions + self.widths[items], offsets[rows + 1]),
        )
        cum_weights = np.append(0, np.cumsum(self.weight[entries]))
        meets_coverage = cum_weights[ends] - cum_weights[:-1] >= self.needed[items]
        matches = (
            rows[meets_coverage],
            items[meets_coverage],
            (positions - offsets[rows])[meets_coverage] // STRIDE * STRIDE,
        )
        unique_indices = find_runs(*matches)[0]
        return zip(*(column[unique_indices].tolist() for column in matches))


class NgramIndex:
    """Finds exact matches of ``run`` consecutive terms of an item. Shorter items must match in full."""

    def __init__(self, items: Passages, run: int, min_terms: int):
        counts, self.tables = items.terms.counts, {}
        widths = np.where(counts >= min_terms, np.minimum(counts, run), 0)
        for width in np.unique(widths[widths > 0]).tolist():
            item_ids = np.flatnonzero(widths == width)
            ngram_items = np.repeat(item_ids, counts[item_ids] - width + 1)
            starts = concat_ranges(0, counts[item_ids] - width + 1)
            hashes = row_hashes(sliding_windows(items.hashes, width))[
                items.terms.bounds[ngram_items] + starts
            ]
            order = np.argsort(hashes, kind="stable")
            order = order[find_runs(hashes[order], ngram_items[order])[0]]
            self.tables[width] = (
                _HashLookup(hashes),
                lengths_to_offsets(find_runs(hashes[order])[1]),
                ngram_items[order],
            )

    def search(self, passages: Passages) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, start, end) for each merged span of matches, as term offsets into the batch."""
        offsets = passages.terms.bounds
        for width, (ngrams, posting_offsets, postings) in self.tables.items():
            positions, codes = ngrams.locate(
                row_hashes(sliding_windows(passages.hashes, width))
            )
            rows = np.searchsorted(offsets, positions, "right") - 1
            in_bounds, spans = positions + width <= offsets[rows + 1], {}
            for row, position, code in zip(
                *(column[in_bounds].tolist() for column in (rows, positions, codes))
            ):
                for item in postings[
                    posting_offsets[code] : posting_offsets[code + 1]
                ].tolist():
                    start, end = spans.get((row, item), (position, position))
                    if end < position:
                        yield row, item, start, end
                        start = position
                    spans[row, item] = start, position + width
            yield from ((*pair, *span) for pair, span in spans.items())


class _HashLookup:
    """Sorted distinct hashes, with a prefix filter that rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.keys = np.unique(hashes)
        self.leads = np.zeros(2**_FILTER_BITS, bool)
        self.leads[self.keys >> (64 - _FILTER_BITS)] = True

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the ``hashes`` found in ``keys``, and the corresponding key indices."""
        positions = np.flatnonzero(
            self.leads[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        codes = find(self.keys, hashes[positions])
        return positions[codes >= 0], codes[codes >= 0]
