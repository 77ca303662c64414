"""Character n-grams and interpolated Kneser-Ney models (Chen and Goodman, 1998), stored as sorted hash arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import (
    lengths_to_offsets,
    factorize,
    find,
    concat_ranges,
    row_hashes,
    row_sums,
    sliding_windows,
)
from tillflow.llm.words import SPACE

# Fallback probability for unseen characters.
_UNIFORM_PROBABILITY = 2.0**-16


@dataclass(frozen=True)
class NGrams:
    """Dictionary-encoded n-grams for a batch of texts, one ending at each character.

    ``distinct`` has one row of code points per distinct n-gram, and ``codes[bounds[i]:bounds[i + 1]]`` indexes those
    rows for text ``i``. Texts without letters have no n-grams.
    """

    distinct: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def extract_character_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Extract n-grams from lowercased, space-padded texts, collapsing all but letters and marks to single spaces."""
    terminated_texts = [text + " " for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join(terminated_texts).encode("utf-32-le"), np.int32
    ).astype(np.intp)
    offsets = lengths_to_offsets(
        np.array([len(text) for text in terminated_texts], np.int64)
    )

    char_counts = np.bincount(code_points)
    char_map = np.full(len(char_counts), SPACE, np.uint32)
    is_letter = np.zeros(len(char_counts), bool)
    for code_point in np.flatnonzero(char_counts).tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )

    characters = char_map[code_points]
    non_space = characters != SPACE
    keep_mask = (non_space | np.roll(non_space, 1)) & np.repeat(
        row_sums(is_letter[code_points], offsets), np.diff(offsets)
    )
    counts = row_sums(keep_mask, offsets, np.int64)
    padded_offsets = lengths_to_offsets(counts + order - 1)
    starts = concat_ranges(padded_offsets[:-1], counts)
    padded = np.full(padded_offsets[-1], SPACE, np.uint32)
    padded[order - 1 :][starts] = characters[keep_mask]

    windows = sliding_windows(padded, order)
    codes, unique_idx = factorize(row_hashes(windows)[starts])
    return NGrams(windows[starts[unique_idx]], codes, lengths_to_offsets(counts))


@dataclass(frozen=True)
class HashArray:
    """A binary-search lookup table from 64-bit keys to numbers. The last value is the default for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, parts: Sequence[tuple[np.ndarray, np.ndarray]], missing: float
    ) -> HashArray:
        """Merge (keys, values) pairs into one lookup table, with ``missing`` as the default."""
        keys, values = map(np.concatenate, zip(*parts))
        order = np.argsort(keys)
        return cls(keys[order], np.append(values[order], missing).astype(np.float32))

    def __getitem__(self, lookup_keys: np.ndarray) -> np.ndarray:
        return self.values[find(self.keys, lookup_keys)]


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities for observed n-grams and backoff weights for observed contexts."""

    discounted: HashArray
    backoff: HashArray

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Estimate a model from distinct highest-order n-grams. Lower orders use continuation counts."""
        discounted, backoff = [], []
        while ngrams.shape[1]:
            singletons = np.count_nonzero(counts == 1)
            doubletons = np.count_nonzero(counts == 2)
            discount = (singletons + 1) / (singletons + 2 * doubletons + 2)
            contexts, context_idx = np.unique(
                row_hashes(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discounted.append(
                (row_hashes(ngrams), (counts - discount) / totals[context_idx])
            )
            backoff.append((contexts, discount * np.bincount(context_idx) / totals))

            _, unique_idx, counts = np.unique(
                row_hashes(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[unique_idx, 1:]
        return cls(
            HashArray.of(discounted, missing=0.0), HashArray.of(backoff, missing=1.0)
        )


def probabilities(models: Sequence[CharacterModel], ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, with one row per model."""
    result = np.full((len(models), len(ngrams)), _UNIFORM_PROBABILITY)
    for start in reversed(range(ngrams.shape[1])):
        suffixes, suffix_idx = np.unique(
            row_hashes(ngrams[:, start:]), return_inverse=True
        )
        contexts, context_idx = np.unique(
            row_hashes(ngrams[:, start:-1]), return_inverse=True
        )
        for i, model in enumerate(models):
            result[i] = (
                model.discounted[suffixes][suffix_idx]
                + model.backoff[contexts][context_idx] * result[i]
            )
    return result


def cross_entropies(models: Sequence[CharacterModel], ngrams: NGrams) -> np.ndarray:
    """Return cross-entropy in bits per character, with shape (texts, models). Texts without letters get 0."""
    codes = ngrams.codes.astype(np.intp)
    totals = [
        row_sums(bits[codes], ngrams.bounds)
        for bits in -np.log2(probabilities(models, ngrams.distinct))
    ]
    return np.transpose(totals) / np.maximum(np.diff(ngrams.bounds), 1)[:, None]
