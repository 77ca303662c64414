"""Bags of word shingles and their BagMinHash signatures (Ertl, 2018).

Weights are discretised into integer counts. Each (shingle, count) pair has a rate-1 Poisson process whose points are
assigned to random registers. A bag containing a shingle ``w`` times includes the points for counts 1 to ``w``, and its
signature is the minimum arrival time in each register. Two bags match in a register if and only if the earliest point
of their union is in their intersection, so the collision probability equals their weighted Jaccard similarity.

There are two optimisations. First, counts in (0, 1], (1, 2], (2, 4] and so on are sampled as one merged process per
level, and each point is then assigned to a single count, making the cost logarithmic in the weight. Second, a process
stops early once it exceeds its bag's maximum register value, because no later point can change the signature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    row_hashes,
    salt_hashes,
    sliding_windows,
    row_value_counts,
)
from tillflow.llm.words import split_words

_POINTS_PER_BATCH = 2**18


@dataclass(frozen=True)
class ShingleBags:
    """Sparse shingle counts for ``size`` texts: ``element[i]`` occurs ``weight[i]`` times in text ``row[i]``."""

    size: int
    row: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.bincount(self.row, self.weight, self.size).astype(np.int64)

    def occurrences(self) -> np.ndarray:
        """Hash each occurrence of each shingle separately, reducing multiset overlap to set overlap."""
        return salt_hashes(
            np.repeat(self.element, self.weight), concat_ranges(0, self.weight)
        )


def build_shingle_bags(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleBags:
    """Count the ``width``-word shingles in each text. Shorter texts, including empty ones, yield one padded shingle."""
    words = split_words(texts)
    padded_lengths = np.maximum(words.counts, width)
    offsets = lengths_to_offsets(padded_lengths)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingle_counts = padded_lengths - width + 1
    shingles = row_hashes(sliding_windows(padded_hashes, width))[
        concat_ranges(offsets[:-1], shingle_counts)
    ]
    return ShingleBags(
        len(shingle_counts),
        *row_value_counts(shingles, lengths_to_offsets(shingle_counts)),
    )


def compute_signatures(bags: ShingleBags, num_registers: int) -> np.ndarray:
    """Compute a BagMinHash signature for each bag, as one row of ``num_registers`` 64-bit values."""
    num_levels = np.ceil(np.log2(bags.weight)).astype(np.int64) + 1
    level = concat_ranges(0, num_levels)
    row = np.repeat(bags.row, num_levels)
    weight = np.repeat(bags.weight, num_levels)
    seed = salt_hashes(np.repeat(bags.element, num_levels), level)
    lower_bound = (1 << level) >> 1
    rate = (1 << level) - lower_bound
    residual_weight = weight - lower_bound

    min_times = np.full((bags.size, num_registers), np.inf)
    last_times = np.zeros(len(seed))
    active, num_drawn = np.arange(len(seed)), 0
    while len(active):
        # Every bag uses the same sampling schedule, so a shingle's points are bit-identical across bags.
        steps = num_drawn // 2 + 1
        for batch in np.array_split(
            active, len(active) * steps // _POINTS_PER_BATCH + 1
        ):
            draws = salt_hashes(
                seed[batch, None], np.arange(num_drawn, num_drawn + steps)
            )
            interarrivals = -np.log(((draws >> 11).view(np.int64) + 0.5) * 2.0**-53)
            times = (
                last_times[batch, None]
                + np.cumsum(interarrivals, axis=1) / rate[batch, None]
            )
            last_times[batch] = times[:, -1]
            random_bits = mix64(draws)
            register = ((random_bits >> 32) * np.uint64(num_registers) >> 32).view(
                np.int64
            )
            times[
                (random_bits.view(np.int64) & (rate[batch, None] - 1))
                >= residual_weight[batch, None]
            ] = np.inf
            np.minimum.at(
                min_times.ravel(),
                (row[batch, None] * num_registers + register).ravel(),
                times.ravel(),
            )
        num_drawn += steps
        active = active[last_times[active] < min_times.max(axis=1)[row[active]]]
    return min_times.view(np.uint64)
