"""Tokenize a batch of texts into words and hash them without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    mix64,
    concat_ranges,
    row_sums,
    salt_hashes,
)

SPACE = 0x20
_IS_WORD_BYTE = bytes(byte != SPACE and not 0x09 <= byte <= 0x0D for byte in range(256))
_IS_TERM_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges into ``data``, which contains each text followed by a space.

    Text ``i`` starts at byte ``offsets[i]``, and its word indices are in the range [``bounds[i]``, ``bounds[i + 1]``).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of every word, reading eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = salt_hashes(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        block_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            blocks[self.starts[word_idx] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + row_sums(
                salt_hashes(tail_blocks, block_offsets), lengths_to_offsets(tail_counts)
            )
        )
        return hashes

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their offsets in it."""
        lengths = self.ends - self.starts + 1
        data = self.data[concat_ranges(self.starts, lengths)]
        bounds = lengths_to_offsets(lengths)
        data[bounds[1:] - 1] = SPACE
        return data, bounds


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    data, offsets = _concat_with_spaces(texts)
    return _words_from_mask(
        data, offsets, np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    )


def split_terms(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into lowercase terms on whitespace and punctuation."""
    data, offsets = _concat_with_spaces(pc.utf8_lower(texts))
    token_mask = np.frombuffer(bytearray(data).translate(_IS_TERM_BYTE), bool)

    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    lead_idx = np.flatnonzero(data >= 0xC2)
    two_byte_idx = lead_idx[data[lead_idx] == 0xC2]
    three_byte_idx = lead_idx[
        ((data[lead_idx] == 0xE2) | (data[lead_idx] == 0xE3))
        & (data[lead_idx + 1] == 0x80)
    ]
    token_mask[
        np.concatenate(
            [
                two_byte_idx,
                two_byte_idx + 1,
                three_byte_idx,
                three_byte_idx + 1,
                three_byte_idx + 2,
            ]
        )
    ] = False
    return _words_from_mask(data, offsets, token_mask)


def _concat_with_spaces(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    return from_binary_array(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))
