"""Byte-level BPE encoding and decoding.

Each partition is encoded one block at a time. The block's distinct pre-tokens are stored as linked lists of symbols,
and an index maps the rank of each mergeable pair to all positions where it occurs. Merges are applied in ascending
rank order: each step merges one pair across the whole block and indexes the newly formed pairs by rank.
Token ids match those of the ``tokenizers`` library without added special tokens, truncation or padding.
"""

from __future__ import annotations

import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    find,
    from_binary_array,
    from_list_array,
    concat_ranges,
    find_runs,
)
from tillflow.llm.runtime import (
    Batches,
    make_arrow_udf,
    select_id_and_text,
    map_partitions,
    prepare_session,
)
from tillflow.llm.words import SPACE

BLOCK_BYTES = 6 * 2**20

# Byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NONE = -1
_INDEX_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. ``merges[rank]`` holds the left, right and merged token ids."""

    byte_ids: np.ndarray
    merges: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    added_ids: dict[str, int]
    token_bytes: pa.BinaryArray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if the pair has no merge rule."""
        result = find(self.pair_keys, _pair_keys(left, right))
        result[result >= 0] = self.pair_ranks[result[result >= 0]]
        return result


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a ``tokenizers`` JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Raises ``ValueError`` for anything other than plain byte-level BPE, since the encoded ids would not match.
    """
    config = json.loads(
        Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    )
    if not _is_plain_byte_level(config):
        raise ValueError(f"{name} is not a plain byte-level BPE vocabulary.")

    # Visible Latin-1 characters represent their own byte; other bytes map to consecutive code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    alphabet = [
        chr(256 + remapped_bytes.index(byte)) if byte in remapped_bytes else chr(byte)
        for byte in range(256)
    ]
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}

    ids = config["model"]["vocab"]
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        idx: bytes(map(char_to_byte.get, token))
        for token, idx in ids.items()
        if token not in added_ids
    }
    id_to_bytes |= {idx: token.encode() for token, idx in added_ids.items()}
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int32
    ).reshape(-1, 3)
    keys = _pair_keys(merges[:, 0], merges[:, 1])
    token_bytes = pa.array(
        [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)], pa.binary()
    )
    byte_ids = np.array([ids[char] for char in alphabet], np.int32)
    return Vocabulary(
        byte_ids, merges, np.sort(keys), np.argsort(keys), added_ids, token_bytes
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning ``doc_id`` and ``token_ids``.

    Null or empty text yields no tokens. Added tokens, such as an end-of-text token, are encoded as their own ids.
    Document ids may be null or duplicated, and other columns are ignored. One pair index is built per ``block_bytes``
    of text.
    """
    broadcast_vocab = prepare_session(docs.sparkSession).sparkContext.broadcast(
        vocabulary
    )

    def encode_partition(batches: Batches) -> Batches:
        for block in _group_into_blocks(batches, block_bytes):
            yield from _encode_block(block, broadcast_vocab.value)

    return map_partitions(
        select_id_and_text(docs), encode_partition, "doc_id long, token_ids array<int>"
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including added tokens, into a ``text`` column, replacing any existing one.

    Null lists decode to empty strings, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_token_bytes = tokens.sparkSession.sparkContext.broadcast(
        vocabulary.token_bytes
    )

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = from_list_array(id_lists)
        ids = ids.fill_null(_NONE).to_numpy()
        valid_ids = pa.array(
            ids, mask=(ids < 0) | (ids >= len(broadcast_token_bytes.value))
        )
        data, token_offsets = from_binary_array(
            broadcast_token_bytes.value.take(valid_ids).fill_null(b"")
        )
        texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return tokens.withColumn(
        "text",
        make_arrow_udf(tokens.sparkSession, decode_batch, "string")(col("token_ids")),
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        model.get("ignore_merges"),
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
    settings = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return settings == ("BPE", "ByteLevel", True) and not any(unsupported_options)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _group_into_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += batch.nbytes
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _encode_block(block: list[pa.RecordBatch], vocabulary: Vocabulary) -> Batches:
    chunks, text_offsets = zip(*(_split_into_chunks(batch["text"]) for batch in block))
    dict_array = pa.concat_arrays(chunks).dictionary_encode()
    encoded_chunks = _encode_chunks(dict_array.dictionary, vocabulary)
    batch_start = 0
    for batch, offsets in zip(block, text_offsets):
        ids, chunk_offsets = from_list_array(
            encoded_chunks.take(dict_array.indices.slice(batch_start, offsets[-1]))
        )
        batch_start += offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": to_list_array(ids, chunk_offsets[offsets]),
            }
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries, so the slow regex runs only once per distinct chunk.

    Splits occur before a space that follows visible ASCII or a two-byte character at or above U+00C0, since none of
    those characters is whitespace.
    """
    data, offsets = from_binary_array(texts)
    spaces = np.flatnonzero(data[2:] == SPACE) + 2
    prev, lead = data[spaces - 1], data[spaces - 2]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[
        spaces[((prev > SPACE) & (prev < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))]
    ] = is_split[offsets] = True
    chunk_offsets = np.flatnonzero(is_split)
    return to_binary_array(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


def _encode_chunks(chunks: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    longest_first = sorted(vocabulary.added_ids, key=len, reverse=True)
    added_token_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
    )
    pretokens = []
    chunk_offsets = [0]
    added_id_by_index = {}
    for chunk in chunks.cast(pa.string()).to_pylist():
        for part in added_token_pattern.split(chunk):
            if part in vocabulary.added_ids:
                # Insert a one-byte placeholder, which is replaced with the added token's id below.
                added_id_by_index[len(pretokens)] = vocabulary.added_ids[part]
                pretokens.append(" ")
            else:
                pretokens += _PRETOKENIZE_PATTERN.findall(part)
        chunk_offsets.append(len(pretokens))

    data, pretoken_offsets = from_binary_array(pa.array(pretokens, pa.string()))
    symbols = vocabulary.byte_ids[data]
    symbols[pretoken_offsets[list(added_id_by_index)]] = list(
        added_id_by_index.values()
    )
    merged = _PairIndex(symbols, pretoken_offsets, vocabulary).merge_all()
    return to_list_array(
        merged[merged != _NONE],
        lengths_to_offsets(merged != _NONE)[pretoken_offsets[chunk_offsets]],
    )


class _PairIndex:
    """Pre-tokens stored as doubly linked lists of symbols, with an index from merge rank to pair start positions.

    A merge writes to the left position and clears the right one. Stale index entries are dropped lazily when their
    rank is processed. Both ends of every pre-token link to a shared sentinel position that holds no symbol.
    """

    def __init__(
        self, symbols: np.ndarray, pretoken_offsets: np.ndarray, vocabulary: Vocabulary
    ):
        self.vocabulary = vocabulary
        self.symbols = np.append(symbols, np.int32(_NONE))
        positions = np.arange(len(self.symbols), dtype=np.int32)
        self.previous = positions - 1
        self.next = positions + 1
        self.previous[pretoken_offsets[:-1]] = self.next[pretoken_offsets[1:] - 1] = (
            self.next[-1]
        ) = len(symbols)
        # Positions are packed as bytes because indexing a block takes about a million small appends.
        self.occurrences: dict[int, bytearray] = defaultdict(bytearray)
        self.active: list[int] = []
        for batch in np.array_split(
            positions[:-1], len(symbols) // _INDEX_BATCH_SIZE + 1
        ):
            self._file(batch)

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the token id at each position, or -1 if merged into the previous token."""
        while self.active:
            rank = heapq.heappop(self.active)
            left, right, merged_id = self.vocabulary.merges[rank]
            positions = np.frombuffer(self.occurrences.pop(rank), np.int32)
            positions = positions[
                (self.symbols[positions] == left)
                & (self.symbols[self.next[positions]] == right)
            ]
            if len(positions):
                self._merge(
                    self._without_overlaps(positions) if left == right else positions,
                    merged_id,
                )
        return self.symbols[:-1]

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of identical symbols by keeping every other pair, starting from the left."""
        positions = np.sort(positions)
        _, lengths = find_runs(
            np.cumsum(self.previous[positions] != np.roll(positions, 1))
        )
        return positions[concat_ranges(0, lengths) % 2 == 0]

    def _merge(self, positions: np.ndarray, merged_id: int) -> None:
        right_positions = self.next[positions]
        following = self.next[right_positions]
        self.symbols[positions], self.symbols[right_positions] = merged_id, _NONE
        # The pair between two adjacent merges is indexed only once, as the right-hand pair of the first merge.
        preceding = self.previous[positions]
        preceding = preceding[self.symbols[preceding] != _NONE]
        self.next[positions], self.previous[following] = following, positions
        self._file(np.concatenate([preceding, positions]))

    def _file(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.ranks(
            self.symbols[positions], self.symbols[self.next[positions]]
        )
        order = np.argsort(ranks)[np.count_nonzero(ranks < 0) :]
        positions = memoryview(positions[order])
        ranks = ranks[order]
        starts, lengths = find_runs(ranks)
        for rank, start, length in zip(
            ranks[starts].tolist(), starts.tolist(), lengths.tolist()
        ):
            if rank not in self.occurrences:
                heapq.heappush(self.active, rank)
            self.occurrences[rank] += positions[start : start + length]
