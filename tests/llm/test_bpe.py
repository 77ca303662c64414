"""Test BPE encoding and decoding against the ``tokenizers`` library as the reference implementation."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import unicodedata
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.oracle import assert_same_rows, collect_records
from tillflow.llm import bpe, queries


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )


def test_encode_matches_reference_and_round_trips(spark, vocabulary, library):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\u00a0\u2028\u3000'.-=0aeé日\U0001f600",
        "  ",
        "'s",
        "'ll",
        "the",
    ]
    fragments += ["<|endoftext|>", "<|"]
    assigned_chars = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if unicodedata.category(chr(codepoint)) not in ("Cs", "Cn")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(40_000, 0, "cc"),
        *(char * count for char in "a=. \n" for count in range(1, 70)),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)]
    texts += [
        "".join(f"a{char} {char}1" for char in assigned_chars[start::300])
        for start in range(300)
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]

    encoded = bpe.encode(
        with_clashing_columns(make_documents_df(spark, rows)), vocabulary, block_bytes=1
    )
    actual = collect_records(bpe.decode(encoded, vocabulary))
    text_by_id = dict(rows)
    assert len(actual) == len(rows) and "Exchange" not in get_executed_plan(encoded)
    for row in actual:
        text = text_by_id[row["doc_id"]] or ""
        assert (row["token_ids"], row["text"]) == (
            library.encode(text, add_special_tokens=False).ids,
            text,
        )


def test_decode_matches_reference_for_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(90, 260), 50_256, 60_000, 31_373], k=rng.randrange(7))
        for _ in range(500)
    ]
    tokens = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "token_ids array<int>"
    )
    for ids, text in bpe.decode(tokens, vocabulary).collect():
        non_negative_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert text == library.decode(non_negative_ids, skip_special_tokens=False)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_produces_no_tokens(spark, vocabulary, rows):
    decoded = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert decoded.collect() == [(doc_id, [], "") for doc_id, _ in rows]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary("word_bpe_49k.json")


def test_token_digests_query_matches_reference(spark, corpus_dir, library):
    expected = run_duckdb_query(
        corpus_dir, "SELECT doc_id, text, sha256(text) AS decoded_sha256 FROM documents"
    )
    for row in expected:
        ids = library.encode(row.pop("text"), add_special_tokens=False).ids
        row |= {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
        }
    assert_same_rows(
        collect_records(queries.token_digests(spark, corpus_dir)), expected
    )
