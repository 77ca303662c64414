"""Tests for the vectorized text kernels against a pure Python reference."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillflow.llm.words import Words, split_terms, split_words


def to_word_lists(words: Words) -> list[list[str]]:
    flat_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [
        flat_words[start:end] for start, end in zip(words.bounds[:-1], words.bounds[1:])
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00é \t\n\x0b\x1c\u00a0\U0001f600", max_size=60), max_size=6)
)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = split_words(pa.array(["sliced away", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert to_word_lists(words) == expected

    flat_words = [word for word_list in expected for word in word_list]
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))
    assert words.single_spaced()[0].tobytes().decode() == "".join(
        f"{word} " for word in flat_words
    )


def test_long_word_hashes_depend_on_chunk_order():
    first, second, third = "a" * 8, "b" * 8, "c" * 8
    texts = [
        first + second + third,
        first + third + second,
        second + first + third,
        first + second + third + "\x00",
    ]
    assert len(set(split_words(pa.array(texts)).hashes())) == 4


def test_split_terms_lowercases_and_strips_punctuation():
    texts = pa.array(["«Élan», don’t—STOP! x2", "", "日本語。テスト"])
    assert to_word_lists(split_terms(texts)) == [
        ["élan", "don", "t", "stop", "x2"],
        [],
        ["日本語", "テスト"],
    ]
