"""Tests for tokenization, batch slicing and word encoding."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidebook.llm.batches import iter_slices
from tidebook.llm.tokens import split_on_whitespace, split_words
from tidebook.llm.word_codes import WordCodebook, pack, unpack


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x1c\xa0\0😀")))
def test_split_on_whitespace_matches_regex(texts):
    tokens = split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        (n, word)
        for n, text in enumerate(texts)
        for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ]
    assert (
        list(zip(tokens.owners(), tokens.values.to_pylist(), strict=True)) == expected
    )


def test_split_words_separates_words_from_symbols_in_non_ascii_text():
    texts = pa.array(["“Größe”—42%😀ok", "«да»"])
    assert split_words(texts).values.to_pylist() == ["Größe", "42", "ok", "да"]
    assert split_words(texts[:1], keep_symbols=True).values.to_pylist() == [
        "“",
        "Größe",
        "”—",
        "42",
        "%😀",
        "ok",
    ]


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 4, None, "b" * 100, "c", "d"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in iter_slices(texts, 10)
    ] == [(0, 2), (2, 5)]
    assert not list(iter_slices(texts[:0]))


def test_word_codes_are_unique_and_round_trip_through_packing():
    vocabulary = [f"w{n}" for n in range(6000)]
    codes = WordCodebook.of(pa.array(vocabulary)).encode(
        pa.array([*vocabulary, "rare", "é\0", "\0"])
    )
    assert len(set(codes.to_pylist())) == len(codes)
    assert [len(codes[n].as_py()) for n in (0, 100, 5999, 6000)] == [1, 2, 3, 5]
    assert unpack(pack(codes, np.array([1, 0, 6002]))) == codes
