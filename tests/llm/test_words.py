"""Tests for vectorized tokenization, hashing and winnowing against pure Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from havenmart.llm.words import (
    CASE_FOLD_TABLE,
    VERBATIM_TABLE,
    TokenizedTexts,
    range_hashes,
    slice_by_bytes,
    window_minima,
)

TEXTS = st.lists(
    st.none() | st.text("aAbZ09é😀\x00\x85\xa0 \t\n_-", max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_match_regex_and_hash_without_collisions(texts):
    for translation_table, pattern, normalize in [
        (VERBATIM_TABLE, rb"[^\x20\x09-\x0D]+", bytes),
        (CASE_FOLD_TABLE, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", bytes.lower),
    ]:
        expected = [
            re.findall(pattern, normalize((text or "").encode())) for text in texts
        ]
        tokenized = TokenizedTexts.of(
            pa.array(["skipped", *texts], pa.string())[1:], translation_table
        )
        tokens = [
            tokenized.data[start:end]
            for start, end in zip(tokenized.starts, tokenized.ends)
        ]
        assert [
            tokens[a:b] for a, b in zip(tokenized.bounds, tokenized.bounds[1:])
        ] == expected
        hashes = tokenized.hashes().tolist()
        assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_hash_depends_on_every_byte_of_long_word():
    variants = [f"{'x' * pos}y{'x' * (40 - pos)}" for pos in range(41)]
    assert len(
        set(TokenizedTexts.of(pa.array(variants), VERBATIM_TABLE).hashes())
    ) == len(variants)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 12))
def test_window_minima_break_ties_by_rightmost_position(values, window):
    spans = [range(start, start + window) for start in range(len(values) - window + 1)]
    expected = [min(span, key=lambda pos: (values[pos], -pos)) for span in spans]
    assert window_minima(np.array(values, np.uint64) << 40, window).tolist() == expected


def test_range_hash_is_independent_of_offset():
    hashes = TokenizedTexts.of(
        pa.array(["a b c x a b c b a c"]), VERBATIM_TABLE
    ).hashes()
    first, repeated, swapped = range_hashes(
        hashes, np.array([0, 4, 7]), np.array([3, 7, 10])
    )
    assert first == repeated != swapped


def test_slices_cover_all_texts_in_order():
    texts = pa.array(["x" * 5000, None, "", "y" * 300] * 5)
    slices = list(slice_by_bytes(texts, 1000))
    assert (
        len(slices) > 1
        and pa.concat_arrays([texts[text_slice] for text_slice in slices]) == texts
    )
