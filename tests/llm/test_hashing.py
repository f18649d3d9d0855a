"""Tests for the vectorised text helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.batches import iter_slice_bounds
from tillhouse.llm.hashing import (
    tokenize_without_punctuation,
    build_shingle_sets,
    tokenize_on_whitespace,
)

TEXTS = st.lists(st.text("aAbÉé\x00\x1c\xa0 \t\n\v", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower()) for text in texts
    ]
    tokenized = tokenize_on_whitespace(pa.array(["sliced off", *texts])[1:])
    assert tokenized.counts.tolist() == [len(text_words) for text_words in expected]
    pairs = set(zip(sum(expected, []), tokenized.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hashes_depend_on_every_byte_and_on_block_order():
    base = "a" * 8 + "b" * 8 + "c" * 8 + "d"
    variants = [
        base,
        base[:8] + base[16:24] + base[8:16] + "d",
        *(base[:i] + "z" + base[i + 1 :] for i in range(25)),
    ]
    assert len(
        set(tokenize_on_whitespace(pa.array(variants)).hashes().tolist())
    ) == len(variants)


def test_normalized_word_hashes_ignore_case_and_punctuation():
    actual, expected = (
        tokenize_without_punctuation(pa.array([text])).hashes()
        for text in ("Ça, VA?!", "ça va")
    )
    assert np.array_equal(actual, expected)


def test_shingles_do_not_cross_text_boundaries():
    shingle_sets = build_shingle_sets(
        pa.array(["a b c d e f", "", "a b", "b a", "x " * 9, "b c d e f"]), 5
    )
    assert [len(shingles) for shingles in shingle_sets] == [2, 0, 1, 1, 1, 1]
    assert shingle_sets[2] != shingle_sets[3] and shingle_sets[5][0] in shingle_sets[0]


def test_slices_cover_every_text_once():
    assert list(iter_slice_bounds(pa.array(["aaaa", "", "b" * 30, "c", "d"]), 10)) == [
        (0, 3),
        (3, 5),
    ]
    assert list(iter_slice_bounds(pa.array([], pa.string()))) == [(0, 0)]
