"""Tests that vectorised word hashes map one-to-one to the tokens from regex tokenisation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.llm.batches import slice_by_bytes
from propensity.llm.words import PUNCTUATION_SPLIT_TABLE, hash_ngrams, hash_words
from tests.llm.corpus import EDGE_CASE_TEXTS, plain_words_of, split_words

TEXTS = st.lists(
    st.none() | st.text("aAb .\n\x00é😀", max_size=40) | st.text(), max_size=8
)


def _assert_one_hash_per_item(hashed, expected):
    assert hashed.sizes.tolist() == [len(row) for row in expected]
    items = [item for row in expected for item in row]
    hashes = hashed.values.tolist()
    assert len(set(zip(items, hashes))) == len(set(items)) == len(set(hashes))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(TEXTS, st.integers(1, 5))
def test_words_and_ngrams_match_regex_tokenisation(texts, n):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    words = [split_words(text) for text in texts]
    _assert_one_hash_per_item(hash_words(array), words)
    _assert_one_hash_per_item(
        hash_words(array, PUNCTUATION_SPLIT_TABLE), list(map(plain_words_of, texts))
    )

    ngrams = [[tuple(row[i : i + n]) for i in range(len(row) - n + 1)] for row in words]
    _assert_one_hash_per_item(hash_ngrams(hash_words(array), n), ngrams)
    expected_shingles = [
        row_ngrams or ([tuple(row)] if row else [])
        for row_ngrams, row in zip(ngrams, words)
    ]
    shingles = hash_ngrams(hash_words(array), n, keep_short=True)
    _assert_one_hash_per_item(shingles, expected_shingles)
    assert shingles.distinct().sizes.tolist() == [
        len(set(row)) for row in expected_shingles
    ]


def test_long_word_hashes_depend_on_every_position():
    base = "abcdefgh" + "ijklmnop" + "q" * 25
    variants = [base[:i] + "#" + base[i + 1 :] for i in range(len(base))]
    words = [
        base,
        base[:-1],
        base + "\x00",
        base[8:16] + base[:8] + base[16:],
        *variants,
    ]
    assert len(np.unique(hash_words(pa.array(words)).values)) == len(words)


def test_slice_by_bytes_keeps_texts_intact():
    slices = list(slice_by_bytes(pa.array(EDGE_CASE_TEXTS * 2), size=50_000))
    assert len(slices) > 2
    assert [
        text for batch in slices for text in batch.to_pylist()
    ] == EDGE_CASE_TEXTS * 2
    assert list(slice_by_bytes(pa.array([], pa.string()))) == []
