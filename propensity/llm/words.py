"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts.

Texts are tokenized as UTF-8 bytes, and the only normalization is lower-casing A-Z. Distinct words
or n-grams collide with probability 2**-64, which the operators treat as negligible.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from propensity.llm.arrays import GOLDEN_GAMMA, RaggedArray, concat_ranges, mix64

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def make_split_table(separators: str) -> bytes:
    """Build a byte translation table that maps ASCII `separators` to spaces and lower-cases A-Z."""
    return bytes(
        _SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


WHITESPACE_SPLIT_TABLE = make_split_table(string.whitespace)
PUNCTUATION_SPLIT_TABLE = make_split_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


def text_bytes(texts: pa.Array, translation: bytes) -> RaggedArray:
    """Return the translated UTF-8 bytes of each text, treating null as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    content = data[offsets[0] : offsets[-1]].to_pybytes().translate(translation)
    return RaggedArray(np.frombuffer(content, np.uint8), offsets - offsets[0])


def hash_words(
    texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE
) -> RaggedArray:
    """Return the hashes of each text's words, in order."""
    content = text_bytes(texts, split_table)
    # Insert a space before each text, and eight after the last to keep 8-byte reads in bounds.
    pad_positions = np.concatenate([content.offsets, np.full(7, content.offsets[-1])])
    padded = np.insert(content.values, pad_positions, _SPACE)
    in_word = padded != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = content.offsets + np.arange(content.n_rows + 1)
    return RaggedArray(
        _hash_slices(padded, starts, lengths), np.searchsorted(starts, text_starts)
    )


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash slices of `data` in 8-byte blocks; most words fit in a single block."""
    block_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        block = block_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(block + remaining.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        slice_ids,
        hash_blocks(starts[slice_ids] + offsets, lengths[slice_ids] - offsets),
    )
    return hashes


def hash_ngrams(words: RaggedArray, n: int, keep_short: bool = False) -> RaggedArray:
    """Return the hashes of each text's word n-grams, in order.

    A text with fewer than `n` words yields none. With `keep_short`, it yields a single hash of all
    its words instead, provided it has at least one.
    """
    n_words, sizes = len(words.values), words.sizes
    words_remaining = np.repeat(words.offsets[1:], sizes) - np.arange(n_words)
    hashes = words.values.copy()
    for step in range(1, min(n, n_words)):
        extended = mix64(hashes[:-step]) + words.values[step:]
        np.copyto(hashes[:-step], extended, where=words_remaining[:-step] > step)
    valid_mask = words_remaining >= n
    if keep_short:
        valid_mask[words.offsets[:-1][sizes > 0]] = True
    return RaggedArray(hashes, words.offsets).where(valid_mask)
