"""Vectorised 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import counts_to_offsets, concat_ranges, get_utf8_buffers

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPACE = ord(" ")


def build_translation_table(separators: str) -> bytes:
    """Build a `bytes.translate` table that lower-cases A-Z and maps ASCII `separators` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


_WHITESPACE = build_translation_table(string.whitespace)
_WHITESPACE_AND_PUNCTUATION = build_translation_table(
    string.whitespace + string.punctuation
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span of `data` in eight-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_RATIO
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        block_counts = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
        block_lengths = np.minimum(
            np.repeat(lengths[long_spans], block_counts) - block_offsets, 8
        )
        blocks = (
            uint64_view[np.repeat(starts[long_spans], block_counts) + block_offsets]
            & _LOW_BYTE_MASKS[block_lengths]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(blocks) + block_offsets.astype(np.uint64)),
            counts_to_offsets(block_counts)[:-1],
        )
    return mix64(hashes)


class WordSpans(NamedTuple):
    """Word spans in the normalised bytes of a batch of texts. `counts` holds the number of words per text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def tokenize_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lower-case A-Z and split on ASCII whitespace."""
    return _split(texts, _WHITESPACE)


def tokenize_without_punctuation(texts: pa.Array) -> WordSpans:
    """Apply Unicode lower-casing and split on ASCII whitespace and punctuation."""
    return _split(pc.utf8_lower(texts), _WHITESPACE_AND_PUNCTUATION)


def _split(texts: pa.Array, translation_table: bytes) -> WordSpans:
    data, offsets = get_utf8_buffers(pc.binary_join_element_wise("", texts, "", " "))
    data = data.translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    return WordSpans(
        data,
        starts,
        boundaries[1::2] - starts,
        np.diff(np.searchsorted(starts, offsets)),
    )


def hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of `size` consecutive word hashes."""
    num_shingles = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, size):
        hashes *= _GOLDEN_RATIO
        hashes += word_hashes[offset : offset + num_shingles]
    return mix64(hashes)


def build_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of `size` whitespace-delimited words.

    A text with fewer than `size` words yields one shingle, and a text with no words yields an empty set.
    """
    words = tokenize_on_whitespace(texts)
    word_hashes = words.hashes()
    shingles = hash_shingles(word_hashes, size)
    shingle_sets = []
    for start, count in zip(
        counts_to_offsets(words.counts).tolist(), words.counts.tolist()
    ):
        if count >= size:
            shingle_sets.append(distinct(shingles[start : start + count - size + 1]))
        else:
            shingle_sets.append(
                hash_shingles(word_hashes[start : start + count], max(count, 1))
            )
    return shingle_sets


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
