"""SimHash fingerprints of sliding word windows, and a search for all fingerprints within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.batches import counts_to_offsets, concat_ranges

MAX_WEIGHT = 8
# A window's votes for each bit must fit in a 16-bit accumulator, and each word adds up to 2 * MAX_WEIGHT.
MAX_WINDOW = (1 << 16) // (2 * MAX_WEIGHT) - 1
_WINDOWS_PER_BATCH = 4096
_NUM_BLOCKS = 4
_BLOCK_VALUES = np.arange(1 << 16, dtype=np.uint16)
_CANDIDATES_PER_BATCH = 1 << 20

# _VOTES[weight * 256 + byte] holds one vote per bit: MAX_WEIGHT + weight if it is set, else MAX_WEIGHT - weight.
_SIGNS = (
    2
    * np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(int)
    - 1
)
_VOTES = (
    (MAX_WEIGHT + np.arange(MAX_WEIGHT + 1)[:, None, None] * _SIGNS)
    .astype(np.uint16)
    .reshape(-1, 8)
)


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, sizes: list[int]
) -> dict[int, np.ndarray]:
    """Compute the 64-bit SimHash (Charikar, 2002) of every sliding word window, for each window size in `sizes`.

    Each bit is set by a weighted majority vote of the word hashes. Weights must not exceed
    MAX_WEIGHT. Votes are accumulated as prefix sums, so the cost per window is independent of its size.
    """
    fingerprints_by_size = {
        size: np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in sizes
    }
    for start in range(0, len(hashes), _WINDOWS_PER_BATCH):
        word_slice = slice(
            start, start + _WINDOWS_PER_BATCH + max(sizes, default=1) - 1
        )
        vote_idx = (
            hashes[word_slice].view(np.uint8).reshape(-1, 8)
            + 256 * weights[word_slice, None]
        )
        # Four sums are packed into each 64-bit word. Carries between them cancel out in the subtraction below.
        prefix_sums = np.zeros((len(vote_idx) + 1, 16), np.uint64)
        np.cumsum(
            _VOTES.take(vote_idx, axis=0).view(np.uint64).reshape(-1, 16),
            axis=0,
            out=prefix_sums[1:],
        )
        for size, fingerprints in fingerprints_by_size.items():
            count = min(_WINDOWS_PER_BATCH, len(prefix_sums) - size)
            if count > 0:
                votes = (
                    (prefix_sums[size : size + count] - prefix_sums[:count])
                    .view(np.uint16)
                    .reshape(-1)
                )
                bits = np.packbits(votes > MAX_WEIGHT * size, bitorder="little")
                fingerprints[start : start + count] = bits.view(np.uint64)
    return fingerprints_by_size


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over four blocks of 16 bits.

    Fingerprints within Hamming distance `radius` differ by at most `radius // 4` bits in at least one block.
    Each block's table indexes a fingerprint under all values within that distance, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = _BLOCK_VALUES[
            np.bitwise_count(_BLOCK_VALUES) <= radius // _NUM_BLOCKS
        ]
        self._tables = []
        for values in _blocks(fingerprints):
            neighbours = (values[:, None] ^ flip_masks).ravel()
            counts = np.bincount(neighbours, minlength=len(_BLOCK_VALUES))
            entries = (np.argsort(neighbours, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, counts_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query index, fingerprint index) pairs within the radius. Pairs are not deduplicated."""
        for values, (occupied, offsets, entries) in zip(_blocks(queries), self._tables):
            hits = np.flatnonzero(occupied.take(values))
            buckets = values[hits].astype(np.intp)
            starts = offsets[buckets]
            counts = offsets[buckets + 1] - starts
            splits = (
                np.flatnonzero(np.diff(np.cumsum(counts) // _CANDIDATES_PER_BATCH)) + 1
            )
            for batch, start, count in zip(
                *(np.split(column, splits) for column in (hits, starts, counts))
            ):
                query = np.repeat(batch, count)
                entry = entries[concat_ranges(start, count)]
                matches = np.flatnonzero(
                    np.bitwise_count(queries[query] ^ self._fingerprints[entry])
                    <= self._radius
                )
                yield query[matches], entry[matches]


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
