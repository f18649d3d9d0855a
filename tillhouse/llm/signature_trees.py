"""Set similarity join over a few thousand sets, using signature trees.

Each leaf stores one set as a token bitmap. An internal node stores the OR of its children's bitmaps and
their minimum and maximum set sizes. The overlap of two nodes' bitmaps is an upper bound on the overlap of
any two sets below them, so a dual-tree traversal prunes node pairs that cannot reach the similarity
threshold. Each token shared by both sides gets a dedicated bit, which makes the bound exact at the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import counts_to_parent_indices

_FANOUT = 4
_WORDS_PER_BATCH = 1 << 17


class _TreeLevel(NamedTuple):
    """The nodes at one tree level. The children of node `n` start at index `n * _FANOUT` in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _TreeLevel:
        child_offsets = np.arange(0, len(self.bitmaps), _FANOUT)
        return _TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


def find_similar_pairs(
    tokens: pa.ListArray,
    sizes: np.ndarray,
    threshold: Fraction,
    split: int | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs `a < b` for all sets with a Jaccard similarity of at least `threshold`.

    `tokens` may omit tokens unique to one set; `sizes` holds the full set sizes. If `split` is given, rows
    before that index are compared with the remaining rows; otherwise this is a self-join. Pruning is most
    effective when similar sets are adjacent.
    """
    bitmaps = _build_bitmaps(tokens, split)
    sides = (
        (slice(None), slice(None))
        if split is None
        else (slice(split), slice(split, None))
    )
    levels = [
        tuple(_TreeLevel(bitmaps[side], sizes[side], sizes[side]) for side in sides)
    ]
    while any(len(level.bitmaps) > 1 for level in levels[-1]):
        levels.append(tuple(level.parents() for level in levels[-1]))

    batch_size = max(1, _WORDS_PER_BATCH // bitmaps.shape[1])
    left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        left, right = levels[height]
        is_valid = (a < len(left.bitmaps)) & (b < len(right.bitmaps))
        if split is None:
            is_valid &= a <= b if height else a < b
        a, b = a[is_valid], b[is_valid]
        is_candidate = _may_reach(left, a, right, b, threshold)
        a, b = a[is_candidate], b[is_candidate]
        if height == 0:
            yield a, b + (split or 0)
            continue
        a = (a[:, None] * _FANOUT + left_child).ravel()
        b = (b[:, None] * _FANOUT + right_child).ravel()
        for start in range(0, len(a), batch_size):
            stack.append(
                (
                    height - 1,
                    a[start : start + batch_size],
                    b[start : start + batch_size],
                )
            )


def _may_reach(
    left: _TreeLevel,
    a: np.ndarray,
    right: _TreeLevel,
    b: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of the node pairs whose upper bound on Jaccard similarity is at least `threshold`."""
    overlap = np.bitwise_count(
        left.bitmaps.take(a, axis=0) & right.bitmaps.take(b, axis=0)
    ).sum(axis=1, dtype=np.int64)
    overlap = np.minimum(overlap, np.minimum(left.largest[a], right.largest[b]))
    union = (
        np.maximum(left.smallest[a], overlap)
        + np.maximum(right.smallest[b], overlap)
        - overlap
    )
    return overlap * threshold.denominator >= union * threshold.numerator


def _build_bitmaps(tokens: pa.ListArray, split: int | None) -> np.ndarray:
    """Build one row of 64-bit words per set, with a bit for each token that could appear in an intersection."""
    row_idx = counts_to_parent_indices(tokens.value_lengths().to_numpy())
    token_ids = tokens.flatten().dictionary_encode().indices.to_numpy()
    token_counts = np.bincount(token_ids)
    if split is None:
        is_shared = token_counts > 1
    else:
        left_counts = np.bincount(
            token_ids[row_idx < split], minlength=len(token_counts)
        )
        is_shared = (left_counts > 0) & (left_counts < token_counts)
    shared_mask = is_shared[token_ids]
    bit_idx = (np.cumsum(is_shared) - 1)[token_ids[shared_mask]]
    bitmaps = np.zeros((len(tokens), is_shared.sum() // 64 + 1), np.uint64)
    word_idx = row_idx[shared_mask] * bitmaps.shape[1] + bit_idx // 64
    np.add.at(
        bitmaps.reshape(-1), word_idx, np.uint64(1) << (bit_idx % 64).astype(np.uint64)
    )
    return bitmaps
