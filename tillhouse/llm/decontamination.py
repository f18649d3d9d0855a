"""Detecting benchmark contamination in documents with sliding-window SimHash.

Windows sized to the benchmark items slide over each document word by word. A window whose SimHash is within
a Hamming radius of an item's is a candidate, which is then verified exactly. Similarity is the weighted
fraction of the item's distinct shingles found in an item-length window at that position. A word's weight is
its byte length, capped at eight, which downweights short, common words. A shingle's is the sum over its words.

Window sizes are rounded down to a geometric series with 25% steps, so a benchmark needs only a few sizes.
Each item is indexed by all its windows at the two largest sizes that fit. An exact copy of the item, or of a
contiguous 80% of it, is therefore always a candidate; the radius catches near-duplicates with changed words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import counts_to_offsets, counts_to_parent_indices, text_udf
from tillhouse.llm.hashing import (
    WordSpans,
    tokenize_without_punctuation,
    distinct,
    hash_shingles,
)
from tillhouse.llm.simhash import MAX_WEIGHT, HammingIndex, window_fingerprints
from tillhouse.operators.ranking import with_running_totals
from tillhouse.storage.locations import unique_name
from tillhouse.storage.scratch import materialize

# Above this size, common words dominate and all windows in a language get similar fingerprints. A longer
# item is indexed by all its windows up to this size, but still verified in full.
_MAX_WINDOW_WORDS = 128
_MATCH_TYPE = pa.struct(
    [("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]
)
_MATCHES_SCHEMA = "array<struct<item_id: long, similarity: double, first_word: long>>"


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    block_bytes: int = 2 << 20,
    column: str = "matches",
) -> DataFrame:
    """Add `column`, an array of the `benchmark` items (`item_id`, `text`) found in each document's `text`.

    Each match has the `item_id`, its best `similarity`, which is at least `threshold`, and `first_word`, the
    word offset of the earliest window with that similarity. Case and ASCII punctuation are ignored.

    Null and empty texts have no matches. Rows are searched independently, including duplicates. Items
    with a null text or fewer than `shingle_words` words never match; duplicate items count once. An existing
    column of the same name is replaced. The benchmark is broadcast in blocks of about `block_bytes`, and
    each block takes one pass over the documents.
    """
    documents = documents.withColumn(column, F.array().cast(_MATCHES_SCHEMA))
    for block_idx, items in enumerate(_iter_item_blocks(benchmark, block_bytes)):
        documents = materialize(documents) if block_idx else documents
        block_matches = _search_index(
            documents, BenchmarkIndex(items, threshold, shingle_words, radius)
        )
        documents = documents.withColumn(column, F.concat(column, block_matches))
    return documents


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents in which `find_benchmark_items` finds a match, preserving the input schema."""
    column = f"_{unique_name()}"
    return (
        find_benchmark_items(documents, benchmark, column=column, **options)
        .filter(F.size(column) == 0)
        .drop(column)
    )


def select_window_sizes(word_count: int, shingle_words: int) -> list[int]:
    """Return the two largest window sizes in the geometric series that fit an item of `word_count` words."""
    sizes, size = [], shingle_words
    while size <= min(word_count, _MAX_WINDOW_WORDS):
        sizes.append(size)
        size += -(-size // 4)
    return sizes[-2:]


class BenchmarkIndex:
    """An index of the window fingerprints and weighted shingles of a block of benchmark items."""

    def __init__(
        self, items: pa.Table, threshold: float, shingle_words: int, radius: int
    ):
        self._threshold = threshold
        self._shingle_words = shingle_words
        self._item_ids = items["item_id"].to_pylist()
        words = tokenize_without_punctuation(
            items["text"].cast(pa.string()).combine_chunks()
        )
        self._lengths = words.counts.tolist()
        self._shingles = []
        windows_by_size = defaultdict(list)
        for item_idx, (hashes, weights) in enumerate(_iter_hashes_and_weights(words)):
            shingles, first_indices = np.unique(
                hash_shingles(hashes, shingle_words), return_index=True
            )
            prefix_sums = counts_to_offsets(weights)
            self._shingles.append(
                (
                    shingles,
                    prefix_sums[first_indices + shingle_words]
                    - prefix_sums[first_indices],
                )
            )
            for size, all_fingerprints in window_fingerprints(
                hashes, weights, select_window_sizes(len(hashes), shingle_words)
            ).items():
                fingerprints, offsets = np.unique(all_fingerprints, return_index=True)
                windows_by_size[size].append(
                    (fingerprints, np.full(len(offsets), item_idx), offsets)
                )
        self._windows = {}
        for size, parts in windows_by_size.items():
            fingerprints, item_idx, window_offsets = map(np.concatenate, zip(*parts))
            self._windows[size] = (
                HammingIndex(fingerprints, radius),
                item_idx,
                window_offsets,
            )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of matching benchmark items for each text."""
        words = tokenize_without_punctuation(texts)
        hashes = words.hashes()
        text_offsets = counts_to_offsets(words.counts).tolist()
        shingles = hash_shingles(hashes, self._shingle_words)
        best_matches = [{} for _ in range(len(texts))]
        for text_idx, item_idx, candidate_start in self._candidates(words, hashes):
            start = max(candidate_start, text_offsets[text_idx])
            end = min(
                candidate_start + self._lengths[item_idx], text_offsets[text_idx + 1]
            )
            similarity = self._similarity(
                item_idx, shingles[start : end - self._shingle_words + 1]
            )
            if (
                similarity >= self._threshold
                and similarity > best_matches[text_idx].get(item_idx, (None, 0))[1]
            ):
                best_matches[text_idx][item_idx] = (
                    self._item_ids[item_idx],
                    similarity,
                    start - text_offsets[text_idx],
                )
        return pa.array(
            [list(text_matches.values()) for text_matches in best_matches],
            pa.list_(_MATCH_TYPE),
        )

    def _candidates(
        self, words: WordSpans, hashes: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return (text index, item index, implied start word) for each window within an item's Hamming radius."""
        text_indices = counts_to_parent_indices(words.counts)
        candidates = set()
        for size, fingerprints in window_fingerprints(
            hashes, _compute_word_weights(words), list(self._windows)
        ).items():
            index, item_indices, window_offsets = self._windows[size]
            for starts, entries in index.search(fingerprints):
                in_same_text = text_indices[starts] == text_indices[starts + size - 1]
                starts = starts[in_same_text]
                entries = entries[in_same_text]
                candidates.update(
                    zip(
                        text_indices[starts].tolist(),
                        item_indices[entries].tolist(),
                        (starts - window_offsets[entries]).tolist(),
                    )
                )
        return sorted(candidates)

    def _similarity(self, item_idx: int, window: np.ndarray) -> float:
        shingles, weights = self._shingles[item_idx]
        positions = np.minimum(shingles.searchsorted(window), len(shingles) - 1)
        return float(
            weights[distinct(positions[shingles[positions] == window])].sum()
            / weights.sum()
        )


def _compute_word_weights(words: WordSpans) -> np.ndarray:
    return np.minimum(words.lengths, MAX_WEIGHT)


def _iter_hashes_and_weights(
    words: WordSpans,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    boundaries = np.cumsum(words.counts)
    return zip(
        np.split(words.hashes(), boundaries)[:-1],
        np.split(_compute_word_weights(words), boundaries),
    )


def _search_index(documents: DataFrame, index: BenchmarkIndex) -> Column:
    broadcast_index = documents.sparkSession.sparkContext.broadcast(index)
    return text_udf(
        lambda texts: broadcast_index.value.matches(texts), _MATCHES_SCHEMA
    )(F.col("text"))


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in `item_id` order, in blocks that exceed `block_bytes` by at most one item."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter("text != ''")
        .distinct()
    )
    items = with_running_totals(
        items.withColumn("size", F.octet_length("text")),
        [],
        ["item_id", "text"],
        sums=["size"],
    )
    block = f"(size_running - size) div {block_bytes} AS block"
    items = materialize(items.selectExpr("item_id", "text", "position", block))
    for (block,) in items.select("block").distinct().orderBy("block").collect():
        yield items.filter(F.col("block") == block).toArrow().sort_by("position")
