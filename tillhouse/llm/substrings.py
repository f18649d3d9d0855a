"""Passage deduplication using content-defined chunking.

A rolling gear hash is computed over the UTF-8 bytes of each text, and chunk boundaries are placed at its
local maxima. Word starts take priority over other positions, so removals do not leave partial words.
Boundaries depend only on nearby bytes, so a passage is chunked the same way at any offset, and an insertion
affects only the surrounding chunks. Chunks are compared by a 64-bit digest that ignores ASCII case and
treats all ASCII whitespace characters as equal, so a passage still matches after its lines are rewrapped.
Only a contiguous run of duplicate chunks counts as a passage, which preserves common phrases.

Chunk text is never shuffled. Only digests are, plus each document once to join it to its duplicate digests.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    counts_to_parent_indices,
    concat_ranges,
    make_struct_array,
    text_udf,
    get_utf8_buffers,
    expand_struct,
)
from tillhouse.llm.hashing import build_translation_table, mix64, hash_spans
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.locations import unique_name

# The hash has 16 bits and shifts by one per byte, so it depends on the last 16 bytes.
_GEAR_BYTES = 16
GEAR = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_MAX_CHUNK_RADII = 16
_WHITESPACE_TRANSLATION = build_translation_table(string.whitespace)
_WORD_START = np.uint16(1 << 15)


def remove_repeated_passages(
    documents: DataFrame, radius: int = 16, min_bytes: int = 100
) -> DataFrame:
    """Remove duplicate passages from `text`, keeping the first occurrence by `doc_id` and position.

    Chunks are about `2 * radius` bytes long, and a passage is a run of duplicate chunks spanning at least
    `min_bytes`. The parts of a duplicate before its first and after its last chunk boundary are kept. Adds
    or overwrites `n_chunks`, `repeated_bytes` (bytes in duplicated passages, including the first
    occurrence), `removed_bytes`, and `removed_spans` (byte offsets, end exclusive).

    Null and empty texts are unchanged. Rows that share a `doc_id` are not deduplicated against each
    other. A row with a null `doc_id` is deduplicated only against itself.
    """
    chunks = documents.filter("doc_id IS NOT NULL").select(
        "doc_id",
        text_udf(lambda texts: _chunk_digest_lists(texts, radius), "array<long>")(
            F.col("text")
        ).alias("digests"),
    )
    chunks = chunks.select("doc_id", F.explode_outer("digests").alias("digest")).filter(
        "digest IS NOT NULL"
    )
    doc_id_ranges = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    digests_col = f"_{unique_name()}"
    duplicates = lookup_join(
        chunks, doc_id_ranges.filter("first < last"), "digest"
    ).groupBy("doc_id")
    duplicates = duplicates.agg(
        F.struct(
            F.collect_set(
                F.when(F.col("doc_id") == F.col("first"), F.col("digest"))
            ).alias("lent"),
            F.collect_set(
                F.when(F.col("doc_id") > F.col("first"), F.col("digest"))
            ).alias("borrowed"),
        ).alias(digests_col)
    )
    deduplicate_udf = text_udf(
        lambda texts, later_digests, earlier_digests: _remove_duplicate_chunks(
            texts, later_digests, earlier_digests, radius, min_bytes
        ),
        "text string, n_chunks long, repeated_bytes long, removed_bytes long, "
        "removed_spans array<struct<start: long, end: long>>",
    )
    result = deduplicate_udf(
        F.col("text"), F.col(digests_col).lent, F.col(digests_col).borrowed
    )
    result = result.withField("text", F.when(F.col("text").isNotNull(), result.text))
    return expand_struct(
        lookup_join(documents, duplicates, "doc_id", "left"), result
    ).drop(digests_col)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling `hash = (hash << 1) + GEAR[byte]` at every byte, vectorised by doubling the window."""
    hashes = GEAR.take(data)
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def find_chunk_boundaries(data: bytes, offsets: np.ndarray, radius: int) -> np.ndarray:
    """Return the chunk starts and final end offset for the texts at `offsets`, never splitting a UTF-8 character."""
    values = np.frombuffer(data, np.uint8)
    is_char_start = (values & 0xC0) != 0x80
    is_space = values == ord(" ")
    is_word_start = is_space[:-1] & ~is_space[1:]
    scores = (
        gear_hashes(values)[:-1] >> 1 | is_word_start * _WORD_START
    ) * is_char_start[1:]
    window_max = _running_maximum(np.pad(scores, radius), radius)
    is_peak = scores >= np.maximum(window_max[: len(scores)], window_max[radius + 1 :])
    cuts = np.flatnonzero(is_peak[1:] & (scores[1:] > scores[:-1])) + 2

    # Drop cut points near either end of a text, where the window would overlap an adjacent text.
    text_idx = np.searchsorted(offsets, cuts, "right") - 1
    cuts = cuts[
        (cuts >= offsets[text_idx] + _GEAR_BYTES + radius)
        & (cuts < offsets[text_idx + 1] - radius)
    ]
    bounds = _sorted_union(offsets, _thin_cut_points(cuts, radius))

    # A run of identical bytes has no peak, so split it at fixed intervals instead.
    max_chunk_bytes = _MAX_CHUNK_RADII * radius
    num_splits = (np.diff(bounds) - 1) // max_chunk_bytes
    forced_cuts = np.repeat(bounds[:-1], num_splits) + max_chunk_bytes * concat_ranges(
        np.ones_like(num_splits), num_splits
    )
    while not is_char_start[forced_cuts].all():
        forced_cuts -= ~is_char_start[forced_cuts]
    return _sorted_union(bounds, forced_cuts)


def _thin_cut_points(cuts: np.ndarray, radius: int) -> np.ndarray:
    """Downsample the tied peaks of a short repeating pattern, keeping evenly spaced cut points and the last one."""
    periods = np.diff(cuts, prepend=-radius)
    indices = np.arange(len(cuts))
    is_run_start = periods > radius
    index_in_run = indices - np.maximum.accumulate(indices * is_run_start)
    return cuts[
        (index_in_run % (radius // periods + 1) == 0) | np.roll(is_run_start, -1)
    ]


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    values = np.sort(np.concatenate([left, right]), kind="stable")
    return values[np.diff(values, prepend=-1) > 0]


def _running_maximum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.maximum(values[:-step], values[step:])
        current_width += step
    return values


class _Chunks:
    """Chunk boundaries and digests for a batch of texts, in input order."""

    def __init__(self, texts: pa.Array, radius: int):
        self.data, self.offsets = get_utf8_buffers(texts)
        normalised = self.data.translate(_WHITESPACE_TRANSLATION)
        self.bounds = find_chunk_boundaries(normalised, self.offsets, radius)
        self.digests = hash_spans(
            normalised, self.bounds[:-1], np.diff(self.bounds)
        ).view(np.int64)
        self.firsts = np.searchsorted(self.bounds, self.offsets)
        self.text = counts_to_parent_indices(np.diff(self.firsts))

    def passages(
        self, mask: np.ndarray, min_bytes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each run of chunks in `mask` spanning at least `min_bytes`."""
        run_continues = np.append(
            mask[1:] & mask[:-1] & (self.text[1:] == self.text[:-1]), False
        )[: len(mask)]
        first = np.flatnonzero(mask & ~np.roll(run_continues, 1))
        last = np.flatnonzero(mask & ~run_continues)
        long_enough = self.bounds[last + 1] - self.bounds[first] >= min_bytes
        return (
            self.text[first[long_enough]],
            self.bounds[first[long_enough]],
            self.bounds[last[long_enough] + 1],
        )


def _chunk_digest_lists(texts: pa.Array, radius: int) -> pa.Array:
    chunks = _Chunks(texts, radius)
    return pa.ListArray.from_arrays(chunks.firsts, chunks.digests)


def _remove_duplicate_chunks(
    texts: pa.Array,
    later_digests: pa.Array,
    earlier_digests: pa.Array,
    radius: int,
    min_bytes: int,
) -> pa.Array:
    """Re-chunk and deduplicate the texts, given the digests each shares with only later or any earlier documents."""
    chunks = _Chunks(texts, radius)
    keys, first_idx, inverse, counts = np.unique(
        _digest_text_keys(chunks.digests, chunks.text),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    in_later_doc, in_earlier_doc = (
        _in_digest_lists(keys, digests)[inverse]
        for digests in (later_digests, earlier_digests)
    )
    seen_before = in_earlier_doc | (first_idx[inverse] < np.arange(len(inverse)))
    repeated = chunks.passages(
        in_later_doc | in_earlier_doc | (counts[inverse] > 1), min_bytes
    )
    removed = text_idx, starts, ends = chunks.passages(seen_before, min_bytes)
    repeated_bytes, removed_bytes = (
        np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64)
        for text_idx, starts, ends in (repeated, removed)
    )

    output_offsets = chunks.offsets - np.concatenate([[0], np.cumsum(removed_bytes)])
    output_buffer = pa.py_buffer(
        b"".join(_slices_outside_spans(chunks.data, starts, ends))
    )
    spans = make_struct_array(
        start=starts - chunks.offsets[text_idx], end=ends - chunks.offsets[text_idx]
    )
    return make_struct_array(
        text=pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(output_offsets.astype(np.int32)), output_buffer
        ),
        n_chunks=np.diff(chunks.firsts),
        repeated_bytes=repeated_bytes,
        removed_bytes=removed_bytes,
        removed_spans=pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), spans
        ),
    )


def _digest_text_keys(digests: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Combine each digest and its text index into a composite key."""
    return digests ^ mix64(text_idx.astype(np.uint64)).view(np.int64)


def _in_digest_lists(keys: np.ndarray, digest_lists: pa.Array) -> np.ndarray:
    lengths = pc.fill_null(digest_lists.value_lengths(), 0).to_numpy()
    lookup_keys = _digest_text_keys(
        digest_lists.flatten().to_numpy(), counts_to_parent_indices(lengths)
    )
    return pc.is_in(keys, pa.array(lookup_keys)).to_numpy(zero_copy_only=False)


def _slices_outside_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    return (
        data[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    )
