"""Pack documents into training sequences using best-fit decreasing bin packing.

Following Ding et al., "Fewer Truncations Improve Language Modeling" (2024), only documents longer than
a sequence are split, into full-length chunks and a remainder. Chunks are then placed longest first,
each in the open sequence with the smallest remaining capacity that fits it.

Chunks are hash-partitioned into shards of a few thousand, which are packed independently. Each shard
leaves about one sequence partially filled, so padding does not grow with cluster size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.batches import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    readable,
    iter_slice_bounds,
)
from tillhouse.llm.tokens import shared_encoder
from tillhouse.shipping import ship_library
from tillhouse.storage.scratch import materialize

SEQUENCE_TOKENS = 2048
_SLICE_BYTES = 2 << 20


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    remembered_words: int | None = None,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the token ids into chunks of `capacity` plus a remainder.

    Returns one row per chunk: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, and
    `ids` as little-endian uint32 values. A null or empty text yields only `end_id`. Every row is treated
    as a document, including duplicates and rows with a null id. Other columns are ignored.
    `remembered_words` sets the cache size of each worker's `Encoder`.
    """
    ship_library(documents.sparkSession)
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with shared_encoder(broadcast_tokenizer.value, remembered_words) as encoder:
            for batch in batches:
                texts = batch["text"].cast(pa.string())
                for start, end in iter_slice_bounds(texts, _SLICE_BYTES):
                    token_ids, token_counts = encoder.encode(texts[start:end])
                    ids_with_eos = np.insert(token_ids, np.cumsum(token_counts), end_id)
                    yield _build_chunk_batch(
                        batch["doc_id"][start:end],
                        ids_with_eos,
                        token_counts + 1,
                        capacity,
                    )
                    # Otherwise Arrow's pool retains freed memory, reaching a few hundred MB after several batches.
                    pa.default_memory_pool().release_unused()

    documents = documents.select(
        F.col("doc_id").cast("long"), readable("text").alias("text")
    )
    return documents.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 8192
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, keeping its other columns.

    Each `length` must be between 1 and `capacity`. Sequences are filled contiguously from offset 0,
    and their ids are not consecutive. Ties on length are broken by `doc_id` and `start`,
    so the result is the same on any cluster.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    num_shards = chunks.count() // shard_pieces + 1
    row_hash = F.xxhash64(
        *(chunks[position] for position in range(len(chunks.columns)))
    )
    # Until a chunk is packed, `sequence_id` holds its shard's base id and acts as the partition key.
    sharded = chunks.withColumn(
        "sequence_id", F.shiftleft(F.pmod(row_hash, F.lit(num_shards)), 32)
    )
    ordered = sharded.repartition("sequence_id")
    ordered = ordered.sortWithinPartitions(
        "sequence_id", F.desc("length"), "doc_id", "start", row_hash
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for base_id, length in zip(
                batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
            ):
                if base_id != current_shard:
                    current_shard = base_id
                    packer = BestFitPacker(capacity)
                sequence_index, offset = packer.place(length)
                sequence_ids.append(base_id + sequence_index)
                offsets.append(offset)
            packed = batch.drop_columns("sequence_id").append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield packed.append_column("offset", pa.array(offsets, pa.int64()))

    ship_library(chunks.sparkSession)
    return ordered.mapInArrow(
        pack_partition, StructType(list(ordered.schema)).add("offset", "long")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, the concatenated `ids`, `padding`, and the chunk `offsets`.

    A sequence is padded to `capacity` with `pad_id`, unless its length is a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        chunks.alias("pieces"), F.sum("length").alias("length")
    )
    padding = F.when(F.bit_count("length") == 1, 0).otherwise(
        capacity - F.col("length")
    )
    pad_bytes = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), padding.cast("int"))
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk.ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(token_ids, pad_bytes).alias("ids"),
        padding.alias("padding"),
        F.col("pieces.offset").alias("offsets"),
    )


class BestFitPacker:
    """Best-fit bin packer that buckets open sequences by remaining capacity, indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fitting sequence, or a new one if none fits. Return the sequence index and offset."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self._capacity}"
            )
        if self._greatest[1] >= length:
            remaining = self._tightest(length)
            sequence_index = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self._capacity
            sequence_index = self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_index)
            self._refresh(remaining - length)
        return sequence_index, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        return node - self._first_leaf

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        value = remaining if self._with_room[remaining] else 0
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            node, value = node // 2, max(value, self._greatest[node ^ 1])


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunks_per_doc = -(-token_counts // capacity)
    doc_indices = counts_to_parent_indices(chunks_per_doc)
    starts = capacity * concat_ranges(np.zeros_like(chunks_per_doc), chunks_per_doc)
    lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
    byte_offsets = (4 * counts_to_offsets(lengths)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
