"""Batch tokenization using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.batches import counts_to_offsets, release_memory, get_utf8_buffers
from tillhouse.llm.hashing import mix64

# A cache with these dimensions uses 100 MB for a vocabulary of 16-bit ids.
_SLOTS, _WORD_BYTES, _WORD_IDS = 1 << 21, 24, 12
_ID_LIST_TYPE = pa.list_(pa.uint32())
_TEXTS_PER_BATCH = 2048
_IDLE_TIMEOUT_SECONDS = 10
_SPACING_PROBE = " It's one\ttest,\n\nof  12 spaced wörds. "


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids by word. A slot collision evicts the previous entry."""

    def __init__(self, max_token_id: int, num_slots: int):
        self._words = np.zeros((num_slots, _WORD_BYTES // 8), np.uint64)
        self._ids = np.zeros((num_slots, _WORD_IDS), np.min_scalar_type(max_token_id))
        self._counts = np.zeros(num_slots, np.uint8)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of distinct words. Cache misses are encoded, then cached if they fit in a slot."""
        padded = pc.binary_slice(
            pc.ascii_rpad(words, _WORD_BYTES).cast(pa.binary()), 0, _WORD_BYTES
        )
        keys = np.frombuffer(get_utf8_buffers(padded)[0], np.uint64).reshape(
            len(words), self._words.shape[1]
        )
        hashes = reduce(lambda acc, part: mix64(acc ^ part), keys.T, np.uint64(0))
        slots = (hashes % np.uint64(len(self._words))).astype(int)
        fits_key = pc.binary_length(words).to_numpy() < _WORD_BYTES
        is_hit = fits_key & (self._words.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        cached = self._read(slots[hits])
        encoded = encode(words.take(misses))
        cacheable = np.flatnonzero(
            fits_key[misses] & (encoded.value_lengths().to_numpy() <= _WORD_IDS)
        )
        target_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        self._write(
            target_slots,
            keys[misses[cacheable[first_idx]]],
            encoded.take(cacheable[first_idx]),
        )
        positions = np.empty(len(words), int)
        positions[np.concatenate([hits, misses])] = np.arange(len(words))
        return pa.concat_arrays([cached, encoded]).take(positions)

    def _read(self, slots: np.ndarray) -> pa.ListArray:
        counts = self._counts[slots]
        ids = self._ids.take(slots, axis=0)[np.arange(_WORD_IDS) < counts[:, None]]
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts), ids.astype(np.uint32)
        )

    def _write(self, slots: np.ndarray, keys: np.ndarray, ids: pa.ListArray) -> None:
        counts = ids.value_lengths().to_numpy()
        rows = np.zeros((len(slots), _WORD_IDS), self._ids.dtype)
        rows[np.arange(_WORD_IDS) < counts[:, None]] = ids.flatten().to_numpy()
        self._words[slots], self._ids[slots], self._counts[slots] = keys, rows, counts


class Encoder:
    """Batch encoder that returns the same ids as the underlying tokenizer, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. In that case, token ids are
    cached per word, which is many times faster than encoding the full text. The cache holds two million
    words by default; lowering `remembered_words` reduces memory use without changing the output.
    """

    def __init__(self, definition: str, remembered_words: int | None = None):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _WordCache(
            max(self._tokenizer.get_vocab().values()), remembered_words or _SLOTS
        )
        text_ids, word_ids = (
            self._encode_each(pa.array(texts))
            for texts in ([_SPACING_PROBE], _SPACING_PROBE.split())
        )
        self.by_word = text_ids.flatten().equals(word_ids.flatten())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_word:
            ids = self._encode_each(texts)
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(
                np.int64
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._memory.ids_of(dict_encoded.dictionary, self._encode_each).take(
            dict_encoded.indices
        )
        word_offsets = counts_to_offsets(ids.value_lengths().to_numpy())
        return ids.flatten().to_numpy(), np.diff(
            word_offsets[counts_to_offsets(words.value_lengths().to_numpy())]
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded_batches = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = texts[start : start + _TEXTS_PER_BATCH].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(encoded_batches)


_cached_encoder = lru_cache(maxsize=1)(Encoder)
_eviction_timers: list[threading.Timer] = []


def _evict_encoder() -> None:
    _cached_encoder.cache_clear()
    release_memory()


@contextmanager
def shared_encoder(
    definition: str, remembered_words: int | None = None
) -> Iterator[Encoder]:
    """Yield the Python worker's shared encoder, so its word cache is reused across tasks.

    The worker outlives the job, so the encoder is evicted after an idle timeout.
    """
    while _eviction_timers:
        _eviction_timers.pop().cancel()
    try:
        yield _cached_encoder(definition, remembered_words)
    finally:
        timer = threading.Timer(_IDLE_TIMEOUT_SECONDS, _evict_encoder)
        timer.daemon = True
        timer.start()
        _eviction_timers.append(timer)
