"""Document quality scoring with a byte-level convolutional network.

Each filter is convolved over the UTF-8 bytes of the whole document, followed by global max pooling.
A logistic output layer combines the pooled activations into one probability. Documents are processed
in chunks that overlap by the filter width minus one byte, so every window is evaluated exactly once,
and memory use does not depend on document length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import text_udf
from tillhouse.llm.training import Adam, labelled_sample, sample_texts, sigmoid

CHUNK_WINDOWS = 128
_CHUNKS_PER_BATCH = 24
# Neither byte occurs in UTF-8. _EDGE marks the start and end of a text; _FILLER pads its last chunk.
_EDGE, _FILLER = b"\xfe", b"\xff"
_MAX_POOL_MASK_VALUE = -1e4
_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class QualityNetwork:
    """Byte-level CNN. `filters[i, byte, f]` is the weight of `byte` at window position `i` in filter `f`."""

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is high quality."""
        chunks, counts = self._chunks(texts)
        return self._combined(
            np.maximum.reduceat(self._chunk_maxima(chunks), np.cumsum(counts) - counts)
        )

    def gradients(
        self, texts: Sequence[bytes], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the mean log loss gradients. Max pooling backpropagates only to each filter's argmax window."""
        width, _, filter_count = self.filters.shape
        positions = np.arange(width)
        filter_idx = np.arange(filter_count)[:, None]
        windows = self._strongest_windows(texts)
        pooled = self.filters[positions, windows, filter_idx].sum(axis=2)
        errors = (self._combined(pooled) - labels) / len(texts)
        filter_grads = np.zeros_like(self.filters)
        np.add.at(
            filter_grads,
            (positions, windows, filter_idx),
            np.outer(errors, self.weights)[:, :, None],
        )
        return filter_grads, errors @ pooled, errors.sum(keepdims=True)

    def _combined(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid((pooled * self.weights).sum(axis=1) + self.bias)

    def _chunks(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix of overlapping chunks, one per row, and the number of chunks per text."""
        overlap = len(self.filters) - 1
        size = CHUNK_WINDOWS + overlap
        padded = [_EDGE * overlap + text + _EDGE * overlap for text in texts]
        offsets = [range(0, len(text) - overlap, CHUNK_WINDOWS) for text in padded]
        chunks = [
            text[i : i + size].ljust(size, _FILLER)
            for text, starts in zip(padded, offsets)
            for i in starts
        ]
        return np.frombuffer(b"".join(chunks), np.uint8).reshape(-1, size), np.array(
            [len(starts) for starts in offsets]
        )

    def _masked_filters(self) -> np.ndarray:
        filters = self.filters.copy()
        filters[:, ord(_FILLER)] = _MAX_POOL_MASK_VALUE
        return filters

    def _chunk_maxima(self, chunks: np.ndarray) -> np.ndarray:
        """Return the maximum activation of each filter in each chunk."""
        filters, maxima = self._masked_filters(), []
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            columns = chunks[start : start + _CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            activations = filters[0].take(columns[:CHUNK_WINDOWS], axis=0)
            for position in range(1, len(filters)):
                activations += filters[position].take(
                    columns[position : position + CHUNK_WINDOWS], axis=0
                )
            maxima.append(activations.max(axis=0))
        return np.concatenate(maxima)

    def _strongest_windows(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the byte window with the highest activation for each text and filter."""
        chunks, counts = self._chunks(texts)
        maxima = self._chunk_maxima(chunks)
        filters = self._masked_filters()
        starts = np.cumsum(counts) - counts
        best = chunks[
            np.stack(
                [
                    start + maxima[start : start + n].argmax(axis=0)
                    for start, n in zip(starts, counts)
                ]
            )
        ]
        filter_idx = np.arange(filters.shape[2])[:, None]
        activations = sum(
            table[best[:, :, i : i + CHUNK_WINDOWS], filter_idx]
            for i, table in enumerate(filters)
        )
        return np.take_along_axis(
            best,
            activations.argmax(axis=2)[:, :, None] + np.arange(len(filters)),
            axis=2,
        )


def train_quality_network(
    documents: DataFrame,
    labels: DataFrame,
    filter_count: int = 32,
    width: int = 5,
    steps: int = 600,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
) -> QualityNetwork:
    """Train on `labels` (`doc_id`, `quality`), using at most `max_rows` untruncated texts and `max_bytes` in total.

    Training is deterministic across clusters. With no training examples, every text scores 0.5.
    """
    sample = labelled_sample(documents, labels, ["quality"], max_rows, max_bytes)
    return fit_network(
        _to_bytes(sample_texts(sample)),
        sample["quality"].to_numpy(),
        filter_count,
        width,
        steps,
    )


def fit_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    filter_count: int,
    width: int,
    steps: int,
) -> QualityNetwork:
    """Minimise the log loss over `steps` mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    filters = rng.normal(0, 0.05, (width, 256, filter_count)).astype(np.float32)
    network = QualityNetwork(filters, np.zeros(filter_count), np.zeros(1))
    if not texts:
        return network
    # Initialise half the filters to detect high-quality text and half to detect low-quality text.
    network.weights[:] = np.resize([0.1, -0.1], filter_count)
    optimiser = Adam(network.filters, network.weights, network.bias)
    for step, batch in zip(range(steps), _iter_minibatches(len(texts), rng)):
        learning_rate = _LEARNING_RATE * (1 - step / steps)
        optimiser.step(
            learning_rate,
            *network.gradients([texts[row] for row in batch], labels[batch]),
        )
        filters *= 1 - learning_rate * _WEIGHT_DECAY
    return network


def score_quality(documents: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add a quality `score` between 0 and 1, and a `predicted` label that is 1 when the score is at least 0.5.

    The score depends only on `text`, so duplicate rows and identical texts get the same score. Null
    text is scored as an empty string. Existing `score` and `predicted` columns are overwritten.
    """
    return documents.withColumn("score", _score(network)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_low_quality(
    documents: DataFrame, network: QualityNetwork, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose `score_quality` score is at least `min_score`, leaving the schema unchanged."""
    return documents.filter(_score(network) >= min_score)


def _score(network: QualityNetwork) -> Column:
    return text_udf(
        lambda texts: pa.array(network.probabilities(_to_bytes(texts))), "double"
    )(F.col("text"))


def _to_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def _iter_minibatches(
    num_samples: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while True:
        yield from np.array_split(
            rng.permutation(num_samples), -(-num_samples // _BATCH_SIZE)
        )
