"""Shared classifier training utilities: bounded labelled sampling, holdout folds and the Adam optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import readable
from tillhouse.operators.ranking import first_per_group
from tillhouse.storage.scratch import materialize


def in_fold(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the `doc_id` string, modulo `folds`, equals `fold`. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold,
        F.lit(False),
    )


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> pa.Table:
    """Sample untruncated texts with their 0/1 `label_cols`, up to `max_rows` rows and `max_bytes` of text in total.

    Documents are sampled in `doc_id` hash order, so the result does not depend on the cluster.
    Rows with a null id or label are dropped, ids are deduplicated, and conflicting labels
    resolve to 1. Null text is treated as empty.
    """
    order = [F.xxhash64("doc_id"), "doc_id"]
    valid_labels = (
        labels.select("doc_id", *label_cols)
        .dropna()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *(F.max(name).cast("int").alias(name) for name in label_cols)
    )
    texts = documents.select("doc_id", readable("text").alias("text"))
    examples = texts.join(
        F.broadcast(doc_labels.orderBy(*order).limit(max_rows)), "doc_id"
    )
    examples = materialize(
        first_per_group(
            examples.filter(F.octet_length("text") <= max_bytes), ["doc_id"], ["text"]
        )
    )

    # This unpartitioned window runs in a single task, but only over at most `max_rows` sizes.
    sizes = (
        examples.select("doc_id", F.octet_length("text").alias("size"))
        .orderBy(*order)
        .limit(max_rows)
    )
    in_budget = sizes.withColumn(
        "size", F.sum("size").over(Window.orderBy(*order))
    ).filter(F.col("size") <= max_bytes)
    return (
        examples.join(F.broadcast(in_budget), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )


def sample_texts(sample: pa.Table) -> pa.Array:
    """Return the sample's `text` column as a single Arrow array."""
    return sample["text"].cast(pa.string()).combine_chunks()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates parameter arrays in place."""

    def __init__(self, *parameters: np.ndarray):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
