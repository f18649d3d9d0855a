"""Helpers for running vectorised Arrow UDFs over a text column in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import cap_size_settings
from tillhouse.shipping import ship_library
from tillhouse.storage.locations import unique_name

# Small enough that a slice's intermediate arrays roughly fit in the CPU cache.
SLICE_BYTES = 1 << 19
BATCH_BYTES = 4 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at about `BATCH_BYTES` for the rest of the session. Results are unaffected.

    The default allows up to 64 MB per batch, and both the JVM and the Python worker hold off-heap copies.
    """
    spark.conf.set(
        ARROW_BATCH_BYTES_KEY,
        cap_size_settings(spark, {ARROW_BATCH_BYTES_KEY: BATCH_BYTES})[
            ARROW_BATCH_BYTES_KEY
        ],
    )


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and the C allocator would otherwise hold it until the worker exits."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `func(texts, *extra_cols)` on slices of whole texts sanitized by `readable`."""

    def process_batch(texts, *extra_cols):
        texts = texts.cast(pa.string())
        slice_bounds = iter_slice_bounds(texts, slice_bytes)
        results = [
            func(*(column[start:end] for column in (texts, *extra_cols)))
            for start, end in slice_bounds
        ]
        release_memory()
        return pa.concat_arrays(results)

    ship_library(SparkSession.active())
    udf = F.arrow_udf(process_batch, return_type)
    return lambda text, *extra_cols: udf(readable(text), *extra_cols)


def readable(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so a malformed row cannot fail the job."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about `slice_bytes` each. Texts are never split, so a slice may exceed that by one text."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    return zip(boundaries, boundaries[1:])


def get_utf8_buffers(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and `len(texts) + 1` boundary offsets of a string array with no nulls."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every `i`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Given run lengths, return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def make_struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any column of the same name."""
    temp_col = f"_{unique_name()}"
    df = df.withColumn(temp_col, struct)
    fields: StructType = df.schema[temp_col].dataType
    return df.withColumns({name: F.col(temp_col)[name] for name in fields.names}).drop(
        temp_col
    )
