"""Run a streaming query over all available data and then stop, for scheduled incremental updates."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillhouse.storage.locations import Location

# PySpark connects `foreachBatch` to the JVM on first use, and that step is not thread-safe.
_CONNECTION_LOCK = threading.Lock()


def process_available_batches(
    stream: DataFrame,
    checkpoint: Location,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Pass all data since the checkpoint to `process_batch(batch_df, batch_id)` and block until done.

    After a crash, Spark replays the micro-batch with the same rows and ID, so writes must be
    idempotent. Exceptions from `process_batch` are re-raised unwrapped.
    """
    errors: list[Exception] = []

    def process_and_capture_errors(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    with _CONNECTION_LOCK:
        writer = stream.writeStream.foreachBatch(process_and_capture_errors)
    query = (
        writer.outputMode(output_mode)
        .trigger(availableNow=True)
        .start(checkpointLocation=checkpoint.path)
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
