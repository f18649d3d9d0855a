"""Replay stored bronze rows into a stream in batches, as in a backfill."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import ingested_before, load_day
from tillhouse.storage.locations import table_writer
from tillhouse.storage.scratch import scratch_folder
from tillhouse.storage.streams import file_stream


def evenly_spaced_cutoffs(bronze_df: DataFrame, num_batches: int = 2) -> list[date]:
    """Return cutoff dates that split the table's load history into equal intervals."""
    start_date, end_date = bronze_df.agg(F.min(load_day()), F.max(load_day())).first()
    if start_date is None:
        return []
    return sorted(
        {
            start_date + (end_date - start_date) * i / num_batches
            for i in range(1, num_batches)
        }
    )


def replay(
    bronze_df: DataFrame, cutoffs: Sequence[date] | None = None
) -> Iterator[DataFrame]:
    """Yield the same streaming source repeatedly, appending the loads up to the next cutoff each time.

    Each batch contains whole daily loads, and the last contains all remaining rows. The caller runs
    its job once per batch, so each run must resume from the state persisted by the previous run.
    """
    spark = bronze_df.sparkSession
    cutoffs = evenly_spaced_cutoffs(bronze_df) if cutoffs is None else cutoffs
    replay_dir = scratch_folder(spark, "replay")
    cutoff_filters = [F.lit(False), *map(ingested_before, sorted(cutoffs)), F.lit(True)]
    # Write each batch separately: a single partitioned write would make each task sort all its rows first.
    for batch_index, (before_start, before_end) in enumerate(pairwise(cutoff_filters)):
        batch_df = bronze_df.filter(before_end & ~before_start)
        if not batch_df.isEmpty():
            table_writer(batch_df).parquet(
                (replay_dir / f"delivery-{batch_index}").path
            )
        yield file_stream(
            replay_dir,
            lambda reader: reader.schema(bronze_df.schema).parquet(
                f"{replay_dir}/delivery-*"
            ),
        )
