"""Base class for jobs that incrementally maintain their own tables from bronze streams."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame

from tillhouse.model.entities import Entity
from tillhouse.sources.replay import evenly_spaced_cutoffs, replay
from tillhouse.sources.tables import Tables
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import scratch_folder
from tillhouse.streaming.runner import process_available_batches


class IncrementalView(ABC):
    """A materialized view updated from the bronze streams of `sources`, one micro-batch at a time.

    All state is stored under the view's location, so any later process can resume from it. The
    result is independent of micro-batch boundaries and is unaffected by replaying a micro-batch.
    """

    sources: ClassVar[tuple[Entity, ...]]

    def __init__(self, location: Location):
        self.checkpoint = location / "checkpoint"

    @classmethod
    def open(cls, location: Location, tables: Tables) -> IncrementalView:
        """Open the view with default settings, reading any lookup data it needs from `tables`."""
        return cls(location)

    @classmethod
    def in_scratch(cls, tables: Tables) -> IncrementalView:
        """Create an empty view in temporary storage that lasts for the lifetime of the application."""
        return cls.open(scratch_folder(tables.spark, "view"), tables)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a crash, the last one is replayed with the same `batch_id`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's contents as of the last micro-batch."""

    def update(self, bronze_df: DataFrame) -> None:
        """Process new rows in the stream. Views with multiple sources take one stream per source."""
        process_available_batches(bronze_df, self.checkpoint, self.process)

    def follow(self, tables: Tables) -> DataFrame:
        """Process all new rows in the bronze tables and return the view's contents."""
        self.update(*map(tables.bronze_stream, self.sources))
        return self.read()

    def backfill(
        self, tables: Tables, cutoffs: Sequence[date] | None = None
    ) -> DataFrame:
        """Backfill a new view, stopping and resuming at each cutoff, and return its contents.

        By default there is one cutoff, in the middle of the load history.
        """
        history_dfs = [
            tables.bronze(entity).drop("rescued_data") for entity in self.sources
        ]
        cutoffs = evenly_spaced_cutoffs(history_dfs[0]) if cutoffs is None else cutoffs
        for streams in zip(
            *(replay(history_df, cutoffs) for history_df in history_dfs)
        ):
            self.update(*streams)
        return self.read()
