"""Table-backed state that a job persists between micro-batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import load_day
from tillhouse.storage.locations import Location
from tillhouse.storage.versions import StoredTable, VersionedStore

_ROWS = "rows"


class PendingRowState:
    """Stores a job's pending rows and its high-water mark (`clock`), the latest load day seen.

    A job must append its output before saving this state. A replayed micro-batch is then
    either already `done`, or reads the same pending rows as the first attempt.
    """

    def __init__(self, location: Location, schema: str):
        self._store = VersionedStore(location)
        self._empty = StoredTable(location, StructType.fromDDL(schema))

    def read(self) -> DataFrame:
        return self._store.current().tables.get(_ROWS, self._empty).read()

    def done(self, batch_id: int) -> bool:
        return batch_id <= self._store.current().notes.get("batch_id", -1)

    def clock(self) -> date | None:
        high_water_mark = self._store.current().notes.get("clock")
        return date.fromisoformat(high_water_mark) if high_water_mark else None

    def clock_after(self, batch_df: DataFrame) -> date | None:
        """Return the later of the stored high-water mark and the micro-batch's latest load day."""
        return max(
            filter(None, (self.clock(), batch_df.agg(F.max(load_day())).first()[0])),
            default=None,
        )

    def save(
        self, pending_df: DataFrame, batch_id: int, high_water_mark: date | None
    ) -> None:
        base_version = self._store.current()
        staged_table = self._store.stage(
            _ROWS, pending_df.select(*self._empty.schema.names)
        )
        self._store.publish(
            base_version,
            {_ROWS: staged_table},
            batch_id=batch_id,
            clock=high_water_mark and high_water_mark.isoformat(),
        )
