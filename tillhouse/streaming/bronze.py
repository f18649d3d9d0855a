"""Bronze layer: exactly-once ingestion of all records in landed files, with source lineage."""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.model.entities import Entity
from tillhouse.operators.refining import ARRIVAL_COLUMNS, ARRIVAL_SCHEMA
from tillhouse.sources.formats import file_format
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.schemas import SchemaPolicy, StoredSchema, cast_records
from tillhouse.storage.appends import AppendTable
from tillhouse.storage.locations import Journal, Location
from tillhouse.streaming.runner import process_available_batches

_HISTORY = "history"
_BATCH_BYTES_PER_CORE = 128 << 20
_FILE_SCHEMA = """
    file_name string, modified_at timestamp, readable boolean, record_count bigint,
    source_file string, uploaded_at timestamp
"""


class BronzeTable:
    """An entity's append-only raw table, ingested from its landing directory.

    `rows` holds the records, `files` has one row per ingested file, and `schema` tracks the known columns.
    Each path is read once, so overwriting an already ingested file has no effect.

    A backlog is processed in micro-batches of `batch_bytes` (default: 128 MB per core). They form one
    load with a shared ingest timestamp, so arrival order does not depend on micro-batch boundaries.
    """

    def __init__(
        self,
        entity: Entity,
        landing: LandingZone,
        location: Location,
        policy: SchemaPolicy = SchemaPolicy(),
        reader_options: Mapping[str, str] | None = None,
        batch_bytes: int | None = None,
    ):
        self.entity = entity
        self.rows = AppendTable(
            location / "rows",
            f"{entity.subject} as delivered, with repeats and lineage.",
        )
        self.files = AppendTable(location / "files", "One row per ingested file.")
        self.schema = StoredSchema(location / "schema", entity, policy)
        self._landing = landing
        self._format = file_format(entity, reader_options)
        self._checkpoint = location / "checkpoint"
        self._loads = Journal(location / "loads")
        self._batch_bytes = (
            batch_bytes
            or _BATCH_BYTES_PER_CORE * location.spark.sparkContext.defaultParallelism
        )

    def set_up(self) -> BronzeTable:
        """Create the tables if they do not exist, so they can be read before any file lands."""
        column_ddls = [
            f"`{column.column}` {column.stored_type}"
            for column in self.schema.columns()
            if column.data_type
        ]
        self.rows.declare(
            StructType.fromDDL(
                ", ".join([*column_ddls, "rescued_data string", ARRIVAL_SCHEMA])
            )
        )
        self.files.declare(StructType.fromDDL(_FILE_SCHEMA))
        return self

    def import_history(self, history_df: DataFrame) -> None:
        """Run a one-time import of rows from a legacy system. Must be called before any file is ingested."""
        if self.rows.labels() and not self.rows.has(_HISTORY):
            raise ValueError(
                f"{self.entity.bronze_name} has ingested files already; history has to come before them"
            )
        self.rows.append(history_df, _HISTORY)

    def update(self) -> None:
        """Append the records of all files that have landed since the last run."""
        process_available_batches(
            self._format.stream(self._landing.folder(self.entity), self._batch_bytes),
            self._checkpoint,
            self._ingest,
        )
        version, load = self._loads.latest()
        if load.get("open"):
            self._loads.add(version + 1, load | {"open": False})

    def _load_time(self) -> Column:
        """Return the current load's start timestamp, opening a new load if needed.

        A load stays open, even across crashes, until its backlog has been processed.
        """
        version, load = self._loads.latest()
        if not load.get("open"):
            load = {
                "open": True,
                "micros": max(time.time_ns() // 1000, load.get("micros", 0) + 1),
            }
            self._loads.add(version + 1, load)
        return F.timestamp_micros(F.lit(load["micros"]))

    def _ingest(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._format.parsed(batch_df) as parsed_df:
            by_file = parsed_df.groupBy("file_name", "modified_at", "readable")
            files_df = by_file.agg(F.sum("record_count").alias("record_count"))
            self.files.append(self._landing.identify(files_df, self.entity), batch_id)

            lineage_df = self.files.read([batch_id]).select(
                "file_name", "source_file", "uploaded_at"
            )
            enriched_df = parsed_df.join(lineage_df, "file_name").withColumn(
                "ingest_timestamp", self._load_time()
            )
            records_df = self._format.records(enriched_df)
            columns = self.schema.widen(parsed_df, records_df)
            self.rows.append(
                cast_records(records_df, columns, *ARRIVAL_COLUMNS), batch_id
            )
