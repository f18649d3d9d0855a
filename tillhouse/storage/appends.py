"""Append-only tables with idempotent writes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.storage.locations import (
    Journal,
    Location,
    read_folders,
    table_writer,
    unique_name,
)
from tillhouse.storage.streams import file_stream
from tillhouse.storage.versions import StoredTable

_PREFIX = "batch="


class AppendTable:
    """A Parquet table with one subdirectory per labelled batch.

    Each batch is written to a staging directory and then renamed into place, so appends are
    atomic. Existing labels are skipped, which makes replaying a micro-batch idempotent.
    """

    def __init__(self, location: Location, description: str = ""):
        self.location = location
        self._description = description
        self._definitions = Journal(location / "_definition")

    @classmethod
    def create(cls, location: Location, schema: str, description: str) -> AppendTable:
        """Open a table with the given schema, creating it if it does not exist."""
        table = cls(location, description)
        table.declare(StructType.fromDDL(schema))
        return table

    def _definition(self) -> dict:
        _, definition = self._definitions.latest()
        if not definition:
            raise FileNotFoundError(f"No table has been created at {self.location}")
        return definition

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._definition()["schema"])

    def declare(self, schema: StructType) -> None:
        """Create the table or add any missing columns. New columns are null for existing rows."""
        version, definition = self._definitions.latest()
        current_schema = (
            StructType.fromJson(definition["schema"]) if definition else StructType()
        )
        new_fields = [
            field
            for field in schema.toNullable()
            if field.name not in current_schema.names
        ]
        if new_fields:
            merged_schema = StructType([*current_schema, *new_fields])
            self._definitions.add(
                version + 1,
                {"description": self._description, "schema": merged_schema.jsonValue()},
            )

    def labels(self) -> list[str]:
        """Return the labels of all committed batches."""
        return [
            name.removeprefix(_PREFIX) for name in self.location.names(f"{_PREFIX}*")
        ]

    def has(self, label: object) -> bool:
        return self._folder(label).exists()

    def append(self, df: DataFrame, label: object) -> None:
        """Append a batch under the given label, unless that label is already committed."""
        if self.has(label):
            return
        self.declare(df.schema)
        staging_dir = self.location / f"_draft-{unique_name()}"
        table_writer(df).parquet(staging_dir.path)
        staging_dir.rename(self._folder(label))

    def read(self, labels: Iterable[object] | None = None) -> DataFrame:
        """Read the given batches, or all currently committed batches by default."""
        labels = self.labels() if labels is None else labels
        return read_folders(
            self.location.spark, self.schema, [self._folder(label) for label in labels]
        )

    def snapshot(self) -> StoredTable:
        """Return a snapshot of the current table, including its stored description."""
        parts = {label: [f"{_PREFIX}{label}"] for label in self.labels()}
        return StoredTable(
            self.location, self.schema, parts, self._definition()["description"]
        )

    def labels_except(self, excluded_label: object) -> list[str]:
        """Return all other labels, so a micro-batch sees the same prior batches when it is replayed."""
        return [label for label in self.labels() if label != str(excluded_label)]

    def stream(self) -> DataFrame:
        """Read the table's appends as a streaming DataFrame."""
        return file_stream(
            self.location,
            lambda reader: reader.schema(self.schema).parquet(self._folder("*").path),
        )

    def _folder(self, label: object) -> Location:
        return self.location / f"{_PREFIX}{label}"
