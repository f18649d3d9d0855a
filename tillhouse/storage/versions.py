"""Versioned tables with full or per-partition overwrites, following the write-audit-publish pattern.

New data is staged in new Parquet directories. Publishing commits a small manifest listing
every table's directories, so readers switch to all the new tables atomically. Existing files
are left untouched for readers still on the previous version.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.parallel import parallel_map
from tillhouse.storage.locations import (
    Journal,
    Location,
    read_folders,
    table_writer,
    unique_name,
)

UNPARTITIONED = "all"
COMPACTED_FILE_BYTES = 128 * 2**20
_WRITE, _PART = "write", "part"


@dataclass(frozen=True)
class StoredTable:
    """A table snapshot that maps each partition to its data directories under `root`."""

    root: Location
    schema: StructType
    parts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    description: str = ""

    def folders(self) -> list[Location]:
        return [
            self.root / folder for folders in self.parts.values() for folder in folders
        ]

    def read(self) -> DataFrame:
        return read_folders(self.root.spark, self.schema, self.folders())

    def read_by_part(self, partition_col: str, data_type: str) -> DataFrame:
        """Read the table with the partition value as `partition_col`. Filtering on it enables partition pruning."""
        folders = self.folders()
        if not folders:
            return self.read().withColumn(partition_col, F.lit(None).cast(data_type))
        schema = (
            StructType(list(self.schema)).add(_WRITE, "string").add(_PART, "string")
        )
        reader = self.root.spark.read.schema(schema).option(
            "basePath", folders[0].path.rpartition(f"/{_WRITE}=")[0]
        )
        df = reader.parquet(*(folder.path for folder in folders))
        return df.select(
            *self.schema.names, F.col(_PART).cast(data_type).alias(partition_col)
        )

    def file_count(self) -> int:
        return sum(len(folder.names("*.parquet")) for folder in self.folders())

    def size_bytes(self) -> int:
        return sum(folder.size_bytes() for folder in self.folders())

    def only(self, partitions: Iterable[str]) -> StoredTable:
        """Return a snapshot with only the given partitions, ignoring any that do not exist."""
        return replace(
            self,
            parts={part: self.parts[part] for part in partitions if part in self.parts},
        )

    def without(self, partitions: Iterable[str]) -> StoredTable:
        """Return a snapshot that excludes the given partitions."""
        return self.only(sorted(self.parts.keys() - partitions))

    def extended(self, other: StoredTable) -> StoredTable:
        """Return a snapshot with the data of `other` appended by partition. Both must have the same root."""
        names = sorted({*self.parts, *other.parts})
        return replace(
            self,
            parts={
                name: [*self.parts.get(name, ()), *other.parts.get(name, ())]
                for name in names
            },
        )


@dataclass(frozen=True)
class Version:
    """Table snapshots published together, with metadata about the input they were built from."""

    number: int
    tables: Mapping[str, StoredTable]
    notes: Mapping[str, object]


class VersionedStore:
    """A directory of tables that are published together. Version 0 is the empty store."""

    def __init__(self, location: Location):
        self.location = location
        self._versions = Journal(location / "_versions")

    def current(self) -> Version:
        version_number, manifest = self._versions.latest()
        tables = {
            name: StoredTable(
                self.location,
                StructType.fromJson(entry["schema"]),
                entry["parts"],
                entry["description"],
            )
            for name, entry in manifest.get("tables", {}).items()
        }
        return Version(version_number, tables, manifest.get("notes", {}))

    def stage(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column | None = None,
        without: Sequence[str] = (),
    ) -> StoredTable:
        """Write rows to an unpublished location, with one directory per value of `partition_expr`.

        Columns in `without` are only used by `partition_expr` and are dropped before writing. Each task
        writes one file per partition value it holds; see `repartition_for_write`.
        """
        folder = f"{name}/{_WRITE}={unique_name()}"
        target = self.location / folder
        if partition_expr is None:
            table_writer(rows.drop(*without)).parquet(target.path)
            partitions = {UNPARTITIONED: [folder]}
        else:
            output_df = rows.withColumn(_PART, partition_expr.cast("string")).drop(
                *without
            )
            table_writer(output_df).partitionBy(_PART).parquet(target.path)
            partitions = {
                child.removeprefix(f"{_PART}="): [f"{folder}/{child}"]
                for child in target.names(f"{_PART}=*")
            }
        return StoredTable(
            self.location, rows.drop(*without).schema.toNullable(), partitions
        )

    def compact(
        self,
        name: str,
        table: StoredTable,
        max_folders: int = 1,
        target_file_bytes: int = COMPACTED_FILE_BYTES,
    ) -> StoredTable:
        """Stage a rewrite of each partition with more than `max_folders` directories and return the new snapshot.

        Small files are coalesced into files of about `target_file_bytes`, without a shuffle.
        """

        def compact_partition(part: str) -> Sequence[str]:
            partition_table = table.only([part])
            num_files = min(
                math.ceil(partition_table.size_bytes() / target_file_bytes),
                partition_table.file_count(),
            )
            partition_expr = None if part == UNPARTITIONED else F.lit(part)
            return self.stage(
                name, partition_table.read().coalesce(num_files), partition_expr
            ).parts[part]

        to_compact = [
            part for part, folders in table.parts.items() if len(folders) > max_folders
        ]
        return replace(
            table,
            parts={
                **table.parts,
                **parallel_map(self.location.spark, compact_partition, to_compact),
            },
        )

    def publish(
        self, base_version: Version, tables: Mapping[str, StoredTable], **notes: object
    ) -> Version:
        """Commit staged tables, replacing their counterparts in `base_version`, which must still be current."""
        version = Version(
            base_version.number + 1, {**base_version.tables, **tables}, notes
        )
        entries = {
            name: {
                "schema": table.schema.jsonValue(),
                "parts": dict(table.parts),
                "description": table.description,
            }
            for name, table in version.tables.items()
        }
        self._versions.add(version.number, {"tables": entries, "notes": notes})
        return version

    def replace(
        self, name: str, rows: DataFrame, partition_expr: Column | None = None
    ) -> StoredTable:
        """Stage and publish a full overwrite of one table."""
        base_version = self.current()
        return self.publish(
            base_version, {name: self.stage(name, rows, partition_expr)}
        ).tables[name]


def repartition_for_write(rows: DataFrame, partition_expr: Column) -> DataFrame:
    """Rebalance rows by partition value to avoid small files, while splitting large partitions across tasks."""
    return rows.withColumn(_PART, partition_expr).hint("rebalance", _PART).drop(_PART)


def list_partitions(rows: DataFrame, partition_expr: Column) -> list[str]:
    """Collect the distinct partition values. These are months or buckets, so cardinality is low."""
    return [
        row[0]
        for row in rows.select(partition_expr.cast("string")).distinct().collect()
    ]
