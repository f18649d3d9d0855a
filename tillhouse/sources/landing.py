"""The landing zone: one directory of incoming files per entity."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.amounts import zero_if_null
from tillhouse.model.entities import ENTITIES, Entity
from tillhouse.parallel import parallel_map, run_concurrently
from tillhouse.shipping import ship_library
from tillhouse.storage.appends import AppendTable
from tillhouse.storage.locations import Location, TemporaryFolder, unique_name
from tillhouse.storage.scratch import materialize

_RECEIPT_SCHEMA = "entity string, file_name string, file_path string, uploaded_at timestamp, size_bytes bigint"
_PLAIN_FILE_NAME = r"^[A-Za-z0-9][A-Za-z0-9._-]{0,199}\.(csv|json)\z"
# Caps the broadcast at about 30 MB, given two timestamps per path.
_MAX_BROADCAST_PATHS = 250_000


class LandingZone:
    """Directories that producers write to, plus a table of receipts for files written by `land`.

    A receipt records a file's upload time. A file written directly to a directory has no
    receipt, so its modification time is used instead.
    """

    def __init__(self, location: Location):
        self.location = location
        self.receipts = AppendTable(
            location / "receipts", "One row per upload into the landing zone."
        )

    def folder(self, entity: Entity) -> Location:
        return self.location / entity.name

    def set_up(self) -> LandingZone:
        """Create the entity directories and the receipts table if they do not exist."""
        for entity in ENTITIES:
            self.folder(entity).make_folder()
        self.receipts.declare(StructType.fromDDL(_RECEIPT_SCHEMA))
        return self

    def land(self, uploads_df: DataFrame) -> None:
        """Write uploads (`file_path`, `entity`, `uploaded_at`, `content`) as files, on the executors.

        The content is either text (written as UTF-8) or bytes. Each path ends up with its latest
        content, as if the uploads had been applied sequentially.
        """
        named_df = uploads_df.withColumn("file_name", _file_name())
        size_bytes = F.octet_length("content").cast("bigint").alias("size_bytes")
        receipts_df = named_df.select(
            "entity", "file_name", "file_path", "uploaded_at", size_bytes
        )
        latest_df = named_df.join(_overwritten_paths(uploads_df), "file_path", "left")
        latest_df = latest_df.filter("_last IS NULL OR uploaded_at = _last")
        files_df = latest_df.select(
            "entity", "file_name", F.col("content").cast("binary")
        )
        write = (
            self._write_to_mounted_folder
            if self.location.uri.startswith("file:")
            else self._write_through_spark
        )
        run_concurrently(
            uploads_df.sparkSession,
            lambda: self.receipts.append(receipts_df, unique_name()),
            lambda: write(files_df),
        )

    def _write_to_mounted_folder(self, files_df: DataFrame) -> None:
        """Write with native file I/O, which is much faster for small files than Hadoop's local file system."""
        root = Path(unquote(urlparse(self.location.uri).path))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file in (file for batch in batches for file in batch.to_pylist()):
                # Write to a hidden file and rename, so a lost executor leaves no partial file for bronze to read.
                temp_path = root / file["entity"] / f".{unique_name()}"
                temp_path.write_bytes(file["content"])
                temp_path.replace(temp_path.with_name(file["file_name"]))
            yield from ()

        ship_library(files_df.sparkSession)
        files_df.mapInArrow(write_partition, "unused int").collect()

    def _write_through_spark(self, files_df: DataFrame) -> None:
        """Write to any storage configured for the session. Spark's text writer appends a line feed to each file."""
        staging_dir = TemporaryFolder(self.location, "_drafts") / "files"
        text_df = files_df.withColumn("content", F.col("content").cast("string"))
        text_df.write.partitionBy("entity", "file_name").text(staging_dir.path)

        def commit_file(upload: tuple[Entity, str]) -> None:
            entity, partition = upload
            folder = staging_dir / f"entity={entity.name}" / partition
            (folder / folder.names("part-*")[0]).put(
                self.folder(entity) / partition.removeprefix("file_name=")
            )

        uploads = [
            (entity, name)
            for entity in ENTITIES
            for name in (staging_dir / f"entity={entity.name}").names("*=*")
        ]
        parallel_map(files_df.sparkSession, commit_file, uploads)

    def identify(self, files_df: DataFrame, entity: Entity) -> DataFrame:
        """Add `source_file` and `uploaded_at` from the receipts, falling back on `file_name` and `modified_at`."""
        receipts_df = self.receipts.read().filter(F.col("entity") == entity.name)
        latest_df = receipts_df.groupBy("file_name", "file_path").agg(
            F.max("uploaded_at").alias("received_at")
        )
        # Force a sort-merge join: receipts grow without bound, but compress so well that Spark would broadcast them.
        return files_df.join(latest_df.hint("merge"), "file_name", "left").select(
            *files_df.columns,
            F.coalesce(
                "file_path", F.concat(F.lit(f"{entity.name}/"), "file_name")
            ).alias("source_file"),
            F.coalesce("received_at", "modified_at").alias("uploaded_at"),
        )


def _file_name() -> Column:
    """Return the file name to use for an upload in its entity's directory.

    A path that could escape the directory, or that Spark would treat as hidden or compressed, is
    replaced by its hash. The receipt keeps the original path, so lineage is unaffected.
    """
    basename = F.substring_index("file_path", "/", -1)
    is_safe = (
        F.concat_ws("/", "entity", basename) == F.col("file_path")
    ) & basename.rlike(_PLAIN_FILE_NAME)
    return F.when(is_safe, basename).otherwise(F.sha2("file_path", 256))


def first_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the earliest upload for each path."""
    return _split_first_and_repeated(uploads_df)[0]


def repeated_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the uploads that overwrite an existing path."""
    return _split_first_and_repeated(uploads_df)[1]


def _split_first_and_repeated(uploads_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split uploads into the earliest per path and the rest. A null path or timestamp never counts as earliest."""
    joined_df = uploads_df.join(_overwritten_paths(uploads_df), "file_path", "left")
    is_first = F.expr(
        "file_path IS NOT NULL AND uploaded_at IS NOT NULL AND (_first IS NULL OR uploaded_at = _first)"
    )
    return joined_df.filter(is_first).select(*uploads_df.columns), joined_df.filter(
        ~is_first
    ).select(*uploads_df.columns)


def _overwritten_paths(uploads_df: DataFrame) -> DataFrame:
    """Return the `_first` and `_last` upload time of each path that was uploaded more than once.

    A small result is broadcast, so joining it does not shuffle file content. No other paths are collected.
    """
    time_bounds = F.min("uploaded_at").alias("_first"), F.max("uploaded_at").alias(
        "_last"
    )
    path_stats_df = uploads_df.groupBy("file_path").agg(
        *time_bounds, F.count("*").alias("uploads")
    )
    overwritten_df = materialize(path_stats_df.filter("uploads > 1").drop("uploads"))
    return overwritten_df.hint(
        "broadcast" if overwritten_df.count() <= _MAX_BROADCAST_PATHS else "merge"
    )


def split_into_deliveries(
    uploads_df: DataFrame, num_runs: int = 1
) -> Iterator[DataFrame]:
    """Split an upload archive into batches. The caller should run ingestion after each one.

    New paths are yielded in upload order, across `num_runs` equal time intervals. Overwrites follow
    in a separate final batch, after the files they replace have been ingested.
    """
    pending_df, overwrites_df = _split_first_and_repeated(uploads_df)
    upload_micros = F.unix_micros("uploaded_at")
    if num_runs > 1:
        start, end = uploads_df.agg(
            zero_if_null(F.min(upload_micros)), zero_if_null(F.max(upload_micros))
        ).first()
        for run_number in range(1, num_runs):
            in_batch = upload_micros <= start + (end - start) * run_number // num_runs
            yield pending_df.filter(in_batch)
            pending_df = pending_df.filter(~in_batch)
    yield pending_df
    yield overwrites_df
