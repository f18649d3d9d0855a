"""Hadoop file system paths, a versioned JSON metadata log, and Parquet I/O helpers."""

from __future__ import annotations

import json
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def unique_name() -> str:
    """Return a random name to avoid collisions between concurrent writers."""
    return uuid.uuid4().hex[:16]


class Location:
    """A file or directory path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path}/{name}")
        child._file_system = self._file_system
        return child

    def __str__(self) -> str:
        return self.path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the scheme and independent of the working directory."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The qualified path as a percent-encoded URI, as expected by non-Hadoop libraries."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the directory is missing."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(match.getPath().getName() for match in matches)

    def size_bytes(self) -> int:
        """Return the total size of all files in this directory and its subdirectories."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def rename(self, target: Location) -> None:
        """Rename this file or directory in a single operation. `target` must not exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"Cannot rename {self} to {target}; is another update running?"
            )

    def put(self, target: Location) -> None:
        """Rename this file to `target`, or overwrite `target` with a copy if it already exists."""
        if not target.exists():
            self.rename(target)
            return
        fs = self._file_system
        copy = self._java("org.apache.hadoop.fs.FileUtil").copy
        copy(fs, self._hadoop_path, fs, target._hadoop_path, False, True, fs.getConf())

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A new, empty directory that is deleted on application exit, or earlier by calling `remove`."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{unique_name()}")
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


class Journal:
    """An append-only log of versioned JSON documents in a directory. The highest version is current."""

    def __init__(self, folder: Location):
        self._folder = folder

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and document, or `(0, {})` if the log is empty."""
        file_names = self._folder.names("*.json")
        if not file_names:
            return 0, {}
        return int(file_names[-1].removesuffix(".json")), json.loads(
            (self._folder / file_names[-1]).read_text()
        )

    def add(self, version: int, document: dict) -> None:
        """Commit a document as `version`. Fails if another writer has already committed that version."""
        temp_file = self._folder / f"{unique_name()}.draft"
        temp_file.write_text(json.dumps(document))
        temp_file.rename(self._folder / f"{version:010d}.json")


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for a layer's Parquet files. Uses zstd because each layer stores its own copy of the data.

    Each row group is read by a single task, so row groups are kept smaller than the streaming split size.
    """
    return df.write.option("compression", "zstd").option("parquet.block.size", 8 << 20)


def read_folders(
    spark: SparkSession, schema: StructType, folders: list[Location]
) -> DataFrame:
    """Read Parquet directories into one DataFrame, empty if none are given. Columns missing in older files are null."""
    if folders:
        return spark.read.schema(schema).parquet(*(folder.path for folder in folders))
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )
