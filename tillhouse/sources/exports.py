"""Source for a directory of exported tables: the four bronze tables and the upload archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import ENTITIES, Entity
from tillhouse.model.star import StarSchema
from tillhouse.operators.keysets import split_by_key_set, find_duplicate_key_candidates
from tillhouse.operators.refining import clean_rows, silver_candidates
from tillhouse.sources.tables import Tables
from tillhouse.storage.locations import Location
from tillhouse.storage.streams import file_stream

_LINEAGE_SCHEMA = "rescued_data string, ingest_timestamp timestamp, source_file string, source_row bigint"
UPLOAD_SCHEMA = "file_path string, entity string, uploaded_at timestamp, content string"
# Up to this size, sorting all rows is faster than finding the duplicate keys first.
SMALL_TABLE_BYTES = 16 << 20


def export_schema(entity: Entity) -> str:
    """Return the DDL schema of an entity's exported bronze table."""
    return ", ".join(
        [
            *(f"{field.name} {field.bronze_type}" for field in entity.fields),
            _LINEAGE_SCHEMA,
        ]
    )


class BronzeExport(Tables):
    """Reads `<entity>_raw.parquet` and `landing_files.parquet`, each a file or a folder of files.

    Silver and gold are views on bronze, so a report computes only the columns that it needs.
    """

    def __init__(self, spark: SparkSession, folder: object):
        super().__init__(spark)
        self._folder = str(folder).rstrip("/")

    def bronze(self, entity: Entity) -> DataFrame:
        return self.spark.read.schema(export_schema(entity)).parquet(
            f"{self._folder}/{entity.bronze_name}.parquet"
        )

    def bronze_stream(self, entity: Entity) -> DataFrame:
        # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
        path = f"{self._folder}/{{{entity.bronze_name}.parquet}}"
        folder = Location(self.spark, self._folder)
        return file_stream(
            folder, lambda reader: reader.schema(export_schema(entity)).parquet(path)
        )

    def candidates(self, entity: Entity) -> DataFrame:
        bronze_df = self.bronze(entity)
        if (
            Location(
                self.spark, f"{self._folder}/{entity.bronze_name}.parquet"
            ).size_bytes()
            <= SMALL_TABLE_BYTES
        ):
            return silver_candidates(bronze_df, entity)
        to_dedup_df, unique_df = split_by_key_set(
            bronze_df, find_duplicate_key_candidates(bronze_df, entity.key), entity.key
        )
        return clean_rows(unique_df, entity).unionByName(
            silver_candidates(to_dedup_df, entity)
        )

    def star(self) -> StarSchema:
        return StarSchema.from_silver(self.silver)

    def uploads(self) -> DataFrame:
        """Return one row per file upload, filtered to known entities."""
        archive_df = self.spark.read.schema(UPLOAD_SCHEMA).parquet(
            f"{self._folder}/landing_files.parquet"
        )
        return archive_df.filter(
            F.col("entity").isin([entity.name for entity in ENTITIES])
        )
