"""Bronze-to-silver transformations: clean, deduplicate by first arrival per key, then validate.

Validation intentionally runs last. If a key's first record is rejected, the key stays excluded
even if a valid record arrives later; `audits.losses` reports the resulting data loss.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.entities import Entity
from tillhouse.operators.expectations import is_accepted
from tillhouse.operators.ranking import first_per_group

# Files in the same load share an ingest timestamp, so upload time is the tiebreaker.
ARRIVAL_COLUMNS = ("ingest_timestamp", "uploaded_at", "source_file", "source_row")
ARRIVAL_SCHEMA = "ingest_timestamp timestamp, uploaded_at timestamp, source_file string, source_row bigint"
INGEST_COLUMNS = ("rescued_data", *ARRIVAL_COLUMNS)


def arrival_order_columns(bronze: DataFrame) -> list[str]:
    """Return the available columns that define arrival order. Exported tables have no upload time."""
    return [name for name in ARRIVAL_COLUMNS if name in bronze.columns]


def with_arrival_columns(bronze: DataFrame) -> DataFrame:
    """Add a null `uploaded_at` column if it is missing, for tables that store all `ARRIVAL_COLUMNS`."""
    if "uploaded_at" in bronze.columns:
        return bronze
    return bronze.withColumn("uploaded_at", F.lit(None).cast("timestamp"))


def arrival_sort_key(bronze: DataFrame) -> Column:
    """Return a struct column that sorts rows by arrival order."""
    return F.struct(*arrival_order_columns(bronze))


def first_arrivals(bronze: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest row for each key. Null keys are treated as a single key."""
    return first_per_group(bronze, keys, arrival_order_columns(bronze))


def get_latest_arrivals(bronze: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row for each key."""
    return first_per_group(
        bronze, keys, [F.desc(name) for name in arrival_order_columns(bronze)]
    )


def clean_rows(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Convert the entity's columns to their silver types. Ingest metadata and extra columns are unchanged."""
    return bronze.withColumns(_conversions(entity))


@cache
def _conversions(entity: Entity) -> dict[str, Column]:
    return {
        field.name: field.clean(F.col(field.name))
        for field in entity.fields
        if field.clean
    }


def get_valid_arrivals(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return all cleaned rows that pass validation, without deduplicating."""
    return clean_rows(bronze, entity).filter(is_accepted(entity.rules))


def silver_candidates(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return the earliest cleaned row for each key, ready for validation against the silver rules."""
    return first_arrivals(clean_rows(bronze, entity), entity.key)
