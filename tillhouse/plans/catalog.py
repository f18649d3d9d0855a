"""Register warehouse tables in the Spark SQL catalog for dashboards and ad-hoc queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.stacking import with_label_columns, union_all
from tillhouse.storage.locations import Location
from tillhouse.storage.versions import StoredTable

# Marks catalog entries created by `register_tables`, which are the only ones it may modify.
_REGISTERED_PROPERTY = "tillhouse.registered"


def database_names(prefix: str = "") -> dict[str, str]:
    """Return the database name for each layer. The prefix can be a catalog (`retail.`) or an environment (`dev_`)."""
    return {layer: f"{prefix}{layer}" for layer in ("bronze", "silver", "gold")}


def register_tables(
    root: Location,
    tables: Mapping[tuple[str, str], StoredTable],
    databases: Mapping[str, str],
) -> None:
    """Create or update `<database>.<table>` for each (layer, name) entry, using its description as the comment.

    Bronze and silver are registered as external tables, and gold as views over the given version.
    Dropping any of them leaves the data files in place.
    """
    spark = root.spark
    for layer, database in databases.items():
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string((root / layer).qualified_path)}"
        )
    for (layer, table_name), table in tables.items():
        name = f"{databases[layer]}.{table_name}"
        _check_table_ownership(spark, name)
        (_register_view if layer == "gold" else _register_table)(spark, name, table)


def _check_table_ownership(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        if (
            spark.sql(f"SHOW TBLPROPERTIES {name}")
            .filter(F.col("key") == _REGISTERED_PROPERTY)
            .isEmpty()
        ):
            raise ValueError(f"{name} exists and does not belong to a warehouse")


def _register_table(spark: SparkSession, name: str, table: StoredTable) -> None:
    location_clause = f"LOCATION {_quote_sql_string(table.root.qualified_path)}"
    if not spark.catalog.tableExists(name):
        using_clause = "USING parquet OPTIONS (recursiveFileLookup true)"
        spark.sql(
            f"CREATE TABLE {name} ({table.schema.toDDL()}) {using_clause} {location_clause} {_metadata_clauses(table)}"
        )
        return
    spark.sql(f"ALTER TABLE {name} SET {location_clause}")
    existing_columns = spark.table(name).columns
    if new_fields := [
        field for field in table.schema if field.name not in existing_columns
    ]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})")
    spark.catalog.refreshTable(name)


def _register_view(spark: SparkSession, name: str, table: StoredTable) -> None:
    if folders := ",".join(
        folder
        for partition_folders in table.parts.values()
        for folder in partition_folders
    ):
        query = f"SELECT * FROM parquet.`{table.root.qualified_path}/{{{folders}}}`"
    else:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in table.schema
        )
        query = f"SELECT {', '.join(null_columns)} LIMIT 0"
    spark.sql(f"CREATE OR REPLACE VIEW {name} {_metadata_clauses(table)} AS {query}")


def _metadata_clauses(table: StoredTable) -> str:
    return f"COMMENT {_quote_sql_string(table.description)} TBLPROPERTIES ('{_REGISTERED_PROPERTY}' = 'true')"


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def list_catalog_tables(spark: SparkSession, databases: Mapping[str, str]) -> DataFrame:
    """List the tables in each layer's database with their descriptions, column counts and row counts."""
    summaries = []
    for layer, database in databases.items():
        for entry in spark.catalog.listTables(database):
            if not entry.isTemporary:
                df = spark.table(f"{database}.{entry.name}")
                metadata = {
                    "table_name": entry.name,
                    "description": entry.description,
                    "column_count": len(df.columns),
                }
                summaries.append(
                    with_label_columns(
                        df.agg(F.count("*").alias("row_count")), layer=layer, **metadata
                    )
                )
    return union_all(summaries)
