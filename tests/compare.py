"""Helpers for comparing a Spark job's result with its SQL definition, run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.sql_definitions import sql_definition

TABLES = (
    "clientes_raw",
    "productos_raw",
    "pedidos_raw",
    "detalle_pedidos_raw",
    "landing_files",
)


def run_sql(sql: str, export_dir: object) -> pa.Table:
    """Run a DuckDB query against the tables in an export directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(
                str(Path(export_dir) / f"{table}.parquet")
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def get_expected_rows(name: str, export_dir: object) -> list[dict]:
    """Return the rows produced by the named SQL definition."""
    return run_sql(sql_definition(name), export_dir).to_pylist()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            is_match = (
                math.isclose(actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12)
                if both_floats
                else actual_value == expected_value
            )
            assert (
                is_match
            ), f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def assert_matches_definition(
    result_df: DataFrame, name: str, export_dir: object
) -> None:
    assert_same_table(result_df.toArrow(), run_sql(sql_definition(name), export_dir))


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list, nulls first."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )
