"""Persisted schemas for each entity's files, declared or inferred, with additive-only schema evolution."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.delivered import VERBATIM, RawValue
from tillhouse.model.entities import Entity
from tillhouse.operators.refining import INGEST_COLUMNS
from tillhouse.storage.locations import Journal, Location

_RESERVED_NAMES = (*INGEST_COLUMNS, "load_day", "broken_rules")


@dataclass(frozen=True)
class SchemaPolicy:
    """Controls how bronze columns and their types are determined.

    If `declared` is set, a table starts with its entity's fields; otherwise it starts with no columns.
    If `infer_types` is set, a new column's type is inferred from the first file with values for it,
    and a column inferred as string accepts any value. Otherwise, every new column accepts any value.
    """

    declared: bool = True
    infer_types: bool = True


@dataclass(frozen=True)
class LandedColumn:
    """Maps a source field to its bronze column. The type is unresolved until a value is seen."""

    field: str
    column: str
    data_type: str | None
    typed_by_file: str | None = None

    @property
    def stored_type(self) -> str:
        """The data type used to store the column in a table."""
        return "string" if self.data_type in (None, VERBATIM) else self.data_type


class StoredSchema:
    """An entity's schema, persisted between runs."""

    def __init__(self, location: Location, entity: Entity, policy: SchemaPolicy):
        self._journal = Journal(location)
        self._infer_types = policy.infer_types
        fields = entity.fields if policy.declared else ()
        self._declared = [
            LandedColumn(field.name, field.name, field.bronze_type) for field in fields
        ]

    def columns(self) -> list[LandedColumn]:
        _, stored = self._journal.latest()
        return (
            [LandedColumn(**column) for column in stored["columns"]]
            if stored
            else self._declared
        )

    def widen(self, parsed_df: DataFrame, records_df: DataFrame) -> list[LandedColumn]:
        """Evolve the stored schema with the batch's new columns and types. Return the columns in the batch."""
        existing_columns = self.columns()
        columns = {column.field: column for column in existing_columns}
        used_names = {
            *_RESERVED_NAMES,
            *(column.column.lower() for column in existing_columns),
        }
        batch_fields = [
            field
            for (field,) in parsed_df.select(F.explode("names"))
            .dropna()
            .distinct()
            .collect()
        ]
        untyped_fields = sorted(
            field
            for field in batch_fields
            if field not in columns or not columns[field].data_type
        )
        inferred = (
            _infer_types(records_df, untyped_fields)
            if untyped_fields and self._infer_types
            else {}
        )
        for field in untyped_fields:
            name = (
                columns[field].column
                if field in columns
                else _safe_column_name(field, used_names)
            )
            used_names.add(name.lower())
            columns[field] = LandedColumn(
                field,
                name,
                *inferred.get(field, [None if self._infer_types else VERBATIM]),
            )

        evolved_columns = list(columns.values())
        version, stored = self._journal.latest()
        if evolved_columns != existing_columns or not stored:
            self._journal.add(
                version + 1, {"columns": [asdict(column) for column in evolved_columns]}
            )
        return [columns[field] for field in sorted(batch_fields)]


def _infer_types(
    records_df: DataFrame, untyped_fields: list[str]
) -> dict[str, list[str | None]]:
    """Infer each field's type from the earliest file with values for it. Return `{field: [type, source file]}`."""
    matching_df = records_df.filter(F.arrays_overlap("names", F.lit(untyped_fields)))
    fields_df = matching_df.select("*", F.posexplode("names").alias("index", "field"))
    raw_value = RawValue("get(texts, index)", "get(quoted, index)")
    types_per_file_df = (
        fields_df.filter(F.col("field").isin(untyped_fields))
        .groupBy("field", "uploaded_at", "source_file")
        .agg(raw_value.narrowest_type().alias("data_type"))
    )
    type_candidate = F.when(
        F.col("data_type").isNotNull(),
        F.struct("uploaded_at", "source_file", "data_type"),
    )
    earliest_df = types_per_file_df.groupBy("field").agg(
        F.min(type_candidate).alias("earliest")
    )
    inferred_df = earliest_df.select(
        "field", "earliest.data_type", "earliest.source_file"
    )
    inferred_df = inferred_df.replace("string", VERBATIM, "data_type")
    return {field: type_and_file for field, *type_and_file in inferred_df.collect()}


def _safe_column_name(field: str, used_names: set[str]) -> str:
    """Sanitize a field name, adding a numeric suffix on collision. Names are case-insensitive, as in Spark."""
    name = base_name = re.sub(r"\W", "_", field).lstrip("_") or "unnamed"
    suffix = 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name


def cast_records(
    records_df: DataFrame, columns: Iterable[LandedColumn], *passthrough_cols: str
) -> DataFrame:
    """Cast records to typed columns. A value with a type mismatch becomes null and is kept in `rescued_data`."""
    # Field names are untrusted input, so they enter the plan as values and are never interpolated into SQL.
    positions = {}
    raw_exprs = []
    cast_exprs = []
    rescue_exprs = {}
    for i, column in enumerate(column for column in columns if column.data_type):
        pos_col = f"_at_{i}"
        value = RawValue(f"_text_{i}", f"_quoted_{i}")
        positions[pos_col] = F.array_position("names", column.field)
        raw_exprs += [
            f"get(texts, {pos_col} - 1) AS {value.text}",
            f"get(quoted, {pos_col} - 1) AS {value.quoted}",
        ]
        cast_exprs.append(f"{value.as_type(column.data_type)} AS `{column.column}`")
        rescue_exprs[column] = f"if(`{column.column}` IS NULL, {value.text}, NULL)"

    has_mismatch = F.expr(
        " OR ".join(f"{expr} IS NOT NULL" for expr in rescue_exprs.values()) or "false"
    )
    rescued_struct = F.struct(
        *(F.expr(expr).alias(column.field) for column, expr in rescue_exprs.items())
    )
    rescued_data = F.when(
        has_mismatch, F.to_json(rescued_struct, {"ignoreNullFields": "true"})
    ).alias("rescued_data")
    typed_df = (
        records_df.withColumns(positions)
        .selectExpr(*raw_exprs, *passthrough_cols)
        .selectExpr("*", *cast_exprs)
    )
    return typed_df.select(
        *(f"`{column.column}`" for column in rescue_exprs),
        rescued_data,
        *passthrough_cols,
    )
