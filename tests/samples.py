"""Builders for test rows and files. All people, addresses and malformed values are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_LINES,
    ORDER_STATUSES,
    ORDERS,
    PRODUCTS,
    Entity,
)

FIRST_DAY = date(2024, 3, 1)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_LINEAGE_FIELDS = {
    "rescued_data": "string",
    "ingest_timestamp": _TIMESTAMP_TYPE,
    "source_file": "string",
    "source_row": "int64",
}
_UPLOAD_SCHEMA = pa.schema(
    {
        "file_path": "string",
        "entity": "string",
        "uploaded_at": _TIMESTAMP_TYPE,
        "content": "string",
    }
)
_VALID_ROWS = {
    CUSTOMERS: (
        1,
        "Ana",
        "Ruiz",
        "ana@shop.example",
        "Puerto Sol",
        "Norland",
        "2022-05-01",
        "Retail",
    ),
    PRODUCTS: (1, "Lampara Luma", "Hogar", "Luces", 10.0, "Acme", 5),
    ORDERS: (1, 1, "2024-03-01", "portal", "completado", 20.0),
    ORDER_LINES: (1, 1, 1, 2, 10.0, 0.0),
}


def day(day_offset: int) -> date:
    """Return the date `day_offset` days after `FIRST_DAY`."""
    return FIRST_DAY + timedelta(day_offset)


def get_noon_timestamp(day_offset: int) -> datetime:
    return datetime.combine(day(day_offset), time(12), timezone.utc)


def record(entity: Entity, key: int | None, **overrides: object) -> dict:
    """Build a record from defaults that pass every validation rule, then apply `overrides`."""
    return {
        **dict(zip(entity.columns, _VALID_ROWS[entity])),
        entity.key: key,
        **overrides,
    }


def load(day_offset: int, *records: dict) -> list[dict]:
    """Return the records as bronze rows with the lineage of a single file ingested on `day(day_offset)`."""
    lineage = {
        "ingest_timestamp": get_noon_timestamp(day_offset),
        "source_file": f"load-{day_offset}",
    }
    return [
        {**lineage, "source_row": row_number, **values}
        for row_number, values in enumerate(records, 1)
    ]


def serialize_records(entity: Entity, records: Sequence[dict]) -> str:
    """Serialize the records in the entity's file format."""
    if entity.file_format == "json":
        return json.dumps(records, indent=1, ensure_ascii=False)
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer,
        list({name: None for values in records for name in values}),
        lineterminator="\n",
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def make_upload(
    entity: Entity, file_name: str, content: str | Sequence[dict], day_offset: int = 0
) -> dict:
    """Build an upload row dated `day(day_offset)` from raw text or from records to serialize."""
    text = content if isinstance(content, str) else serialize_records(entity, content)
    return {
        "file_path": f"{entity.name}/{file_name}",
        "entity": entity.name,
        "uploaded_at": get_noon_timestamp(day_offset),
        "content": text,
    }


def _create_bronze_table(entity: Entity, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {field.name: _ARROW_TYPES[field.bronze_type] for field in entity.fields}
        | _LINEAGE_FIELDS
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_bronze_df(
    spark: SparkSession, entity: Entity, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_create_bronze_table(entity, rows))


def create_uploads_df(spark: SparkSession, *uploads: dict) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(uploads, _UPLOAD_SCHEMA))


def write_export(
    folder: Path,
    bronze_rows: Mapping[Entity, Iterable[dict]],
    uploads: Sequence[dict] = (),
) -> Path:
    """Write the bronze tables and uploads to an export folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for entity in ENTITIES:
        pq.write_table(
            _create_bronze_table(entity, bronze_rows.get(entity, ())),
            folder / f"{entity.bronze_name}.parquet",
        )
    pq.write_table(
        pa.Table.from_pylist(uploads, _UPLOAD_SCHEMA), folder / "landing_files.parquet"
    )
    return folder


_KEY_CARDINALITIES = {
    "customer_id": 60,
    "product_id": 14,
    "order_id": 450,
    "order_item_id": 6000,
}
_ROW_COUNTS = {CUSTOMERS: 240, PRODUCTS: 150, ORDERS: 1500, ORDER_LINES: 5000}
_TYPICAL_VALUES = {
    "nombre": ("Ana", "Luis", "Íñigo"),
    "apellido": ("Ruiz", "Paz, hijo", 'el "Joven"'),
    "email": (
        *(f"buyer{index}@shop.example" for index in range(40)),
        "a@localhost",
        "no-at-sign",
        "a@b",
    ),
    "ciudad": ("Puerto Sol", "Ñuble"),
    "pais": ("Norland", "Surland", "Estia"),
    "fecha_registro": ("2022-05-01", "2023-02-28", "2024-02-29"),
    "segmento": ("Retail", "Premium"),
    "nombre_producto": ("Lampara Luma", "Mesa Roble", "Cable Volt"),
    "categoria": ("Hogar", "Electrónica", "Jardín"),
    "subcategoria": ("Básica", "Selecta"),
    "proveedor": ("Acme", "Bolsa & Cía."),
    "precio_unitario": (9.99, 10.0, 25.5, 1.005, 2.675),
    "stock_actual": (0, 5, 300),
    "canal_venta": ("portal", "aplicación", "sucursal"),
    "estado_pedido": ORDER_STATUSES,
    "total_pedido": (10.0, 20.0, 20.01, 77.125),
    "cantidad": (1, 1, 2, 5),
    "descuento": (0.0, 0.0, 0.1, 0.125, 1.0),
}
_EDGE_CASE_KEYS = (None, 0, -7, 2**63 - 1, -(2**63))
_EDGE_CASE_DATES = (
    None,
    "",
    "2024-02-30",
    "2024-3-1",
    " 2024-03-01",
    "01/03/2024",
    "2024-03-01T10:00",
    "2019-12-31",
)
_EDGE_CASE_NUMBERS = {
    "bigint": (None, 0, -3, 2**31 - 1, 2**31),
    "double": (
        None,
        0.0,
        -0.004,
        0.004,
        -1.005,
        1.01,
        999.995,
        99999999.99,
        99999999.995,
        1e300,
    ),
}
_NON_FINITE_VALUES = (float("nan"), float("inf"), float("-inf"))
_MISTYPED_VALUES = (
    "3 uds",
    "$ 12.50",
    "12,5",
    "7",
    " 8",
    "1.234,50",
    2.5,
    True,
    [1, 2],
)


def _generate_dirty_value(
    rng: Random, column: str, bronze_type: str, ingest_day: int
) -> object:
    """Generate a column value with a 1-in-12 chance of an edge case. Keys are skewed: about a third are 1."""
    is_edge_case = rng.random() < 1 / 12
    if column in _KEY_CARDINALITIES:
        return (
            rng.choice(_EDGE_CASE_KEYS)
            if is_edge_case
            else rng.choice([1, *rng.choices(range(_KEY_CARDINALITIES[column]), k=2)])
        )
    if column.startswith("fecha") and is_edge_case:
        return rng.choice(_EDGE_CASE_DATES)
    if column == "fecha_pedido":
        return day(ingest_day - rng.choice((-2, 1, 1, 1, 7, 8, 9, 60))).isoformat()
    value = rng.choice(_TYPICAL_VALUES[column])
    if is_edge_case and bronze_type == "string":
        return rng.choice(
            (None, "", " ", f"  {value} ", f"\t{value}", value.upper(), f"{value} 🛒")
        )
    return rng.choice(_EDGE_CASE_NUMBERS[bronze_type]) if is_edge_case else value


def _generate_dirty_record(rng: Random, entity: Entity, ingest_day: int) -> dict:
    return {
        field.name: _generate_dirty_value(
            rng, field.name, field.bronze_type, ingest_day
        )
        for field in entity.fields
    }


def _generate_dirty_bronze_rows(rng: Random, entity: Entity) -> list[dict]:
    """Generate shuffled bronze rows ingested in bursts over two years, with duplicates and day-boundary timestamps."""
    ingest_days = [
        start + offset
        for start in range(-420, 300, 88)
        for offset in (0, 1, 7, 8, 15, 30, 31)
    ]
    rows = load(ingest_days[0] - 1, record(entity, 1))
    for row_number in range(1, _ROW_COUNTS[entity]):
        ingest_day = rng.choice(ingest_days)
        boundary_offset = (
            timedelta(hours=-12)
            if ingest_day % 2
            else timedelta(hours=12, microseconds=-1)
        )
        row = _generate_dirty_record(rng, entity, ingest_day)
        if "precio_unitario" in row and rng.random() < 0.05:
            rescued_json = json.dumps({"precio_unitario": rng.choice(_MISTYPED_VALUES)})
            row["precio_unitario"] = rng.choice((None, None, *_NON_FINITE_VALUES))
            row["rescued_data"] = rng.choice(
                (rescued_json, rescued_json, rescued_json[:-1], f"[{rescued_json}]")
            )
        source_file = f"{entity.name}/{ingest_day}-{rng.choice('ab')}"
        rows.append(
            {
                **row,
                "ingest_timestamp": get_noon_timestamp(ingest_day) + boundary_offset,
                "source_file": source_file,
                "source_row": row_number,
            }
        )
    rows += rng.sample(rows, 10)
    return rng.sample(rows, len(rows))


def _generate_dirty_file_records(
    rng: Random, entity: Entity, file_index: int
) -> list[dict]:
    """Generate records with schema drift: reordered or missing columns, mistyped values, and new columns in later files."""
    columns = rng.sample(entity.columns, len(entity.columns) - (file_index == 3))
    extra_fields = (
        {"codigo": "00701", "meses": 12, "regalo": True} if file_index > 3 else {}
    )
    records = []
    for _ in range(_ROW_COUNTS[entity] // 20):
        values = _generate_dirty_record(rng, entity, 310 + file_index)
        if rng.random() < 0.1:
            values[rng.choice(columns)] = rng.choice(_MISTYPED_VALUES)
        records.append(
            {name: values[name] for name in columns}
            | (extra_fields if rng.random() < 0.7 else {})
        )
    return records


def _generate_dirty_uploads(rng: Random, entity: Entity) -> list[dict]:
    """Generate uploads with tied timestamps, re-uploaded paths, unusual file names, and empty or malformed content."""
    name_templates = [
        "b.{}",
        "a.{}",
        "año 2025 (1)+%.{}",
        "_hidden.{}",
        "../up.{}",
        "c.{}.gz",
        "a.{}",
        "a.{}",
    ]
    upload_days = [310, 310, 311, 320, 340, 341, 342, 343]
    file_records = [
        _generate_dirty_file_records(rng, entity, index)
        for index in range(len(name_templates))
    ]
    well_formed_text = serialize_records(entity, file_records[0])
    malformed_texts = {
        "csv": (
            "",
            "\n\n",
            f"{entity.key},nota\n",
            f"\n{entity.key},nota\n\n70\n71,a,surplus\n,\n",
        ),
        "json": (
            "",
            "[]",
            "{}",
            "[1]",
            "[{}]",
            "[{}, null]",
            well_formed_text[: len(well_formed_text) // 2],
            well_formed_text + well_formed_text,
        ),
    }[entity.file_format]
    return [
        *(
            make_upload(entity, template.format(entity.file_format), *args)
            for template, *args in zip(name_templates, file_records, upload_days)
        ),
        *(
            make_upload(entity, f"damaged-{index}", text, 330)
            for index, text in enumerate(malformed_texts)
        ),
        make_upload(entity, "damaged-0", well_formed_text, 331),
    ]


def generate_dirty_tables(seed: int = 7) -> tuple[dict[Entity, list[dict]], list[dict]]:
    """Generate bronze rows and uploads with hot keys, nulls, extreme numbers and dirty values in every column."""
    rng = Random(seed)
    bronze_rows = {
        entity: _generate_dirty_bronze_rows(rng, entity) for entity in ENTITIES
    }
    return bronze_rows, [
        upload for entity in ENTITIES for upload in _generate_dirty_uploads(rng, entity)
    ]
