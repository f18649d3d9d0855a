"""Synthetic texts and tables for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ner",
    "sa",
    "tu",
    "vor",
    "en",
    "shi",
    "da",
    "pu",
    "rel",
    "o",
    "bri",
    "gan",
    "wy",
)


def words(
    count: int, seed: object, syllables: tuple[str, ...] = _SYLLABLES
) -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


LONG_TEXT = prose(120_000, "long")
# Null and duplicate ids; null, empty, blank, very long and whitespace-free texts; a duplicate row; mixed scripts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, LONG_TEXT),
    (5, "x" * 70_000),
    (6, prose(60, "twice")),
    (6, prose(60, "twice")),
    (7, prose(40, "one of two")),
    (7, prose(40, "two of two")),
    (None, prose(30, "no id")),
    (None, None),
    (-(2**63), "Größe ΣΊΣΥΦΟΣ 数据 🛒\x00 é"),
    (2**63 - 1, "12 + 34"),
]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with each of `extra_columns` set to the literal "extra"."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("extra") for name in extra_columns}
    )


def create_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def read_pandas_table(export_dir: Path, name: str) -> pd.DataFrame:
    return pd.read_parquet(export_dir / f"{name}.parquet")
