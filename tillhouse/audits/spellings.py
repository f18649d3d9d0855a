"""Detect spelling variants that split one category, channel or country across multiple report rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.entities import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import first_per_group
from tillhouse.operators.stacking import union_all
from tillhouse.plans.warehouse import open_tables
from tillhouse.storage.scratch import materialize

# Silver string columns that reports group by.
LABEL_COLUMNS = {
    CUSTOMERS: ["ciudad", "pais", "segmento"],
    PRODUCTS: ["categoria", "subcategoria", "proveedor"],
    ORDERS: ["canal_venta", "estado_pedido"],
}


def normalize_label(text: Column) -> Column:
    """Lowercase a label, strip Spanish accents and remove non-alphanumeric characters."""
    return F.regexp_replace(
        F.translate(F.lower(text), "áéíóúü", "aeiouu"), r"[^\p{L}\p{N}]", ""
    )


def find_spelling_variants(labels_df: DataFrame) -> DataFrame:
    """Map each variant `value` to its column's most frequent spelling with the same normalized form (`usual_value`)."""
    counts_df = (
        labels_df.dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )
    counts_df = materialize(
        counts_df.withColumn("reading", normalize_label(F.col("value"))).filter(
            "reading != ''"
        )
    )
    match_keys = ["column_name", "reading"]
    canonical_df = first_per_group(
        counts_df, match_keys, [F.desc("row_count"), "value"]
    )
    canonical_df = canonical_df.withColumnsRenamed(
        {"value": "usual_value", "row_count": "usual_rows"}
    )
    return (
        lookup_join(counts_df, canonical_df, match_keys)
        .filter("value != usual_value")
        .drop("reading")
    )


def spelling_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map labels that differ only in case, accents or punctuation to their most frequent spelling."""
    tables = open_tables(spark, data_dir)
    labels_df = union_all(
        tables.silver(entity).unpivot([], columns, "column_name", "value")
        for entity, columns in LABEL_COLUMNS.items()
    )
    return find_spelling_variants(labels_df)
