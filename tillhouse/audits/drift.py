"""Detect distribution drift in ingested data, which row-level quality rules cannot catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import zero_if_null, sum_or_zero
from tillhouse.functions.dates import load_month, month_number
from tillhouse.model.entities import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, Entity
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.refining import clean_rows
from tillhouse.operators.stacking import union_per_entity
from tillhouse.plans.warehouse import open_tables
from tillhouse.storage.scratch import materialize

# Columns that reports group by or aggregate. Keys, names and dates are excluded because they are expected to change.
MONITORED_COLUMNS = {
    CUSTOMERS: ("pais", "segmento"),
    PRODUCTS: ("categoria", "precio_unitario", "stock_actual"),
    ORDERS: ("canal_venta", "estado_pedido", "total_pedido"),
    ORDER_LINES: ("cantidad", "precio_unitario", "descuento"),
}
_COLUMN_KEYS = ["entity", "column_name"]
_COLUMN_MONTH_KEYS = [*_COLUMN_KEYS, "load_month"]


def bucket_by_magnitude(number: Column) -> Column:
    """Assign a number to a signed, base-2 logarithmic bucket."""
    hundredths = (number.cast("decimal(12,2)") * 100).cast("bigint")
    return (F.signum(hundredths) * F.length(F.bin(F.abs(hundredths)))).cast("int")


def value_counts(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Count rows per monitored column, load month and cleaned value. Numeric values are bucketed by magnitude."""
    value_cols = [
        (
            F.col(field.name)
            if field.bronze_type == "string"
            else bucket_by_magnitude(F.col(field.name)).cast("string")
        )
        for field in entity.fields
    ]
    monitored_cols = [
        value.alias(name)
        for name, value in zip(entity.columns, value_cols)
        if name in MONITORED_COLUMNS[entity]
    ]
    unpivoted_df = clean_rows(bronze_df, entity).unpivot(
        [load_month().alias("load_month")], monitored_cols, "column_name", "value"
    )
    return unpivoted_df.groupBy("column_name", "load_month", "value").agg(
        F.count("*").alias("rows")
    )


def compute_monthly_drift(counts_df: DataFrame) -> DataFrame:
    """Compute month-over-month drift per column from `value_counts`, or null if the previous month has no rows.

    `drift` is the total variation distance: the share of rows that would have to change value to match
    the previous month's distribution. `unseen_share` is the share of rows with a value absent from that month.
    """
    counts_df = materialize(counts_df)
    monthly_totals_df = counts_df.groupBy(*_COLUMN_MONTH_KEYS).agg(
        F.sum("rows").alias("row_count")
    )
    shares_df = lookup_join(
        counts_df, monthly_totals_df, _COLUMN_MONTH_KEYS
    ).withColumn("share", F.col("rows") / F.col("row_count"))

    def previous_month_value(col_name: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            month_number(F.year("load_month"), F.month("load_month"))
        )
        return F.max(col_name).over(window.rangeBetween(-1, -1))

    drift_df = (
        shares_df.withColumn(
            "before", previous_month_value("share", *_COLUMN_KEYS, "value")
        )
        .groupBy(*_COLUMN_MONTH_KEYS, "row_count")
        .agg(
            F.sum(
                F.greatest(F.col("share") - zero_if_null("before"), F.lit(0.0))
            ).alias("drift"),
            sum_or_zero("share", where=F.isnull("before")).alias("unseen_share"),
        )
    )
    has_previous_month = previous_month_value("row_count", *_COLUMN_KEYS).isNotNull()
    return drift_df.withColumns(
        {
            name: F.when(has_previous_month, F.col(name))
            for name in ("drift", "unseen_share")
        }
    )


def column_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between consecutive load months for each monitored column."""
    tables = open_tables(spark, data_dir)
    return compute_monthly_drift(
        union_per_entity(lambda entity: value_counts(tables.bronze(entity), entity))
    )
