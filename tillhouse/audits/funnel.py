"""Reconcile bronze with gold by tracking the outcome and amount of every ingested order line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import net_amount, sum_or_zero
from tillhouse.functions.dates import to_date_key, load_month
from tillhouse.model.entities import ORDER_LINES, ORDERS
from tillhouse.model.star import FACT_SALES
from tillhouse.operators.expectations import is_accepted, violates_fail_rule
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.refining import clean_rows
from tillhouse.operators.stacking import union_all
from tillhouse.plans.warehouse import open_tables
from tillhouse.sources.tables import Tables
from tillhouse.storage.scratch import materialize


def classify_line_outcomes(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Add a `fate` column to deduplicated lines: the first check that excludes the line, or `fact` if none does."""
    headers_df = orders_df.select(
        "order_id",
        F.col("customer_id").alias("customer_key"),
        to_date_key("fecha_pedido").alias("date_key"),
        is_accepted(ORDERS.rules).alias("order_in_silver"),
    )
    outcome = (
        F.when(violates_fail_rule(ORDER_LINES.rules), "failed_in_silver")
        .when(~is_accepted(ORDER_LINES.rules), "dropped_in_silver")
        .when(F.isnull("order_in_silver"), "order_missing")
        .when(~F.col("order_in_silver"), "order_removed")
        .when(violates_fail_rule(FACT_SALES.rules), "failed_in_gold")
        .when(~is_accepted(FACT_SALES.rules), "dropped_in_gold")
        .otherwise("fact")
    )
    priced_lines_df = lines_df.withColumns(
        {"product_key": F.col("product_id"), "monto_total": net_amount()}
    )
    return lookup_join(priced_lines_df, headers_df, "order_id", "left").withColumn(
        "fate", outcome
    )


def build_line_funnel(tables: Tables) -> DataFrame:
    """Aggregate line count and net amount by load month and outcome. Each month's counts sum to its bronze row count.

    Duplicate (`repeated`) totals are bronze minus deduplicated totals, which avoids identifying each duplicate row.
    """

    def aggregate_by_outcome(df: DataFrame) -> DataFrame:
        return df.groupBy("load_month", "fate").agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("monto_total").alias("monto_total"),
        )

    line_cols = {
        "load_month": load_month(),
        "line_count": F.lit(1),
        "monto_total": net_amount(),
    }
    duplicate_label = {"fate": F.lit("repeated")}
    outcomes_df = classify_line_outcomes(
        tables.candidates(ORDER_LINES), tables.candidates(ORDERS)
    )
    deduped_totals_df = materialize(
        aggregate_by_outcome(outcomes_df.withColumns(line_cols))
    )
    bronze_totals_df = aggregate_by_outcome(
        clean_rows(tables.bronze(ORDER_LINES), ORDER_LINES).withColumns(
            line_cols | duplicate_label
        )
    )
    negated_totals_df = deduped_totals_df.withColumns(
        {name: -F.col(name) for name in ("line_count", "monto_total")} | duplicate_label
    )
    return aggregate_by_outcome(
        union_all([deduped_totals_df, bronze_totals_df, negated_totals_df])
    ).filter("line_count > 0")


def order_line_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingested lines by load month and outcome: duplicate, rejected, missing its order, or published."""
    return build_line_funnel(open_tables(spark, data_dir))
