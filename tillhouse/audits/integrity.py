"""Cross-table integrity checks that row-level rules cannot express."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import AMOUNT_SUM_TYPE, zero_if_null, total_amount
from tillhouse.model.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Entity,
)
from tillhouse.operators.expectations import is_accepted
from tillhouse.operators.joins import null_safe_join, lookup_join
from tillhouse.operators.stacking import with_label_columns, union_all
from tillhouse.plans.warehouse import open_tables
from tillhouse.sources.tables import Tables
from tillhouse.storage.scratch import materialize, materialize_each

# Each relation is a (child, parent) pair, where the child references the parent's primary key.
FOREIGN_KEY_RELATIONS = {
    "order_customer": (ORDERS, CUSTOMERS),
    "line_order": (ORDER_LINES, ORDERS),
    "line_product": (ORDER_LINES, PRODUCTS),
}


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Find silver foreign keys with no parent in silver, and the cause: `removed` by a rule or `never_arrived`."""

    def select_keys(entity: Entity) -> DataFrame:
        key_cols = [other.key for other in ENTITIES if other.key in entity.columns]
        return tables.candidates(entity).select(
            *key_cols, is_accepted(entity.rules).alias("in_silver")
        )

    keys_by_entity = materialize_each(tables.spark, select_keys, ENTITIES)

    def find_missing_parents(child: Entity, parent: Entity) -> DataFrame:
        cause = F.when(F.isnull("in_silver"), "never_arrived").otherwise("removed")
        return (
            keys_by_entity[child]
            .filter(F.col("in_silver") & F.isnotnull(parent.key))
            .groupBy(parent.key)
            .agg(F.count("*").alias("child_rows"))
            .join(
                keys_by_entity[parent].select(parent.key, "in_silver"),
                parent.key,
                "left",
            )
            .filter("in_silver IS NOT TRUE")
            .select(
                F.col(parent.key).alias("missing_key"),
                "child_rows",
                cause.alias("cause"),
            )
        )

    return union_all(
        with_label_columns(find_missing_parents(*pair), relation=relation)
        for relation, pair in FOREIGN_KEY_RELATIONS.items()
    )


def reconcile_totals(
    orders_df: DataFrame,
    fact_totals_df: DataFrame,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Compare each silver order's header total with its fact total, labeling it `match`, `mismatch` or `no_lines`."""
    difference = (F.col("total_pedido") - zero_if_null("monto_total")).cast(
        AMOUNT_SUM_TYPE
    )
    match_status = F.when(F.isnull("line_count"), "no_lines").when(
        F.abs(difference) <= tolerance, "match"
    )
    return orders_df.join(
        fact_totals_df.select("order_id", "line_count", "monto_total"),
        "order_id",
        "left",
    ).select(
        "order_id",
        "total_pedido",
        zero_if_null("line_count").alias("line_count"),
        zero_if_null("monto_total").alias("monto_total"),
        difference.alias("difference"),
        match_status.otherwise("mismatch").alias("verdict"),
    )


def find_duplicate_orders(facts_df: DataFrame) -> DataFrame:
    """Find orders with the same customer, date, channel and lines as an order with a lower ID (`original_id`).

    Lines are compared by the sum of their 64-bit hashes, which ignores row order and avoids collecting
    each order's lines. Duplicates link to the lowest ID in their group, not to each other. A high
    `orders_that_day` indicates a shared account, such as for walk-in customers, where matches may be coincidental.
    """
    line_hash = F.xxhash64(
        "product_key", "cantidad", "precio_unitario", "descuento"
    ).cast("decimal(20,0)")
    header_cols = ["customer_key", "date_key", "canal_venta"]
    line_aggs = (
        F.count("*").alias("line_count"),
        total_amount(),
        F.sum(line_hash).alias("digest"),
    )
    orders_df = materialize(facts_df.groupBy("order_id", *header_cols).agg(*line_aggs))

    match_keys = [*header_cols, "line_count", "monto_total", "digest"]
    groups_df = orders_df.groupBy(*match_keys).agg(
        F.min("order_id").alias("original_id"), F.count("*").alias("twins")
    )
    duplicates_df = null_safe_join(
        orders_df, groups_df.filter("twins > 1"), match_keys
    ).filter("order_id > original_id")
    daily_counts_df = orders_df.groupBy("customer_key", "date_key").agg(
        F.count("*").alias("orders_that_day")
    )
    duplicates_df = lookup_join(
        duplicates_df,
        daily_counts_df.filter("orders_that_day > 1"),
        ["customer_key", "date_key"],
    )
    return duplicates_df.select(
        "order_id",
        "original_id",
        *header_cols,
        "line_count",
        "monto_total",
        "orders_that_day",
    )


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, orders and products that are referenced but missing, which not-null rules cannot detect."""
    return find_orphan_keys(open_tables(spark, data_dir))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's header total with its lines. Mismatches are reported, not dropped."""
    tables = open_tables(spark, data_dir)
    return reconcile_totals(tables.silver(ORDERS), tables.star().orders)


def duplicate_order_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that may have been resubmitted under a different ID, which key-based deduplication misses."""
    return find_duplicate_orders(open_tables(spark, data_dir).star().facts)
