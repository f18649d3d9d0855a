"""A product dimension with inferred members for late-arriving products, so that every sale has a matching row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import load_day
from tillhouse.model.entities import ORDER_LINES, ORDERS, PRODUCTS
from tillhouse.model.star import product_dimension, facts_with_availability
from tillhouse.parallel import run_concurrently
from tillhouse.plans.warehouse import open_tables
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import materialize, scratch_folder

_ATTRIBUTES = ("nombre_producto", "categoria", "precio_unitario")
_SCHEMA = """
    product_key bigint, nombre_producto string, categoria string, precio_unitario decimal(10,2),
    is_inferred boolean, inferred_in int
"""


def merge_members(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """Upsert dimension members. Actual products overwrite stored rows; inferred members are insert-only."""
    member = F.struct(*_ATTRIBUTES, "is_inferred", "inferred_in")
    old, new = F.col("old"), F.col("new")
    updated = new.withField("inferred_in", old.inferred_in)
    return (
        stored.select("product_key", member.alias("old"))
        .join(offered.select("product_key", member.alias("new")), "product_key", "full")
        .withColumn(
            "member",
            F.when(old.isNull(), new).when(~new.is_inferred, updated).otherwise(old),
        )
        .select("product_key", "member.*")
    )


class ProductDimension:
    """The stored dimension. `inferred_in` is the batch that inferred a member, and is kept after the product arrives."""

    def __init__(self, location: Location):
        self._table = KeyedTable(location, "product_key", _SCHEMA)

    def update(self, products: DataFrame, sales: DataFrame, batch_id: int) -> None:
        """Merge new dimension rows, plus an inferred member for each unmatched `product_key` in `sales`."""
        actual = products.select(
            "product_key", *_ATTRIBUTES, F.lit(False).alias("is_inferred")
        )
        updates = actual.join(
            sales.select("product_key").distinct(), "product_key", "full"
        ).fillna({"is_inferred": True})
        updates = updates.withColumn(
            "inferred_in", F.when(F.col("is_inferred"), batch_id)
        )
        self._table.merge(updates, merge_members, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


def inferred_product_members(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Build the dimension in two batches, the loads before `cutoff` and then the rest, and return it.

    `was_inferred` flags the keys that were inferred members after the first batch.
    """
    tables = open_tables(spark, data_dir)
    facts = facts_with_availability(tables.silver(ORDER_LINES), tables.silver(ORDERS))
    products, first_sales = run_concurrently(
        spark,
        lambda: materialize(
            tables.silver(PRODUCTS).select(
                *PRODUCTS.columns, load_day().alias("known_on")
            )
        ),
        lambda: materialize(
            facts.groupBy("product_key").agg(F.min("available_on").alias("known_on"))
        ),
    )
    dimension = ProductDimension(scratch_folder(spark, "product-members"))
    before_cutoff = F.col("known_on") < cutoff
    for batch_id, batch_filter in enumerate((before_cutoff, ~before_cutoff)):
        dimension.update(
            product_dimension(products.filter(batch_filter)),
            first_sales.filter(batch_filter),
            batch_id,
        )
    return (
        dimension.read()
        .withColumn("was_inferred", F.col("inferred_in").eqNullSafe(0))
        .drop("inferred_in")
    )
