"""A month-end inventory snapshot fact table. The product dimension only has the stock from each product's first load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import load_day, load_month
from tillhouse.model.entities import PRODUCTS
from tillhouse.operators.refining import get_latest_arrivals, get_valid_arrivals
from tillhouse.plans.warehouse import open_tables
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import output_folder
from tillhouse.storage.versions import VersionedStore, repartition_for_write

_FACT = "fact_inventario"


def month_end_stock(products: DataFrame) -> DataFrame:
    """Return each bronze product's latest valid stock and price per month, forward-filled through the last load month.

    Products are deduplicated to one row per month first, so window partitions are bounded by the number of months.
    `stock_value` is null where the stock is null or negative.
    """
    valid_products = get_valid_arrivals(products, PRODUCTS).withColumn(
        "month", load_month()
    )
    next_month = F.lead("month").over(Window.partitionBy("product_id").orderBy("month"))
    snapshots = get_latest_arrivals(valid_products, "product_id", "month").withColumn(
        "until", F.add_months(next_month, -1)
    )
    snapshots = snapshots.withColumn(
        "until", F.coalesce("until", products.agg(F.max(load_month())).scalar())
    )
    stock = F.col("stock_actual")
    return snapshots.select(
        F.col("product_id").alias("product_key"),
        F.explode(
            F.sequence(F.lit(0), F.months_between("until", "month").cast("int"))
        ).alias("months_on"),
        "*",
    ).select(
        "product_key",
        F.add_months("month", F.col("months_on")).alias("snapshot_month"),
        "stock_actual",
        "precio_unitario",
        load_day().alias("reported_on"),
        F.when(stock >= 0, stock * F.col("precio_unitario")).alias("stock_value"),
    )


class InventoryFact:
    """The published inventory fact table, partitioned by month."""

    def __init__(self, location: Location):
        self.store = VersionedStore(location)

    def refresh(self, products: DataFrame) -> None:
        """Apply new bronze rows. A load never affects earlier months, so closed partitions are not rewritten."""
        base = self.store.current()
        row_count, last_month = products.agg(
            F.count("*"), F.max(load_month()).cast("string")
        ).first()
        if row_count == base.notes.get("rows"):
            return
        month = F.col("snapshot_month")
        first_open_month = base.notes.get("last_month")
        stock = month_end_stock(products)
        stock = stock.filter(month >= first_open_month) if first_open_month else stock
        fact = self.store.stage(_FACT, repartition_for_write(stock, month), month)
        if first_open_month:
            fact = base.tables[_FACT].without([first_open_month]).extended(fact)
        self.store.publish(base, {_FACT: fact}, rows=row_count, last_month=last_month)

    def read(self) -> DataFrame:
        return self.store.current().tables[_FACT].read()


def gold_fact_inventory(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return each product's month-end stock, valued at its list price."""
    fact = InventoryFact(output_folder(spark, target))
    fact.refresh(open_tables(spark, data_dir).bronze(PRODUCTS))
    return fact.read()
