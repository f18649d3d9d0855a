"""Current and as-of-order customer versions. Silver keeps only each customer's first version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import total_amount
from tillhouse.functions.dates import load_day, order_day
from tillhouse.model.entities import CUSTOMERS
from tillhouse.model.star import StarSchema
from tillhouse.operators.history import as_of_join, daily_snapshots, versions
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.refining import (
    ARRIVAL_COLUMNS,
    ARRIVAL_SCHEMA,
    get_valid_arrivals,
    with_arrival_columns,
)
from tillhouse.plans.warehouse import open_tables
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.locations import Location
from tillhouse.streaming.views import IncrementalView

_SCHEMA = f"""
    customer_id bigint, nombre string, apellido string, email string, ciudad string, pais string,
    fecha_registro date, segmento string, versions bigint, {ARRIVAL_SCHEMA}
"""


def upsert_latest(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return each customer's latest values, including nulls, with the version count in `versions`.

    Only arrivals newer than the stored record are applied, so replaying a load is idempotent.
    """
    arrival_order = F.struct(*ARRIVAL_COLUMNS)
    stored_arrivals = stored.select(
        "customer_id", arrival_order.alias("stored_arrival")
    )
    is_newer = F.isnull("stored_arrival") | (arrival_order > F.col("stored_arrival"))
    updates = lookup_join(arrivals, stored_arrivals, "customer_id", "left").filter(
        is_newer
    )
    columns = [*CUSTOMERS.columns, *ARRIVAL_COLUMNS]
    return (
        stored.unionByName(
            updates.select(*columns).distinct().withColumn("versions", F.lit(1))
        )
        .groupBy("customer_id")
        .agg(
            F.max_by(F.struct(*columns), arrival_order).alias("latest"),
            F.sum("versions").alias("versions"),
        )
        .select("latest.*", "versions")
    )


class CurrentCustomers(IncrementalView):
    """An incremental view of each customer's latest valid version, upserted from the customer stream."""

    sources = (CUSTOMERS,)

    def __init__(self, location: Location):
        super().__init__(location)
        self._table = KeyedTable(location / "table", "customer_id", _SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(
            get_valid_arrivals(with_arrival_columns(batch), CUSTOMERS),
            upsert_latest,
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            *CUSTOMERS.columns, "versions", load_day().alias("updated_on")
        )


def segment_migration(star: StarSchema, history: DataFrame) -> DataFrame:
    """Aggregate yearly orders and sales by the customer's dimension segment and `history` segment as of the order date.

    Orders that predate the customer's first load fall back to the dimension's segment.
    """
    daily_sales = (
        star.orders.groupBy(
            F.col("customer_key").alias("customer_id"), order_day().alias("fecha")
        )
        .agg(F.count("*").alias("order_count"), total_amount())
        .join(
            star.customers.selectExpr("customer_id", "segmento AS first_segment"),
            "customer_id",
        )
    )
    segment_at_order = F.expr(
        "if(version IS NULL, first_segment, segmento) AS segment_at_order"
    )
    return (
        as_of_join(daily_sales, history, "customer_id", "fecha")
        .groupBy(F.year("fecha").alias("anio"), "first_segment", segment_at_order)
        .agg(F.sum("order_count").alias("order_count"), total_amount())
    )


def customers_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer loads in several batches, and return each customer's latest valid version."""
    tables = open_tables(spark, data_dir)
    return CurrentCustomers.in_scratch(tables).backfill(tables)


def sales_by_segment_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down sales by first segment and segment at order time, showing what reports attribute to a stale segment."""
    tables = open_tables(spark, data_dir)
    segments = daily_snapshots(tables.bronze(CUSTOMERS), CUSTOMERS, "segmento")
    return segment_migration(tables.star(), versions(segments, CUSTOMERS.key))
