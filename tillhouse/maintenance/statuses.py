"""A copy of the sales fact table synced with order status: completed orders are updated, cancelled ones deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import order_year_month
from tillhouse.model.entities import CANCELLED, ORDER_STATUSES, ORDERS
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.refining import clean_rows, get_latest_arrivals
from tillhouse.plans.warehouse import open_tables
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import materialize, output_folder
from tillhouse.storage.versions import (
    StoredTable,
    VersionedStore,
    repartition_for_write,
    list_partitions,
)

_SALES = "sales"


def latest_statuses(orders: DataFrame) -> DataFrame:
    """Return the `latest_status` of each bronze order, ignoring rows with an unknown status."""
    valid = clean_rows(orders, ORDERS).filter(
        F.col("estado_pedido").isin(*ORDER_STATUSES) & F.isnotnull("order_id")
    )
    return get_latest_arrivals(valid, "order_id").select(
        "order_id", F.col("estado_pedido").alias("latest_status")
    )


class LiveSales:
    """A stored copy of the sales fact table, partitioned by order month."""

    def __init__(self, location: Location):
        self.store = VersionedStore(location)

    def copy(self, facts: DataFrame) -> None:
        """Initialize the table from the facts, which hold each order's first ingested status."""
        base = self.store.current()
        self.store.publish(
            base,
            {
                _SALES: self._stage(
                    facts.withColumn("first_status", F.col("estado_pedido"))
                )
            },
        )

    def merge(self, statuses: DataFrame) -> None:
        """Merge the output of `latest_statuses`, rewriting only the affected month partitions. Never inserts rows."""
        base = self.store.current()
        sales = base.tables[_SALES]
        orders = sales.read().select("order_id", "date_key", "estado_pedido").distinct()
        latest_status = F.col("latest_status")
        is_stale = (latest_status == CANCELLED) | ~latest_status.eqNullSafe(
            F.col("estado_pedido")
        )
        changes = materialize(orders.join(statuses, "order_id").filter(is_stale))
        months = list_partitions(changes, order_year_month())
        if not months:
            return
        merged = (
            lookup_join(
                sales.only(months).read(),
                changes.select("order_id", latest_status),
                "order_id",
                "left",
            )
            .filter(~latest_status.eqNullSafe(CANCELLED))
            .withColumn("estado_pedido", F.coalesce(latest_status, "estado_pedido"))
            .select(*sales.schema.names)
        )
        self.store.publish(
            base, {_SALES: sales.without(months).extended(self._stage(merged))}
        )

    def _stage(self, sales: DataFrame) -> StoredTable:
        return self.store.stage(
            _SALES, repartition_for_write(sales, order_year_month()), order_year_month()
        )

    def read(self) -> DataFrame:
        """Return the current facts, with an `updated` flag for rows whose status differs from the initial one."""
        sales = self.store.current().tables[_SALES].read()
        return sales.withColumn(
            "updated", F.expr("estado_pedido IS DISTINCT FROM first_status")
        ).drop("first_status")


def order_status_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the sales fact table, merge all later status changes into it, and return the result."""
    tables = open_tables(spark, data_dir)
    sales = LiveSales(output_folder(spark, target))
    sales.copy(tables.star().facts)
    sales.merge(latest_statuses(tables.bronze(ORDERS)))
    return sales.read().select(
        "order_item_id", "order_id", "monto_total", "estado_pedido", "updated"
    )
