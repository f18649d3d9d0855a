"""Order-grain and customer-grain aggregates of the sales fact table, shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import total_amount
from tillhouse.functions.dates import order_day


def aggregate_order_totals(facts: DataFrame, *header_cols: str) -> DataFrame:
    """Aggregate facts to one row per order with `line_count`, `monto_total` and the given order header columns.

    An order has one customer, date, channel and status. Counting these rows therefore gives
    exact distinct order counts by any of those columns, without a distinct aggregate.
    """
    return facts.groupBy("order_id", *header_cols).agg(
        F.count("*").alias("line_count"), total_amount()
    )


def aggregate_customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate `StarSchema.orders` to one row per `customer_key` with `last_order`, `order_count` and `monto_total`."""
    grouped = orders.groupBy("customer_key")
    return grouped.agg(
        F.max(order_day()).alias("last_order"),
        F.count("*").alias("order_count"),
        total_amount(),
    )
