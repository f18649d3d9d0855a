"""SCD Type 2 history of list prices, and reports that compare sales against it."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import safe_divide, sum_or_zero
from tillhouse.functions.dates import order_day
from tillhouse.model.entities import ORDERS, PRODUCTS
from tillhouse.operators.history import (
    as_of_join,
    daily_snapshots,
    extend_history,
    versions,
)
from tillhouse.plans.warehouse import open_tables
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.views import IncrementalView

_SCHEMA = """
    product_id bigint, version int, precio_unitario decimal(10,2), valid_from date, valid_to date, is_current boolean
"""


class PriceHistory(IncrementalView):
    """SCD Type 2 history of each product's list price, updated incrementally from the product stream."""

    sources = (PRODUCTS,)

    def __init__(self, location: Location):
        super().__init__(location)
        self._table = KeyedTable(location / "table", PRODUCTS.key, _SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prices = daily_snapshots(batch, PRODUCTS, "precio_unitario")
        self._table.merge(prices, partial(extend_history, key=PRODUCTS.key), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


def build_price_history(products: DataFrame) -> DataFrame:
    """Build the same history as `PriceHistory` from all bronze products in a single batch."""
    return versions(
        daily_snapshots(products, PRODUCTS, "precio_unitario"), PRODUCTS.key
    )


def _daily_sales(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate sales by product and day, so a hot product joins its history once per day instead of per line."""
    grouped = facts.groupBy(
        F.col("product_key").alias("product_id"),
        order_day().alias("fecha"),
        *group_cols,
    )
    return grouped.agg(F.count("*").alias("lines"), F.sum("cantidad").alias("units"))


def list_price_gaps(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Count each product's lines sold below, above or without a list price as of the order date, and sum the gap."""
    daily_sales = _daily_sales(
        facts.withColumnRenamed("precio_unitario", "charged"), "charged"
    )
    charged_price = F.col("charged")
    list_price = F.col("precio_unitario")
    return (
        as_of_join(daily_sales, history, "product_id", "fecha")
        .groupBy(F.col("product_id").alias("product_key"))
        .agg(
            F.sum("lines").alias("line_count"),
            sum_or_zero("lines", where=list_price.isNull()).alias("unpriced_lines"),
            sum_or_zero("lines", where=charged_price < list_price).alias("below_lines"),
            sum_or_zero("lines", where=charged_price > list_price).alias("above_lines"),
            sum_or_zero(F.col("units") * (list_price - charged_price)).alias(
                "price_gap"
            ),
        )
    )


def units_around_changes(
    facts: DataFrame, history: DataFrame, days: int, as_of_date: date | None
) -> DataFrame:
    """Compare units sold in the periods before and after each list price change, each up to `days` long.

    The after period includes the change date. Periods are truncated at adjacent price changes and at the
    first or last sale of any product up to `as_of_date`; `days_before` and `days_after` hold their lengths.
    `elasticity` is the relative change in daily units divided by the relative change in price, using the
    midpoint formula. It is null if either period has zero days, or if both have no sales.
    """
    sales = _daily_sales(facts).filter(F.col("fecha") <= F.lit(as_of_date))
    sales = materialize(sales.withColumnRenamed("product_id", "sold_id"))
    first_day, last_day = (
        F.lit(day).cast("date")
        for day in sales.agg(F.min("fecha"), F.max("fecha")).first()
    )
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    changed_on = F.col("changed_on")
    changes = history.select(
        "product_id",
        F.col("valid_from").alias("changed_on"),
        F.lag("precio_unitario").over(product_window).alias("price_before"),
        F.col("precio_unitario").alias("price_after"),
        F.greatest(
            F.date_sub("valid_from", days), F.lag("valid_from").over(product_window)
        ).alias("since"),
        F.least(F.date_add("valid_from", days), "valid_to").alias("until"),
    ).dropna(subset="price_before")

    def count_observed_days(start: Column, end: Column) -> Column:
        overlap = F.datediff(
            F.least(end, F.date_add(last_day, 1)), F.greatest(start, first_day)
        )
        return F.when(last_day.isNotNull() & (overlap > 0), overlap).otherwise(0)

    join_condition = F.expr("product_id = sold_id AND fecha >= since AND fecha < until")
    period_lengths = count_observed_days(
        F.col("since"), changed_on
    ), count_observed_days(changed_on, F.col("until"))
    daily_rates = (
        safe_divide(F.col(f"units_{period}"), F.col(f"days_{period}"))
        for period in ("before", "after")
    )
    prices = F.col("price_before"), F.col("price_after")
    return (
        changes.withColumns(dict(zip(("days_before", "days_after"), period_lengths)))
        .join(sales, join_condition, "left")
        .groupBy(
            "product_id",
            "changed_on",
            "price_before",
            "price_after",
            "days_before",
            "days_after",
        )
        .agg(
            sum_or_zero("units", where=F.col("fecha") < changed_on).alias(
                "units_before"
            ),
            sum_or_zero("units", where=F.col("fecha") >= changed_on).alias(
                "units_after"
            ),
        )
        .withColumn(
            "elasticity", _relative_change(*daily_rates) / _relative_change(*prices)
        )
    )


def _relative_change(before: Column, after: Column) -> Column:
    return 2 * safe_divide(after - before, after + before)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the price history incrementally from the product deliveries and return it."""
    tables = open_tables(spark, data_dir)
    return PriceHistory.in_scratch(tables).backfill(tables)


def sales_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices charged for each product with its list price as of the order date."""
    tables = open_tables(spark, data_dir)
    return list_price_gaps(
        tables.star().facts, build_price_history(tables.bronze(PRODUCTS))
    )


def price_change_impact(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Measure the change in a product's daily sales after each list price change, over four weeks by default."""
    tables = open_tables(spark, data_dir)
    history = build_price_history(tables.bronze(PRODUCTS))
    return units_around_changes(
        tables.star().facts, history, days, tables.last_load_day(ORDERS)
    )
