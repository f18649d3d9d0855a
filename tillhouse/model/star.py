"""The star schema: three dimensions and the sales fact table, all derived from silver tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import net_amount, total_amount
from tillhouse.functions.dates import to_date_key, load_day
from tillhouse.model.entities import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, Entity
from tillhouse.model.rules import QualityRule, Severity
from tillhouse.operators.expectations import is_accepted
from tillhouse.operators.joins import lookup_join

_SATURDAY = 5  # `weekday` returns 0 for Monday
# Fact columns that come from the order header and are the same on every line of an order.
ORDER_HEADER = ("customer_key", "date_key", "canal_venta", "estado_pedido")


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition. `build` takes the silver tables of `sources` and returns unvalidated rows."""

    name: str
    description: str
    key: str
    sources: tuple[Entity, ...]
    build: Callable[..., DataFrame]
    rules: tuple[QualityRule, ...]

    def candidates(self, silver: Callable[[Entity], DataFrame]) -> DataFrame:
        """Build the table's rows without applying its quality rules."""
        return self.build(*map(silver, self.sources))


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension from silver, using `customer_id` as the key."""
    return customers.selectExpr("customer_id AS customer_key", *CUSTOMERS.columns)


def product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension from silver, using `product_id` as the key."""
    return products.selectExpr("product_id AS product_key", *PRODUCTS.columns)


def date_dimension(orders: DataFrame) -> DataFrame:
    """Build calendar attributes for each distinct order date. Orders without a date produce one null row."""
    order_date = F.col("fecha_pedido")
    attributes = {
        "fecha": order_date,
        "date_key": to_date_key(order_date),
        "anio": F.year(order_date),
        "mes": F.month(order_date),
        "dia": F.day(order_date),
        "trimestre": F.quarter(order_date),
        "nombre_mes": F.date_format(order_date, "MMMM"),
        "dia_semana": F.date_format(order_date, "EEEE"),
        "es_fin_de_semana": F.weekday(order_date) >= _SATURDAY,
    }
    return (
        orders.select(order_date)
        .distinct()
        .select(*(value.alias(name) for name, value in attributes.items()))
    )


def sales_candidates(
    lines: DataFrame, orders: DataFrame, *carried: str, how: str = "inner"
) -> DataFrame:
    """Join lines to their orders and add dimension keys and the net amount. `how="left"` keeps unmatched lines.

    `carried` lists extra columns to pass through from either side, such as lineage columns.
    """
    # Sources may add arbitrary columns to either side, so project before the join to avoid name collisions.
    lines = lines.select(
        *ORDER_LINES.columns, *(name for name in carried if name in lines.columns)
    )
    orders = orders.select(
        *ORDERS.columns, *(name for name in carried if name in orders.columns)
    )
    return lookup_join(lines, _with_dimension_keys(orders), "order_id", how).select(
        "order_item_id",
        "order_id",
        "customer_key",
        F.col("product_id").alias("product_key"),
        "date_key",
        "cantidad",
        "precio_unitario",
        "descuento",
        net_amount().alias("monto_total"),
        "canal_venta",
        "estado_pedido",
        *carried,
    )


def _with_dimension_keys(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {"customer_key": F.col("customer_id"), "date_key": to_date_key("fecha_pedido")}
    )


def sales_per_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return `sales_facts` totals per order. Lines are pre-aggregated, so the join has one row per order."""
    header_rules = [
        rule for rule in FACT_SALES.rules if rule.predicate.startswith(ORDER_HEADER)
    ]
    line_rules = [rule for rule in FACT_SALES.rules if rule not in header_rules]
    priced_lines = lines.withColumns(
        {"product_key": F.col("product_id"), "monto_total": net_amount()}
    )
    by_order = priced_lines.filter(is_accepted(line_rules)).groupBy("order_id")
    order_totals = by_order.agg(F.count("*").alias("line_count"), total_amount())
    headers = _with_dimension_keys(orders.select(*ORDERS.columns)).filter(
        is_accepted(header_rules)
    )
    return headers.select("order_id", *ORDER_HEADER).join(order_totals, "order_id")


def sales_facts(lines: DataFrame, orders: DataFrame, *carried: str) -> DataFrame:
    """Return the sales candidates that pass the fact table's fail and drop rules."""
    return sales_candidates(lines, orders, *carried).filter(
        is_accepted(FACT_SALES.rules)
    )


def facts_with_availability(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Build sales facts with availability columns. The silver inputs must include their ingestion time.

    `available_on` is the later of the line's and the order's load dates. `wait_days` is the number
    of days from the line's load to the order's load, negative if the order arrived first.
    """
    lines = lines.withColumn("line_day", load_day())
    orders = orders.withColumn("header_day", load_day())
    timing = {
        "available_on": F.greatest("line_day", "header_day"),
        "wait_days": F.datediff("header_day", "line_day"),
    }
    return (
        sales_facts(lines, orders, "line_day", "header_day")
        .withColumns(timing)
        .drop("line_day", "header_day")
    )


DIM_CUSTOMER = GoldTable(
    name="dim_cliente",
    description="One row per customer with a valid email.",
    key="customer_key",
    sources=(CUSTOMERS,),
    build=customer_dimension,
    rules=(
        QualityRule("customer_key_not_null", Severity.FAIL, "customer_key IS NOT NULL"),
    ),
)

DIM_PRODUCT = GoldTable(
    name="dim_producto",
    description="One row per product, with the price and stock of its first delivery.",
    key="product_key",
    sources=(PRODUCTS,),
    build=product_dimension,
    rules=(
        QualityRule("product_key_not_null", Severity.FAIL, "product_key IS NOT NULL"),
    ),
)

DIM_DATE = GoldTable(
    name="dim_fecha",
    description="One row per day on which an order was placed.",
    key="date_key",
    sources=(ORDERS,),
    build=date_dimension,
    rules=(QualityRule("date_key_not_null", Severity.FAIL, "date_key IS NOT NULL"),),
)

FACT_SALES = GoldTable(
    name="fact_ventas",
    description="One row per order line of any order status, with its net amount.",
    key="order_item_id",
    sources=(ORDER_LINES, ORDERS),
    build=sales_candidates,
    rules=(
        QualityRule(
            "fk_customer_key_not_null", Severity.FAIL, "customer_key IS NOT NULL"
        ),
        QualityRule(
            "fk_product_key_not_null", Severity.FAIL, "product_key IS NOT NULL"
        ),
        QualityRule("fk_date_key_not_null", Severity.FAIL, "date_key IS NOT NULL"),
        QualityRule("cantidad_no_negativa", Severity.DROP, "cantidad > 0"),
        QualityRule("monto_total_no_negativo", Severity.DROP, "monto_total >= 0"),
        QualityRule(
            "precio_unitario_no_negativo", Severity.WARN, "precio_unitario >= 0"
        ),
    ),
)

GOLD_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT_SALES)


class StarSchema:
    """A consistent set of gold tables, each planned lazily when a report accesses it."""

    def __init__(
        self,
        table: Callable[[GoldTable], DataFrame],
        orders: Callable[[], DataFrame] | None = None,
        silver: Callable[[Entity], DataFrame] | None = None,
    ):
        self.table = table
        self._orders = orders
        self._silver = silver

    @classmethod
    def from_silver(cls, silver: Callable[[Entity], DataFrame]) -> StarSchema:
        """Build the star schema as views over silver, excluding rows that a refresh would reject."""
        return cls(
            lambda table: table.candidates(silver).filter(is_accepted(table.rules)),
            lambda: sales_per_order(silver(ORDER_LINES), silver(ORDERS)),
            silver,
        )

    def with_facts(self, facts: DataFrame) -> StarSchema:
        """Return a star schema with the same dimensions and the given facts, such as a subset or an aggregate."""
        return StarSchema(
            lambda table: facts if table is FACT_SALES else self.table(table)
        )

    def with_statuses(self, statuses: Collection[str]) -> StarSchema:
        """Return a star schema with its facts filtered by order status. Empty `statuses` applies no filter."""
        if not statuses:
            return self
        status_filter = F.col("estado_pedido").isin(*statuses)
        orders = (lambda: self.orders.filter(status_filter)) if self._orders else None
        return StarSchema(
            self.with_facts(self.facts.filter(status_filter)).table, orders
        )

    def described_facts(
        self, customer_cols: Sequence[str], product_cols: Sequence[str]
    ) -> DataFrame:
        """Enrich the facts with the given customer and product attributes, which are null for unmatched keys.

        When built from silver, orders and lines are enriched before they are joined, so the customer
        lookup runs once per order.
        """
        customers = self.customers.select("customer_key", *customer_cols)
        # A sort-merge join would sort all lines of a hot product key in a single task.
        products = self.products.select("product_key", *product_cols).hint(
            "shuffle_hash"
        )
        if not self._silver:
            facts = lookup_join(self.facts, products, "product_key", "left")
            return lookup_join(facts, customers, "customer_key", "left")
        lines, orders = (
            self._silver(entity).select(*entity.columns)
            for entity in (ORDER_LINES, ORDERS)
        )
        lines = lookup_join(
            lines, products.toDF("product_id", *product_cols), "product_id", "left"
        )
        orders = lookup_join(
            orders, customers.toDF("customer_id", *customer_cols), "customer_id", "left"
        )
        return sales_facts(lines, orders, *customer_cols, *product_cols)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table(DIM_CUSTOMER)

    @cached_property
    def products(self) -> DataFrame:
        return self.table(DIM_PRODUCT)

    @cached_property
    def dates(self) -> DataFrame:
        return self.table(DIM_DATE)

    @cached_property
    def facts(self) -> DataFrame:
        return self.table(FACT_SALES)

    @cached_property
    def orders(self) -> DataFrame:
        """The facts aggregated by order: `order_id`, the `ORDER_HEADER` columns, `line_count` and `monto_total`."""
        if self._orders:
            return self._orders()
        return self.facts.groupBy("order_id", *ORDER_HEADER).agg(
            F.count("*").alias("line_count"), total_amount()
        )

    @property
    def sales(self) -> DataFrame:
        """`monto_total` and the `ORDER_HEADER` columns at line or order grain, whichever is cheaper to compute."""
        return self.orders if self._orders else self.facts
