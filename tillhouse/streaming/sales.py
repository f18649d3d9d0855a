"""Live views of sales: facts joined from the order and order line streams, and totals per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import net_amount, total_amount
from tillhouse.model.entities import ORDER_LINES, ORDERS, Entity
from tillhouse.model.star import facts_with_availability
from tillhouse.operators.portions import with_small_tasks
from tillhouse.operators.refining import arrival_order_columns
from tillhouse.operators.stacking import with_label_columns
from tillhouse.parallel import parallel_map
from tillhouse.plans.warehouse import open_tables
from tillhouse.sources.tables import Tables
from tillhouse.storage.appends import AppendTable
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.arrivals import FirstArrivalLog
from tillhouse.streaming.views import IncrementalView

_FACT_SCHEMA = """
    order_item_id bigint, order_id bigint, customer_key bigint, product_key bigint, date_key int,
    monto_total decimal(28,4), available_on date, wait_days int
"""
_TOTALS_SCHEMA = "categoria string, subcategoria string, line_count bigint, units bigint, monto_total decimal(38,4)"


class FactJoin(IncrementalView):
    """Appends a fact once an order line and its order have both arrived, at most `wait_days` apart.

    Each micro-batch is joined to the last `wait_days` of the other side, read from Parquet with a
    filter on load day. Spark's stream-stream join would keep all lines of an order in one state
    partition, whereas a batch join can split a skewed join key across tasks.
    """

    sources = (ORDER_LINES, ORDERS)

    def __init__(self, location: Location, wait_days: int = 30):
        super().__init__(location)
        self.facts = AppendTable.create(
            location / "facts", _FACT_SCHEMA, "Sales facts, as they became complete."
        )
        self._arrivals = {
            entity: FirstArrivalLog(entity, location / entity.name)
            for entity in self.sources
        }
        self._wait_days = wait_days

    def update(self, *bronze_streams: DataFrame) -> None:
        """Process the union of the order line and order streams, so a single checkpoint covers both."""
        lines_df, orders_df = (
            with_label_columns(stream, entity=entity.name)
            for entity, stream in zip(self.sources, bronze_streams)
        )
        super().update(lines_df.unionByName(orders_df, allowMissingColumns=True))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def ingest_entity(entity: Entity) -> DataFrame:
            entity_df = batch_df.filter(F.col("entity") == entity.name).select(
                *entity.columns, *arrival_order_columns(batch_df)
            )
            return self._arrivals[entity].admit(entity_df, batch_id)

        new_lines_df, new_orders_df = parallel_map(
            batch_df.sparkSession, ingest_entity, self._arrivals
        ).values()
        load_days_df = new_lines_df.select("load_day").union(
            new_orders_df.select("load_day")
        )
        lookback_start = load_days_df.agg(
            F.date_sub(F.min("load_day"), self._wait_days)
        ).first()[0]
        prior_lines_df, prior_orders_df = (
            log.admitted_before(batch_id).filter(
                F.col("load_day") >= F.lit(lookback_start)
            )
            for log in self._arrivals.values()
        )
        facts_df = facts_with_availability(
            new_lines_df, new_orders_df.union(prior_orders_df)
        ).union(facts_with_availability(prior_lines_df, new_orders_df))
        on_time_df = facts_df.filter(F.abs("wait_days") <= self._wait_days).select(
            *self.facts.schema.names
        )
        self.facts.append(with_small_tasks(on_time_df), batch_id)

    def read(self) -> DataFrame:
        return self.facts.read()


def category_totals(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Aggregate line count, units and net amount by category and subcategory (both null for unknown products)."""
    valid_lines_df = lines_df.withColumn("monto_total", net_amount()).filter(
        F.col("monto_total") >= 0
    )
    product_totals_df = valid_lines_df.groupBy(
        F.col("product_id").alias("product_key")
    ).agg(
        F.count("*").alias("line_count"),
        F.sum("cantidad").alias("units"),
        total_amount(),
    )
    return _sum_by_category(product_totals_df.join(products_df, "product_key", "left"))


def _sum_by_category(totals_df: DataFrame) -> DataFrame:
    agg_exprs = (
        F.sum(name).alias(name) for name in ("line_count", "units", "monto_total")
    )
    return totals_df.groupBy("categoria", "subcategoria").agg(*agg_exprs)


class CategoryTotals(IncrementalView):
    """Running sales totals from the order line stream alone, enriched with the product dimension."""

    sources = (ORDER_LINES,)

    def __init__(self, location: Location, products_df: DataFrame):
        super().__init__(location)
        self.totals = KeyedTable(location / "totals", "categoria", _TOTALS_SCHEMA)
        self._arrivals = FirstArrivalLog(ORDER_LINES, location / "arrivals")
        self._products = materialize(
            products_df.select("product_key", "categoria", "subcategoria")
        )

    @classmethod
    def open(cls, location: Location, tables: Tables) -> CategoryTotals:
        return cls(location, tables.star().products)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = category_totals(
            self._arrivals.admit(batch_df, batch_id), self._products
        )
        self.totals.merge(
            batch_totals_df,
            lambda existing, updates: _sum_by_category(existing.unionByName(updates)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.totals.read()


def stream_fact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and order line streams over several runs with a 30-day join window, and return the facts."""
    tables = open_tables(spark, data_dir)
    return FactJoin.in_scratch(tables).backfill(tables)


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order line stream over several runs and return totals per category and subcategory."""
    tables = open_tables(spark, data_dir)
    return CategoryTotals.in_scratch(tables).backfill(tables)
