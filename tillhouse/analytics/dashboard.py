"""The five sales dashboard datasets. All order statuses are included unless filtered by `statuses`."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.grains import aggregate_order_totals
from tillhouse.functions.amounts import mean_to_cent, sum_or_zero, total_amount
from tillhouse.functions.dates import order_year_month
from tillhouse.model.star import StarSchema
from tillhouse.operators.stacking import with_label_columns, union_all
from tillhouse.parallel import parallel_map
from tillhouse.plans.gold import PublishedStar
from tillhouse.plans.publish import publish_star
from tillhouse.plans.warehouse import open_star, open_tables
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import output_folder
from tillhouse.storage.versions import (
    StoredTable,
    Version,
    VersionedStore,
    repartition_for_write,
)

_MONTHS = "months"
_SUMMARY_KEYS = ("product_key", "customer_key", "date_key")


def _aggregate_sales_by(
    facts: DataFrame, dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Aggregate net sales by dimension attributes, pre-aggregating on the join key to avoid skew."""
    key_totals = facts.groupBy(key).agg(total_amount())
    return key_totals.join(dimension, key).groupBy(*attributes).agg(total_amount())


def aggregate_sales_by_category(star: StarSchema) -> DataFrame:
    """Return net sales per category, highest first, excluding unknown products."""
    return _aggregate_sales_by(
        star.facts, star.products, "product_key", "categoria"
    ).orderBy(F.desc("monto_total"))


def aggregate_sales_by_month(star: StarSchema) -> DataFrame:
    """Return net sales per order month, oldest first."""
    return _aggregate_sales_by(
        star.sales, star.dates, "date_key", "anio", "mes"
    ).orderBy("anio", "mes")


def aggregate_sales_by_channel(star: StarSchema) -> DataFrame:
    """Return net sales per channel, highest first."""
    return (
        star.sales.groupBy("canal_venta")
        .agg(total_amount())
        .orderBy(F.desc("monto_total"))
    )


def get_top_customers(star: StarSchema, n: int = 10, by_key: bool = False) -> DataFrame:
    """Return the top `n` customers by net sales. Customers sharing a name and segment are merged unless `by_key` is set."""
    group_cols = [
        "nombre",
        "apellido",
        "segmento",
        *(["customer_key"] if by_key else []),
    ]
    customer_totals = _aggregate_sales_by(
        star.sales, star.customers, "customer_key", *group_cols
    )
    return customer_totals.orderBy(F.desc("monto_total"), *group_cols).limit(n)


def aggregate_daily_totals(orders: DataFrame) -> DataFrame:
    """Aggregate `StarSchema.orders` by day and channel. Each order has one day and channel, so all totals are additive."""
    grouped = orders.groupBy("date_key", "canal_venta")
    return grouped.agg(
        F.count("*").alias("order_count"),
        F.sum("line_count").alias("line_count"),
        total_amount(),
    )


def compute_kpis(daily_totals: DataFrame) -> DataFrame:
    """Compute order count, net sales and average ticket (per line, not per order) from `aggregate_daily_totals` output."""
    return daily_totals.agg(
        sum_or_zero("order_count").alias("total_pedidos"),
        total_amount(),
        mean_to_cent(F.sum("monto_total"), F.sum("line_count")).alias(
            "ticket_promedio"
        ),
    )


class Dashboard:
    """The five stored dashboard datasets, all built from the same gold version.

    The datasets are computed from monthly aggregates. Refreshes are incremental: only order months whose files
    changed since the last refresh are re-aggregated, which avoids a daily full scan of the fact table.
    """

    def __init__(self, location: Location):
        self.datasets = VersionedStore(location / "datasets")
        self.summaries = VersionedStore(location / "summaries")
        self._spark = location.spark

    def refresh(self, star: PublishedStar) -> Version:
        """Stage all five datasets and publish them atomically."""
        base_version = self.datasets.current()
        summaries = self._summarize(star.fact_months)
        product_star, customer_star, daily_star = (
            star.with_facts(summaries.filter(F.isnotnull(key))) for key in _SUMMARY_KEYS
        )
        datasets = {
            "sales_by_category": aggregate_sales_by_category(product_star),
            "sales_by_month": aggregate_sales_by_month(daily_star),
            "sales_by_channel": aggregate_sales_by_channel(daily_star),
            "top_customers": get_top_customers(customer_star),
            "kpi_summary": compute_kpis(daily_star.facts),
        }
        staged = parallel_map(
            self._spark,
            lambda name: self.datasets.stage(name, datasets[name]),
            datasets,
        )
        return self.datasets.publish(base_version, staged)

    def _summarize(self, fact_table: StoredTable) -> DataFrame:
        """Incrementally refresh the monthly aggregates. Each row populates only one of the `_SUMMARY_KEYS`."""
        base_version = self.summaries.current()
        unchanged_months = [
            month
            for month, folders in fact_table.parts.items()
            if base_version.notes.get(month) == folders
        ]
        facts = (
            fact_table.without(unchanged_months)
            .read()
            .withColumn("month", order_year_month())
        )
        totals = aggregate_daily_totals(
            aggregate_order_totals(facts, "date_key", "canal_venta")
        ).withColumn("month", order_year_month())
        for key in ("product_key", "customer_key"):
            totals = totals.unionByName(
                facts.groupBy("month", key).agg(total_amount()),
                allowMissingColumns=True,
            )

        summary_table = self.summaries.stage(
            _MONTHS, repartition_for_write(totals, F.col("month")), F.col("month")
        )
        if unchanged_months:
            summary_table = summary_table.extended(
                base_version.tables[_MONTHS].only(unchanged_months)
            )
        self.summaries.publish(
            base_version, {_MONTHS: summary_table}, **fact_table.parts
        )
        return summary_table.read()


def compute_dataset_coverage(version: Version, facts: DataFrame) -> DataFrame:
    """Return the row count, covered sales and uncovered sales of each published dataset."""
    total_sales = sum_or_zero("monto_total").alias("monto_total")
    dataset_totals = union_all(
        with_label_columns(
            table.read().agg(F.count("*").alias("row_count"), total_sales), dataset=name
        )
        for name, table in version.tables.items()
    )
    return dataset_totals.withColumn(
        "monto_uncovered", facts.agg(total_sales).scalar() - F.col("monto_total")
    )


def sales_by_category(
    spark: SparkSession, data_dir: str, statuses: Collection[str] = ()
) -> DataFrame:
    """Return net sales per product category."""
    return aggregate_sales_by_category(
        open_star(spark, data_dir).with_statuses(statuses)
    )


def sales_by_month(
    spark: SparkSession, data_dir: str, statuses: Collection[str] = ()
) -> DataFrame:
    """Return net sales per calendar month."""
    return aggregate_sales_by_month(open_star(spark, data_dir).with_statuses(statuses))


def sales_by_channel(
    spark: SparkSession, data_dir: str, statuses: Collection[str] = ()
) -> DataFrame:
    """Return net sales per sales channel."""
    return aggregate_sales_by_channel(
        open_star(spark, data_dir).with_statuses(statuses)
    )


def top_customers(
    spark: SparkSession,
    data_dir: str,
    statuses: Collection[str] = (),
    by_key: bool = False,
) -> DataFrame:
    """Return the top ten customer names by net sales."""
    return get_top_customers(
        open_star(spark, data_dir).with_statuses(statuses), by_key=by_key
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, statuses: Collection[str] = ()
) -> DataFrame:
    """Return order count, net sales and average ticket as a single row."""
    return compute_kpis(
        aggregate_daily_totals(
            open_star(spark, data_dir).with_statuses(statuses).orders
        )
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the gold layer, write the five datasets from that version, and report each dataset's sales coverage."""
    output_dir = output_folder(spark, target)
    star = publish_star(open_tables(spark, data_dir), output_dir / "gold")
    return compute_dataset_coverage(
        Dashboard(output_dir / "dashboard").refresh(star), star.facts
    )
