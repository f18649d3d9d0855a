"""Sales reports by time period, market and order status."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import (
    AMOUNT_SUM_TYPE,
    mean_to_cent,
    zero_if_null,
    safe_divide,
    sum_or_zero,
    total_amount,
)
from tillhouse.functions.dates import month_number, order_day, order_month, order_year
from tillhouse.model.entities import CANCELLED, ORDER_STATUSES
from tillhouse.model.star import StarSchema
from tillhouse.operators.joins import null_safe_join, lookup_join
from tillhouse.operators.ranking import quantiles, with_running_totals
from tillhouse.plans.warehouse import open_star
from tillhouse.storage.scratch import materialize


def build_market_cube(star: StarSchema) -> DataFrame:
    """Build a cube of orders, buyers and sales by country, segment and channel, for known customers only.

    `rolled_up` is the grouping ID bitmask: 4 for country, 2 for segment and 1 for channel. The cube
    expands its input eightfold, so the facts are pre-aggregated to one row per customer and channel.
    """
    grouped = star.orders.groupBy("customer_key", "canal_venta")
    customer_totals = grouped.agg(F.count("*").alias("order_count"), total_amount())
    cube_cols = ["pais", "segmento", "canal_venta"]
    return (
        customer_totals.join(star.customers, "customer_key")
        .cube(*cube_cols)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("order_count").alias("order_count"),
            F.count_distinct("customer_key").alias("buyer_count"),
            total_amount(),
        )
        .select("rolled_up", *cube_cols, "order_count", "buyer_count", "monto_total")
    )


def pivot_sales_by_status(orders: DataFrame) -> DataFrame:
    """Pivot monthly sales per channel by order status, and add the order cancellation rate."""
    status_col = F.col("estado_pedido")
    return orders.groupBy(
        order_year().alias("anio"), order_month().alias("mes"), "canal_venta"
    ).agg(
        *(
            sum_or_zero("monto_total", where=status_col == status).alias(
                f"monto_{status}"
            )
            for status in ORDER_STATUSES
        ),
        sum_or_zero(
            "monto_total", where=status_col.isNull() | ~status_col.isin(*ORDER_STATUSES)
        ).alias("monto_other"),
        safe_divide(F.count_if(status_col == CANCELLED), F.count("*")).alias(
            "cancelled_share"
        ),
    )


def compute_order_value_stats(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum order value per channel."""
    orders = orders.select("order_id", "canal_venta", "line_count", "monto_total")
    ranked = with_running_totals(orders, ["canal_venta"], ["monto_total", "order_id"])
    return ranked.groupBy("canal_venta").agg(
        F.count("*").alias("order_count"),
        mean_to_cent(F.sum("monto_total"), F.count("*")).alias("mean_ticket"),
        *quantiles(
            "monto_total",
            {"median_ticket": Fraction(1, 2), "p90_ticket": Fraction(9, 10)},
        ),
        F.max("monto_total").alias("max_ticket"),
        F.avg("line_count").alias("lines_per_order"),
    )


def compute_category_growth(star: StarSchema) -> DataFrame:
    """Compare each category's monthly sales with the previous calendar month and the same month of the prior year."""
    grouped = star.facts.groupBy(
        "product_key", order_year().alias("anio"), order_month().alias("mes")
    )
    monthly = (
        grouped.agg(total_amount())
        .join(star.products, "product_key")
        .groupBy("categoria", "anio", "mes")
        .agg(total_amount())
    )
    month_window = Window.partitionBy("categoria").orderBy(
        month_number(F.col("anio"), F.col("mes"))
    )
    amount = F.col("monto_total")
    with_prior_periods = monthly.withColumns(
        {
            "monto_prev_month": F.sum(amount).over(month_window.rangeBetween(-1, -1)),
            "monto_prev_year": F.sum(amount).over(month_window.rangeBetween(-12, -12)),
        }
    )
    ratios = {
        f"{period}_ratio": safe_divide(amount, F.col(f"monto_prev_{period}"))
        for period in ("month", "year")
    }
    return with_prior_periods.withColumns(ratios)


def build_daily_channel_series(sales: DataFrame) -> DataFrame:
    """Return zero-filled daily sales per channel from the first sale to the last, with 7-day and year-to-date totals."""
    daily = sales.groupBy("canal_venta", "date_key").agg(total_amount())
    daily = materialize(
        daily.select("canal_venta", order_day().alias("fecha"), "monto_total")
    )
    date_range = daily.agg(F.sequence(F.min("fecha"), F.max("fecha"))).scalar()
    date_spine = daily.select("canal_venta").distinct().withColumn("days", date_range)
    date_spine = date_spine.select("canal_venta", F.explode("days").alias("fecha"))
    filled = null_safe_join(date_spine, daily, ["canal_venta", "fecha"], "left")
    filled = filled.withColumn("monto_total", zero_if_null("monto_total"))

    week_window = (
        Window.partitionBy("canal_venta")
        .orderBy("fecha")
        .rowsBetween(-6, Window.currentRow)
    )
    ytd_window = Window.partitionBy("canal_venta", F.year("fecha")).orderBy("fecha")
    amount = F.sum("monto_total")
    return filled.withColumns(
        {
            "monto_7_days": amount.over(week_window),
            "monto_year_to_date": amount.over(ytd_window),
        }
    )


def aggregate_sales_by_weekday(star: StarSchema) -> DataFrame:
    """Aggregate orders and sales by quarter and weekday. The daily average counts only days with orders."""
    daily = star.orders.groupBy("date_key").agg(
        F.count("*").alias("order_count"), total_amount()
    )
    return (
        star.dates.join(daily, "date_key", "left")
        .groupBy("anio", "trimestre", "dia_semana", "es_fin_de_semana")
        .agg(
            F.count("*").alias("day_count"),
            sum_or_zero("order_count").alias("order_count"),
            sum_or_zero("monto_total").alias("monto_total"),
        )
        .withColumn(
            "monto_per_day", safe_divide(F.col("monto_total"), F.col("day_count"))
        )
    )


def aggregate_discount_totals(star: StarSchema) -> DataFrame:
    """Aggregate gross sales at the prices charged, discount amount and net sales by category and discount rate."""
    product_totals = star.facts.groupBy("product_key", "descuento").agg(
        F.count("*").alias("line_count"),
        F.sum("cantidad").alias("units"),
        F.sum(F.col("cantidad") * F.col("precio_unitario"))
        .cast(AMOUNT_SUM_TYPE)
        .alias("monto_gross"),
        total_amount(),
    )
    return (
        lookup_join(product_totals, star.products, "product_key")
        .groupBy("categoria", "descuento")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "units", "monto_gross")
            ),
            (F.sum("monto_gross") - F.sum("monto_total")).alias("monto_discount"),
            total_amount(),
        )
    )


def sales_cube_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute sales, orders and buyers for every combination of dashboard filters."""
    return build_market_cube(open_star(spark, data_dir))


def sales_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down reported sales into completed, open and cancelled orders."""
    return pivot_sales_by_status(open_star(spark, data_dir).orders)


def order_ticket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order value statistics by channel. These are per order, unlike the dashboard's per-line average."""
    return compute_order_value_stats(open_star(spark, data_dir).orders)


def monthly_growth_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year growth per category."""
    return compute_category_growth(open_star(spark, data_dir))


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily sales per channel, with trailing 7-day and year-to-date totals."""
    return build_daily_channel_series(open_star(spark, data_dir).sales)


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend sales per quarter."""
    return aggregate_sales_by_weekday(open_star(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue lost to discounts by category and discount rate."""
    return aggregate_discount_totals(open_star(spark, data_dir))
