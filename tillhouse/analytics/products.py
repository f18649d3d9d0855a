"""Product reports covering sales, inventory and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import (
    zero_if_null,
    safe_divide,
    sum_or_zero,
    total_amount,
)
from tillhouse.functions.dates import order_day, order_quarter, order_year
from tillhouse.model.entities import CANCELLED
from tillhouse.model.star import StarSchema
from tillhouse.operators.joins import null_safe_join, lookup_join
from tillhouse.operators.portions import materialize_with_small_tasks
from tillhouse.operators.ranking import with_running_totals, top_per_group
from tillhouse.plans.warehouse import open_star
from tillhouse.storage.scratch import materialize


def build_product_rollup(star: StarSchema) -> DataFrame:
    """Roll up distinct orders, units and sales at `depth` 0 (total), 1 (category), 2 (subcategory) and 3 (product)."""
    rollup_cols = ["categoria", "subcategoria", "product_key"]
    agg_exprs = (
        (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("cantidad").alias("units"),
        total_amount(),
    )
    sales = lookup_join(star.facts, star.products.select(*rollup_cols), "product_key")
    totals = materialize_with_small_tasks(
        sales, lambda df: df.rollup(*rollup_cols).agg(*agg_exprs)
    )
    return totals.select("depth", *rollup_cols, "order_count", "units", "monto_total")


def get_quarterly_top_products(star: StarSchema, n: int = 5) -> DataFrame:
    """Return the top `n` products by sales per category and quarter, with their share of category sales."""
    group_cols = ["anio", "trimestre", "categoria"]
    product_sales = star.facts.groupBy(
        order_year().alias("anio"), order_quarter().alias("trimestre"), "product_key"
    )
    product_sales = materialize(
        product_sales.agg(F.sum("cantidad").alias("units"), total_amount()).join(
            star.products.select("product_key", "categoria", "nombre_producto"),
            "product_key",
        )
    )
    top_products = top_per_group(
        product_sales, group_cols, [F.desc("monto_total"), "product_key"], n
    )
    category_totals = product_sales.groupBy(*group_cols).agg(
        F.sum("monto_total").alias("category_total")
    )
    share = safe_divide(F.col("monto_total"), F.col("category_total")).alias(
        "category_share"
    )
    return null_safe_join(top_products, category_totals, group_cols).select(
        *group_cols,
        "place",
        "product_key",
        "nombre_producto",
        "units",
        "monto_total",
        share,
    )


def assign_abc_classes(
    star: StarSchema, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by sales and assign ABC classes by the cumulative sales share of higher-ranked products."""
    product_sales = star.facts.groupBy("product_key").agg(total_amount())
    products = star.products.join(product_sales, "product_key", "left")
    products = products.select(
        "product_key", zero_if_null("monto_total").alias("monto_total")
    )
    ranked = with_running_totals(
        products, [], [F.desc("monto_total"), "product_key"], sums=["monto_total"]
    )

    scaled_preceding = (F.col("monto_total_running") - F.col("monto_total")) * 100
    total = F.col("monto_total_overall")
    abc_class = (
        F.when(scaled_preceding < total * a_percent, "A")
        .when(scaled_preceding < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_key",
        "monto_total",
        F.col("position").alias("place"),
        F.col("monto_total_running").alias("monto_cumulative"),
        abc_class.alias("abc_class"),
    )


def compute_growth_bridge(star: StarSchema) -> DataFrame:
    """Decompose each category's year-over-year sales change into four additive components.

    Products sold in both years contribute a `volume_effect` (change in units at the prior year's net price)
    and a `price_effect` (the remainder). Products sold in only one year add `monto_new` or subtract `monto_lost`.
    """
    yearly = star.facts.groupBy("product_key", order_year().alias("anio"))
    yearly = materialize(yearly.agg(F.sum("cantidad").alias("units"), total_amount()))
    prior_year_df = yearly.selectExpr(
        "product_key",
        "anio + 1 AS anio",
        "units AS units_before",
        "monto_total AS before",
    )
    min_year, max_year = yearly.agg(F.min("anio"), F.max("anio")).first()
    yoy_df = yearly.join(prior_year_df, ["product_key", "anio"], "full")
    yoy_df = yoy_df.filter(
        (F.col("anio") > F.lit(min_year)) & (F.col("anio") <= F.lit(max_year))
    )

    current_sales = F.col("monto_total")
    prior_sales = F.col("before")
    sales_at_prior_price = safe_divide(prior_sales, F.col("units_before")) * F.col(
        "units"
    )
    return (
        yoy_df.join(star.products, "product_key")
        .groupBy("categoria", "anio")
        .agg(
            sum_or_zero(prior_sales).alias("monto_before"),
            sum_or_zero(current_sales).alias("monto_total"),
            sum_or_zero(sales_at_prior_price - prior_sales).alias("volume_effect"),
            sum_or_zero(current_sales - sales_at_prior_price).alias("price_effect"),
            sum_or_zero(current_sales, where=prior_sales.isNull()).alias("monto_new"),
            sum_or_zero(prior_sales, where=current_sales.isNull()).alias("monto_lost"),
        )
    )


def compute_days_of_stock(star: StarSchema, lookback_days: int = 90) -> DataFrame:
    """Compute days of stock per product from its sales rate over the `lookback_days` ending on the latest order date."""
    daily = star.facts.groupBy("product_key", "date_key").agg(
        F.sum("cantidad").alias("units")
    )
    daily = materialize(
        daily.select("product_key", order_day().alias("fecha"), "units")
    )
    age_days = F.datediff(daily.agg(F.max("fecha")).scalar(), "fecha")
    product_sales = (
        daily.withColumn("recent", age_days < lookback_days)
        .groupBy("product_key")
        .agg(
            sum_or_zero("units", where=F.col("recent")).alias("units"),
            F.max("fecha").alias("last_sold"),
        )
    )
    stock = F.when(F.col("stock_actual") >= 0, F.col("stock_actual"))
    return star.products.join(product_sales, "product_key", "left").select(
        "product_key",
        "stock_actual",
        zero_if_null("units").alias(f"units_{lookback_days}_days"),
        "last_sold",
        safe_divide(stock.cast("bigint") * lookback_days, F.col("units")).alias(
            "cover_days"
        ),
        (stock * F.col("precio_unitario")).alias("stock_value"),
    )


def compute_supplier_metrics(star: StarSchema) -> DataFrame:
    """Count products listed, products sold, orders and buyers per supplier, and sum total and cancelled sales."""
    agg_exprs = {
        "sold_products": F.count_distinct("product_key"),
        "order_count": F.count_distinct("order_id"),
        "buyer_count": F.count_distinct("customer_key"),
        "monto_total": F.sum("monto_total"),
        "monto_cancelado": sum_or_zero(
            "monto_total", where=F.col("estado_pedido") == CANCELLED
        ),
    }
    suppliers = star.products.select("product_key", "proveedor")
    product_counts = suppliers.groupBy("proveedor").agg(
        F.count("product_key").alias("product_count")
    )
    supplier_sales = materialize_with_small_tasks(
        lookup_join(star.facts, suppliers, "product_key"),
        lambda sales: sales.groupBy("proveedor").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        ),
    )
    return null_safe_join(
        product_counts, supplier_sales, ["proveedor"], "left"
    ).withColumns({name: zero_if_null(name) for name in agg_exprs})


def sales_rollup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales at the grand total, category, subcategory and product levels."""
    return build_product_rollup(open_star(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and quarter."""
    return get_quarterly_top_products(open_star(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A (first 80% of sales), B (up to 95%) or C (the rest, including unsold products)."""
    return assign_abc_classes(open_star(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's year-over-year sales change to volume, price, new products and lost products."""
    return compute_growth_bridge(open_star(spark, data_dir))


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock value and days of stock at the trailing 90-day sales rate."""
    return compute_days_of_stock(open_star(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare suppliers by product, order and buyer counts, sales and cancelled sales."""
    return compute_supplier_metrics(open_star(spark, data_dir))
