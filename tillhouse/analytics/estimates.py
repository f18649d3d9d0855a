"""Low-cost approximations of the fact table: mergeable sketches, approximate percentiles and stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.grains import aggregate_order_totals
from tillhouse.functions.amounts import safe_divide, total_amount
from tillhouse.functions.dates import order_month, order_year
from tillhouse.model.star import StarSchema
from tillhouse.operators.joins import null_safe_join, lookup_join
from tillhouse.operators.ranking import quantile_position, with_running_totals
from tillhouse.plans.warehouse import open_star
from tillhouse.storage.scratch import materialize, output_folder
from tillhouse.storage.versions import VersionedStore

# 2^15 registers: about 16 KB per sketch, for a standard error of 0.6%.
_SKETCH_BITS = 15
# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# Below this limit, an amount with four decimal places round-trips through a double without precision loss.
_DOUBLE_PRECISION_LIMIT = 10**11
_STRATUM_COLUMNS = ["anio", "mes", "canal_venta"]


def _add_stratum_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({"anio": order_year(), "mes": order_month()})


def build_monthly_sketches(orders: DataFrame) -> DataFrame:
    """Aggregate `StarSchema.orders` by channel and month into line counts and HyperLogLog sketches of buyers and orders."""
    return (
        _add_stratum_columns(orders)
        .groupBy(*_STRATUM_COLUMNS)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_agg("customer_key", _SKETCH_BITS).alias("buyers"),
            F.hll_sketch_agg("order_id", _SKETCH_BITS).alias("orders"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers and orders per channel by month, by year and overall."""
    group_cols = ["canal_venta", "anio", "mes"]
    return sketches.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
    )


def estimate_amount_percentiles(
    star: StarSchema, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of line amounts per category. Each result is an actual line amount."""
    lines = lookup_join(
        star.facts, star.products.select("product_key", "categoria"), "product_key"
    )
    amount = F.col("monto_total").cast("double")
    estimates = F.percentile_approx(
        amount, [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    percentiles_df = materialize(
        lines.groupBy("categoria")
        .agg(
            F.count("*").alias("line_count"),
            F.arrays_zip(F.lit(list(percentiles)), estimates).alias("found"),
        )
        .select("categoria", "line_count", F.inline("found").alias("pct", "estimate"))
    )
    if percentiles_df.filter(F.col("estimate") >= _DOUBLE_PRECISION_LIMIT).isEmpty():
        percentiles_df = percentiles_df.withColumn(
            "monto", F.col("estimate").cast("decimal(28,4)")
        )
    else:
        matched_lines = null_safe_join(
            lines.withColumn("estimate", amount),
            percentiles_df,
            ["categoria", "estimate"],
        )
        percentiles_df = matched_lines.groupBy("categoria", "pct", "line_count").agg(
            F.min("monto_total").alias("monto")
        )
    return percentiles_df.select("categoria", "pct", "line_count", "monto")


def sample_orders(
    facts: DataFrame, fraction: Fraction = Fraction(1, 10), seed: int = 0
) -> DataFrame:
    """Sample `fraction` of the orders in each month and channel, rounded up, and return all their fact rows.

    Orders are ranked by a seeded hash of `order_id`, so the sample is deterministic.
    """
    orders = (
        _add_stratum_columns(facts).select("order_id", *_STRATUM_COLUMNS).distinct()
    )
    hashed = orders.withColumn("lot", F.xxhash64(F.lit(seed), "order_id"))
    sampled = with_running_totals(hashed, _STRATUM_COLUMNS, ["lot", "order_id"]).filter(
        F.col("position") <= quantile_position(fraction)
    )
    return lookup_join(
        facts, sampled.select("order_id"), "order_id", "left_semi"
    ).select(*facts.columns)


def build_sample_report(facts: DataFrame, sample: DataFrame) -> DataFrame:
    """Compare each stratum's actual sales with the estimate extrapolated from its sample."""

    def aggregate_by_stratum(df: DataFrame) -> DataFrame:
        orders = _add_stratum_columns(
            aggregate_order_totals(df, "date_key", "canal_venta")
        )
        return orders.groupBy(*_STRATUM_COLUMNS).agg(
            F.count("*").alias("order_count"), total_amount()
        )

    sample_totals = aggregate_by_stratum(sample).withColumnsRenamed(
        {"order_count": "sampled_orders", "monto_total": "monto_sampled"}
    )
    estimate = safe_divide(F.col("monto_sampled"), F.col("sampled_orders")) * F.col(
        "order_count"
    )
    return null_safe_join(
        aggregate_by_stratum(facts), sample_totals, _STRATUM_COLUMNS
    ).select(
        *_STRATUM_COLUMNS,
        "order_count",
        "sampled_orders",
        "monto_total",
        estimate.alias("monto_estimate"),
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store a sketch per channel and month, and estimate distinct buyers and orders from the stored sketches."""
    store = VersionedStore(output_folder(spark, target))
    return estimate_distinct_counts(
        store.replace(
            "monthly", build_monthly_sketches(open_star(spark, data_dir).orders)
        ).read()
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 95th and 99th percentiles of line amounts per category."""
    return estimate_amount_percentiles(open_star(spark, data_dir))


def stratified_order_sample(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of whole orders as a development fact table, and report how representative it is."""
    facts = materialize(open_star(spark, data_dir).facts)
    store = VersionedStore(output_folder(spark, target))
    return build_sample_report(
        facts, store.replace("fact_sample", sample_orders(facts)).read()
    )
