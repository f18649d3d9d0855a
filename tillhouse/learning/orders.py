"""Order-level models: cancellation risk and anomaly detection."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import total_amount
from tillhouse.learning.regression import fit_glm, add_target_encoding
from tillhouse.model.entities import (
    CANCELLED,
    COMPLETED,
    CUSTOMERS,
    ORDER_STATUSES,
    ORDERS,
)
from tillhouse.model.star import FACT_SALES, StarSchema
from tillhouse.operators.expectations import violates_any_rule
from tillhouse.operators.joins import null_safe_join, lookup_join
from tillhouse.plans.warehouse import open_star, open_tables
from tillhouse.storage.scratch import materialize, materialize_each

_ORDER_FEATURES = (
    "canal_venta_effect",
    "segmento_effect",
    "log1p(total_pedido)",
    "account_age IS NULL",
    *(f"account_age <= {days}" for days in (30, 365)),
)
# Peer group size at which the observed spread has the same weight as the minimum spread.
_PRIOR_PEERS = 10


def predict_cancellation_risk(
    orders: DataFrame, customers: DataFrame, cutoff_date: date
) -> DataFrame:
    """Predict the cancellation `risk` of each silver order on or after `cutoff_date`, with its outcome if known.

    A logistic regression is trained on earlier completed or cancelled orders, using sales channel,
    order total, customer segment and account age.
    """
    accounts = customers.select("customer_id", "segmento", "fecha_registro")
    enriched = materialize(
        lookup_join(
            orders.dropna(subset="fecha_pedido"), accounts, "customer_id", "left"
        ).selectExpr(
            "order_id",
            "fecha_pedido",
            "canal_venta",
            "total_pedido",
            "segmento",
            "datediff(fecha_pedido, fecha_registro) AS account_age",
            f"CASE estado_pedido WHEN '{CANCELLED}' THEN true WHEN '{COMPLETED}' THEN false END AS cancelled",
        )
    )
    is_before_cutoff = F.col("fecha_pedido") < cutoff_date
    is_training_row = is_before_cutoff & F.isnotnull("cancelled")
    encoded = enriched
    for column in ("canal_venta", "segmento"):
        encoded = add_target_encoding(
            encoded, enriched.filter(is_training_row), column, "cancelled"
        )
    risk = fit_glm(
        encoded.filter(is_training_row), _ORDER_FEATURES, "cancelled", "binomial"
    )
    return encoded.filter(~is_before_cutoff).select(
        "order_id", "cancelled", risk.alias("risk")
    )


@dataclass(frozen=True)
class AnomalySignal:
    """A metric scored against its peer group: the rows with the same value in the `peers` column.

    `least_spread` is the minimum spread, which applies even to groups with zero variance. `tail` is
    the fraction trimmed from each end of the group when estimating the spread.
    """

    name: str
    value: str
    peers: str
    least_spread: float
    tail: float = 0.05


_LINE_SIGNALS = (
    # Trim more: many products have so few order lines that one wrong price is a large fraction of them.
    AnomalySignal(
        "price", "ln(greatest(precio_unitario, 0.01))", "product_key", 0.15, tail=0.25
    ),
    AnomalySignal("discount", "double(descuento)", "categoria", 0.05),
    AnomalySignal("quantity", "ln(cantidad)", "canal_venta", 0.5),
)
_ORDER_SIGNALS = (
    AnomalySignal("basket_size", "ln(line_count)", "canal_venta", 0.5),
    AnomalySignal("amount", "log1p(monto_total)", "segmento", 0.5),
)


def add_robust_z_scores(df: DataFrame, signals: tuple[AnomalySignal, ...]) -> DataFrame:
    """Add a column per signal with the row's absolute robust z-score within its peer group.

    The median and spread are estimated from percentiles, which are robust to outliers.
    Small groups give unreliable estimates, so their spread is shrunk towards `least_spread`.
    """

    def compute_peer_stats(signal: AnomalySignal) -> DataFrame:
        percentiles = F.percentile_approx(
            F.expr(signal.value), [signal.tail, 0.5, 1 - signal.tail], 1000
        )
        observed_spread = (F.col("p")[2] - F.col("p")[0]) / (
            2 * NormalDist().inv_cdf(1 - signal.tail)
        )
        excess = (
            F.greatest(observed_spread - signal.least_spread, F.lit(0))
            * F.col("peers")
            / (F.col("peers") + _PRIOR_PEERS)
        )
        peer_stats = df.groupBy(signal.peers).agg(
            percentiles.alias("p"), F.count("*").alias("peers")
        )
        spread = (signal.least_spread + excess).alias("spread")
        return peer_stats.select(signal.peers, F.col("p")[1].alias("median"), spread)

    scored = df
    for signal, peer_stats in materialize_each(
        df.sparkSession, compute_peer_stats, signals
    ).items():
        z_score = F.expr(f"abs({signal.value} - median) / spread")
        scored = (
            null_safe_join(scored, peer_stats, [signal.peers])
            .withColumn(signal.name, z_score)
            .drop("median", "spread")
        )
    return scored


def score_order_anomalies(star: StarSchema, threshold: float = 5.0) -> DataFrame:
    """Score each order that passes all quality rules by its highest z-score, naming that signal in `reason`.

    Prices are compared per product, discounts per category, quantities and basket sizes per
    channel, and amounts per customer segment. `is_unusual` flags a `score` above `threshold`.
    """
    lines = lookup_join(
        star.facts,
        star.products.select("product_key", "categoria"),
        "product_key",
        "left",
    )
    lines = materialize(lines.filter(F.col("estado_pedido").isin(*ORDER_STATUSES)))
    orders = (
        add_robust_z_scores(lines, _LINE_SIGNALS)
        .groupBy("order_id", "customer_key", "date_key", "canal_venta")
        .agg(
            F.count("*").alias("line_count"),
            total_amount(),
            F.bool_or(violates_any_rule(*FACT_SALES.rules)).alias("warned"),
            *(F.max(signal.name).alias(signal.name) for signal in _LINE_SIGNALS),
        )
        .filter("NOT warned")
    )
    orders = materialize(
        lookup_join(
            orders,
            star.customers.select("customer_key", "segmento"),
            "customer_key",
            "left",
        )
    )
    signal_scores = [
        F.struct(F.col(signal.name).alias("score"), F.lit(signal.name).alias("reason"))
        for signal in _LINE_SIGNALS + _ORDER_SIGNALS
    ]
    return (
        add_robust_z_scores(orders, _ORDER_SIGNALS)
        .withColumn("worst", F.greatest(*signal_scores))
        .select(
            "order_id",
            "customer_key",
            "date_key",
            "canal_venta",
            "line_count",
            "monto_total",
            "worst.*",
        )
        .withColumn("is_unusual", F.col("score") > threshold)
    )


def order_cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the cancellation risk of each order on or after `cutoff_date`, training on earlier orders."""
    tables = open_tables(spark, data_dir)
    return predict_cancellation_risk(
        tables.silver(ORDERS), tables.silver(CUSTOMERS), cutoff_date
    )


def unusual_order_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that pass every quality rule, with anomalies flagged."""
    return score_order_anomalies(open_star(spark, data_dir))
