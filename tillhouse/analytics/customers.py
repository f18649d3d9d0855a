"""Customer reports. A walk-in account can heavily skew orders, so no report sorts a customer's orders in one task."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.grains import aggregate_customer_totals
from tillhouse.functions.amounts import AMOUNT_SUM_TYPE, safe_divide, total_amount
from tillhouse.functions.dates import month_number, order_day, order_month, order_year
from tillhouse.model.star import StarSchema
from tillhouse.operators.components import connected_components, build_star_edges
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import (
    first_per_group,
    quantile_position,
    with_running_totals,
    top_per_group,
)
from tillhouse.plans.warehouse import open_star
from tillhouse.storage.scratch import materialize


def get_top_customers_by_country(star: StarSchema, n: int = 10) -> DataFrame:
    """Return the top `n` customers per country by net sales, grouping by key to separate customers who share a name."""
    customer_totals = aggregate_customer_totals(star.orders).join(
        star.customers, "customer_key"
    )
    top_customers = top_per_group(
        customer_totals, ["pais"], [F.desc("monto_total"), "customer_key"], n
    )
    return top_customers.select(
        "pais",
        "place",
        "customer_key",
        "nombre",
        "apellido",
        "order_count",
        "monto_total",
    )


def rfm_measures(orders: DataFrame) -> DataFrame:
    """Return recency, order count and spend per customer. Recency is in days before the latest order in the dataset."""
    customer_totals = materialize(aggregate_customer_totals(orders))
    recency = F.datediff(
        customer_totals.agg(F.max("last_order")).scalar(), "last_order"
    )
    return customer_totals.select(
        "customer_key", recency.alias("recency_days"), "order_count", "monto_total"
    )


def compute_rfm_scores(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each RFM measure from 1 to `num_buckets` by the share of customers with a strictly worse value.

    Ties get the same score. A customer outranks k fifths of all customers if and only if their value exceeds
    the k-th quintile, so scoring needs only a few exact quantiles, computed for all three measures in one sort.
    """
    rfm_df = rfm_measures(orders)
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("monto_total"),
    }
    measure_cols = [
        value.cast(AMOUNT_SUM_TYPE).alias(name) for name, value in measures.items()
    ]
    unpivoted = rfm_df.unpivot("customer_key", measure_cols, "score", "value")
    ranked = with_running_totals(unpivoted, ["score"], ["value", "customer_key"])

    quantile_conditions = [
        F.col("position") == quantile_position(Fraction(i, num_buckets))
        for i in range(1, num_buckets)
    ]
    bounds = [
        F.array(
            *(
                F.max(F.when(cond & (F.col("score") == name), F.col("value")))
                for cond in quantile_conditions
            )
        ).alias(name)
        for name in measures
    ]
    with_bounds = rfm_df.withColumn("bounds", ranked.agg(F.struct(*bounds)).scalar())
    scores = {
        name: sum(
            (
                (value > F.col("bounds")[name][i]).cast("int")
                for i in range(num_buckets - 1)
            ),
            F.lit(1),
        )
        for name, value in measures.items()
    }
    return with_bounds.withColumns(scores).drop("bounds")


def compute_cohort_activity(star: StarSchema) -> DataFrame:
    """Compute active customers, sales and retention by monthly registration cohort and months since registration."""
    customer_cohorts = star.customers.select(
        "customer_key", F.trunc("fecha_registro", "month").alias("cohort_month")
    ).dropna()
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    month = month_number(order_year(), order_month()).alias("month")
    monthly_sales = star.sales.groupBy("customer_key", month).agg(total_amount())
    return (
        monthly_sales.join(customer_cohorts, "customer_key")
        .withColumn(
            "month_offset",
            F.col("month")
            - month_number(F.year("cohort_month"), F.month("cohort_month")),
        )
        .filter(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count("*").alias("active_customers"), total_amount())
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            "monto_total",
        )
        .withColumn(
            "retention", safe_divide(F.col("active_customers"), F.col("cohort_size"))
        )
    )


def compute_order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders and add days since the previous order and cumulative spend."""
    orders = orders.select(
        "order_id", "customer_key", order_day().alias("fecha"), "monto_total"
    )
    numbered = with_running_totals(
        orders,
        ["customer_key"],
        ["fecha", "order_id"],
        sums=["monto_total"],
        previous=["fecha"],
    )
    return numbered.select(
        *orders.columns,
        F.col("position").alias("order_number"),
        F.datediff("fecha", "fecha_previous").alias("days_since_previous"),
        F.col("monto_total_running").alias("monto_running"),
    )


def compute_time_to_repurchase(sales: DataFrame) -> DataFrame:
    """Return each customer's first-order channel and the `days` between their first two distinct order dates.

    If `has_returned` is false, `days` is right-censored at the latest order date in the dataset.
    """
    orders = sales.select(
        "customer_key", order_day().alias("fecha"), "order_id", "canal_venta"
    )
    purchase_days = materialize(
        first_per_group(orders, ["customer_key", "fecha"], ["order_id"]).drop(
            "order_id"
        )
    )
    return (
        top_per_group(purchase_days, ["customer_key"], ["fecha"], 2)
        .withColumn(
            "next_visit",
            F.lead("fecha").over(Window.partitionBy("customer_key").orderBy("fecha")),
        )
        .filter("place = 1")
        .select(
            "canal_venta",
            F.datediff(
                F.coalesce("next_visit", purchase_days.agg(F.max("fecha")).scalar()),
                "fecha",
            ).alias("days"),
            F.isnotnull("next_visit").alias("has_returned"),
        )
    )


def compute_repurchase_curve(durations: DataFrame) -> DataFrame:
    """Compute customers at risk (`waiting`), repurchases (`returned`) and cumulative repurchase rate by channel and `days`.

    The rate is the Kaplan-Meier estimate: a recent customer counts only for the days observed,
    instead of being treated as churned.
    """
    cumulative_window = Window.partitionBy("canal_venta").orderBy("days")
    survival_probability = F.product(1 - F.col("returned") / F.col("waiting")).over(
        cumulative_window
    )
    return (
        durations.groupBy("canal_venta", "days")
        .agg(F.count("*").alias("buyers"), F.count_if("has_returned").alias("returned"))
        .withColumn(
            "waiting",
            F.sum("buyers").over(
                Window.partitionBy("canal_venta").orderBy(F.desc("days"))
            ),
        )
        .filter("returned > 0")
        .select(
            "canal_venta",
            "days",
            "waiting",
            "returned",
            (1 - survival_probability).alias("returned_share"),
        )
    )


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Cluster accounts that match, directly or transitively, on email or on name, city and registration date.

    `cluster_id` is the cluster's minimum `customer_id`. Matching is case-insensitive; missing values never match.
    """
    normalized_cols = {
        name: F.nullif(F.lower(name), F.lit(""))
        for name in ("nombre", "apellido", "ciudad")
    }
    accounts = materialize(
        customers.withColumns(normalized_cols).select(
            "customer_id", "email", "fecha_registro", *normalized_cols
        )
    )
    email_edges = build_star_edges(accounts, "customer_id", ["email"])
    attribute_edges = build_star_edges(
        accounts, "customer_id", ["fecha_registro", *normalized_cols]
    )

    clusters = connected_components(email_edges.union(attribute_edges)).toDF(
        "customer_id", "cluster_id"
    )
    cluster_sizes = clusters.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return accounts.join(
        lookup_join(clusters, cluster_sizes, "cluster_id"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers per country by net sales."""
    return get_top_customers_by_country(open_star(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and monetary value."""
    return compute_rfm_scores(open_star(spark, data_dir).orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each registration cohort that orders in each month since registration."""
    return compute_cohort_activity(open_star(spark, data_dir))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders to distinguish first from repeat purchases."""
    return compute_order_sequence(open_star(spark, data_dir).orders)


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative repurchase rate by acquisition channel and days since the first order."""
    return compute_repurchase_curve(
        compute_time_to_repurchase(open_star(spark, data_dir).sales)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that likely belong to the same person."""
    return resolve_customer_identities(open_star(spark, data_dir).customers)
