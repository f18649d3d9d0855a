"""Customer models: behavioural segmentation, churn risk and lifetime value."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import rfm_measures
from tillhouse.analytics.grains import aggregate_order_totals
from tillhouse.functions.amounts import zero_if_null
from tillhouse.functions.dates import order_day
from tillhouse.learning.regression import fit_glm
from tillhouse.model.entities import CANCELLED, ORDERS, SEGMENTS
from tillhouse.model.star import StarSchema
from tillhouse.parallel import parallel_map
from tillhouse.plans.warehouse import open_star, open_tables
from tillhouse.storage.scratch import cached, materialize

_RFM_COLUMNS = ("recency_days", "order_count", "monto_total")
_POINTS_PER_TASK = 100_000
_LOOKBACK_DAYS = (30, 91, 365)
_BEHAVIOUR_FEATURES = (
    "log1p(recency_days)",
    "log1p(first_order_age)",
    "log1p(order_count)",
    *(f"log1p(orders_{days}_days)" for days in _LOOKBACK_DAYS),
    # Expected number of orders since the last one, at the customer's historical order rate.
    "log1p(recency_days * order_count / (first_order_age - recency_days + 60))",
)
_PROFILE_FEATURES = (
    "order_count = 0",
    "account_age IS NULL",
    "log1p(greatest(account_age, 0))",
    "if(order_count = 0, log1p(account_age), 0)",
    *(f"segmento = '{segment}'" for segment in SEGMENTS),
)
# Order count at which a customer's mean order value has the same weight as the global mean.
_PRIOR_ORDERS = 10


def assign_behavioural_segments(rfm_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a `segment_id` from k-means on the standardized logarithms of the three `rfm_measures`."""
    log_exprs = [f"log1p({measure})" for measure in _RFM_COLUMNS]
    moment_exprs = [
        f"array(round(avg({log_expr}), 9), round(stddev_pop({log_expr}), 9))"
        for log_expr in log_exprs
    ]
    row_count, *moments = rfm_df.selectExpr("count(*)", *moment_exprs).first()
    if not any(stddev for _, stddev in moments):
        return rfm_df.withColumn("segment_id", F.lit(0))
    z_scores = {
        f"z_{measure}": F.expr(
            f"({log_expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        )
        for measure, log_expr, (mean, stddev) in zip(_RFM_COLUMNS, log_exprs, moments)
    }
    points = VectorAssembler(inputCols=list(z_scores), outputCol="features").transform(
        rfm_df.withColumns(z_scores)
    )
    # Rounded moments, fixed seeds and deterministic partitioning make the result reproducible on any cluster.
    partitioned = points.repartition(
        math.ceil(row_count / _POINTS_PER_TASK), "customer_key"
    )
    with cached(
        partitioned.sortWithinPartitions("customer_key").select("features", *z_scores)
    ) as features:
        centroids = _fit_centroids(features, list(z_scores), num_segments)
    return points.select(
        *rfm_df.columns,
        _find_nearest_centroid(list(z_scores), centroids).segment_id.alias(
            "segment_id"
        ),
    )


def _find_nearest_centroid(
    feature_cols: list[str], centroids: list[list[float]]
) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's `segment_id`."""
    distances = (
        " + ".join(
            f"pow({col} - ({coord!r}D), 2)"
            for col, coord in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    candidates = (
        f"struct({distance} AS distance, {index} AS segment_id)"
        for index, distance in enumerate(distances)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _fit_centroids(
    points: DataFrame, feature_cols: list[str], num_segments: int
) -> list[list[float]]:
    """Fit k-means centroids, reseeding each empty cluster with the point farthest from its nearest centroid.

    A seed point stays in its new cluster, so the loop ends once no cluster is empty or every point is on a centroid.
    """
    centroids = [
        centroid.tolist()
        for centroid in KMeans(k=num_segments, seed=1, tol=0.02)
        .fit(points)
        .clusterCenters()
    ]
    while True:
        assignments = points.select(
            _find_nearest_centroid(feature_cols, centroids).alias("nearest"),
            F.array(*feature_cols).alias("point"),
        )
        assigned_ids, (max_distance, farthest_point) = assignments.selectExpr(
            "sort_array(collect_set(nearest.segment_id))",
            "max(struct(nearest.distance, point))",
        ).first()
        centroids = [centroids[segment_id] for segment_id in assigned_ids]
        if len(assigned_ids) == num_segments or max_distance == 0:
            return centroids
        centroids.append(farthest_point)


def aggregate_dated_orders(sales: DataFrame) -> DataFrame:
    """Aggregate `StarSchema.sales` to one row per order, with its customer, date and amount."""
    orders = aggregate_order_totals(sales, "customer_key", "date_key")
    return orders.select("customer_key", order_day().alias("fecha"), "monto_total")


def build_customer_features(
    orders: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Build features from `aggregate_dated_orders` rows before `cutoff_date`, and count `next_orders` in the horizon."""
    agg_exprs = {
        "recency_days": "min(age) FILTER (WHERE age > 0)",
        "first_order_age": "max(age) FILTER (WHERE age > 0)",
        "order_count": "count_if(age > 0)",
        "monto_total": "sum(monto_total) FILTER (WHERE age > 0)",
        **{
            f"orders_{days}_days": f"count_if(age BETWEEN 1 AND {days})"
            for days in _LOOKBACK_DAYS
        },
        "next_orders": f"count_if(age <= 0 AND -age < {horizon_days})",
    }
    orders_with_age = orders.withColumn("age", F.datediff(F.lit(cutoff_date), "fecha"))
    return orders_with_age.groupBy("customer_key").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )


def predict_churn_risk(
    sales: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Predict the `risk` that each customer with an order before `cutoff_date` places none in the horizon.

    The model is a logistic regression trained on a snapshot from one horizon earlier, whose labels
    were known on `cutoff_date`. Later orders are used only for the actual outcome, `churned`.
    """
    orders = materialize(aggregate_dated_orders(sales))

    def build_snapshot(as_of: date) -> DataFrame:
        existing_customers = build_customer_features(
            orders, as_of, horizon_days
        ).filter("order_count > 0")
        return existing_customers.withColumn("churned", F.col("next_orders") == 0)

    risk = fit_glm(
        build_snapshot(cutoff_date - timedelta(horizon_days)),
        _BEHAVIOUR_FEATURES,
        "churned",
        "binomial",
    )
    return build_snapshot(cutoff_date).select(
        "customer_key", "recency_days", "order_count", "churned", risk.alias("risk")
    )


def predict_lifetime_value(
    star: StarSchema, cutoff_date: date, horizon_days: int = 180
) -> DataFrame:
    """Predict each customer's spend over the horizon starting on `cutoff_date`, using only earlier orders.

    `predicted_spend` is `expected_orders`, from a Poisson regression on behaviour and profile features
    trained one horizon earlier, times `expected_order_value`, the customer's mean shrunk towards
    the global mean. Cancelled orders are excluded. Customers with no orders are included.
    Raises `ValueError` if there are orders, but none before the training cutoff.
    """
    net_sales = star.sales.filter(~F.col("estado_pedido").eqNullSafe(CANCELLED))
    inputs = [
        aggregate_dated_orders(net_sales),
        star.customers.select("customer_key", "segmento", "fecha_registro"),
    ]
    orders, profiles = parallel_map(
        net_sales.sparkSession, materialize, inputs
    ).values()
    train_cutoff = cutoff_date - timedelta(horizon_days)
    (first_order_date,) = orders.agg(F.min("fecha")).first()
    if first_order_date and first_order_date >= train_cutoff:
        raise ValueError(
            f"There is no order before {train_cutoff} to learn from; choose a shorter horizon"
        )

    def build_snapshot(as_of: date) -> DataFrame:
        age = F.datediff(F.lit(as_of), "fecha_registro")
        accounts = profiles.withColumns(
            {"account_age": age, "registered": age.isNull() | (age > 0)}
        )
        return (
            build_customer_features(orders, as_of, horizon_days)
            .join(accounts, "customer_key", "full")
            .withColumns(
                {
                    name: zero_if_null(name)
                    for name in ("order_count", "monto_total", "next_orders")
                }
            )
            .filter("order_count > 0 OR registered")
        )

    train_df = build_snapshot(train_cutoff)
    expected_orders = fit_glm(
        train_df, [*_BEHAVIOUR_FEATURES, *_PROFILE_FEATURES], "next_orders", "poisson"
    )
    global_mean = (
        orders.filter(F.col("fecha") < cutoff_date)
        .selectExpr("coalesce(avg(double(monto_total)), 0)")
        .scalar()
    )
    smoothed_spend = F.col("monto_total").cast("double") + _PRIOR_ORDERS * global_mean
    order_value = smoothed_spend / (F.col("order_count") + _PRIOR_ORDERS)
    return (
        build_snapshot(cutoff_date)
        .withColumns(
            {"expected_orders": expected_orders, "expected_order_value": order_value}
        )
        .select(
            "customer_key",
            "segmento",
            "order_count",
            "monto_total",
            "expected_orders",
            "expected_order_value",
        )
        .withColumn("predicted_spend", F.expr("expected_orders * expected_order_value"))
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return assign_behavioural_segments(rfm_measures(open_star(spark, data_dir).orders))


def customer_churn_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = date(2024, 10, 1),
    horizon_days: int = 92,
) -> DataFrame:
    """Predict each customer's churn risk over the horizon (default one quarter) starting on `cutoff_date`."""
    return predict_churn_risk(
        open_star(spark, data_dir).sales, cutoff_date, horizon_days
    )


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, horizon_days: int = 180
) -> DataFrame:
    """Predict each customer's net spend over the horizon from the latest orders load, to guide retention budgets."""
    tables = open_tables(spark, data_dir)
    return predict_lifetime_value(
        tables.star(), tables.last_load_day(ORDERS) or date.today(), horizon_days
    )
