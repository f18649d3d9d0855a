"""Tests for ML models: holdout accuracy, no target leakage, and valid output on edge-case and empty tables."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_definition,
    get_expected_rows,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.samples import load, record, write_export
from tillhouse.jobs import all_jobs
from tillhouse.learning.buyers import (
    assign_behavioural_segments,
    predict_churn_risk,
    customer_lifetime_value,
    customer_segments,
    predict_lifetime_value,
)
from tillhouse.learning.categories import suggest_categories
from tillhouse.learning.demand import daily_demand_forecast, forecast_demand
from tillhouse.learning.orders import predict_cancellation_risk, unusual_order_detection
from tillhouse.model.entities import CUSTOMERS, ENTITIES, ORDER_LINES, ORDERS
from tillhouse.model.star import FACT_SALES, StarSchema
from tillhouse.operators.stacking import create_local_dataframe
from tillhouse.parallel import parallel_map
from tillhouse.plans.publish import publish_star
from tillhouse.sources.exports import BronzeExport
from tillhouse.storage.scratch import scratch_folder

CUTOFF = date(2024, 10, 1)


@pytest.fixture(scope="module")
def star(spark, medium_export):
    return publish_star(
        BronzeExport(spark, medium_export), scratch_folder(spark, "gold")
    )


@pytest.fixture(scope="module")
def past(star):
    """Return the star schema with only the sales before the cutoff date."""
    return StarSchema(
        lambda table: (
            star.facts.where("date_key < 20241001")
            if table is FACT_SALES
            else star.table(table)
        )
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_segments_have_low_variance_and_are_independent_of_partitioning(
    spark, medium_export
):
    segments_df = customer_segments(spark, str(medium_export))
    assert collect_sorted_rows(segments_df) == collect_sorted_rows(
        assign_behavioural_segments(segments_df.drop("segment_id").repartition(7))
    )
    assert_matches_definition(
        segments_df.drop("segment_id"), "rfm_measures", medium_export
    )

    segments_pdf = segments_df.toPandas()
    log_features = np.log1p(
        segments_pdf[["recency_days", "order_count", "monto_total"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(
        segments_pdf.segment_id
    ).transform("mean")
    assert set(segments_pdf.segment_id) == set(range(5))
    assert (residuals**2).to_numpy().mean() <= 0.32


def test_five_imbalanced_buyer_profiles_get_distinct_segments(spark):
    buyers_df = spark.range(500).selectExpr(
        "id AS customer_key",
        "0 AS recency_days",
        "1 AS order_count",
        "pow(least(id, 4), 3) AS monto_total",
    )
    profiles_df = (
        assign_behavioural_segments(buyers_df)
        .select("segment_id", "monto_total")
        .distinct()
    )
    assert collect_sorted_values(profiles_df, "segment_id") == [0, 1, 2, 3, 4]


def test_empty_kmeans_clusters_are_reseeded_from_farthest_points(spark, monkeypatch):
    monkeypatch.setattr(
        KMeansModel, "clusterCenters", lambda model: [np.zeros(3), np.full(3, 99.0)]
    )
    buyers_df = spark.range(50).selectExpr(
        "id AS customer_key",
        "id AS recency_days",
        "1 AS order_count",
        "5 AS monto_total",
    )
    assert set(
        collect_sorted_values(assign_behavioural_segments(buyers_df), "segment_id")
    ) == set(range(5))


def test_predicts_churn_without_future_data_leakage(star, past):
    full_pdf, past_only_pdf = (
        predict_churn_risk(source.facts, CUTOFF, 92).orderBy("customer_key").toPandas()
        for source in (star, past)
    )
    assert compute_roc_auc(full_pdf.churned, full_pdf.risk) >= 0.8
    assert full_pdf.risk.mean() == pytest.approx(full_pdf.churned.mean(), abs=0.08)
    assert list(past_only_pdf.risk) == pytest.approx(list(full_pdf.risk))


def test_predicts_cancellations_without_target_leakage(spark, medium_export):
    export = BronzeExport(spark, medium_export)
    cutoff = date(2024, 7, 1)
    orders_df = export.silver(ORDERS)
    masked_df = orders_df.withColumn(
        "estado_pedido", F.when(F.col("fecha_pedido") < cutoff, F.col("estado_pedido"))
    )
    risks_pdf, masked_risks_pdf = (
        predict_cancellation_risk(df, export.silver(CUSTOMERS), cutoff)
        .orderBy("order_id")
        .toPandas()
        for df in (orders_df, masked_df)
    )
    labelled_pdf = risks_pdf.dropna()
    assert compute_roc_auc(labelled_pdf.cancelled, labelled_pdf.risk) >= 0.67
    assert list(masked_risks_pdf.risk) == pytest.approx(list(risks_pdf.risk))


def test_predicted_spend_beats_previous_period_baseline(star, medium_export):
    cutoff, horizon = date(2024, 7, 1), timedelta(180)
    prior_spend, actual_spend = Counter(), Counter()
    for fact in get_expected_rows("facts", medium_export):
        if (
            fact["estado_pedido"] != "cancelado"
            and cutoff - horizon <= fact["fecha"] < cutoff + horizon
        ):
            (prior_spend if fact["fecha"] < cutoff else actual_spend)[
                fact["customer_key"]
            ] += float(fact["monto_total"])

    predicted = dict(
        collect_sorted_rows(
            predict_lifetime_value(star, cutoff, horizon.days),
            "customer_key",
            "predicted_spend",
        )
    )
    model_error, baseline_error = (
        sum(abs(estimates[key] - actual_spend[key]) for key in predicted)
        for estimates in (predicted, prior_spend)
    )
    assert model_error < baseline_error
    assert sum(predicted.values()) == pytest.approx(
        sum(actual_spend[key] for key in predicted), rel=0.3
    )


def test_predicted_spend_is_robust_to_far_future_order(spark, small_export, tmp_path):
    bronze = {
        entity: pq.read_table(
            small_export / f"{entity.bronze_name}.parquet"
        ).to_pylist()
        for entity in ENTITIES
    }
    bronze[ORDERS] += load(0, record(ORDERS, -1, fecha_pedido="2042-03-01"))
    bronze[ORDER_LINES] += load(0, record(ORDER_LINES, -1, order_id=-1))
    totals = parallel_map(
        spark,
        lambda export_path: sum(
            collect_sorted_values(
                customer_lifetime_value(spark, str(export_path)), "predicted_spend"
            )
        ),
        [small_export, write_export(tmp_path, bronze)],
    )
    assert totals[tmp_path] == pytest.approx(totals[small_export], rel=0.001)


def test_spend_prediction_raises_without_training_period(star):
    with pytest.raises(ValueError, match="no order before"):
        predict_lifetime_value(star, date(2023, 2, 1))


def test_forecast_error_is_at_most_90_percent_of_baseline(spark, medium_export):
    forecast_pdf = daily_demand_forecast(
        spark, str(medium_export.with_name("sf0.1"))
    ).toPandas()
    errors = (
        forecast_pdf[["forecast_units", "baseline_units"]]
        .sub(forecast_pdf.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert (
        forecast_pdf.actual_units.sum() >= 20_000
        and errors.forecast_units <= 0.9 * errors.baseline_units
    )


def test_forecast_is_stable_across_history_lengths(star):
    def forecast_daily_units(history_days):
        recent_star = star.with_facts(
            star.facts.where(f"date_key >= {CUTOFF - timedelta(history_days):%Y%m%d}")
        )
        return [
            units
            for _, units in collect_sorted_rows(
                forecast_demand(recent_star, CUTOFF)
                .groupBy("fecha")
                .sum("forecast_units")
            )
        ]

    forecasts = parallel_map(
        star.facts.sparkSession, forecast_daily_units, (30, 365, 366)
    )
    assert forecasts[365] == pytest.approx(forecasts[366], rel=0.02)
    assert sum(forecasts[30]) == pytest.approx(sum(forecasts[366]), rel=0.3)


def test_forecast_beats_mean_baseline_without_future_data_leakage(star, past):
    full_pdf, past_only_pdf = (
        forecast_demand(source, CUTOFF).orderBy("categoria", "fecha").toPandas()
        for source in (star, past)
    )
    errors = (
        full_pdf[["forecast_units", "baseline_units"]]
        .sub(full_pdf.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < errors.baseline_units
    assert list(past_only_pdf.forecast_units) == pytest.approx(
        list(full_pdf.forecast_units)
    )


def test_category_suggestions_meet_accuracy_threshold(star):
    labelled_pdf = suggest_categories(star.products).where("categoria != ''").toPandas()
    assert (labelled_pdf.suggested == labelled_pdf.categoria).mean() >= 0.85


def test_category_suggestion_excludes_own_label(spark):
    catalog = 4 * [("Mesa", "Hogar")] + 3 * [("Cable", "Audio")]
    catalog += [("Cable Unico", "Rara"), ("Cable", ""), (None, None)]
    schema = "product_key bigint, nombre_producto string, categoria string, proveedor string, precio_unitario int"
    products_df = create_local_dataframe(
        spark,
        [(key, *product, None, None) for key, product in enumerate(catalog)],
        schema,
    )
    suggestions = collect_sorted_rows(
        suggest_categories(products_df), "product_key", "suggested"
    )
    assert suggestions[-3:] == [(7, "Audio"), (8, "Audio"), (9, "Hogar")]


def test_injected_anomalies_are_flagged_with_reason(spark, tmp_path):
    rng = Random(4)
    # Synthetic anomalies that all pass the data quality rules.
    anomalies = {
        0: [{"precio_unitario": 1.0}],
        1: [{"descuento": 0.9}],
        2: [{"cantidad": 400}],
        3: [{}] * 150,
    }
    baskets = {
        key: 3 * [{"cantidad": rng.randint(1, 3), "descuento": rng.choice((0, 0.1))}]
        for key in range(200)
    }
    lines = [
        {"order_id": key, **line}
        for key, normal_lines in baskets.items()
        for line in normal_lines + anomalies.get(key, [])
    ]
    bronze = {
        ORDERS: load(0, *(record(ORDERS, key) for key in baskets)),
        ORDER_LINES: load(
            0,
            *(
                record(ORDER_LINES, key, **{"cantidad": 1} | line)
                for key, line in enumerate(lines)
            ),
        ),
    }
    flagged_df = unusual_order_detection(
        spark, str(write_export(tmp_path, bronze))
    ).where("is_unusual")
    assert collect_sorted_rows(flagged_df, "order_id", "reason") == list(
        enumerate(["price", "discount", "quantity", "basket_size"])
    )


def test_price_outliers_are_flagged_for_low_volume_products(spark, tmp_path):
    prices = (
        [(10, 100.0)] * 9
        + [(10, 0.1)]
        + [(19, 100.0)] * 18
        + [(19, 0.1)]
        + [(4, 5.0)] * 3
        + [(4, 5000.0)]
    )
    lines = [
        record(
            ORDER_LINES, key, order_id=key, product_id=product_id, precio_unitario=price
        )
        for key, (product_id, price) in enumerate(prices)
    ]
    bronze = {
        ORDERS: load(0, *(record(ORDERS, key) for key in range(len(lines)))),
        ORDER_LINES: load(0, *lines),
    }
    flagged_df = unusual_order_detection(
        spark, str(write_export(tmp_path, bronze))
    ).where("is_unusual")
    assert collect_sorted_rows(flagged_df, "order_id", "reason") == [
        (9, "price"),
        (28, "price"),
        (32, "price"),
    ]
