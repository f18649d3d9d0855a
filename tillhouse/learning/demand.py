"""Demand models per category: daily forecasts and discount response."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import order_day
from tillhouse.learning.regression import fit_ridge_regression
from tillhouse.model.star import StarSchema
from tillhouse.operators.joins import null_safe_join, lookup_join
from tillhouse.plans.warehouse import open_star
from tillhouse.storage.scratch import materialize

_DAYS_PER_YEAR = 365.25
_LEVEL_DAYS = 28
# Ridge penalties, expressed as pseudo-observations (days) with zero effect.
_WEEKDAY_PENALTY, _YEARLY_PENALTY = 0.25, 4.0
_WEEKDAY_FEATURES = [f"weekday(fecha) = {weekday}" for weekday in range(1, 7)]
_TREND_SEASONALITY_FEATURES = [
    f"offset_days / {_DAYS_PER_YEAR}",
    *(
        f"{func}({harmonic} * 2 * pi() * offset_days / {_DAYS_PER_YEAR})"
        for harmonic in (1, 2)
        for func in ("sin", "cos")
    ),
]


def _join_product_category(star: StarSchema) -> DataFrame:
    return lookup_join(
        star.facts, star.products.select("product_key", "categoria"), "product_key"
    )


def _fit_calendar_model(history: DataFrame) -> Column:
    """Fit total daily units across categories. Regularization keeps trend and seasonality small on a short history."""
    totals = history.groupBy("fecha", "offset_days").agg(F.sum("units").alias("units"))
    penalties = dict.fromkeys(_WEEKDAY_FEATURES, _WEEKDAY_PENALTY) | dict.fromkeys(
        _TREND_SEASONALITY_FEATURES, _YEARLY_PENALTY
    )
    return F.exp(fit_ridge_regression(totals, penalties, "ln(units)"))


def forecast_demand(
    star: StarSchema, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each category's daily units from `start_date`, alongside actuals and a flat baseline.

    Weekday effects, trend and seasonality are fitted on all categories pooled, to reduce noise.
    That pattern is then scaled to each category's median level over the last four weeks, which
    is robust to occasional bulk orders. Sales on or after `start_date` are not used for fitting.
    """
    daily = (
        _join_product_category(star)
        .groupBy("categoria", "date_key")
        .agg(F.sum("cantidad").alias("units"))
    )
    offset = F.datediff("fecha", F.lit(start_date))
    daily = materialize(
        daily.select("categoria", order_day().alias("fecha"), "units").filter(
            offset < horizon_days
        )
    )
    history = daily.withColumn("offset_days", offset).filter("offset_days < 0")

    date_range = F.sequence(
        F.lit(start_date - timedelta(_LEVEL_DAYS)),
        F.lit(start_date + timedelta(horizon_days - 1)),
    )
    date_spine = (
        history.select("categoria")
        .distinct()
        .withColumn("fecha", F.explode(date_range))
    )
    zero_filled = null_safe_join(
        date_spine, daily, ["categoria", "fecha"], "left"
    ).fillna({"units": 0})

    category_window = Window.partitionBy("categoria")
    recent_units = F.expr("if(offset_days < 0, units, NULL)")
    pattern = F.col("pattern")
    estimates = {
        "baseline_units": F.avg(recent_units).over(category_window),
        "forecast_units": F.median(recent_units / pattern).over(category_window)
        * pattern,
    }
    return (
        zero_filled.withColumn("offset_days", offset)
        .withColumn("pattern", _fit_calendar_model(history))
        .withColumns(estimates)
        .filter("offset_days >= 0")
        .selectExpr("categoria", "fecha", "units AS actual_units", *estimates)
    )


def fit_discount_slopes(star: StarSchema) -> DataFrame:
    """Regress quantity on discount per category by least squares, using order lines with a discount from 0 to 1."""
    discount_varies = "min(descuento) < max(descuento)"
    quantity_varies = "min(cantidad) < max(cantidad)"
    return (
        _join_product_category(star)
        .filter("descuento BETWEEN 0 AND 1")
        .groupBy("categoria")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(
                f"if({discount_varies}, regr_intercept(cantidad, descuento), NULL) AS intercept"
            ),
            F.expr(
                f"if({discount_varies}, regr_slope(cantidad, descuento), NULL) AS slope"
            ),
            F.expr(
                f"if({discount_varies} AND {quantity_varies}, regr_r2(cantidad, descuento), NULL) AS r_squared"
            ),
        )
    )


def daily_demand_forecast(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast four weeks of daily units per category, alongside actuals."""
    return forecast_demand(open_star(spark, data_dir), start_date)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how order line quantity responds to discount in each category."""
    return fit_discount_slopes(open_star(spark, data_dir))
