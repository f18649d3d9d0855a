"""Fitting generalized linear models with MLlib, and applying them as plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import null_safe_join
from tillhouse.storage.scratch import cached, materialize

# For each family, the mean as a function of the linear predictor.
_INVERSE_LINKS = {
    "gaussian": "{}",
    "binomial": "1 / (1 + exp(-({})))",
    "poisson": "exp({})",
}
# Just enough shrinkage to keep constant or redundant features from making the fit singular.
_RIDGE_PENALTY = 1e-4


def fit_glm(
    examples: DataFrame, features: Sequence[str], label: str, family: str
) -> Column:
    """Learn the mean of `label` from `features`, all SQL expressions, and return it as an expression.

    The result can be selected from any rows on which the features are defined. A null feature
    counts as 0. Without examples the predictor is 0, and with a constant label it is that label.
    """
    numbers = [f"coalesce(double({feature}), 0)" for feature in features]
    names = [f"x{index}" for index in range(len(numbers))]
    table = examples.selectExpr(f"double({label})", *numbers).toDF("label", *names)
    with cached(table):
        least, greatest = table.selectExpr("min(label)", "max(label)").first()
        if least is None:
            return F.expr(_INVERSE_LINKS[family].format("0D"))
        if least == greatest:
            return F.lit(least)
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(
            table
        )
        model = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, tol=1e-3, maxIter=50
        ).fit(vectors)
    terms = [
        f"{float(weight)!r}D * {number}"
        for weight, number in zip(model.coefficients, numbers)
    ]
    return F.expr(
        _INVERSE_LINKS[family].format(" + ".join([f"{model.intercept!r}D", *terms]))
    )


def fit_ridge_regression(
    examples: DataFrame, penalties: Mapping[str, float], label: str
) -> Column:
    """Like a gaussian `fit_mean`, where each feature is held back by so many imagined examples that show no effect.

    A feature thus gains weight gradually, as the examples come to tell it apart from the others.
    """
    numbers = ["1D", *(f"double({feature})" for feature in penalties)]
    products = [
        f"coalesce(sum({one} * {other}), 0)"
        for one in numbers
        for other in [*numbers, f"double({label})"]
    ]
    moments = np.reshape(
        examples.selectExpr(f"array({', '.join(products)})").first()[0],
        (len(numbers), -1),
    )
    weights = np.linalg.solve(
        moments[:, :-1] + np.diag([_RIDGE_PENALTY, *penalties.values()]), moments[:, -1]
    )
    return F.expr(
        " + ".join(
            f"{float(weight)!r}D * {number}" for weight, number in zip(weights, numbers)
        )
    )


def add_target_encoding(
    rows: DataFrame, examples: DataFrame, column: str, label: str, prior_rows: int = 30
) -> DataFrame:
    """Add `<column>_effect`: the log of how much a value of a text column raises the rate of a true label.

    This stands in for one-hot features, whose number would grow with the spellings in the data.
    Rare values are pulled towards no effect, and values that no example has get null.
    """
    rate = examples.selectExpr(f"(count_if({label}) + 1) / (count(*) + 2)").scalar()
    counts = examples.groupBy(column).agg(
        F.count_if(label).alias("hits"), F.count("*").alias("seen")
    )
    effect = f"ln((hits + {prior_rows} * rate) / (seen + {prior_rows}) / rate) AS {column}_effect"
    # Stored, the effects have a known size and are broadcast. Else all rows of a common value would meet in one task.
    effects = materialize(counts.withColumn("rate", rate).selectExpr(column, effect))
    return null_safe_join(rows, effects, [column], "left")
