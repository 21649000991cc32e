"""Least squares regression for small feature sets, solved with the normal equations."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

# L2 penalty, expressed as an equivalent number of rows. It keeps the normal equations solvable when
# features are collinear or outnumber the rows, and its effect shrinks as the row count grows.
RIDGE_PENALTY = 0.01


class RegressionFit(NamedTuple):
    """A fitted model's prediction expression and training RMSE."""

    prediction: Column
    error: float


def fit_linear_regression(
    training: DataFrame, features: Sequence[Column], target: Column
) -> RegressionFit | None:
    """Regress `target` on non-null `features`. Return None if the training set is empty."""
    features = [feature.cast("double") for feature in features]
    vector = array_to_vector(array(*features))
    examples = training.select(vector.alias("features"), target.alias("label"))
    if not (row_count := training.count()):
        return None
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY / row_count).fit(
        examples
    )
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return RegressionFit(
        sum(terms, lit(model.intercept)), model.summary.rootMeanSquaredError
    )
