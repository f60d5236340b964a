"""Linear models over named features, fitted with MLlib and applied as column expressions.

Pollutant levels vary multiplicatively, and spikes are common. The models therefore work in
log space, where a least-squares fit estimates the median rather than the mean.
"""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.base import sum_of

# Just enough regularization to keep the fit well defined when features are collinear.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``error`` is the training RMSE, or None without training data."""

    intercept: float
    weights: Mapping[str, float]
    error: float | None

    def prediction(self) -> Column:
        """Build the prediction expression over the feature columns."""
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return sum_of([F.lit(self.intercept), *terms])


def fit(train_df: DataFrame, features: Collection[str], target: Column) -> LinearModel:
    """Fit least squares using the normal equations. Without training data, the model predicts 0."""
    if train_df.isEmpty():
        return LinearModel(0.0, {}, None)
    labelled_df = train_df.select(*features, target.alias("label"))
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(features_df)
    weights = dict(zip(features, map(float, model.coefficients)))
    return LinearModel(model.intercept, weights, model.summary.rootMeanSquaredError)


def time_of_day_features(hour: Column) -> dict[str, Column]:
    """Build 24-hour and 12-hour Fourier terms to capture the morning and evening rush hours."""
    return {
        f"{name}_{harmonic}": trig_func(hour * (harmonic * math.tau / 24))
        for harmonic in (1, 2)
        for name, trig_func in (("sin", F.sin), ("cos", F.cos))
    }
