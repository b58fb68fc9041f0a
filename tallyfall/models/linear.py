"""Linear models: fitted by Spark ML, saved as a table of weights, and applied as a plain column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.sources.literals import create_local_dataframe

_INTERCEPT = "(intercept)"

# Minimal L2 regularisation to keep the fit well defined with collinear features or perfectly separable classes.
_RIDGE = 1e-4

# Distributed floating-point sums vary slightly between runs. Round the weights well above that noise.
_WEIGHT_PLACES = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def value(self) -> Column:
        """Return the linear predictor: the weighted sum of a row's features plus the intercept."""
        terms = (
            F.col(feature) * weight for feature, weight in sorted(self.weights.items())
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the linear predictor from log odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with ``feature`` and ``weight`` columns."""
        rows = [(_INTERCEPT, self.intercept), *self.weights.items()]
        return create_local_dataframe(spark, rows, "feature string, weight double")

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        """Load a model from the output of ``to_table``."""
        weights = dict(table.collect())
        return cls(weights, weights.pop(_INTERCEPT))


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a least-squares model in a single pass. If ``examples`` is empty, the model predicts 0."""
    if examples.isEmpty():
        return LinearModel({})
    return _fit(
        LinearRegression(solver="normal", regParam=_RIDGE), examples, features, label
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a logistic regression on a boolean label. If either class is absent, predict the smoothed base rate."""
    row_count, positive_count = examples.agg(F.count("*"), F.count_if(label)).first()
    if positive_count in (0, row_count):
        return LinearModel(
            {}, math.log((positive_count + 1) / (row_count - positive_count + 1))
        )
    return _fit(LogisticRegression(regParam=_RIDGE), examples, features, label)


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the columns into the ``features`` vector that Spark ML expects."""
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
) -> LinearModel:
    model = estimator.fit(
        examples.select(feature_vector(features), label.cast("double").alias("label"))
    )
    weights = (
        round(float(weight), _WEIGHT_PLACES) for weight in model.coefficients.toArray()
    )
    return LinearModel(
        dict(zip(features, weights, strict=True)),
        round(model.intercept, _WEIGHT_PLACES),
    )
