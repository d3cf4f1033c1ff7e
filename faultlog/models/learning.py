"""Training linear models with MLlib and scoring them as plain column expressions.

A handful of coefficients is all that leaves the cluster, and scoring stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_L2_REG_PARAM = 1e-3


def fit_linear_regression(
    train: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """A least-squares estimate of ``label``; 0 with nothing to learn from."""
    examples = _build_training_data(train, features, label)
    if examples.isEmpty():
        return F.lit(0.0)
    return _linear_score(
        LinearRegression(regParam=_L2_REG_PARAM, solver="normal").fit(examples),
        features,
    )


def fit_logistic_regression(
    train: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """The probability that ``label`` is true; its smoothed share unless both outcomes occur."""
    n_rows, n_true = train.agg(F.count(label), F.count_if(label)).first()
    if n_true in (0, n_rows):
        return F.lit((n_true + 1) / (n_rows + 2))
    model = LogisticRegression(regParam=_L2_REG_PARAM, tol=1e-4).fit(
        _build_training_data(train, features, label)
    )
    return 1 / (1 + F.exp(-_linear_score(model, features)))


def _build_training_data(
    train: DataFrame, features: Sequence[Column], label: str
) -> DataFrame:
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    return train.select(
        vector.alias("features"), F.col(label).cast("double").alias("label")
    )


def _linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    weighted = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (feature * weight for feature, weight in weighted), F.lit(model.intercept)
    )
