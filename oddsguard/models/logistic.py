"""Logistic regression, trained with MLlib and scored as a column expression on batch or streaming DataFrames."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Finite log odds used when the label is constant. Gives a log loss below 0.00005.
_SATURATED_LOGIT = 10.0


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1.0 / (1.0 + F.exp(-log_odds))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    count: str | None = None,
    penalty: float = 0.0,
    tolerance: float = 1e-8,
) -> Logistic:
    """Fit a model with an L2 `penalty`, weighting rows by the `count` column. Its coefficients are always finite."""
    if df.isEmpty():
        return Logistic(0.0, dict.fromkeys(features, 0.0))
    examples = df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label).cast("double").alias("label"),
        (F.col(count) if count else F.lit(1)).cast("double").alias("weight"),
    )
    model = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=500, tol=tolerance
    ).fit(examples)
    intercept = (
        model.intercept
        if math.isfinite(model.intercept)
        else math.copysign(_SATURATED_LOGIT, model.intercept)
    )
    return Logistic(
        intercept,
        dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
    )
