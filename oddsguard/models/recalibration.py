"""Convert final prices into calibrated win probabilities.

Both models train on outcomes aggregated by distinct price, which are sufficient statistics for the token-level data.
"""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.models.logistic import Logistic, fit_logistic
from oddsguard.sources.workspace import materialize

_FEATURE = "price_log_odds"
_LOWEST_PRICE, _HIGHEST_PRICE = 0.001, 0.999


def _log_odds(price_col: str) -> Column:
    clipped = F.least(
        F.greatest(price_col, F.lit(_LOWEST_PRICE)), F.lit(_HIGHEST_PRICE)
    )
    return F.when(F.col(price_col).isNotNull(), F.log(clipped / (1.0 - clipped)))


def fit_recalibration(scores: DataFrame) -> Logistic:
    """Fit a logistic calibration on price log odds.

    A slope above 1 means prices were underconfident, and a slope below 1 means they were overconfident.
    """
    outcomes = scores.groupBy(_log_odds("final_price").alias(_FEATURE), "won").count()
    return fit_logistic(materialize(outcomes), [_FEATURE], label="won", count="count")


def recalibrate(
    df: DataFrame, model: Logistic, price_col: str = "final_price"
) -> DataFrame:
    """Add the model's intercept and slope, and the calibrated `win_probability` for each price."""
    calibration_cols = {
        "intercept": F.lit(model.intercept),
        "slope": F.lit(model.weights[_FEATURE]),
        "win_probability": model.probability(),
    }
    return (
        df.withColumn(_FEATURE, _log_odds(price_col))
        .withColumns(calibration_cols)
        .drop(_FEATURE)
    )


def fit_isotonic_calibration(scores: DataFrame) -> DataFrame:
    """Fit an isotonic regression to the outcomes and return the win probability for each distinct final price."""
    prices = materialize(
        scores.groupBy("final_price").agg(
            F.count("*").alias("n_tokens"),
            F.sum("won").alias("n_won"),
            F.avg("won").alias("win_rate"),
        )
    )
    if prices.isEmpty():
        return prices.withColumnRenamed("win_rate", "win_probability")
    regression = IsotonicRegression(
        featuresCol="final_price",
        labelCol="win_rate",
        weightCol="n_tokens",
        predictionCol="win_probability",
    )
    return regression.fit(prices).transform(prices).drop("win_rate")
