"""Multivariate anomaly detection for market-minutes that no individual rule flags.

Normal minutes are modelled as a multivariate Gaussian over four signals. Each minute is scored by its
Mahalanobis distance, so rare combinations, such as a wide range on very few ticks, score high.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.numbers import finite, round_half_up
from oddsguard.operators.coherence import deviation
from oddsguard.operators.relational import top
from oddsguard.operators.scorecards import run_minute_detectors
from oddsguard.settings import DEFAULT_THRESHOLDS, Thresholds

DEFAULT_TOP_N = 200


def _signals() -> dict[str, Column]:
    """Return the signals, transformed to compress their long tails. A missing volume or deviation defaults to 0."""
    return {
        "price_range": F.sqrt("price_range"),
        "volume": F.coalesce(finite(F.log1p("volume")), F.lit(0.0)),
        "ticks": F.log("ticks"),
        "deviation": F.coalesce(F.sqrt(F.abs("deviation")), F.lit(0.0)),
    }


def get_unflagged_minutes(
    bars: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the market-minutes where no detector fired, with their maximum range, volume, ticks and deviation."""
    aggs = [
        F.max("price_range").alias("price_range"),
        *(F.sum(name).alias(name) for name in ("volume", "ticks")),
    ]
    return (
        run_minute_detectors(bars, thresholds, *aggs)
        .filter(
            (F.col("swing_assets") == 0)
            & (F.col("volume_assets") == 0)
            & ~F.col("is_incoherent")
        )
        .select(
            "market_id",
            "minute",
            "price_range",
            "volume",
            "ticks",
            round_half_up(deviation(), 4).alias("deviation"),
        )
    )


@dataclass(frozen=True)
class MinuteAnomalyModel:
    """The mean vector and precision (inverse covariance) matrix of the signals."""

    mean: list[float]
    precision: list[list[float]]

    def score(self, minutes: DataFrame) -> DataFrame:
        """Add each minute's anomaly `score` and its largest contributor, `main_signal`."""
        signals = _signals()
        residuals = [
            signal - mean
            for signal, mean in zip(signals.values(), self.mean, strict=True)
        ]
        contributions = [
            residual
            * sum(weight * other for weight, other in zip(row, residuals, strict=True))
            for residual, row in zip(residuals, self.precision, strict=True)
        ]
        labelled = (
            F.struct(term, F.lit(name).alias("name"))
            for term, name in zip(contributions, signals, strict=True)
        )
        return minutes.withColumns(
            {
                "score": F.sqrt(F.greatest(sum(contributions), F.lit(0.0))),
                "main_signal": F.greatest(*labelled)["name"],
            }
        )


def fit_anomaly_model(minutes: DataFrame) -> MinuteAnomalyModel:
    """Fit the model in a single aggregation. Zero-variance signals get zero weight."""
    signals = list(_signals().values())
    mean, covariance = minutes.agg(
        F.array(*map(F.avg, signals)),
        F.array(*(F.array(*(F.covar_pop(a, b) for b in signals)) for a in signals)),
    ).first()
    mean, covariance = (
        np.nan_to_num(np.array(values, dtype=float)) for values in (mean, covariance)
    )
    return MinuteAnomalyModel(
        mean.tolist(), np.linalg.pinv(covariance, rcond=1e-10, hermitian=True).tolist()
    )


def get_top_anomalies(
    minutes: DataFrame, model: MinuteAnomalyModel, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the `n` minutes with the highest anomaly scores, for analyst review."""
    scored = model.score(minutes).withColumn("score", round_half_up(F.col("score"), 4))
    return top(scored, n, F.desc("score"), "market_id", "minute")
