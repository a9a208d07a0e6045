"""Model training jobs. Each job saves its model to `path` and returns the scored rows."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.times import SECONDS_PER_DAY, floor_timestamp, add_seconds
from oddsguard.models import peer_groups, recalibration, swing_risk, unusual_minutes
from oddsguard.models.logistic import Logistic
from oddsguard.models.store import load_model, save_model
from oddsguard.operators.calibration import get_final_prices
from oddsguard.operators.tuning import ALERT_RATE, equal_rate_thresholds
from oddsguard.schemas import BAR_KEY_SCHEMA
from oddsguard.sources.workspace import materialize, write_aside

log = logging.getLogger(__name__)


def train_recalibration(scores: DataFrame, path: str) -> DataFrame:
    """Train a model on calibration scores to map prices to win probabilities."""
    tokens = materialize(scores.select("asset_id", "final_price", "won"))
    model = recalibration.fit_recalibration(tokens)
    save_model(scores.sparkSession, path, model)
    return recalibration.recalibrate(tokens, model)


def recalibrate_open_prices(
    bars: DataFrame, resolutions: DataFrame, path: str
) -> DataFrame:
    """Apply a saved recalibration model to the latest price of each unresolved token."""
    open_tokens = get_final_prices(bars).join(resolutions, "asset_id", "left_anti")
    model = load_model(bars.sparkSession, path, Logistic)
    return recalibration.recalibrate(
        open_tokens.withColumnRenamed("final_price", "price"), model, "price"
    )


def train_swing_risk(bars: DataFrame, as_of: Column, path: str) -> DataFrame:
    """Train a model of next-minute swing risk, holding out the UTC day of `as_of` and the previous day.

    Returns the scored holdout set. Its evaluation metrics are logged and saved with the model.
    """
    examples = materialize(swing_risk.build_swing_examples(bars))
    is_holdout = F.col("minute") >= add_seconds(
        floor_timestamp(as_of, SECONDS_PER_DAY), -SECONDS_PER_DAY
    )
    model = swing_risk.fit_swing_risk(examples.filter(~is_holdout))
    holdout = examples.filter(is_holdout)
    metrics = swing_risk.evaluate_swing_risk(holdout, model)
    log.info("swing risk on the held-out days: %s", metrics)
    save_model(bars.sparkSession, path, model, **metrics)
    return holdout.select(
        *BAR_KEY_SCHEMA.names, "swung", model.probability().alias("risk")
    )


def train_peer_groups(events: DataFrame, path: str) -> DataFrame:
    """Cluster assets by trading behaviour. The model stores the centroids and feature scaling parameters."""
    return _assign_peer_groups(peer_groups.build_bars_with_trade_counts(events), path)


def train_peer_thresholds(
    events: DataFrame, path: str, alert_rate: float = ALERT_RATE
) -> DataFrame:
    """Fit peer groups and compute per-group thresholds that flag a fraction `alert_rate` of each group's bars."""
    bars = write_aside(peer_groups.build_bars_with_trade_counts(events))
    return equal_rate_thresholds(bars, _assign_peer_groups(bars, path), alert_rate)


def _assign_peer_groups(bars: DataFrame, path: str) -> DataFrame:
    profiles = materialize(peer_groups.build_trading_profiles(bars))
    model = peer_groups.fit_peer_groups(profiles)
    save_model(bars.sparkSession, path, model)
    return model.assign(profiles)


def train_anomaly_model(
    bars: DataFrame, path: str, n: int = unusual_minutes.DEFAULT_TOP_N
) -> DataFrame:
    """Train an anomaly model on the minutes that no detector flagged, and rank the `n` most anomalous."""
    unflagged_minutes = materialize(unusual_minutes.get_unflagged_minutes(bars))
    model = unusual_minutes.fit_anomaly_model(unflagged_minutes)
    save_model(bars.sparkSession, path, model)
    return unusual_minutes.get_top_anomalies(unflagged_minutes, model, n)
