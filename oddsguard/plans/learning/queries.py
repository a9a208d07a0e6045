"""Model training, persistence and scoring."""

from pyspark.sql import DataFrame, SparkSession

from oddsguard.jobs import training
from oddsguard.models.recalibration import fit_isotonic_calibration
from oddsguard.operators.bars import minute_bars
from oddsguard.plans.outcomes.queries import calibration_scores
from oddsguard.sources.captures import Captures
from oddsguard.sources.workspace import materialize, new_temp_path
from oddsguard.streaming.replay import latest_arrival_time


def learn_price_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each resolved token's final price into a win probability."""
    return training.train_recalibration(
        calibration_scores(spark, data_dir), new_temp_path(spark, "recalibration")
    )


def learn_monotone_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic (non-decreasing, non-parametric) regression of win rate on final price."""
    return fit_isotonic_calibration(calibration_scores(spark, data_dir))


def learn_swing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-minute swing risk for the last two days with a model trained on the preceding days."""
    events = Captures(spark, data_dir).events()
    return training.train_swing_risk(
        minute_bars(events),
        latest_arrival_time(events),
        new_temp_path(spark, "swing-risk"),
    )


def learn_asset_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into four peer groups and return each asset's trading profile and group."""
    return training.train_peer_groups(
        Captures(spark, data_dir).events(), new_temp_path(spark, "peer-groups")
    )


def peer_group_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per asset, the swing and volume thresholds that flag 1% of its peer group's bars."""
    return training.train_peer_thresholds(
        Captures(spark, data_dir).events(), new_temp_path(spark, "peer-groups")
    )


def learn_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most anomalous market-minutes among those not flagged by any detector."""
    bars = materialize(minute_bars(Captures(spark, data_dir).events()))
    return training.train_anomaly_model(bars, new_temp_path(spark, "normal-minutes"))
