"""Bar aggregation and detection of price swings, volume outliers and incoherent prices."""

from pyspark.sql import DataFrame, SparkSession

from oddsguard.operators import (
    bars,
    coherence,
    linking,
    reports,
    scorecards,
    swings,
    trades,
    tuning,
    volume,
    windows,
)
from oddsguard.operators.listings import resolutions
from oddsguard.sources.captures import Captures
from oddsguard.sources.workspace import materialize


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Captures(spark, data_dir).events()


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks, price range, traded volume and last price per market, asset and minute."""
    return bars.minute_bars(_load_events(spark, data_dir))


def market_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether last prices sum to 1 per market and minute, using only outcomes with ticks in that minute."""
    return coherence.market_coherence(minute_bars(spark, data_dir))


def coherence_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coherence per minute, forward-filling prices for outcomes with no ticks."""
    return coherence.compute_forward_filled_coherence(
        materialize(minute_bars(spark, data_dir))
    )


def latest_coherence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag markets whose latest known outcome prices do not sum to 1."""
    return coherence.build_coherence_flags(
        coherence.get_latest_ticks(_load_events(spark, data_dir))
    )


def incoherent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incoherent market-minute with its signed and absolute deviation."""
    return coherence.incoherent_series(market_coherence(spark, data_dir))


def recent_incoherent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent incoherent market-minutes."""
    return reports.recent_incoherent(market_coherence(spark, data_dir))


def coherence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoherent market-minutes."""
    return reports.coherence_violations(market_coherence(spark, data_dir))


def incoherence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persistent deviations: runs of two or more consecutive incoherent minutes."""
    return coherence.incoherence_episodes(market_coherence(spark, data_dir))


def volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's bar count and the mean and standard deviation of its bar volume."""
    return volume.volume_baseline(minute_bars(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose volume is at least three standard deviations above their asset's overall mean."""
    return volume.volume_anomalies(minute_bars(spark, data_dir))


def clipped_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's volume baseline, applying sigma clipping until no outliers remain."""
    return volume.sigma_clipped_baseline(minute_bars(spark, data_dir))


def latest_volume_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag assets whose latest minute is a volume outlier relative to all their preceding minutes."""
    return volume.latest_volume_flags(
        volume.volume_buckets(_load_events(spark, data_dir))
    )


def rolling_volume_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every minute that is a volume outlier relative to its asset's preceding minutes."""
    return volume.rolling_volume_flags(
        volume.volume_buckets(_load_events(spark, data_dir))
    )


def sliding_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price range, traded volume and tick count over 60-second windows with a 30-second slide."""
    return windows.sliding_window_stats(_load_events(spark, data_dir))


def trailing_range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag assets with a price swing in the 60-second window ending at their latest tick."""
    return swings.trailing_range_flags(_load_events(spark, data_dir))


def rolling_range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every tick whose asset had a price swing in the trailing 60 seconds."""
    return swings.rolling_range_flags(_load_events(spark, data_dir))


def swing_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping swing windows into incidents, with prices that distinguish pumps from sustained moves."""
    return swings.swing_incidents(_load_events(spark, data_dir))


def off_quote_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades priced far from the prevailing quote."""
    return trades.off_quote_trades(_load_events(spark, data_dir))


def wash_trade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each volume anomaly made up of matching buys and sells."""
    return trades.wash_trade_share(
        _load_events(spark, data_dir), volume_anomalies(spark, data_dir)
    )


def multi_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market-minutes flagged by at least two of the three detectors."""
    return scorecards.multi_rule_alerts(minute_bars(spark, data_dir))


def market_trust_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all integrity signals into one scorecard per market."""
    captures = Captures(spark, data_dir)
    return scorecards.trust_scorecard(
        captures.events(), resolutions(captures.listings())
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flags and flagged markets at five candidate thresholds per detector."""
    return scorecards.threshold_sweep(minute_bars(spark, data_dir))


def detector_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each detector's recall for its manipulation pattern, injected anywhere in a market's real history."""
    return tuning.simulate_detection_rates(_load_events(spark, data_dir))


def linked_market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets that repeatedly swing in the same minutes, so each group can be treated as one case."""
    return linking.linked_market_groups(minute_bars(spark, data_dir))
