"""Health monitoring for the feed and the streaming pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsguard.jobs.incremental import SummaryStore
from oddsguard.jobs.reviews import review_future_dated
from oddsguard.operators import (
    arrivals,
    freshness,
    quality,
    reconciliation,
    reports,
    sketches,
)
from oddsguard.operators.bars import minute_bars
from oddsguard.operators.calibration import calibration_scores, get_final_prices
from oddsguard.operators.checking import to_staging_view
from oddsguard.operators.coherence import market_coherence
from oddsguard.operators.listings import resolutions
from oddsguard.operators.relational import scalar_aggregate
from oddsguard.operators.windows import simulate_stream_flags
from oddsguard.sources.captures import Captures
from oddsguard.sources.workspace import materialize, new_temp_path


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Captures(spark, data_dir).events()


def recent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's 200 most recent price-swing flags."""
    return reports.recent_flags(simulate_stream_flags(_load_events(spark, data_dir)))


def stream_flag_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset-minutes flagged by the stream (the streaming side of the reconciliation)."""
    return reconciliation.stream_flag_minutes(
        simulate_stream_flags(_load_events(spark, data_dir))
    )


def batch_flag_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset-minutes whose bar shows a price swing (the batch side of the reconciliation)."""
    return reconciliation.batch_flag_minutes(minute_bars(_load_events(spark, data_dir)))


def reconcile_stream_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flagged asset-minute as detected by the stream, the batch recomputation or both."""
    return reconciliation.reconcile_events(_load_events(spark, data_dir))


def reconciliation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged asset-minutes by reconciliation status."""
    return reconciliation.reconciliation_counts(reconcile_stream_batch(spark, data_dir))


def agreement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of flagged asset-minutes on which stream and batch agree."""
    return reconciliation.agreement_rate(reconcile_stream_batch(spark, data_dir))


def reconciliation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stream/batch mismatches by cause: late data, an open window or window alignment."""
    return reconciliation.classify_disagreements(_load_events(spark, data_dir))


def mart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine data quality checks of a mart build and report failures per check."""
    captures = Captures(spark, data_dir)
    events = captures.events()
    bars = materialize(minute_bars(events))
    return quality.quality_report(
        {
            "stage_events": to_staging_view(events),
            "minute_bars": bars,
            "market_coherence": market_coherence(bars),
            "reconcile_stream_batch": reconciliation.reconcile(
                simulate_stream_flags(events), bars
            ),
            "calibration_scores": calibration_scores(
                get_final_prices(bars), resolutions(captures.listings())
            ),
        }
    )


def market_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each market's latest event as of the feed's latest arrival time."""
    events = _load_events(spark, data_dir)
    return freshness.freshness(
        events,
        "market_id",
        "event_ts",
        as_of=scalar_aggregate(events, F.max("received_at")),
    )


def mart_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each published mart's age as of the topic's latest record, and its past freshness violations.

    `jobs.upkeep.require_fresh_marts` alerts on the same report.
    """
    captures = Captures(spark, data_dir)
    as_of = scalar_aggregate(captures.read("event_topic"), F.max("received_at"))
    return freshness.upload_freshness(captures.read("mart_uploads"), as_of)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five minutes in which a source delivered no events."""
    return arrivals.feed_outages(_load_events(spark, data_dir))


def repeated_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate event ID as a replay, a collision or a mix of both."""
    return arrivals.find_duplicate_ids(_load_events(spark, data_dir))


def watermark_loss_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many events would be dropped at each of five watermark delays."""
    return arrivals.estimate_watermark_losses(_load_events(spark, data_dir))


def future_dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events in the main and standby feeds timestamped well after their arrival time.

    Also reports the data that a standard watermark would drop.
    """
    captures = Captures(spark, data_dir)
    return review_future_dated(
        captures.events().union(captures.read("standby_events")),
        new_temp_path(spark, "review"),
    )


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event ID, asset and market counts, per day and overall, from stored daily sketches."""
    store = SummaryStore(spark, new_temp_path(spark, "daily-summaries"))
    store.merge(_load_events(spark, data_dir), load=1)
    return store.distinct_counts()


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of arrival lag per source and day."""
    return sketches.lag_quantiles(_load_events(spark, data_dir))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trade size per market."""
    return sketches.trade_size_quantiles(_load_events(spark, data_dir))


def approx_busiest_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 0.5% of the topic and would cause partition skew."""
    return sketches.find_hot_keys(Captures(spark, data_dir).read("event_topic"))
