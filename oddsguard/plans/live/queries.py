"""Streaming jobs, each run as one query over a full capture, with one micro-batch per arrival period."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsguard.functions.times import utc_date
from oddsguard.jobs.upkeep import run_maintenance
from oddsguard.operators.relational import union_all
from oddsguard.sources.captures import Captures
from oddsguard.sources.lake import Lake
from oddsguard.sources.workspace import new_temp_path
from oddsguard.streaming import landing, monitors
from oddsguard.streaming.replay import Replay, last_days_apart
from oddsguard.streaming.windows import WatermarkedWindowJob

log = logging.getLogger(__name__)


def _create_run(spark: SparkSession, data_dir: str) -> tuple[Captures, Lake, Replay]:
    base_dir = new_temp_path(spark, "stream")
    return (
        Captures(spark, data_dir),
        Lake(spark, f"{base_dir}/lake"),
        Replay(spark, f"{base_dir}/replay"),
    )


def _summarize_zones(lake: Lake, *group_keys: str) -> DataFrame:
    columns_by_zone = {
        "valid": ("event_date", F.coalesce("event_type", F.lit("none")), "price"),
        "dlq": ("rejected_date", "reject_reason", F.lit(None)),
        "flagged": ("window_date", "rule", "price_range"),
    }
    combined_df = union_all(
        lake.dated_zones[zone]
        .read()
        .select(F.lit(zone), *columns)
        .toDF("zone", "zone_date", "label", "value")
        for zone, columns in columns_by_zone.items()
    )
    return combined_df.groupBy(*group_keys).agg(
        F.count("*").alias("n_rows"), F.sum("value").alias("total")
    )


def stream_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main stream and summarize the `valid`, `dlq` and `flagged` zones by date and label."""
    captures, lake, replay = _create_run(spark, data_dir)
    replay.play(landing.LakeLandingJob(lake), captures.topic())
    return _summarize_zones(lake, "zone", "zone_date", "label")


def lake_upkeep_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the main stream before the last arrival date, prune and compact, resume, and summarize the zones."""
    captures, lake, replay = _create_run(spark, data_dir)
    history_df, last_day_df = last_days_apart(captures.topic(), days=1)
    replay.play(landing.LakeLandingJob(lake), history_df, input_complete=False)
    if as_of_row := last_day_df.select(utc_date("received_at")).first():
        run_maintenance(lake, as_of_row[0])
    replay.play(landing.LakeLandingJob(lake), last_day_df)
    return _summarize_zones(lake, "zone", "zone_date")


def stream_price_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed sliding windows that the stream flags as price swings."""
    captures, lake, replay = _create_run(spark, data_dir)
    replay.play(landing.PriceFlagJob(lake), captures.events())
    return lake.flagged.read()


def stream_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window aggregates with a standard event-time watermark, storing and logging late-data losses."""
    captures, lake, replay = _create_run(spark, data_dir)
    job = WatermarkedWindowJob(lake)
    replay.play(job, captures.events())
    for loss_counts in (
        job.losses.read().select("late_events", "n_events", "missed_windows").collect()
    ):
        log.info(
            "%d of %d events were dropped, from %d windows in all; they are in the valid zone",
            *loss_counts,
        )
    return job.windows.rows()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming deduplication job and return the distinct events it writes."""
    captures, lake, replay = _create_run(spark, data_dir)
    replay.play(landing.DeduplicationJob(lake), captures.events())
    return lake.valid.rows()


def stream_volume_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed minutes that the stream flags as volume outliers relative to their asset's history."""
    captures, lake, replay = _create_run(spark, data_dir)
    monitor = monitors.VolumeBurstMonitor(spark, lake.path)
    replay.play(monitor, captures.events())
    return monitor.flags.rows()


def stream_live_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the coherence monitor and return each market's current sum of outcome prices."""
    captures, lake, replay = _create_run(spark, data_dir)
    monitor = monitors.CoherenceMonitor(spark, lake.path)
    replay.play(monitor, captures.events())
    return monitor.current()


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reject rate monitor and return the hourly reject rate with its health status."""
    captures, lake, replay = _create_run(spark, data_dir)
    monitor = monitors.RejectRateMonitor(spark, lake.path)
    replay.play(monitor, captures.topic())
    return monitor.hours.rows()


def stream_trades_after_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming alerts for trades timestamped after their market was listed as closed."""
    captures, lake, replay = _create_run(spark, data_dir)
    monitor = monitors.TradesAfterCloseMonitor(spark, lake.path)
    monitor.refresh_catalogue(captures.listings())
    replay.play(monitor, captures.events())
    return monitor.alerts.rows()
