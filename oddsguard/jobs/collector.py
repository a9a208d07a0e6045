"""Single entry point for the end-to-end collector pipeline, intended for recurring scheduled runs."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from oddsguard.jobs.marts import run_batch_cycle
from oddsguard.settings import DEFAULT_THRESHOLDS, Thresholds
from oddsguard.sources.lake import Lake, Marts
from oddsguard.streaming.ingest import IngestJob
from oddsguard.streaming.landing import LakeLandingJob
from oddsguard.streaming.runner import Runner


def run_collector(
    frame_stream: DataFrame,
    read_listings: Callable[[], DataFrame],
    ingest_job: IngestJob,
    lake: Lake,
    serving: Marts,
    runner: Runner,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Ingest a frame stream, land the event topic in the lake, then run the batch cycle and return its report.

    Both streaming queries resume from the runner's checkpoints, process all new data, and stop.
    """
    runner = replace(runner, trigger_seconds=None)
    runner.run(ingest_job, frame_stream)
    runner.run(
        LakeLandingJob(lake, thresholds.swing_range),
        ingest_job.events.subscribe(lake.spark),
    )
    return run_batch_cycle(lake, serving, read_listings, thresholds)
