"""Window aggregations using a standard event-time watermark, for sources without arrival timestamps."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddsguard.operators.relational import union_all
from oddsguard.operators.windows import SLIDING_WINDOW, WindowConfig, window_stats
from oddsguard.schemas import EVENT_FIELDS, TIMESTAMP, LONG, SWING_FLAG_SCHEMA, columns
from oddsguard.sources.lake import Lake
from oddsguard.sources.table import Batch, Change, Partitioning, Table
from oddsguard.sources.workspace import cached
from oddsguard.streaming.clock import WatermarkClock
from oddsguard.streaming.runner import StreamJob

log = logging.getLogger(__name__)


class WatermarkedWindowJob(StreamJob):
    """Appends each window to `windows` once the watermark passes its end, and writes all events, including late ones.

    The single-row `losses` table holds cumulative late-data metrics: `late_events` counts events dropped from at least
    one window, and `missed_windows` counts every dropped (event, window) pair. Spark's built-in metric would count
    pre-aggregated groups instead of input rows.
    """

    name = "watermarked_windows"
    WINDOW = StructType([field for field in SWING_FLAG_SCHEMA if field.name != "rule"])
    LOSSES = columns(
        n_events=LONG,
        late_events=LONG,
        missed_windows=LONG,
        watermark=TIMESTAMP,
        closed_until=TIMESTAMP,
    )

    def __init__(self, lake: Lake, windowing: WindowConfig = SLIDING_WINDOW) -> None:
        self.lake, self.windowing = lake, windowing
        self.windows = Table(
            lake,
            "windows",
            self.WINDOW,
            Partitioning.by_date("window_date", of="window_start"),
        )
        self.losses = Table(lake, "window_losses", self.LOSSES)

    def transform(self, stream: DataFrame, clock: WatermarkClock) -> DataFrame:
        watermarked_df = stream.withWatermark(
            "event_ts", f"{self.windowing.lateness_seconds} seconds"
        )
        stats_df = window_stats(self.windowing.assign(watermarked_df)).select(
            F.struct("*").alias("figures")
        )
        return union_all([stream.select(*EVENT_FIELDS), stats_df])

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        is_window = F.col("figures").isNotNull()
        with cached(batch_df):
            events = batch_df.filter(~is_window)
            closed_windows = batch_df.filter(is_window).select("figures.*")
            change = Change(self.lake).replace(
                {self.losses: self._losses_after(events)}
            )
            change.add({self.lake.valid: events, self.windows: closed_windows}).commit(
                batch
            )

    def _losses_after(self, events: DataFrame) -> DataFrame:
        """Return the cumulative late-data metrics, updated with this batch's events.

        A batch closes windows up to its starting watermark, and those windows only drop events from subsequent batches.
        """
        previous_df = self.losses.read().select(
            *(F.col(name).cast("long") for name in self.LOSSES.names)
        )
        *totals, watermark, closed_until = previous_df.first() or [0] * len(self.LOSSES)
        missed_windows = self.windowing.n_ending_by(closed_until)
        max_event_time = F.unix_seconds(F.max("event_ts"))
        agg_exprs = (
            F.count("*"),
            F.count_if(missed_windows > 0),
            F.sum(missed_windows),
            max_event_time - self.windowing.lateness_seconds,
        )
        *counts, batch_watermark = (
            value or 0 for value in events.agg(*agg_exprs).first()
        )
        if counts[1]:
            log.warning(
                "of %d events, %d came too late, for %d windows in all", *counts
            )
        updated_totals = (
            F.lit(total + count) for total, count in zip(totals, counts, strict=True)
        )
        timestamps = (
            F.timestamp_seconds(F.lit(seconds))
            for seconds in (max(watermark, batch_watermark), watermark)
        )
        return (
            events.sparkSession.range(0, 1, 1, 1)
            .select(*updated_totals, *timestamps)
            .toDF(*self.LOSSES.names)
        )
