"""Sliding-window aggregations per asset and the streaming price-swing flags derived from them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.ticks import price_range, traded_volume
from oddsguard.functions.times import add_seconds, utc_date
from oddsguard.operators.bars import is_swing
from oddsguard.operators.relational import scalar_aggregate
from oddsguard.settings import (
    LATENESS_SECONDS,
    SLIDE_SECONDS,
    SWING_THRESHOLD,
    WINDOW_SECONDS,
)

RULE = "price_range"


@dataclass(frozen=True)
class WindowConfig:
    """Duration, slide interval and allowed lateness of half-open, epoch-aligned windows."""

    seconds: int = WINDOW_SECONDS
    slide_seconds: int = SLIDE_SECONDS
    lateness_seconds: int = LATENESS_SECONDS

    def assign(self, events: DataFrame) -> DataFrame:
        """Return one row per event and `window` that contains it."""
        window = F.window(
            "event_ts", f"{self.seconds} seconds", f"{self.slide_seconds} seconds"
        )
        return events.withColumn("window", window)

    def assign_in_time(self, events: DataFrame) -> DataFrame:
        """Assign events to windows, keeping only rows whose `received_at` is before the window's lateness deadline."""
        return self.assign(events).filter(
            F.col("received_at") < self.deadline("window.end")
        )

    def deadline(self, window_end: Column | str) -> Column:
        return add_seconds(window_end, self.lateness_seconds)

    def n_ending_by(self, epoch_seconds: int) -> Column:
        """Count an event's windows that end at or before `epoch_seconds`."""
        event_seconds = F.unix_seconds("event_ts")
        last_window_index = F.floor(
            F.least(event_seconds, F.lit(epoch_seconds - self.seconds))
            / self.slide_seconds
        )
        return F.greatest(
            last_window_index
            - F.floor((event_seconds - self.seconds) / self.slide_seconds),
            F.lit(0),
        )


SLIDING_WINDOW = WindowConfig()


def window_stats(windowed_events: DataFrame) -> DataFrame:
    """Compute price range, traded volume and tick count per asset, market and window, for batch or streaming input."""
    aggregates = [
        price_range().alias("price_range"),
        traded_volume().alias("volume"),
        F.count("*").alias("tick_count"),
    ]
    return (
        windowed_events.groupBy("window", "asset_id", "market_id")
        .agg(*aggregates)
        .select(
            "asset_id",
            "market_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "price_range",
            "volume",
            "tick_count",
        )
    )


def sliding_window_stats(
    events: DataFrame, windowing: WindowConfig = SLIDING_WINDOW
) -> DataFrame:
    """Compute stats for every window over the full history, including late-arriving events."""
    return window_stats(windowing.assign(events))


def swing_flags(stats: DataFrame, threshold: float = SWING_THRESHOLD) -> DataFrame:
    """Flag windows that contain a price swing. Volume is reported but never triggers a flag."""
    return stats.filter(is_swing(threshold)).withColumns(
        {"rule": F.lit(RULE), "window_date": utc_date("window_start")}
    )


def simulate_stream_flags(
    events: DataFrame,
    threshold: float = SWING_THRESHOLD,
    windowing: WindowConfig = SLIDING_WINDOW,
) -> DataFrame:
    """Compute in one batch the flags that the stream would have emitted after processing these events.

    Late arrivals are dropped, and windows still open at the latest event time emit no flag.
    """
    flags = swing_flags(window_stats(windowing.assign_in_time(events)), threshold)
    return flags.filter(
        windowing.deadline("window_end") <= scalar_aggregate(events, F.max("event_ts"))
    )
