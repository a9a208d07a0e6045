"""Aggregate events into minute bars, the input to all batch analysis.

Bars are built in a single aggregation with a map-side combine. An asset has at most 1,440 bars per
market per day regardless of its event count, so high-volume assets cannot skew downstream operators.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.ticks import TICK_SCHEMA, tick_by_time_desc, traded_volume
from oddsguard.functions.times import minute_of
from oddsguard.schemas import BAR_KEY_SCHEMA, DOUBLE, LONG, columns
from oddsguard.settings import SWING_THRESHOLD

# Intermediate aggregation state of a bar, which can be merged with other partial bars.
PARTIAL_BAR_SCHEMA = columns(
    BAR_KEY_SCHEMA,
    ticks=LONG,
    low=DOUBLE,
    high=DOUBLE,
    volume=DOUBLE,
    last_tick=TICK_SCHEMA,
)


def build_partial_bars(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate events into PARTIAL_BAR_SCHEMA rows, plus any `extra_aggs`."""
    # The event_id tie-break forces a sort on the grouping keys. Minute is first, as it is much cheaper to compare than IDs.
    return events.groupBy(
        minute_of("event_ts").alias("minute"), "asset_id", "market_id"
    ).agg(
        F.count("*").alias("ticks"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        traded_volume().alias("volume"),
        F.min(tick_by_time_desc()).alias("last_tick"),
        *extra_aggs,
    )


def combine_partial_bars(partial_bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial bars with the same key. Equivalent to aggregating their events in one batch."""
    return partial_bars.groupBy("minute", "asset_id", "market_id").agg(
        F.sum("ticks").alias("ticks"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("volume").alias("volume"),
        F.min("last_tick").alias("last_tick"),
        *extra_aggs,
    )


def finalize_bars(partial_bars: DataFrame) -> DataFrame:
    """Convert partial bars to final bars, preserving any extra columns."""
    return partial_bars.select(
        *BAR_KEY_SCHEMA.names,
        "ticks",
        (F.col("high") - F.col("low")).alias("price_range"),
        "volume",
        F.col("last_tick.price").alias("last_price"),
        *(
            name
            for name in partial_bars.columns
            if name not in PARTIAL_BAR_SCHEMA.names
        ),
    )


def minute_bars(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Ticks, price range, traded volume and last price per market, asset and UTC minute.

    Every event counts, repeats and late ones too. Minutes without events have no bar.
    """
    return finalize_bars(build_partial_bars(events, *extra_aggs))


def is_swing(threshold: float = SWING_THRESHOLD) -> Column:
    """Return whether the price range of a bar or window is at least `threshold`.

    Doubles are compared without rounding, so a move from 0.20 to 0.35 falls just below the default.
    """
    return F.col("price_range") >= threshold
