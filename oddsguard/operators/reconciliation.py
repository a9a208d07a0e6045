"""Reconcile the stream's price-swing flags against a batch recomputation.

Full agreement is not expected. The stream uses sliding windows and drops late events, while the batch
side uses one-minute tumbling windows and includes all events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsguard.functions.times import (
    SECONDS_PER_MINUTE,
    floor_timestamp,
    minute_of,
    add_seconds,
)
from oddsguard.operators.bars import is_swing
from oddsguard.operators.relational import scalar_aggregate, enable_shuffle_reuse
from oddsguard.operators.windows import SLIDING_WINDOW, WindowConfig
from oddsguard.schemas import RECONCILIATION_STATUSES
from oddsguard.settings import SWING_THRESHOLD

BOTH, STREAM_ONLY, BATCH_ONLY = RECONCILIATION_STATUSES
_JOIN_KEYS = ["asset_id", "minute"]


def stream_flag_minutes(flags: DataFrame) -> DataFrame:
    """Return the distinct asset-minutes in which a flagged window starts."""
    return flags.select(
        "asset_id", minute_of("window_start").alias("minute")
    ).distinct()


def batch_flag_minutes(
    bars: DataFrame, threshold: float = SWING_THRESHOLD
) -> DataFrame:
    """Return the asset and minute of each swing bar. An asset-minute flagged under two market ids appears twice."""
    return bars.filter(is_swing(threshold)).select(*_JOIN_KEYS)


def _reconciliation_status() -> Column:
    return (
        F.when(~F.col("in_batch"), STREAM_ONLY)
        .when(~F.col("in_stream"), BATCH_ONLY)
        .otherwise(BOTH)
    )


def reconcile(
    flags: DataFrame, bars: DataFrame, threshold: float = SWING_THRESHOLD
) -> DataFrame:
    """Label each flagged asset-minute as stream-only, batch-only or both."""
    return (
        stream_flag_minutes(flags)
        .withColumn("in_stream", F.lit(True))
        .join(
            batch_flag_minutes(bars, threshold).withColumn("in_batch", F.lit(True)),
            _JOIN_KEYS,
            "full",
        )
        .fillna(False, ["in_stream", "in_batch"])
        .withColumn("reconciliation_status", _reconciliation_status())
    )


def _aggregate_bars_and_windows(
    events: DataFrame, threshold: float, window_config: WindowConfig
) -> DataFrame:
    """Detect swings in each bar and in the windows that start in its minute, using a single aggregation."""
    if SECONDS_PER_MINUTE % window_config.slide_seconds:
        raise ValueError("windows must start at the same seconds of every minute")
    event_ts = F.col("event_ts")
    minute = F.col("minute")
    price = F.col("price")

    def has_swing(condition: Column) -> Column:
        return (
            F.max(F.when(condition, price)) - F.min(F.when(condition, price))
            >= threshold
        )

    def get_flag_time(offset: int) -> Column:
        start = add_seconds(minute, offset)
        end = add_seconds(minute, offset + window_config.seconds)
        is_included = (
            (start <= event_ts)
            & (event_ts < end)
            & (F.col("received_at") < window_config.deadline(end))
        )
        return F.when(has_swing(is_included), window_config.deadline(end))

    first_start = floor_timestamp(
        add_seconds(event_ts, window_config.slide_seconds - window_config.seconds),
        window_config.slide_seconds,
    )
    epoch_minutes = F.sequence(
        *(
            F.floor(F.unix_seconds(ts) / SECONDS_PER_MINUTE)
            for ts in (first_start, event_ts)
        )
    )
    in_bar = event_ts < add_seconds(minute, SECONDS_PER_MINUTE)
    return (
        events.withColumn("number", F.explode(epoch_minutes))
        .withColumn("minute", F.timestamp_seconds(F.col("number") * SECONDS_PER_MINUTE))
        .groupBy("minute", "asset_id", "market_id")
        .agg(
            has_swing(in_bar).alias("bar_swings"),
            F.array_min(
                F.array(
                    *map(
                        get_flag_time,
                        range(0, SECONDS_PER_MINUTE, window_config.slide_seconds),
                    )
                )
            ).alias("flagged_at"),
            F.count_if(
                in_bar
                & (
                    F.col("received_at")
                    >= window_config.deadline(add_seconds(minute, SECONDS_PER_MINUTE))
                )
            ).alias("late"),
            F.max(event_ts).alias("newest"),
        )
    )


def compute_stream_and_batch_flags(
    events: DataFrame,
    threshold: float = SWING_THRESHOLD,
    window_config: WindowConfig = SLIDING_WINDOW,
) -> DataFrame:
    """Return the asset-minutes that the stream or the batch side would flag, in a single pass over the events.

    In addition to the columns of `reconcile`, each row has `n_bars` (the number of swing bars), `late_events`,
    and `is_open` (true if the latest event time has not reached the minute's deadline).
    """
    is_relevant = (
        F.col("bar_swings") | F.col("flagged_at").isNotNull() | (F.col("late") > 0)
    )
    # Collapse all other minutes into one row before the shuffle, since only their maximum event time is needed.
    minute_stats = enable_shuffle_reuse(
        _aggregate_bars_and_windows(events, threshold, window_config)
        .groupBy(*(F.when(is_relevant, F.col(name)).alias(name) for name in _JOIN_KEYS))
        .agg(
            F.count_if("bar_swings").alias("n_bars"),
            F.min("flagged_at").alias("flagged_at"),
            F.sum("late").alias("late_events"),
            F.max("newest").alias("newest"),
        )
    )
    max_event_ts = scalar_aggregate(minute_stats, F.max("newest"))
    flags = minute_stats.select(
        *_JOIN_KEYS,
        F.coalesce(F.col("flagged_at") <= max_event_ts, F.lit(False)).alias(
            "in_stream"
        ),
        (F.col("n_bars") > 0).alias("in_batch"),
        "n_bars",
        "late_events",
        (
            window_config.deadline(add_seconds("minute", SECONDS_PER_MINUTE))
            > max_event_ts
        ).alias("is_open"),
    )
    return flags.filter(F.col("in_stream") | F.col("in_batch")).withColumn(
        "reconciliation_status", _reconciliation_status()
    )


def reconcile_events(
    events: DataFrame, threshold: float = SWING_THRESHOLD
) -> DataFrame:
    """Reconcile directly from events. Equivalent to calling `reconcile` on their stream flags and bars."""
    explode_per_bar = F.explode(
        F.sequence(F.lit(1).cast("long"), F.greatest("n_bars", F.lit(1)))
    )
    reconciled = compute_stream_and_batch_flags(events, threshold).select(
        "*", explode_per_bar
    )
    return reconciled.select(
        *_JOIN_KEYS, "in_stream", "in_batch", "reconciliation_status"
    )


def reconciliation_counts(reconciled: DataFrame) -> DataFrame:
    return reconciled.groupBy("reconciliation_status").agg(F.count("*").alias("n"))


def agreement_rate(reconciled: DataFrame) -> DataFrame:
    """Return one row with the fraction of flags raised by both sides, which is null if there are no flags."""
    n_matched = F.count_if(F.col("reconciliation_status") == BOTH)
    return reconciled.agg(F.try_divide(n_matched, F.count("*")).alias("agreement"))


def classify_disagreements(
    events: DataFrame, threshold: float = SWING_THRESHOLD
) -> DataFrame:
    """Return the cause and late event count for each asset-minute flagged by only one side.

    window_open      the stream has not closed the minute yet
    late_data        the swing depends on events that arrived too late for the stream
    next_minute      the stream's window starts in the minute before the bar that contains the swing
    across_boundary  the swing spans two minutes, so no single bar contains it
    """
    next_batch_minute = F.lead(F.when(F.col("in_batch"), F.col("minute"))).over(
        Window.partitionBy("asset_id").orderBy("minute")
    )
    cause = (
        F.when(
            F.col("in_batch"),
            F.when(F.col("is_open"), "window_open").otherwise("late_data"),
        )
        .when(
            next_batch_minute == add_seconds("minute", SECONDS_PER_MINUTE),
            "next_minute",
        )
        .otherwise("across_boundary")
    )
    disagreements = (
        compute_stream_and_batch_flags(events, threshold)
        .withColumn("cause", cause)
        .filter(F.col("reconciliation_status") != BOTH)
    )
    return disagreements.select(
        *_JOIN_KEYS, "reconciliation_status", "cause", "late_events"
    )
