"""Detect price swings within a trailing window and merge overlapping swings into incidents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsguard.functions.numbers import format_fixed_point, round_half_up
from oddsguard.functions.ticks import tick_by_time_desc, tick_by_time_asc, price_range
from oddsguard.functions.times import floor_timestamp, add_seconds
from oddsguard.operators.bars import is_swing
from oddsguard.operators.relational import prefilter_by_keys, salted_join
from oddsguard.operators.windows import RULE, SLIDING_WINDOW, WindowConfig
from oddsguard.settings import SWING_THRESHOLD, WINDOW_SECONDS
from oddsguard.sources.workspace import materialize


def _price_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    ]


def _flag_swings(ranges: DataFrame, threshold: float) -> DataFrame:
    return ranges.filter((F.col("n_ticks") >= 2) & is_swing(threshold)).withColumns(
        {"rule": F.lit(RULE), "score": round_half_up(F.col("price_range"), 4)}
    )


def _aggregate_by_timestamp(events: DataFrame) -> DataFrame:
    return events.groupBy("event_ts", "asset_id").agg(*_price_aggregates())


def _trailing_timestamp_stats(events: DataFrame, seconds: int) -> DataFrame:
    """Return per-timestamp stats within `seconds` of each asset's last tick, a span of two consecutive time blocks."""
    cutoffs = materialize(
        events.groupBy("asset_id").agg(
            add_seconds(F.max("event_ts"), -seconds).alias("cutoff")
        )
    )
    first_block = floor_timestamp("cutoff", seconds)
    blocks = cutoffs.withColumn(
        "block", F.explode(F.array(first_block, add_seconds(first_block, seconds)))
    )
    candidates = prefilter_by_keys(
        events.withColumn("block", floor_timestamp("event_ts", seconds)),
        blocks,
        ["asset_id", "block"],
    )
    joined = salted_join(
        _aggregate_by_timestamp(candidates), cutoffs, "asset_id", spread_by=["event_ts"]
    )
    return joined.filter(F.col("event_ts") >= F.col("cutoff"))


def trailing_range_flags(
    events: DataFrame,
    threshold: float = SWING_THRESHOLD,
    seconds: int = WINDOW_SECONDS,
    now: Column | None = None,
) -> DataFrame:
    """Flag assets with a price swing since `seconds` before `now`, which defaults to each asset's latest tick."""
    if now is None:
        recent_stats = _trailing_timestamp_stats(events, seconds)
    else:
        recent_stats = _aggregate_by_timestamp(
            events.filter(F.col("event_ts") >= add_seconds(now, -seconds))
        )
    ranges = recent_stats.groupBy("asset_id").agg(
        F.max("event_ts").alias("last_ts"),
        F.sum("n").alias("n_ticks"),
        (F.max("high") - F.min("low")).alias("price_range"),
    )
    detail = F.format_string(
        f"price moved %s in {seconds}s", format_fixed_point(F.col("price_range"), 3)
    )
    return (
        _flag_swings(ranges, threshold).withColumn("detail", detail).drop("price_range")
    )


def filter_swing_candidates(
    events: DataFrame, keys: list[str], seconds: int, threshold: float
) -> DataFrame:
    """Return events that could be part of a price move of `threshold` within `seconds`, with their time `block`.

    Such a move spans at most two consecutive blocks of that length. Most block pairs stay below the threshold
    and are pruned by a small aggregation, so most events are never shuffled or sorted.
    """
    events_with_block = events.withColumn("block", floor_timestamp("event_ts", seconds))
    volatile_blocks = (
        events_with_block.withColumn(
            "pair", F.explode(F.array(add_seconds("block", -seconds), "block"))
        )
        .groupBy(*keys, "pair")
        .agg(price_range().alias("price_range"))
        .filter(is_swing(threshold))
        .withColumn("block", F.explode(F.array("pair", add_seconds("pair", seconds))))
    )
    return prefilter_by_keys(events_with_block, volatile_blocks, [*keys, "block"])


def rolling_range_flags(
    events: DataFrame, threshold: float = SWING_THRESHOLD, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return every asset and event time at which the trailing detector would have fired.

    A sliding frame would put a whole asset into one task and rescan its window for every tick. Instead,
    time is partitioned into blocks of one window length. The window ending at t is a prefix of t's block plus
    a suffix of the previous block (van Herk, 1992). Each timestamp's row is copied and shifted by one window
    length into the next block, and two running aggregates compute the prefix and the suffix.
    """
    timestamp_stats = _aggregate_by_timestamp(
        filter_swing_candidates(events, ["asset_id"], seconds, threshold)
    )
    is_shifted = F.col("is_echo")
    sort_ts = F.col("at")
    expanded = (
        timestamp_stats.withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumn(
            "at",
            F.when(is_shifted, add_seconds("event_ts", seconds)).otherwise(
                F.col("event_ts")
            ),
        )
        .withColumn("block", floor_timestamp(sort_ts, seconds))
    )
    block_window = Window.partitionBy("block", "asset_id")

    def aggregate_prefix_and_suffix(
        agg_func: Callable[[Column], Column], col_name: str
    ) -> list[Column]:
        return [
            agg_func(F.when(~is_shifted, F.col(col_name))).over(
                block_window.orderBy(sort_ts)
            ),
            agg_func(F.when(is_shifted, F.col(col_name))).over(
                block_window.orderBy(sort_ts.desc())
            ),
        ]

    prefix_count, suffix_count = aggregate_prefix_and_suffix(F.sum, "n")
    max_price = F.greatest(*aggregate_prefix_and_suffix(F.max, "high"))
    min_price = F.least(*aggregate_prefix_and_suffix(F.min, "low"))
    ranges = expanded.withColumns(
        {
            "n_ticks": prefix_count + F.coalesce(suffix_count, F.lit(0)),
            "price_range": max_price - min_price,
        }
    ).filter(~is_shifted)
    return _flag_swings(ranges, threshold).select(
        "asset_id", "event_ts", "n_ticks", "rule", "score"
    )


def swing_incidents(
    events: DataFrame,
    threshold: float = SWING_THRESHOLD,
    windowing: WindowConfig = SLIDING_WINDOW,
) -> DataFrame:
    """Merge overlapping or adjacent swing windows into incidents, with each incident's first and last price.

    Events are pre-aggregated into panes of one slide interval. Windows and incidents both consist of whole panes,
    so the events are read once and the row count per asset is bounded by the time range.
    """
    if windowing.seconds % windowing.slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    keys = ["market_id", "asset_id"]
    panes = (
        events.groupBy(
            floor_timestamp("event_ts", windowing.slide_seconds).alias("pane"), *keys
        )
        .agg(
            *_price_aggregates(),
            F.min(tick_by_time_asc()).alias("first"),
            F.min(tick_by_time_desc()).alias("last"),
        )
        .withColumn("event_ts", F.col("pane"))
    )
    start = F.col("start")
    end = F.col("end")
    pane = F.col("pane")
    same_start_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    flagged = (
        windowing.assign(panes)
        .select("*", "window.start", "window.end")
        .withColumn(
            "price_range",
            F.max("high").over(same_start_window)
            - F.min("low").over(same_start_window),
        )
        .filter(is_swing(threshold))
    )

    ordered_window = Window.partitionBy(*keys).orderBy("start", "pane")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    def exceeds_preceding_max(value: Column, reference: Column) -> Column:
        return F.coalesce(value > F.max(reference).over(preceding_window), F.lit(True))

    incident_panes = flagged.withColumns(
        {
            "opens_incident": exceeds_preceding_max(start, end),
            "opens_window": exceeds_preceding_max(start, start),
            "is_new_pane": exceeds_preceding_max(pane, pane),
        }
    ).withColumn("incident", F.count_if("opens_incident").over(ordered_window))
    return (
        incident_panes.groupBy(*keys, "incident")
        .agg(
            F.min(start).alias("incident_start"),
            F.max(end).alias("incident_end"),
            F.count_if("opens_window").alias("n_windows"),
            F.sum(F.when(F.col("is_new_pane"), F.col("n"))).alias("n_ticks"),
            F.min("first")["price"].alias("first_price"),
            F.min("low").alias("low_price"),
            F.max("high").alias("high_price"),
            F.min("last")["price"].alias("last_price"),
        )
        .drop("incident")
    )
