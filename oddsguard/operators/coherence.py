"""Check that the prices of a market's outcomes sum to 1."""

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsguard.functions.numbers import format_fixed_point, round_half_up
from oddsguard.functions.ticks import tick_by_time_desc
from oddsguard.functions.times import SECONDS_PER_MINUTE
from oddsguard.operators.relational import union_all
from oddsguard.settings import COHERENCE_TOLERANCE
from oddsguard.sources.workspace import materialize


def deterministic_sum(price: Column | str, keys: list[str]) -> Column:
    """Return a window expression that sums `price` over each partition of `keys`.

    Floating-point sums are order-dependent, so prices are added in asset_id order. Otherwise a total near
    the tolerance could be classified differently between runs.
    """
    asset_order = Window.partitionBy(*keys).orderBy("asset_id")
    return F.sum(price).over(
        asset_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def sum_outcome_prices(
    prices: DataFrame, keys: list[str], price_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute `n_outcomes` and the unrounded `total` per key, given one price per asset.

    `total` is null with fewer than two outcomes. The aggregation reuses the shuffle from `deterministic_sum`.
    """
    n_outcomes = F.count(price_col)
    return (
        prices.withColumn("total", deterministic_sum(price_col, keys))
        .groupBy(*keys)
        .agg(
            n_outcomes.alias("n_outcomes"),
            F.when(n_outcomes >= 2, F.max("total")).alias("total"),
            *extra_aggs
        )
    )


def deviation() -> Column:
    """Return the signed, unrounded deviation of `total` from 1."""
    return F.col("total") - 1.0


def is_incoherent(tolerance: float = COHERENCE_TOLERANCE) -> Column:
    return F.abs(deviation()) > tolerance


def flag_incoherent_totals(
    totals: DataFrame, tolerance: float = COHERENCE_TOLERANCE
) -> DataFrame:
    """Drop rows with a null `total` and replace that column with `outcome_sum`, `deviation` and `is_incoherent`."""
    result_cols = {
        "outcome_sum": round_half_up(F.col("total"), 4),
        "deviation": round_half_up(deviation(), 4),
        "is_incoherent": is_incoherent(tolerance),
    }
    return (
        totals.filter(F.col("total").isNotNull()).withColumns(result_cols).drop("total")
    )


def market_coherence(
    bars: DataFrame, tolerance: float = COHERENCE_TOLERANCE
) -> DataFrame:
    """Check each market-minute in which at least two outcomes ticked, using those outcomes' last prices."""
    return flag_incoherent_totals(
        sum_outcome_prices(bars, ["market_id", "minute"], "last_price"), tolerance
    )


def _compute_running_totals(bars: DataFrame) -> DataFrame:
    """Compute the exact sum of all latest prices per market-minute as a running sum of price changes."""
    price = F.col("last_price").cast("decimal(19,18)")
    prev_price = F.lag(price).over(
        Window.partitionBy("asset_id", "market_id").orderBy("minute")
    )
    market_window = Window.partitionBy("market_id").orderBy("minute")
    return (
        bars.withColumns(
            {
                "change": price - F.coalesce(prev_price, F.lit(0)),
                "is_first": prev_price.isNull(),
            }
        )
        .groupBy("market_id", "minute")
        .agg(
            F.count("*").alias("n_ticking"),
            F.count_if("is_first").alias("n_new"),
            F.sum("change").alias("change"),
        )
        .select(
            "market_id",
            "minute",
            F.sum("n_new").over(market_window).alias("n_outcomes"),
            "n_ticking",
            F.sum("change").over(market_window).cast("double").alias("total"),
        )
    )


def _is_rounding_sensitive(tolerance: float) -> Column:
    """Return whether floating-point summation error could change the coherence flag or the rounded output."""
    total = F.col("total")
    max_error = (F.col("n_outcomes") + 4) * (total + 1) * sys.float_info.epsilon
    return (F.abs(F.abs(deviation()) - tolerance) <= max_error) | (
        F.abs(total * 1e4 % 1 - 0.5) <= max_error * 1e4
    )


def compute_forward_filled_coherence(
    bars: DataFrame, tolerance: float = COHERENCE_TOLERANCE
) -> DataFrame:
    """Check each market-minute using forward-filled prices, so inactive outcomes do not cause false positives.

    Forward-filling every price into every later minute would be quadratic in a market with many outcomes,
    so nearly all minutes use a running total. Only rounding-sensitive minutes are indexed (the `call`
    column), forward-filled and summed again in asset order, as in `market_coherence`.
    """
    market_window = Window.partitionBy("market_id").orderBy("minute")
    is_sensitive = (F.col("n_outcomes") >= 2) & _is_rounding_sensitive(tolerance)
    n_sensitive = F.count_if(is_sensitive)
    minute_totals = materialize(
        _compute_running_totals(bars)
        .withColumn(
            "next_call",
            n_sensitive.over(market_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "n_calls",
            n_sensitive.over(
                market_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        )
        .withColumn("call", F.when(is_sensitive, F.col("next_call")))
    )
    superseded_at = F.lead("next_call").over(
        Window.partitionBy("asset_id", "market_id").orderBy("minute")
    )
    filled_bars = (
        bars.join(
            minute_totals.filter(F.col("n_calls") > F.col("next_call")),
            ["market_id", "minute"],
        )
        .withColumn("last_call", F.coalesce(superseded_at, "n_calls") - 1)
        .filter(F.col("next_call") <= F.col("last_call"))
        .withColumn("call", F.explode(F.sequence("next_call", "last_call")))
    )
    recomputed = sum_outcome_prices(
        filled_bars,
        ["market_id", "call"],
        "last_price",
        F.max("minute").alias("minute"),
    )
    sensitive_minutes = minute_totals.filter(F.col("call").isNotNull()).select(
        "market_id", "call", "n_ticking"
    )
    stable_minutes = minute_totals.filter(
        F.col("call").isNull() & (F.col("n_outcomes") >= 2)
    )
    totals = union_all(
        [stable_minutes, recomputed.join(sensitive_minutes, ["market_id", "call"])]
    )
    return flag_incoherent_totals(
        totals.select("market_id", "minute", "n_outcomes", "n_ticking", "total"),
        tolerance,
    )


def get_latest_ticks(events: DataFrame) -> DataFrame:
    """Return the latest `tick` with a non-null price for each market and asset."""
    priced_events = events.filter(F.col("price").isNotNull())
    return priced_events.groupBy("asset_id", "market_id").agg(
        F.min(tick_by_time_desc()).alias("tick")
    )


def build_coherence_flags(
    ticks: DataFrame, tolerance: float = COHERENCE_TOLERANCE
) -> DataFrame:
    """Flag each market whose prices from `get_latest_ticks` do not sum to 1, with a human-readable `detail`."""
    detail = F.format_string(
        "outcomes sum to %s (off by %s)",
        format_fixed_point(F.col("total"), 3),
        format_fixed_point(deviation(), 3, signed=True),
    )
    return (
        sum_outcome_prices(ticks, ["market_id"], "tick.price")
        .filter(is_incoherent(tolerance))
        .select(
            "market_id",
            "n_outcomes",
            F.lit("coherence").alias("rule"),
            round_half_up(deviation(), 4).alias("score"),
            detail.alias("detail"),
        )
    )


def incoherent_series(coherence: DataFrame) -> DataFrame:
    """Return every incoherent market-minute with its signed and absolute deviation."""
    return coherence.filter("is_incoherent").select(
        "market_id", "minute", "deviation", F.abs("deviation").alias("abs_deviation")
    )


def incoherence_episodes(coherence: DataFrame, min_minutes: int = 2) -> DataFrame:
    """Find runs of at least `min_minutes` consecutive incoherent minutes.

    Uses the gaps-and-islands technique: within a run, the minute minus its row number is constant.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy("market_id").orderBy("minute"))
        .cast("long")
    )
    return (
        coherence.filter("is_incoherent")
        .withColumn("run", F.unix_seconds("minute") - row_number * SECONDS_PER_MINUTE)
        .groupBy("market_id", "run")
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.count("*").alias("n_minutes"),
            F.min("deviation").alias("min_deviation"),
            F.max("deviation").alias("max_deviation"),
        )
        .filter(F.col("n_minutes") >= min_minutes)
        .drop("run")
    )
