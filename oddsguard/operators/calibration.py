"""Measure how well prices predicted resolved outcomes, using the Brier score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.numbers import round_half_up, round_ratio
from oddsguard.functions.ticks import tick_by_time_desc, get_desc_tick_timestamp
from oddsguard.functions.times import HOUR, floor_timestamp, minute_of, add_seconds
from oddsguard.operators.relational import prefilter_by_keys, salted_join, union_all
from oddsguard.schemas import RESOLUTION_SCHEMA
from oddsguard.sources.workspace import materialize

HORIZON_HOURS = (0, 1, 6, 24, 72)

# Brier scores have four decimal places, so scaling them to integers makes their sums exact.
BRIER_SCALE = 10_000


def _squared_error(price: Column) -> Column:
    error = price - F.col("won")
    return error * error


def scaled_brier_score() -> Column:
    return F.round(F.col("brier_score") * BRIER_SCALE).cast("long")


def get_final_prices(bars: DataFrame) -> DataFrame:
    """Return the last price of each asset's latest bar, breaking ties by smallest market_id."""
    latest_first = F.struct(-F.unix_seconds("minute"), "market_id", "last_price")
    return bars.groupBy("asset_id").agg(
        F.min(latest_first)["last_price"].alias("final_price")
    )


def get_final_prices_from_events(events: DataFrame) -> DataFrame:
    """Compute the same result as `get_final_prices` from events, shuffling only one row per asset and task."""
    latest_first = F.struct(
        -F.unix_seconds(minute_of("event_ts")),
        "market_id",
        tick_by_time_desc().alias("tick"),
    )
    return events.groupBy("asset_id").agg(
        F.min(latest_first)["tick"]["price"].alias("final_price")
    )


def calibration_scores(prices: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Compute the Brier score of each resolved token that has a final price."""
    brier_score = round_half_up(_squared_error(F.col("final_price")), 4).alias(
        "brier_score"
    )
    return resolutions.join(prices, "asset_id").select(
        *RESOLUTION_SCHEMA.names, "final_price", brier_score
    )


def summarize_brier_scores(scores: DataFrame) -> DataFrame:
    """Return the mean Brier score (four decimal places, null for empty input) and the token count."""
    mean = round_ratio(
        F.sum(scaled_brier_score()), F.count("brier_score") * BRIER_SCALE, 4
    )
    return scores.agg(mean.alias("mean_brier"), F.count("*").alias("n"))


def calibration_curve(scores: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compute mean final price and observed win rate per equal-width price band. The top band includes 1."""
    band = F.least(F.floor(F.col("final_price") * n_bands), F.lit(n_bands - 1)).cast(
        "int"
    )
    return scores.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_tokens"),
        F.sum("won").alias("n_won"),
        F.avg("final_price").alias("mean_price"),
        F.avg("won").alias("win_rate"),
        F.avg("brier_score").alias("mean_brier"),
    )


def _select_candidate_ticks(
    events: DataFrame, closings: DataFrame, horizon_hours: Sequence[int]
) -> DataFrame:
    """Select each asset's last tick per hour, plus its last tick per timestamp in hours containing a cutoff."""
    hourly = events.withColumn("hour", floor_timestamp("event_ts", HOUR))
    cutoff_hours = F.array(
        *(
            add_seconds(floor_timestamp("closed_at", HOUR), -hours * HOUR)
            for hours in horizon_hours
        )
    )
    cutoff_events = prefilter_by_keys(
        hourly,
        closings.withColumn("hour", F.explode(cutoff_hours)),
        ["asset_id", "hour"],
    )
    return union_all(
        df.groupBy(time_col, "asset_id")
        .agg(F.min(tick_by_time_desc()).alias("tick"))
        .drop(time_col)
        for df, time_col in [(hourly, "hour"), (cutoff_events, "event_ts")]
    )


def calibration_by_horizon(
    events: DataFrame, closings: DataFrame, horizon_hours: Sequence[int] = HORIZON_HOURS
) -> DataFrame:
    """Compute the mean Brier score per horizon, using prices as of that many hours before each token closed.

    Events are downsampled before the join, and all horizons are computed as columns of one aggregation.
    """
    closings = materialize(closings)
    ticks = _select_candidate_ticks(events, closings, horizon_hours)
    price_cols = {hours: f"price_{index}" for index, hours in enumerate(horizon_hours)}

    def get_price_at_horizon(hours: int) -> Column:
        is_within_cutoff = get_desc_tick_timestamp(F.col("tick")) <= add_seconds(
            "closed_at", -hours * HOUR
        )
        return F.min(F.when(is_within_cutoff, F.col("tick")))["price"].alias(
            price_cols[hours]
        )

    def summarize_horizon(hours: int) -> Column:
        price = F.col(price_cols[hours])
        return F.struct(
            F.lit(hours).alias("horizon_hours"),
            F.count(price).alias("n_tokens"),
            F.avg(_squared_error(price)).alias("mean_brier"),
        )

    return (
        salted_join(ticks, closings, "asset_id", spread_by=["tick"])
        .groupBy("asset_id", "won")
        .agg(*map(get_price_at_horizon, price_cols))
        .agg(F.array(*map(summarize_horizon, price_cols)).alias("horizons"))
        .select(F.inline("horizons"))
    )
