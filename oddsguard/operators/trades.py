"""Detect suspicious trades: off-quote trades, potential wash trades and trades after market close."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsguard.functions.numbers import is_finite
from oddsguard.functions.ticks import (
    is_trade,
    tick_by_time_desc,
    get_desc_tick_timestamp,
)
from oddsguard.functions.times import SECONDS_PER_MINUTE, minute_of, add_seconds
from oddsguard.operators.relational import prefilter_by_keys, salted_join
from oddsguard.operators.swings import filter_swing_candidates
from oddsguard.schemas import BAR_KEY_SCHEMA
from oddsguard.settings import SWING_THRESHOLD
from oddsguard.sources.workspace import materialize

_ASSET_KEYS = ("market_id", "asset_id")
_TRADE_COLUMNS = ("event_id", "market_id", "asset_id", "event_ts", "price", "size")


def off_quote_trades(
    events: DataFrame, min_gap: float = SWING_THRESHOLD, max_quote_age: int = 60
) -> DataFrame:
    """Return trades priced at least `min_gap` away from the latest quote in the preceding `max_quote_age` seconds.

    This is an as-of join. Events near a large price move are aggregated per timestamp and sorted within blocks
    of `max_quote_age` seconds, each seeded with the previous block's last quote. This avoids skew from busy
    assets or heavily duplicated events. Only suspect timestamps are joined back to the trades.
    """
    is_quote = F.col("event_type") == "quote"
    trades_and_quotes = events.filter(is_trade() | is_quote).select(
        *_TRADE_COLUMNS, "event_type"
    )
    candidates = materialize(
        filter_swing_candidates(
            trades_and_quotes, [*_ASSET_KEYS], max_quote_age, min_gap
        )
    )
    block = F.col("block")
    current_block_key = F.struct(block.alias("block"), F.col("event_ts").alias("at"))
    next_block_key = F.struct(
        add_seconds(block, max_quote_age).alias("block"),
        F.lit(None).cast("timestamp").alias("at"),
    )
    block_keys = F.when(is_quote, F.array(current_block_key, next_block_key)).otherwise(
        F.array(current_block_key)
    )
    trade_price = F.when(is_trade(), F.col("price"))
    timestamp_stats = (
        candidates.select(*trades_and_quotes.columns, F.inline(block_keys))
        .groupBy("block", *_ASSET_KEYS, "at")
        .agg(
            F.min(F.when(is_quote, tick_by_time_desc())).alias("quote"),
            F.min(trade_price).alias("cheapest"),
            F.max(trade_price).alias("dearest"),
        )
    )

    def is_off_quote(price_col: str) -> Column:
        return F.abs(F.col(price_col) - F.col("quote_price")) >= min_gap

    running_window = Window.partitionBy("block", *_ASSET_KEYS).orderBy(
        F.col("at").asc_nulls_first()
    )
    suspect_timestamps = (
        timestamp_stats.withColumn("quote", F.min("quote").over(running_window))
        .withColumns(
            {
                "quote_ts": get_desc_tick_timestamp(F.col("quote")),
                "quote_price": F.col("quote.price"),
            }
        )
        .filter(
            (F.col("quote_ts") >= add_seconds("at", -max_quote_age))
            & (is_off_quote("cheapest") | is_off_quote("dearest"))
        )
        .select(*_ASSET_KEYS, F.col("at").alias("event_ts"), "quote_ts", "quote_price")
    )
    return (
        candidates.filter(is_trade())
        .join(suspect_timestamps, [*_ASSET_KEYS, "event_ts"])
        .filter(is_off_quote("price"))
        .select(
            *_TRADE_COLUMNS,
            "quote_ts",
            "quote_price",
            (F.col("price") - F.col("quote_price")).alias("price_gap")
        )
    )


def wash_trade_share(
    events: DataFrame, anomalies: DataFrame, within_seconds: int = 10
) -> DataFrame:
    """Compute the share of each anomalous bar's volume that comes from mirrored trades.

    A trade is mirrored if an opposite-side trade of the same price and size occurs within `within_seconds`.
    No self-join is needed. Each bar is assigned its own trades and those just outside its minute, and running
    aggregates find the nearest buy and sell before and after every trade.
    """
    bar_keys = BAR_KEY_SCHEMA.names
    event_ts = F.col("event_ts")
    side = F.col("side")
    trade_count = F.col("n")
    earliest_ts = add_seconds(event_ts, -within_seconds)
    latest_ts = add_seconds(event_ts, within_seconds)
    overlapping_minutes = F.sequence(
        F.unix_seconds(minute_of(earliest_ts)),
        F.unix_seconds(minute_of(latest_ts)),
        F.lit(SECONDS_PER_MINUTE),
    )
    anomalies = materialize(anomalies.select(*bar_keys, "volume"))
    candidates = (
        events.filter(is_trade())
        .withColumn("minute", F.explode(overlapping_minutes))
        .withColumn("minute", F.timestamp_seconds("minute"))
    )
    trade_keys = [*bar_keys, "price", "size", "side", "event_ts"]
    trades = (
        prefilter_by_keys(candidates, anomalies, bar_keys)
        .groupBy(trade_keys)
        .agg(F.count("*").alias("n"))
    )
    price_size_window = Window.partitionBy(*bar_keys, "price", "size")

    def has_nearby_trade(target_side: str) -> Column:
        side_ts = F.when(side == target_side, event_ts)
        previous_ts = F.max(side_ts).over(price_size_window.orderBy(event_ts))
        next_ts = F.min(side_ts).over(price_size_window.orderBy(event_ts.desc()))
        return (previous_ts >= earliest_ts) | (next_ts <= latest_ts)

    has_opposite_trade = ((side == "buy") & has_nearby_trade("sell")) | (
        (side == "sell") & has_nearby_trade("buy")
    )
    is_mirrored = F.col("mirrored")
    totals = (
        trades.withColumn("mirrored", is_finite(F.col("size")) & has_opposite_trade)
        .filter(minute_of(event_ts) == F.col("minute"))
        .groupBy(*bar_keys)
        .agg(
            F.sum(trade_count).alias("n_trades"),
            F.sum(F.when(is_mirrored, trade_count).otherwise(0)).alias("n_mirrored"),
            F.sum(
                F.when(is_mirrored, trade_count * F.col("size")).otherwise(0.0)
            ).alias("mirrored_volume"),
        )
    )
    return anomalies.join(totals, bar_keys).withColumn(
        "mirrored_share", F.try_divide("mirrored_volume", "volume")
    )


def trades_after_close(events: DataFrame, closings: DataFrame) -> DataFrame:
    """Return trades timestamped after their token was first listed as closed. `events` may be a stream.

    The hint forces a sort-merge join. Otherwise Spark would use the size of `closings` before salting as its
    estimate, and a stream would collect and broadcast all salted copies of the catalogue for every micro-batch.
    """
    # Include the partition ID in the salt, since duplicates of a trade differ only in their input split.
    salt_cols = ["event_ts", F.spark_partition_id()]
    return (
        salted_join(
            events.filter(is_trade()).select(*_TRADE_COLUMNS),
            closings.hint("merge"),
            "asset_id",
            salt_cols,
        )
        .filter(F.col("event_ts") > F.col("closed_at"))
        .select(*_TRADE_COLUMNS, "closed_at", "won")
    )
