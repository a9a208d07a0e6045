"""Reconstruct per-minute order books from the venue's snapshots and price level updates.

Instead of replaying an asset's messages in one task, an aggregation with a map-side combine finds the latest
update per price level and minute. Each level is then forward-filled until its next update or the next snapshot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from oddsguard.functions.binding import once
from oddsguard.functions.numbers import lenient_double
from oddsguard.functions.text import normalize_side
from oddsguard.functions.times import minute_of
from oddsguard.operators.frames import (
    BOOKS,
    QUOTES,
    MessageType,
    get_book_levels,
    decode,
    event_time,
    single_tick_array,
)
from oddsguard.operators.relational import enable_shuffle_reuse
from oddsguard.schemas import SIDES, STRING, columns

_BID, _ASK = SIDES
# Snapshot fields that can hold each side's price levels.
_LEVEL_FIELDS_BY_SIDE = {_BID: ("bids", "buys"), _ASK: ("asks", "sells")}
_BOOK_LEVELS_TYPE = ArrayType(columns(price=STRING, size=STRING))


def _snapshot_ticks(message: Column) -> Column:
    """Return a book reset marker (a tick with a null side), followed by one tick per price level."""

    def build_side_ticks(side: str) -> Column:
        def to_tick(level: Column) -> Column:
            return single_tick_array(
                asset_id=message["asset_id"],
                price=level["price"],
                size=level["size"],
                side=F.lit(side),
            )[0]

        return F.coalesce(
            F.transform(
                get_book_levels(message, *_LEVEL_FIELDS_BY_SIDE[side]), to_tick
            ),
            F.array(),
        )

    return F.concat(
        single_tick_array(asset_id=message["asset_id"]), *map(build_side_ticks, SIDES)
    )


_SNAPSHOTS = MessageType(
    name=BOOKS.name,
    event_type=BOOKS.event_type,
    fields=columns(
        asset_id=STRING,
        **{
            name: _BOOK_LEVELS_TYPE
            for names in _LEVEL_FIELDS_BY_SIDE.values()
            for name in names
        }
    ),
    ticks=_snapshot_ticks,
    id_parts=BOOKS.id_parts,
)


def extract_book_updates(frames: DataFrame) -> DataFrame:
    """Extract valid snapshot levels and changes as the new `size` at a `side` and `price`, sequenced by `order`.

    Each snapshot's levels are preceded by a row with a null side, which resets the book.
    """
    tick = F.col("tick")
    is_reset = (F.col("message_type") == BOOKS.name) & (F.col("position") == 0)
    level_cols = {name: lenient_double(tick[name]) for name in ("price", "size")} | {
        "side": normalize_side(tick["side"])
    }
    is_valid_level = (
        F.col("side").isin(*SIDES) & F.col("price").isNotNull() & (F.col("size") >= 0)
    )
    sort_key = F.struct(
        "event_ts", "received_at", "frame_id", "message_pos", "position"
    )
    return (
        decode(frames, (QUOTES, _SNAPSHOTS))
        .select(
            "*", once(event_ts=event_time(F.col("raw_timestamp"), F.col("received_at")))
        )
        .select("*", F.posexplode("ticks").alias("position", "tick"))
        .filter(F.col("event_ts").isNotNull() & (tick["asset_id"] != ""))
        .select("*", once(**level_cols))
        .filter(is_reset | is_valid_level)
        .select(
            "tick.asset_id",
            minute_of("event_ts").alias("minute"),
            *level_cols,
            sort_key.alias("order")
        )
    )


def _build_timeline(latest_updates: DataFrame) -> DataFrame:
    """Return each asset's minutes from its first snapshot onward, indexed by `step`.

    `emptied` is the `order` of the minute's last snapshot, and `next_snapshot` is the step of the next book reset.
    Each window partition has at most one row per minute, so its size is bounded by the time range.
    """
    asset_window = Window.partitionBy("asset_id").orderBy("minute")
    lookahead = (
        Window.partitionBy("asset_id")
        .orderBy(F.desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    step = F.col("step")
    has_snapshot = F.col("emptied").isNotNull()
    next_snapshot = F.coalesce(
        F.min(F.when(has_snapshot, step)).over(lookahead),
        F.max(step).over(lookahead) + 1,
        step + 1,
    )
    return (
        latest_updates.groupBy("asset_id", "minute")
        .agg(F.max(F.when(F.col("side").isNull(), F.col("order"))).alias("emptied"))
        .withColumns(
            {
                "step": F.row_number().over(asset_window),
                "has_begun": F.max(has_snapshot).over(asset_window),
            }
        )
        .filter("has_begun")
        .select(
            "asset_id",
            "minute",
            "step",
            "emptied",
            next_snapshot.alias("next_snapshot"),
        )
    )


def build_minute_books(updates: DataFrame) -> DataFrame:
    """Compute best prices and depths at the end of each minute in which an asset's book was updated.

    Updates before an asset's first snapshot are ignored. An empty side has a null best price and depth 0, and
    crossed books are not corrected. Forward-filled levels are partially aggregated per minute before the shuffle.
    """
    latest = F.max(F.struct("order", "size")).alias("latest")
    latest_updates = enable_shuffle_reuse(
        updates.groupBy("minute", "price", "side", "asset_id")
        .agg(latest)
        .select("*", "latest.*")
        .drop("latest")
    )
    timeline = enable_shuffle_reuse(_build_timeline(latest_updates))
    next_update_step = F.lead("step").over(
        Window.partitionBy("asset_id", "side", "price").orderBy("step")
    )

    def col_for_side(side: str, name: str) -> Column:
        return F.when(F.col("side") == side, F.col(name))

    books = (
        latest_updates.join(timeline, ["asset_id", "minute"])
        .filter(F.col("emptied").isNull() | (F.col("order") > F.col("emptied")))
        .withColumn("last_step", F.least(next_update_step, "next_snapshot") - 1)
        .filter(F.col("size") > 0)
        .withColumn("step", F.explode(F.sequence("step", "last_step")))
        .groupBy("asset_id", "step")
        .agg(
            F.max(col_for_side(_BID, "price")).alias("best_bid"),
            F.min(col_for_side(_ASK, "price")).alias("best_ask"),
            F.sum(col_for_side(_BID, "size")).alias("bid_depth"),
            F.sum(col_for_side(_ASK, "size")).alias("ask_depth"),
        )
    )
    minute_books = timeline.select("asset_id", "step", "minute").join(
        books, ["asset_id", "step"], "left"
    )
    return minute_books.drop("step").fillna(0.0, ["bid_depth", "ask_depth"])
