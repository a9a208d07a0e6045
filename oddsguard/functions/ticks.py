"""Event aggregation expressions shared by bars, windows and detectors to keep their results consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsguard.functions.numbers import finite
from oddsguard.schemas import DOUBLE, LONG, STRING, columns

TICK_SCHEMA = columns(order=LONG, event_id=STRING, price=DOUBLE)


def _build_tick(sort_key: Column) -> Column:
    return F.struct(sort_key.alias("order"), "event_id", "price")


def tick_by_time_desc() -> Column:
    """Build a tick struct that sorts by event_ts descending, then event_id and price ascending."""
    return _build_tick(-F.unix_micros("event_ts"))


def tick_by_time_asc() -> Column:
    """Build a tick struct that sorts by event_ts, event_id and price, all ascending."""
    return _build_tick(F.unix_micros("event_ts"))


def get_desc_tick_timestamp(tick: Column) -> Column:
    """Extract event_ts from a `tick_by_time_desc` struct."""
    return F.timestamp_micros(-tick["order"])


def is_trade() -> Column:
    return F.col("event_type") == "trade"


def traded_size() -> Column:
    """Return an event's contribution to volume: the trade size (null if unknown), or 0 for non-trades."""
    return F.when(is_trade(), finite(F.col("size"))).otherwise(0.0)


def traded_volume() -> Column:
    """Sum trade sizes. Return 0 if there are no trades, or null if every event is a trade of unknown size."""
    return F.sum(traded_size())


def price_range() -> Column:
    return F.max("price") - F.min("price")
