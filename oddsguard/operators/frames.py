"""Parse raw socket frames into canonical events and ingest dead letters, without a shuffle.

This module encapsulates the venue's message format. Input rows must have `frame` and `received_at`;
other columns, such as `frame_id`, are passed through.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from oddsguard.functions import tagged_json, typed_json
from oddsguard.functions.binding import bind_once, once
from oddsguard.functions.numbers import lenient_double
from oddsguard.functions.text import (
    content_id,
    coalesce_non_empty,
    normalize_side,
    format_nullable,
)
from oddsguard.functions.times import from_epoch, from_iso
from oddsguard.schemas import STRING, columns

DEFAULT_SOURCE = "venue"

# The venue's schemas for the message envelope, a single trade or price change, and order book levels.
_ENVELOPE_SCHEMA = columns(
    event_type=STRING, market=STRING, condition_id=STRING, timestamp=STRING
)
RAW_TICK_SCHEMA = columns(
    asset_id=STRING, outcome=STRING, price=STRING, size=STRING, side=STRING
)
PRICE_LEVELS_TYPE = ArrayType(columns(price=STRING))


@dataclass(frozen=True, eq=False)
class MessageType:
    """Mapping from the venue message type `name` to a canonical `event_type`.

    `ticks` takes a message with these `fields` and returns an array with one RAW_TICK_SCHEMA struct per event.
    `id_parts` takes a tick and returns the event ID components that follow the asset ID and timestamp.
    """

    name: str
    event_type: str
    fields: StructType
    ticks: Callable[[Column], Column]
    id_parts: Callable[[Column], list[Column]]


def single_tick_array(**fields: Column) -> Column:
    """Build an array containing one RAW_TICK_SCHEMA struct. Omitted fields are null."""
    null_string = F.lit(None).cast(STRING)
    return F.array(
        F.struct(
            *(
                fields.get(name, null_string).alias(name)
                for name in RAW_TICK_SCHEMA.names
            )
        )
    )


def get_book_levels(message: Column, field: str, fallback_field: str) -> Column:
    """Return one side's order book levels from `field`, or from `fallback_field` if it is null or empty."""
    return F.when(F.size(message[field]) > 0, message[field]).otherwise(
        message[fallback_field]
    )


TRADES = MessageType(
    name="last_trade_price",
    event_type="trade",
    fields=RAW_TICK_SCHEMA,
    ticks=lambda message: single_tick_array(
        **{name: message[name] for name in RAW_TICK_SCHEMA.names}
    ),
    id_parts=lambda tick: [tick["price"], tick["size"]],
)
QUOTES = MessageType(
    name="price_change",
    event_type="quote",
    fields=columns(
        price_changes=ArrayType(RAW_TICK_SCHEMA), changes=ArrayType(RAW_TICK_SCHEMA)
    ),
    ticks=lambda message: F.coalesce(message["price_changes"], message["changes"]),
    id_parts=lambda tick: [tick["price"]],
)
BOOKS = MessageType(
    name="book",
    event_type="book",
    fields=columns(
        asset_id=STRING, outcome=STRING, bids=PRICE_LEVELS_TYPE, buys=PRICE_LEVELS_TYPE
    ),
    ticks=lambda message: single_tick_array(
        asset_id=message["asset_id"],
        outcome=message["outcome"],
        price=F.get(get_book_levels(message, "bids", "buys"), 0)["price"],
    ),
    id_parts=lambda tick: [F.lit("book")],
)

MessageTypes = tuple[MessageType, ...]
MESSAGE_TYPES = (TRADES, QUOTES, BOOKS)


def split_frames(frames: DataFrame) -> DataFrame:
    """Explode parseable frames into one row per message, with its raw JSON, JSON kind and message type."""
    frame = F.col("frame")
    types = typed_json.parse_objects(frame, columns(event_type=STRING))["event_type"]
    messages = F.arrays_zip(
        types.alias("message_type"),
        typed_json.extract_raw_values(frame).alias("message"),
    )
    return frames.select(
        "frame_id", F.posexplode(messages).alias("message_pos", "part")
    ).select(
        "frame_id",
        "message_pos",
        tagged_json.kind(F.col("part.message")).alias("json_kind"),
        "part.*",
    )


def _dispatch_by_type(
    type_name: Column, types: MessageTypes, build_expr: Callable[[MessageType], Column]
) -> Column:
    return F.coalesce(
        *(F.when(type_name == spec.name, build_expr(spec)) for spec in types)
    )


@cache
def _decode_message_array(types: MessageTypes) -> Column:
    frame = F.col("frame")
    fields = {
        field.name: field
        for schema in (_ENVELOPE_SCHEMA, *(spec.fields for spec in types))
        for field in schema
    }

    def extract_content(message: Column) -> Column:
        ticks = _dispatch_by_type(
            message["event_type"], types, lambda spec: spec.ticks(message)
        )
        return F.struct(
            message["event_type"].alias("message_type"),
            message["timestamp"].alias("raw_timestamp"),
            coalesce_non_empty(message["market"], message["condition_id"]).alias(
                "market_id"
            ),
            F.coalesce(ticks, F.array()).alias("ticks"),
        )

    def build_entry(message: Column, raw: Column, reason: Column) -> Column:
        return F.struct(
            message.alias("content"), raw.alias("raw"), reason.alias("reject_reason")
        )

    def has_no_ticks(message: Column) -> Column:
        return F.size(message["ticks"]) == 0

    def classify_message(message: Column, raw: Column) -> Column:
        reason = F.concat(
            F.lit("unknown event_type="), format_nullable(message["message_type"])
        )
        return build_entry(
            message,
            F.when(has_no_ticks(message), raw),
            F.when(has_no_ticks(message), reason),
        )

    def build_entries(messages: Column) -> Column:
        raw_messages = F.when(
            F.exists(messages, has_no_ticks), typed_json.extract_raw_values(frame)
        ).otherwise(F.array())
        malformed_entry = build_entry(F.lit(None), frame, F.lit("non-json frame"))
        return F.coalesce(
            F.zip_with(messages, raw_messages, classify_message),
            F.array(malformed_entry),
        )

    return bind_once(
        F.transform(
            typed_json.parse_objects(frame, StructType([*fields.values()])),
            extract_content,
        ),
        build_entries,
    )


def decode(frames: DataFrame, types: MessageTypes = MESSAGE_TYPES) -> DataFrame:
    """Decode frames into one row per message or malformed frame.

    Each row has either `ticks`, or `raw` text and a `reject_reason`. All JSON parsing happens here, so
    `extract_events` and `extract_dead_letters` can share the result.
    """
    passthrough_cols = [name for name in frames.columns if name != "frame"]
    return frames.select(
        *passthrough_cols,
        F.posexplode(_decode_message_array(types)).alias("message_pos", "entry")
    ).select(
        *passthrough_cols,
        "message_pos",
        "entry.content.*",
        "entry.raw",
        "entry.reject_reason"
    )


def event_time(raw_ts: Column, received_at: Column) -> Column:
    """Parse epoch milliseconds or an ISO-8601 datetime. Return `received_at` if missing, or null if unparseable."""
    parsed_ts = F.coalesce(
        from_epoch(raw_ts, per_second=1000), from_iso(raw_ts, needs_time=True)
    )
    return F.when(raw_ts != "", parsed_ts).otherwise(received_at)


@cache
def _event_fields(types: MessageTypes) -> Column:
    tick = F.col("tick")
    type_name = F.col("message_type")
    raw_ts = F.col("raw_timestamp")
    id_parts = _dispatch_by_type(
        type_name,
        types,
        lambda spec: F.array(tick["asset_id"], raw_ts, *spec.id_parts(tick)),
    )
    return once(
        event_type=_dispatch_by_type(
            type_name, types, lambda spec: F.lit(spec.event_type)
        ),
        event_id=content_id(id_parts),
        event_ts=event_time(raw_ts, F.col("received_at")),
        asset_id=tick["asset_id"],
        outcome=tick["outcome"],
        price=lenient_double(tick["price"]),
        size=lenient_double(tick["size"]),
        side=normalize_side(tick["side"]),
    )


def extract_events(
    decoded: DataFrame,
    source: str = DEFAULT_SOURCE,
    types: MessageTypes = MESSAGE_TYPES,
) -> DataFrame:
    """Extract the ten event fields from decoded messages, plus `message_pos`, `change_pos` and `raw_timestamp`.

    Events are not validated or deduplicated. IDs hash the raw text, so '0.5' and '0.50' produce different IDs.
    """
    return (
        decoded.select("*", F.posexplode("ticks").alias("change_pos", "tick"))
        .select("*", F.lit(source).alias("source"), _event_fields(types))
        .drop("message_type", "ticks", "tick", "raw", "reject_reason")
    )


def extract_dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the frames and messages that produce no events, as `raw` text with a `reject_reason`."""
    dead_letters = decoded.filter(F.col("reject_reason").isNotNull())
    return dead_letters.drop("message_type", "ticks", "raw_timestamp", "market_id")


def normalize_frames(
    frames: DataFrame, source: str = DEFAULT_SOURCE, types: MessageTypes = MESSAGE_TYPES
) -> DataFrame:
    """Convert raw frames to canonical events. Extend `types` to support additional message types."""
    return extract_events(decode(frames, types), source, types)
