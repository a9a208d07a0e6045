"""Serialize events and dead letters as topic records with a `record_key` and a single-line JSON `payload`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.numbers import finite
from oddsguard.functions.times import from_iso, iso_text
from oddsguard.schemas import EVENT_FIELDS, WIRE_EVENT_SCHEMA

_JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def encode_events(
    events: DataFrame, unreadable_time: Column | None = None
) -> DataFrame:
    """Add a `record_key` (the asset ID) and a JSON `payload` with all ten fields and a microsecond timestamp.

    `unreadable_time` is the fallback string written when event_ts is null, so that the resulting dead
    letter shows the venue's original value.
    """
    event_ts = iso_text("event_ts")
    payload_fields = {name: F.col(name) for name in EVENT_FIELDS} | {
        "event_ts": (
            event_ts
            if unreadable_time is None
            else F.coalesce(event_ts, unreadable_time)
        ),
        "price": finite(F.col("price")),
        "size": finite(F.col("size")),
    }
    record = F.struct(*(value.alias(name) for name, value in payload_fields.items()))
    return events.withColumns(
        {
            "record_key": F.coalesce("asset_id", F.lit("")),
            "payload": F.to_json(record, _JSON_WRITE_OPTIONS),
        }
    )


def decode_events(records: DataFrame) -> DataFrame:
    """Deserialize `encode_events` output into record keys and event fields. Unparseable timestamps become null."""
    parsed = records.select(
        "record_key", F.inline(F.array(F.from_json("payload", WIRE_EVENT_SCHEMA)))
    )
    return parsed.withColumn("event_ts", from_iso(F.col("event_ts"), needs_time=True))


def encode_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Add an empty `record_key` and a JSON `payload` with each dead letter's raw text and reject reason."""
    return dead_letters.withColumns(
        {
            "record_key": F.lit(""),
            "payload": F.to_json(F.struct("raw", "reject_reason"), _JSON_WRITE_OPTIONS),
        }
    )
