"""Schema definitions for the canonical event, captured inputs, lake zones and marts."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema of nullable columns, optionally appended to `base`."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


# Canonical event schema and its allowed values.
EVENT_SCHEMA = columns(
    source=STRING,
    event_type=STRING,
    event_id=STRING,
    event_ts=TIMESTAMP,
    market_id=STRING,
    asset_id=STRING,
    outcome=STRING,
    price=DOUBLE,
    size=DOUBLE,
    side=STRING,
)
# JSON wire format of the event, with the timestamp serialized as a string.
WIRE_EVENT_SCHEMA = columns(
    **{field.name: field.dataType for field in EVENT_SCHEMA} | {"event_ts": STRING}
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
OPTIONAL_FIELDS = ("outcome", "size", "side")
REQUIRED_FIELDS = tuple(name for name in EVENT_FIELDS if name not in OPTIONAL_FIELDS)
EVENT_TYPES = ("trade", "quote", "book")
SIDES = ("buy", "sell")
MIN_EVENT_ID_LENGTH = 6

# JSON Schema for the same event, which serves as the data contract for producers.
EVENT_JSON_SCHEMA = {
    "$schema": "https://json-schema.org/draft/2020-12/schema",
    "title": "Canonical event",
    "type": "object",
    "required": list(REQUIRED_FIELDS),
    "properties": {
        "source": {"type": "string", "minLength": 1},
        "event_type": {"type": "string", "enum": list(EVENT_TYPES)},
        "event_id": {"type": "string", "minLength": MIN_EVENT_ID_LENGTH},
        "event_ts": {"type": "string", "format": "date-time"},
        "market_id": {"type": "string", "minLength": 1},
        "asset_id": {"type": "string", "minLength": 1},
        "outcome": {"type": ["string", "null"]},
        "price": {"type": "number", "minimum": 0, "maximum": 1},
        "size": {"type": ["number", "null"], "minimum": 0},
        "side": {"type": ["string", "null"], "enum": [*SIDES, None]},
    },
    "additionalProperties": False,
}

RECONCILIATION_STATUSES = ("BOTH", "STREAM_ONLY", "BATCH_ONLY")

# Captured inputs, by table name.
CAPTURE_SCHEMAS = {
    "venue_frames": columns(frame_id=LONG, received_at=TIMESTAMP, frame=STRING),
    "event_topic": columns(
        record_id=LONG, received_at=TIMESTAMP, record_key=STRING, payload=STRING
    ),
    "market_events": columns(EVENT_SCHEMA, received_at=TIMESTAMP),
    "standby_events": columns(EVENT_SCHEMA, received_at=TIMESTAMP),
    "market_listings": columns(
        listing_id=LONG,
        fetched_at=TIMESTAMP,
        active=BOOLEAN,
        closed=BOOLEAN,
        payload=STRING,
    ),
    "mart_uploads": columns(
        upload_id=LONG, object_key=STRING, last_modified=TIMESTAMP, size_bytes=LONG
    ),
}

# Lake zones, without their partition columns.
REJECTED_RECORD_SCHEMA = columns(
    raw_json=STRING, reject_reason=STRING, rejected_at=TIMESTAMP, record_id=LONG
)
SWING_FLAG_SCHEMA = columns(
    asset_id=STRING,
    market_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    price_range=DOUBLE,
    volume=DOUBLE,
    tick_count=LONG,
    rule=STRING,
)
RESOLUTION_SCHEMA = columns(market_id=STRING, asset_id=STRING, outcome=STRING, won=LONG)
INGEST_DEAD_LETTER_SCHEMA = columns(
    raw=STRING, reject_reason=STRING, received_at=TIMESTAMP
)
DEAD_LETTER_KEY_SCHEMA = columns(
    record_id=LONG, rejected_at=TIMESTAMP, raw_sha256=STRING
)
DAILY_SUMMARY_SCHEMA = columns(
    day=DATE, n_events=LONG, event_ids=BINARY, assets=BINARY, markets=BINARY
)

# Marts, by name.
BAR_KEY_SCHEMA = columns(market_id=STRING, asset_id=STRING, minute=TIMESTAMP)
MART_SCHEMAS = {
    "minute_bars": columns(
        BAR_KEY_SCHEMA, ticks=LONG, price_range=DOUBLE, volume=DOUBLE, last_price=DOUBLE
    ),
    "market_coherence": columns(
        market_id=STRING,
        minute=TIMESTAMP,
        n_outcomes=LONG,
        outcome_sum=DOUBLE,
        deviation=DOUBLE,
        is_incoherent=BOOLEAN,
    ),
    "volume_anomalies": columns(
        BAR_KEY_SCHEMA, volume=DOUBLE, volume_z=DOUBLE, rule=STRING
    ),
    "calibration_scores": columns(
        RESOLUTION_SCHEMA, final_price=DOUBLE, brier_score=DOUBLE
    ),
    "reconcile_stream_batch": columns(
        asset_id=STRING,
        minute=TIMESTAMP,
        in_stream=BOOLEAN,
        in_batch=BOOLEAN,
        reconciliation_status=STRING,
    ),
    "ingest_summary": columns(valid_count=LONG, dlq_count=LONG, reject_rate=DOUBLE),
    "dead_letter_reasons": columns(reject_reason=STRING, n=LONG, place=INT),
    "recent_flags": columns(
        place=INT,
        asset_id=STRING,
        market_id=STRING,
        window_start=TIMESTAMP,
        price_range=DOUBLE,
        volume=DOUBLE,
    ),
}
