"""Parse and validate topic records before they are written to the data lake."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions import tagged_json, typed_json
from oddsguard.functions.binding import bind_once
from oddsguard.functions.numbers import lenient_double
from oddsguard.functions.text import strip
from oddsguard.functions.times import from_epoch, from_iso, iso_text
from oddsguard.schemas import (
    EVENT_SCHEMA,
    EVENT_FIELDS,
    EVENT_TYPES,
    MIN_EVENT_ID_LENGTH,
    STRING,
    WIRE_EVENT_SCHEMA,
)

_TEXT_FIELDS = [field.name for field in EVENT_SCHEMA if field.dataType == STRING]


def _to_iso_timestamp_string(tagged: Column) -> Column:
    """Convert a JSON integer of epoch seconds to an ISO-8601 string. JSON strings pass through unchanged."""
    epoch_as_iso = bind_once(
        from_epoch(tagged_json.text(tagged), per_second=1), iso_text
    )
    return F.coalesce(tagged_json.string(tagged), epoch_as_iso)


def _parse_event_fields(**parsers: Callable[[Column], Column]) -> Column:
    """Parse the payload's tagged values into a WIRE_EVENT_SCHEMA struct. Fields not in `parsers` are read as text."""

    def build_event(members: Column) -> Column:
        return F.struct(
            *(
                parsers.get(name, tagged_json.text)(members[name]).alias(name)
                for name in EVENT_FIELDS
            )
        )

    return bind_once(
        tagged_json.parse_members(F.col("payload"), EVENT_FIELDS), build_event
    )


@cache
def _parse_event_strict() -> Column:
    # The fast path cannot tell an integer from a quoted one, so it only handles timestamps with a time component.
    parsed = typed_json.parse_flat_object(
        F.col("payload"), WIRE_EVENT_SCHEMA, _TEXT_FIELDS
    )
    fast_path = bind_once(
        parsed, lambda event: F.when(event["event_ts"].contains(":"), event)
    )
    fallback = _parse_event_fields(
        event_ts=_to_iso_timestamp_string,
        price=tagged_json.number,
        size=tagged_json.number,
    )
    return F.coalesce(fast_path, fallback)


@cache
def _parse_event_lenient() -> Column:
    def parse_event_type(tagged: Column) -> Column:
        return F.lower(strip(tagged_json.text(tagged)))

    def parse_number(tagged: Column) -> Column:
        return F.coalesce(
            tagged_json.number(tagged), lenient_double(tagged_json.string(tagged))
        )

    return _parse_event_fields(
        event_type=parse_event_type,
        event_ts=_to_iso_timestamp_string,
        price=parse_number,
        size=parse_number,
    )


def parse_events(records: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse each `payload` and add the ten event fields. An unparseable field is null without affecting the rest.

    `lenient` mode tolerates formatting differences but never corrects values: it ignores case and
    surrounding whitespace in event_type, and accepts a quoted price or size.

    The fields are emitted by a generator so that predicate pushdown cannot duplicate the parsing.
    """
    parsed = records.withColumn(
        "event", _parse_event_lenient() if lenient else _parse_event_strict()
    )
    typed_event = F.col("event").withField(
        "event_ts", from_iso(F.col("event.event_ts"))
    )
    return parsed.select(*records.columns, F.inline(F.array(typed_event)))


def reject_reason() -> Column:
    """Return the reason for the first failed validation rule, or null. A null event_type or size is allowed."""

    def is_not_blank(name: str) -> Column:
        return F.trim(name) != ""

    # Maps each reject reason to the condition a valid event must meet, in order of precedence.
    rules = {
        "bad event_id": F.length("event_id") >= MIN_EVENT_ID_LENGTH,
        "bad event_type": F.col("event_type").isNull()
        | F.col("event_type").isin(*EVENT_TYPES),
        "unparseable event_ts": F.col("event_ts").isNotNull(),
        "blank market_id": is_not_blank("market_id"),
        "blank asset_id": is_not_blank("asset_id"),
        "price outside [0,1]": F.col("price").between(0.0, 1.0),
        "negative size": F.col("size").isNull() | (F.col("size") >= 0.0),
    }
    return F.coalesce(
        *(
            F.when(is_valid, None).otherwise(reason)
            for reason, is_valid in rules.items()
        )
    )


def check_events(records: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse each `payload` and add its `reject_reason`. Supports batch and streaming DataFrames."""
    return parse_events(records, lenient).withColumn("reject_reason", reject_reason())


def accepted(checked: DataFrame) -> DataFrame:
    """Return the events that passed validation, with their arrival times."""
    return checked.filter(F.col("reject_reason").isNull()).select(
        *EVENT_FIELDS, "received_at"
    )


def get_rejected_records(checked: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their raw payloads.

    `rejected_at` is the arrival time rather than the processing time, so replays are deterministic.
    """
    record_id = (
        F.col("record_id")
        if "record_id" in checked.columns
        else F.lit(None).cast("long")
    )
    return checked.filter(F.col("reject_reason").isNotNull()).select(
        F.col("payload").alias("raw_json"),
        "reject_reason",
        F.col("received_at").alias("rejected_at"),
        record_id.alias("record_id"),
    )


def with_raw_digest(dead_letters: DataFrame) -> DataFrame:
    """Add the payload hash required by DEAD_LETTER_KEY_SCHEMA.

    The key excludes the reject reason because a redrive can change it.
    """
    return dead_letters.withColumn("raw_sha256", F.sha2("raw_json", 256))


def to_staging_view(valid_events: DataFrame) -> DataFrame:
    """Project the valid zone to the ten typed columns that the marts are built on, with event_id first."""
    column_names = dict.fromkeys(("event_id", *EVENT_FIELDS))
    return valid_events.select(
        *(F.col(name).cast(EVENT_SCHEMA[name].dataType) for name in column_names)
    )
