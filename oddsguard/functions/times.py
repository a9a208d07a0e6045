"""UTC timestamp arithmetic and ISO-8601 parsing and formatting, based on epoch microseconds."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsguard.functions.binding import bind_once

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_DATE_PATTERN = r"((?!0000)\d{4}-\d{2}-\d{2})"
_HOUR_PATTERN = r"([01]\d|2[0-3])"
_MINUTE_OR_SECOND_PATTERN = r"([0-5]\d)"
_RFC_3339_PATTERN = rf"^{_DATE_PATTERN}T{_HOUR_PATTERN}:{_MINUTE_OR_SECOND_PATTERN}:{_MINUTE_OR_SECOND_PATTERN}(?:\.\d+)?(?:Z|[+-]{_HOUR_PATTERN}:{_MINUTE_OR_SECOND_PATTERN})\z"
_ISO_8601_PATTERN = (
    rf"^{_DATE_PATTERN}(?:[T ]{_HOUR_PATTERN}(?::{_MINUTE_OR_SECOND_PATTERN}(?::{_MINUTE_OR_SECOND_PATTERN}(?:[.,](\d+))?)?)?"
    rf"(?:Z|([+-]){_HOUR_PATTERN}(?::?{_MINUTE_OR_SECOND_PATTERN})?)?)?\z"
)


def floor_timestamp(instant: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of length `seconds`."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def minute_of(instant: Column | str) -> Column:
    return floor_timestamp(instant, SECONDS_PER_MINUTE)


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def to_timestamp_column(value: Column | datetime | date) -> Column:
    """Convert a date or datetime to a timestamp column, treating naive values as UTC. Columns pass through."""
    if isinstance(value, Column):
        return value
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat() + ("" if value.tzinfo else "Z")).cast("timestamp")


def from_epoch(text: Column, per_second: int) -> Column:
    """Parse integer epoch seconds (`per_second=1`) or milliseconds (1000). Return null if invalid or out of range."""
    epoch_value = F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("long"))
    lower = MIN_EPOCH_SECONDS * per_second
    upper = (MAX_EPOCH_SECONDS + 1) * per_second - 1
    return bind_once(
        epoch_value,
        lambda n: F.when(
            n.between(lower, upper),
            F.timestamp_micros(n * (MICROS_PER_SECOND // per_second)),
        ),
    )


def _null_if_out_of_range(instant: Column) -> Column:
    return F.when(
        F.unix_seconds(instant).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), instant
    )


def _parse_iso_timestamp(text: Column) -> Column:
    def extract_group(group: int) -> Column:
        return F.regexp_extract(text, _ISO_8601_PATTERN, group)

    def to_seconds(group: int, seconds_per_unit: int) -> Column:
        return F.lpad(extract_group(group), 2, "0").cast("long") * seconds_per_unit

    midnight = (
        F.unix_date(extract_group(1).try_cast("date")).cast("long") * SECONDS_PER_DAY
    )
    time_of_day = (
        to_seconds(2, HOUR) + to_seconds(3, SECONDS_PER_MINUTE) + to_seconds(4, 1)
    )
    micros = F.rpad(extract_group(5), 6, "0").cast("long")
    offset = (to_seconds(7, HOUR) + to_seconds(8, SECONDS_PER_MINUTE)) * F.when(
        extract_group(6) == "-", -1
    ).otherwise(1)
    fallback_ts = F.timestamp_micros(
        (midnight + time_of_day - offset) * MICROS_PER_SECOND + micros
    )
    # Fast path: Spark's cast handles RFC 3339 correctly. Build less common formats from their components.
    rfc3339_ts = F.when(text.rlike(_RFC_3339_PATTERN), text.try_cast("timestamp"))
    return F.coalesce(rfc3339_ts, F.when(text.rlike(_ISO_8601_PATTERN), fallback_ts))


def from_iso(text: Column, needs_time: bool = False) -> Column:
    """Parse an ISO-8601 date or datetime, defaulting to UTC. Return null if invalid or outside years 1 to 9999."""
    instant = bind_once(_parse_iso_timestamp(text), _null_if_out_of_range)
    return (
        F.when(F.length(text) > len("yyyy-mm-dd"), instant) if needs_time else instant
    )


def is_iso_datetime(text: Column) -> Column:
    """Check for a valid ISO-8601 date with an optional time (after 'T' or a space) and UTC offset."""
    return _parse_iso_timestamp(text).isNotNull()


def is_rfc3339(text: Column) -> Column:
    """Check for a valid RFC 3339 timestamp with a 'T' separator, seconds, and 'Z' or a UTC offset.

    Second 60 is accepted only at the end of a UTC month, where leap seconds can occur.
    """
    previous_second = F.regexp_replace(text, r"^(.{17})60", "$159")
    next_ts = add_seconds(previous_second.try_cast("timestamp"), 1)
    is_month_start = (F.pmod(F.unix_seconds(next_ts), F.lit(SECONDS_PER_DAY)) == 0) & (
        F.dayofmonth(utc_date(next_ts)) == 1
    )
    is_leap_second = (
        (F.substring(text, 18, 2) == "60")
        & previous_second.rlike(_RFC_3339_PATTERN)
        & is_month_start
    )
    return F.substring(text, 1, 10).try_cast("date").isNotNull() & (
        text.rlike(_RFC_3339_PATTERN) | is_leap_second
    )


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC with microsecond precision, e.g. 2026-03-02T08:15:00.250000Z."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    datetime_text = F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast(
        "string"
    )
    fraction = F.lpad(
        F.pmod(F.unix_micros(instant), F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"
    )
    return F.concat(
        F.replace(datetime_text, F.lit(" "), F.lit("T")),
        F.lit("."),
        fraction,
        F.lit("Z"),
    )
