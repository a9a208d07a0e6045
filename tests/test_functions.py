import hashlib
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from oddsguard.functions import numbers, text, times
from tests.builders import table
from tests.comparison import collect_rows


def apply_function(spark, column_fn, values, data_type="string") -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = table(spark, enumerate(values), f"position int, value {data_type}")
    return [
        result
        for _, result in collect_rows(
            input_df.select("position", column_fn(F.col("value")))
        )
    ]


def assert_function_results(
    spark, column_fn, expected: dict, data_type="string"
) -> None:
    assert (
        dict(
            zip(
                expected,
                apply_function(spark, column_fn, expected, data_type),
                strict=True,
            )
        )
        == expected
    )


def test_lenient_double_parses_only_finite_decimals(spark):
    valid = {"0.5": 0.5, " 5e-1\t": 0.5, " 1.": 1.0, "-.25": -0.25, "+3": 3.0}
    invalid = dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "0,5", "1d", "0x10", "1_0", "n/a", "1 2"]
    )
    assert_function_results(spark, numbers.lenient_double, valid | invalid)


def test_round_half_up_rounds_ties_away_from_zero(spark):
    assert_function_results(
        spark,
        lambda x: numbers.round_half_up(x, 2),
        {0.125: 0.13, -0.125: -0.13, 0.124: 0.12},
        "double",
    )


def test_round_ratio_rounds_exact_ties_up(spark):
    assert_function_results(
        spark,
        lambda n: numbers.round_ratio(F.lit(3), n, 4),
        {20_000: 0.0002, 9: 0.3333, 0: None},
        "long",
    )


def test_format_fixed_point_matches_printf(spark):
    values = [step / 10_000 for step in range(-3000, 3000, 5)] + [
        0.0625,
        0.1875,
        12345.6785,
    ]
    assert apply_function(
        spark, lambda x: numbers.format_fixed_point(x, 3, signed=True), values, "double"
    ) == [f"{value:+.3f}" for value in values]
    assert_function_results(
        spark,
        lambda x: numbers.format_fixed_point(x, 0),
        {0.5: "0", 1.5: "2", 2.5: "2", 102.6: "103"},
        "double",
    )


def test_iso_timestamps_default_to_utc_without_offset(spark):
    valid = [
        "2026-03-08",
        "2026-03-08T02",
        "2026-03-08 02:30",
        "2026-03-08T02:30Z",
        "2026-03-08T02:30:00",
        "2026-03-08T02:30:00,5-0330",
        "2026-03-08T02:30:00.123456789+05:45",
        "2026-03-08T02:30:00+23:59",
        "2024-02-29T00:00:00-03",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59.999999Z",
    ]

    def parse_to_utc(value: str) -> datetime:
        ts = datetime.fromisoformat(value)
        return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts

    invalid = [
        "2026",
        "2026-3-8",
        "2026-02-30",
        "0000-01-01",
        "2026-03-08T24:00:00Z",
        "2026-03-08T02:30:60Z",
        "2026-03-08T02:30:00Z\n",
        "2026-03-08T02:30:00 UTC",
        "9999-12-31T23:59:59-01:00",
        "now",
    ]
    assert_function_results(
        spark,
        times.from_iso,
        {value: parse_to_utc(value) for value in valid} | dict.fromkeys(invalid),
    )


def test_leap_second_is_valid_only_at_end_of_utc_month(spark):
    valid = [
        "2016-12-31T23:59:60Z",
        "1990-12-31T15:59:60.5-08:00",
        "2016-12-31T23:59:59Z",
    ]
    invalid = [
        "2016-12-30T23:59:60Z",
        "2016-12-31T23:59:60+01:00",
        "2016-12-31T23:59:61Z",
        "2016-11-31T23:59:60Z",
        "60",
    ]
    assert_function_results(
        spark,
        times.is_rfc3339,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_epoch_timestamps_must_be_integers_within_years_1_to_9999(spark):
    expected = {
        "1500": datetime(1970, 1, 1, 0, 0, 1, 500_000),
        "-62135596800000": datetime(1, 1, 1),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999_000),
    }
    invalid = dict.fromkeys(["253402300800000", "-62135596800001", "9" * 30, "1.5", ""])
    assert_function_results(
        spark,
        lambda value: times.from_epoch(value, per_second=1000),
        expected | invalid,
    )


def test_time_functions_use_utc_including_before_epoch(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 59, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1, 1, 1),
    ]
    assert apply_function(spark, times.minute_of, timestamps, "timestamp") == [
        ts.replace(second=0, microsecond=0) for ts in timestamps
    ]
    assert apply_function(spark, times.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert apply_function(spark, times.iso_text, timestamps, "timestamp") == [
        ts.isoformat(timespec="microseconds") + "Z" for ts in timestamps
    ]


def test_naive_datetimes_are_treated_as_utc(spark):
    values = [
        date(2026, 3, 8),
        datetime(2026, 3, 8),
        datetime.fromisoformat("2026-03-08T02:00+02:00"),
    ]
    timestamp_cols = [
        times.to_timestamp_column(value).alias(f"at_{i}")
        for i, value in enumerate(values)
    ]
    assert collect_rows(spark.range(1).select(timestamp_cols)) == [
        (datetime(2026, 3, 8),) * 3
    ]


def test_strips_ascii_and_unicode_whitespace(spark):
    values = [" a b\t", " a ", "\x1f", "", "a"]
    assert apply_function(spark, text.strip, values) == [
        value.strip() for value in values
    ]
    assert apply_function(spark, text.is_blank, values) == [
        not value.strip() for value in values
    ]


def test_content_id_hashes_null_as_none_string(spark):
    (actual,) = apply_function(
        spark, text.content_id, [["é", None, ""]], "array<string>"
    )
    assert actual == hashlib.sha1("é|None|".encode()).hexdigest()[:16]
