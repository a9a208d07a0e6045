"""The three validation layers for topic records. All payloads, including malformed ones, are synthetic."""

from collections import Counter
from datetime import datetime

import pytest

from oddsguard.operators import checking, quality, reports, validation
from oddsguard.schemas import EVENT_FIELDS, REJECTED_RECORD_SCHEMA
from tests.builders import ABSENT, NOON, payload, table, make_topic_df
from tests.comparison import collect_rows

NOT_AN_OBJECT_RESULT = ("bad event_id", ["record is not an object"], {"$ type"})
EVENT_TYPE_ERROR = "event_type not in ['book', 'quote', 'trade']"
EVENT_TS_ERROR = "event_ts is not a valid ISO-8601 datetime"

# Each case is (payload, reject reason, strict validation errors, schema violations).
VALIDATION_CASES = [
    (payload(), None, [], set()),
    (payload(size=None, side=ABSENT, price=1), None, [], set()),
    (payload(price=9)[:-1] + ', "price": 0}', None, [], set()),
    (None, *NOT_AN_OBJECT_RESULT),
    (f"[{payload()}]", *NOT_AN_OBJECT_RESULT),
    (payload()[:-1], *NOT_AN_OBJECT_RESULT),
    (payload() + " junk", *NOT_AN_OBJECT_RESULT),
    (payload(size=float("nan")), *NOT_AN_OBJECT_RESULT),
    (
        payload(event_id="🌿🌿🌿🌿🌿"),
        "bad event_id",
        ["event_id too short"],
        {"event_id minLength"},
    ),
    (payload(event_id=123456), None, [], {"event_id type"}),
    (
        payload(event_type=ABSENT),
        None,
        ["missing required field: event_type"],
        {"event_type required"},
    ),
    (
        payload(event_type=None),
        None,
        ["missing required field: event_type"],
        {"event_type type", "event_type enum"},
    ),
    (
        payload(event_type="Trade"),
        "bad event_type",
        [EVENT_TYPE_ERROR],
        {"event_type enum"},
    ),
    (
        payload(event_type=["trade"]),
        "bad event_type",
        [EVENT_TYPE_ERROR],
        {"event_type type", "event_type enum"},
    ),
    (
        payload(event_ts="2026-02-30T00:00:00Z"),
        "unparseable event_ts",
        [EVENT_TS_ERROR],
        {"event_ts format"},
    ),
    (
        payload(event_ts="1772884800"),
        "unparseable event_ts",
        [EVENT_TS_ERROR],
        {"event_ts format"},
    ),
    (
        payload(event_ts=1772884800.5),
        "unparseable event_ts",
        [EVENT_TS_ERROR],
        {"event_ts type"},
    ),
    (payload(event_ts=1772884800), None, [EVENT_TS_ERROR], {"event_ts type"}),
    (payload(event_ts="2026-03-07"), None, [], {"event_ts format"}),
    (payload(event_ts="2026-03-07 12:00:00Z"), None, [], {"event_ts format"}),
    (payload(market_id="  "), "blank market_id", ["market_id is blank"], set()),
    (payload(market_id="\t"), None, ["market_id is blank"], set()),
    (
        payload(asset_id=""),
        "blank asset_id",
        ["asset_id is blank"],
        {"asset_id minLength"},
    ),
    (
        payload(price="0.5"),
        "price outside [0,1]",
        ["price is not numeric"],
        {"price type"},
    ),
    (
        payload(price=True),
        "price outside [0,1]",
        ["price is not numeric"],
        {"price type"},
    ),
    (
        payload(price=-0.01),
        "price outside [0,1]",
        ["price outside [0, 1]"],
        {"price minimum"},
    ),
    (payload(size=-1), "negative size", ["size is negative"], {"size minimum"}),
    (payload(size="-1"), None, ["size is not numeric"], {"size type"}),
    (payload(side="BUY"), None, ["side not in ['buy', 'sell']"], {"side enum"}),
    (payload(Price=2), None, [], {"Price additionalProperties"}),
    (
        payload(source="", event_id="x", price=2),
        "bad event_id",
        ["source is blank", "event_id too short", "price outside [0, 1]"],
        {"source minLength", "event_id minLength", "price maximum"},
    ),
    (
        payload(price=ABSENT, source=ABSENT, size=-1),
        "price outside [0,1]",
        ["missing required field: source", "missing required field: price"],
        {"source required", "price required", "size minimum"},
    ),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    records_df = make_topic_df(spark, [case[0] for case in VALIDATION_CASES])
    reasons = dict(
        collect_rows(checking.check_events(records_df), "record_id", "reject_reason")
    )
    errors = dict(
        collect_rows(validation.validate_records(records_df), "record_id", "errors")
    )
    violations = collect_rows(validation.schema_violations(records_df))
    return [
        (
            reasons[i],
            errors[i],
            {
                f"{field} {keyword}"
                for record_id, field, keyword in violations
                if record_id == i
            },
        )
        for i in range(len(VALIDATION_CASES))
    ]


@pytest.mark.parametrize("number", range(len(VALIDATION_CASES)))
def test_reports_reject_reason_strict_errors_and_schema_violations(verdicts, number):
    assert verdicts[number] == VALIDATION_CASES[number][1:], VALIDATION_CASES[number][0]


def test_parse_events_nulls_only_unparseable_fields_and_coerces_string_fields(spark):
    payloads = [
        payload(price="0.5", event_ts=1772884800, outcome={"a": [1, None]}, side=False),
        payload(asset_id=10**76).replace('"event-1"', "12345678.50"),
    ]
    assert collect_rows(
        checking.parse_events(make_topic_df(spark, payloads)),
        "record_id",
        *EVENT_FIELDS,
    ) == [
        (
            0,
            "feed",
            "trade",
            "event-1",
            NOON,
            "m",
            "yes",
            '{"a":[1,null]}',
            None,
            1.0,
            "false",
        ),
        (
            1,
            "feed",
            "trade",
            "12345678.50",
            NOON,
            "m",
            str(10**76),
            None,
            0.5,
            1.0,
            "buy",
        ),
    ]


def test_lenient_mode_tolerates_only_formatting_errors(spark):
    payloads = [
        payload(event_type="\tTRADE ", price=" 0.25"),
        payload(price="0.5", size="-2"),
        payload(price="1.5"),
    ]
    checked_df = checking.check_events(make_topic_df(spark, payloads), lenient=True)
    assert collect_rows(
        checked_df, "record_id", "event_type", "price", "reject_reason"
    ) == [
        (0, "trade", 0.25, None),
        (1, "trade", 0.5, "negative size"),
        (2, "trade", 1.5, "price outside [0,1]"),
    ]


def test_enforces_custom_json_schema(spark):
    json_schema = {
        "required": ["n"],
        "properties": {"n": {"type": "integer", "maximum": 5, "title": "a count"}},
    }
    records_df = make_topic_df(spark, ['{"n": 3, "extra": 1}', '{"n": 5.5}', "{}"])
    assert collect_rows(validation.schema_violations(records_df, json_schema)) == [
        (1, "n", "maximum"),
        (1, "n", "type"),
        (2, "n", "required"),
    ]
    with pytest.raises(ValueError, match=r"\['allOf', 'multipleOf'\]"):
        validation.schema_violations(
            records_df, {"properties": {"n": {"multipleOf": 2}}, "allOf": []}
        )


def test_nulls_fail_only_the_not_null_check(spark):
    rows = [(None, None, None), ("x", 1.5, "Trade"), ("y", 1.0, "book")]
    events_df = table(spark, rows, "event_id string, price double, event_type string")
    assert {
        row[:2]: row[2:]
        for row in collect_rows(quality.run_checks(events_df, quality.EVENT_CHECKS))
    } == {(check.column, check.name): (3, 1, False) for check in quality.EVENT_CHECKS}


def test_dead_letter_sample_is_deterministic_uniform_and_stratified_by_reason(spark):
    rows = [("same", "common", datetime(2026, 1, 1), i) for i in range(200)] + [
        (None, "rare", NOON, 200)
    ]
    dlq_df = table(spark, rows, REJECTED_RECORD_SCHEMA)
    sample = collect_rows(reports.dead_letter_sample(dlq_df))
    assert Counter(row[1:] for row in sample) == {
        ("common", "same", 200): 20,
        ("rare", None, 1): 1,
    }
    assert collect_rows(reports.dead_letter_sample(dlq_df.repartition(3))) == sample

    common_df = dlq_df.filter("reject_reason = 'common'")
    sampled_ids = [
        row[0]
        for seed in range(1, 11)
        for row in collect_rows(reports.dead_letter_sample(common_df, seed=seed))
    ]
    assert len(set(sampled_ids)) > 100
    assert all(
        30 <= count <= 70
        for count in Counter(record_id // 50 for record_id in sampled_ids).values()
    )
