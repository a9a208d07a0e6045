"""Frame ingestion tests. All messages, including malformed ones, are synthetic."""

import json
import math
from collections import Counter
from datetime import datetime
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from oddsguard.operators import frames, wire_audits
from oddsguard.operators.checking import check_events
from oddsguard.operators.encoding import encode_dead_letters
from oddsguard.plans.ingestion import queries
from oddsguard.schemas import EVENT_FIELDS, STRING, columns
from oddsguard.sources.captures import Captures
from tests.builders import ABSENT, NOON, make_frames_df, make_json
from tests.comparison import assert_rows, collect_dicts, collect_rows

EPOCH_MILLIS = "1772884801250"
EXPECTED_TIMESTAMP = datetime(2026, 3, 7, 12, 0, 1, 250_000)


def message(event_type: str, **fields) -> str:
    return make_json(
        **{"event_type": event_type, "market": "m", "timestamp": EPOCH_MILLIS} | fields
    )


def compute_event_id(*parts: str) -> str:
    return sha1("|".join(parts).encode()).hexdigest()[:16]


def normalized(spark, payloads, *column_names: str) -> list[tuple]:
    return collect_rows(
        frames.normalize_frames(make_frames_df(spark, payloads)),
        "frame_id",
        *column_names,
    )


def test_normalizes_trade_message_to_one_canonical_event(spark):
    payload = message(
        "last_trade_price",
        asset_id="a",
        outcome="Up",
        price="0.41",
        size="12",
        side="SELL",
    )
    assert normalized(spark, [payload], *EVENT_FIELDS) == [
        (
            0,
            "venue",
            "trade",
            compute_event_id("a", EPOCH_MILLIS, "0.41", "12"),
            EXPECTED_TIMESTAMP,
            "m",
            "a",
            "Up",
            0.41,
            12.0,
            "sell",
        )
    ]


def test_event_id_hashes_raw_numeric_literals(spark):
    payload = '{"event_type": "last_trade_price", "timestamp": 1772884801250, "price": 0.50, "size": 1E2}'
    assert normalized(spark, [payload], "event_id", "event_ts", "price", "size") == [
        (
            0,
            compute_event_id("None", EPOCH_MILLIS, "0.50", "1E2"),
            EXPECTED_TIMESTAMP,
            0.5,
            100.0,
        )
    ]


def test_timestamp_defaults_to_arrival_time_if_missing_and_null_if_unparseable(spark):
    timestamps = [
        ABSENT,
        None,
        "",
        "2026-03-07T13:00:01.25+01:00",
        "soon",
        "2026-03-07",
        EPOCH_MILLIS + "000000",
        EPOCH_MILLIS + ".5",
    ]
    actual = normalized(
        spark, [message("book", timestamp=ts) for ts in timestamps], "event_ts"
    )
    assert [event_ts for _, event_ts in actual] == [
        NOON,
        NOON,
        NOON,
        EXPECTED_TIMESTAMP,
        None,
        None,
        None,
        None,
    ]


def test_market_id_falls_back_to_condition_id_only_when_null_or_empty(spark):
    payloads = [
        message("book", market=market, condition_id="alias")
        for market in (ABSENT, None, "", " ")
    ]
    assert [market for _, market in normalized(spark, payloads, "market_id")] == [
        "alias",
        "alias",
        "alias",
        " ",
    ]


def test_falls_back_to_changes_only_when_price_changes_is_absent(spark):
    changes = [
        {"asset_id": "a", "price": "0.3", "size": "1"},
        "junk",
        {"asset_id": "a", "price": "0.3", "size": "2"},
    ]
    payloads = [
        message("price_change", price_changes=value, changes=changes)
        for value in (ABSENT, None, [], "x")
    ]
    shared_id = compute_event_id("a", EPOCH_MILLIS, "0.3")
    assert normalized(spark, payloads, "change_pos", "event_id", "size") == [
        (0, 0, shared_id, 1.0),
        (0, 1, compute_event_id("None", EPOCH_MILLIS, "None"), None),
        (0, 2, shared_id, 2.0),
    ]


def test_book_price_uses_first_bid_even_if_not_best_bid(spark):
    ascending_bids = [{"price": "0.3"}, {"price": "0.4"}]
    payloads = [
        message("book", bids=ascending_bids, asks=[{"price": "0.35"}]),
        message("book", bids=[], buys=ascending_bids[::-1]),
        message(
            "book", bids=[{"price": "n/a"}, *ascending_bids], sells=[{"price": 0.4}]
        ),
        message("book"),
    ]
    assert normalized(spark, payloads, "price") == [
        (0, 0.3),
        (1, 0.4),
        (2, None),
        (3, None),
    ]
    audit_df = wire_audits.audit_top_of_book(make_frames_df(spark, payloads))
    assert collect_rows(
        audit_df, "frame_id", "n_bids", "n_asks", "first_is_best", "is_crossed"
    ) == [
        (0, 2, 1, False, True),
        (1, 2, 0, True, None),
        (2, 2, 1, None, False),
        (3, 0, 0, None, None),
    ]


def test_dead_letters_include_reject_reason(spark):
    mixed_frame = (
        f'[{message("book")}, {{"event_type": "ping", "n": 0.50}}, null, "x", [1]]'
    )
    payloads = [
        None,
        "",
        "PONG",
        message("book") + "}",
        "[]",
        mixed_frame,
        message("price_change", price_changes=[]),
    ]
    dead_letters_df = frames.extract_dead_letters(
        frames.decode(make_frames_df(spark, payloads))
    )
    assert collect_rows(
        dead_letters_df, "frame_id", "message_pos", "raw", "reject_reason"
    ) == [
        *((frame_id, 0, payloads[frame_id], "non-json frame") for frame_id in range(4)),
        (5, 1, '{"event_type":"ping","n":0.50}', "unknown event_type=ping"),
        (5, 2, "null", "unknown event_type=None"),
        (5, 3, '"x"', "unknown event_type=None"),
        (5, 4, "[1]", "unknown event_type=None"),
        (6, 0, payloads[6], "unknown event_type=price_change"),
    ]
    for record in collect_dicts(encode_dead_letters(dead_letters_df)):
        assert json.loads(record["payload"]) == {
            "raw": record["raw"],
            "reject_reason": record["reject_reason"],
        }


def test_supports_custom_message_type(spark):
    midpoint_type = frames.MessageType(
        name="midpoint",
        event_type="quote",
        fields=columns(token=STRING, mid=STRING),
        ticks=lambda fields: frames.single_tick_array(
            asset_id=fields["token"], price=fields["mid"]
        ),
        id_parts=lambda tick: [tick["price"]],
    )
    frames_df = make_frames_df(spark, [message("midpoint", token="a", mid="0.7")])
    events_df = frames.normalize_frames(
        frames_df, "other", (*frames.MESSAGE_TYPES, midpoint_type)
    )
    assert collect_rows(events_df, "source", "event_type", "asset_id", "price") == [
        ("other", "quote", "a", 0.7)
    ]


def test_field_profile_counts_duplicate_key_once_using_last_value(spark):
    profile_df = wire_audits.profile_message_fields(
        make_frames_df(spark, ['{"a": 1, "a": "x"}', "{}", "5"])
    )
    assert collect_rows(profile_df.drop("first_seen", "last_seen")) == [
        ("None", "a", "string", 1, 0.5)
    ]


@pytest.mark.parametrize("captures", ["sample_dir", "odd_dir"])
def test_every_message_produces_events_or_one_dead_letter(spark, request, captures):
    data_dir = request.getfixturevalue(captures)
    messages, malformed_frames = {}, {}
    for frame_id, payload in collect_rows(
        Captures(spark, data_dir).frames(), "frame_id", "frame"
    ):
        try:
            parsed = json.loads(payload or "")
        except ValueError:
            malformed_frames[frame_id, 0] = payload
        else:
            messages |= {
                (frame_id, pos): msg
                for pos, msg in enumerate(
                    parsed if isinstance(parsed, list) else [parsed]
                )
            }

    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        type(None): "null",
    }
    split_rows = collect_rows(queries.split_frames(spark, data_dir))
    actual = {
        (frame_id, pos): (json_type, event_type, json.loads(payload))
        for frame_id, pos, json_type, event_type, payload in split_rows
    }
    assert actual == {
        key: (
            json_types[type(msg)],
            msg.get("event_type") if isinstance(msg, dict) else None,
            msg,
        )
        for key, msg in messages.items()
    }

    dead_letters = collect_rows(queries.ingest_dead_letters(spark, data_dir))
    for frame_id, pos, raw, reason in dead_letters:
        assert (
            raw == malformed_frames[frame_id, pos]
            if reason == "non-json frame"
            else json.loads(raw) == messages[frame_id, pos]
        )
    keys_with_events = set(
        collect_rows(queries.normalize_feed(spark, data_dir), "frame_id", "message_pos")
    )
    assert Counter([*keys_with_events, *(row[:2] for row in dead_letters)]) == Counter(
        [*messages, *malformed_frames]
    )


def test_encoded_events_round_trip_through_validation(spark, odd_dir):
    records_df = queries.encode_events(spark, odd_dir)
    for key, payload in collect_rows(records_df, "record_key", "payload"):
        assert "\n" not in payload
        assert (
            tuple(json.loads(payload)) == EVENT_FIELDS
            and json.loads(payload)["asset_id"] == key
        )
    expected_df = (
        Captures(spark, odd_dir).events().replace([math.nan, math.inf], None, "size")
    )
    assert_rows(
        check_events(records_df.select("payload")).select(
            *EVENT_FIELDS, "reject_reason"
        ),
        expected_df.select(*EVENT_FIELDS, F.lit(None).cast("string")),
    )
