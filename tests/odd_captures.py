"""Generate small captures full of edge cases. All data, including the malformed text, is synthetic.

Timestamps lie on a coarse grid, and ids, prices and sizes have low cardinality, so that ties, duplicates
and values exactly on a window boundary or threshold are common.
"""

import json
import math
import random
from datetime import UTC, timedelta
from pathlib import Path

from oddsguard.schemas import CAPTURE_SCHEMAS
from tests.builders import (
    ABSENT,
    at,
    event,
    make_listing,
    payload,
    record,
    write_capture,
)

SECONDS_PER_DAY = 86_400
ASSETS_BY_MARKET = {
    "m1": ["a", "b"],
    "M1": ["a"],
    "m2": ["c", "d", "é"],
    "m3": ["f", "🌿"],
    "m4": ["g", "h"],
    "\t": ["i"],
}


def make_edge_case_events(rng: random.Random, count: int = 2500) -> list[dict]:
    burst_starts = [
        -7 * SECONDS_PER_DAY,
        -SECONDS_PER_DAY,
        12 * 3600 - 600,
        17 * 3600 + 1200,
    ]
    rows = []
    for _ in range(count):
        market = rng.choice(["m1", "m1", *ASSETS_BY_MARKET])
        row = event(
            seconds=rng.choice(burst_starts)
            + 5 * rng.randrange(240)
            + rng.choice([0, 0, 0, 1e-6, 0.25]),
            price=rng.choice(
                [0.5] * 30
                + [0.47, 0.49, 0.53] * 5
                + [0.0, 0.2, 0.35, 0.65, 0.7205, 1.0]
            ),
            delay=rng.choice(
                [0] * 12 + [1, 60, 120, 150, 180, 900, SECONDS_PER_DAY, -2]
            ),
            source=rng.choice(["north", "north", "south", " ", None]),
            event_type=rng.choice(["trade", "trade", "quote", "quote", "book", None]),
            event_id=f"id-{rng.randrange(2000):04d}",
            market_id=market,
            asset_id=rng.choice(ASSETS_BY_MARKET[market]),
            outcome=rng.choice([None, "Yes", 'say "no"\n', "山風"]),
            size=rng.choice(
                [1.0, 2.0] * 40 + [0.0, None, None, math.nan, math.inf, 512.0]
            ),
            side=rng.choice(["buy", "sell", "buy", "sell", "BUY", "", None]),
        )
        rows += [row] * rng.choice([1] * 20 + [2, 3])
    rows.append(
        event(-SECONDS_PER_DAY, event_type="trade", market_id="m5", asset_id="unsized")
    )
    # The event time is far in the future, but the arrival time is in the same range as the other events.
    rows.append(
        event(
            400 * SECONDS_PER_DAY,
            delay=-401 * SECONDS_PER_DAY + 300,
            market_id="m6",
            asset_id="early",
        )
    )
    return rows


def _make_edge_case_standby_events(rng: random.Random) -> list[dict]:
    """Generate events from feeds with forward clock skew, some exactly at the two-minute tolerance."""
    clock_skew_seconds = [0] * 20 + [120, 120.000001, 180, 210, 600]
    rows = make_edge_case_events(rng, 300)
    return [
        row
        | {
            "event_ts": row["received_at"]
            + timedelta(seconds=rng.choice(clock_skew_seconds))
        }
        for row in rows
    ]


def _make_edge_case_records(rng: random.Random, events: list[dict]) -> list[dict]:
    faults = [
        {"event_id": "short"},
        {"event_id": 1234567},
        {"event_type": " TRADE"},
        {"event_type": ["trade"]},
        {"event_ts": "2026-02-30T00:00:00Z"},
        {"event_ts": 1772884800},
        {"event_ts": "2026-03-08 02:30:00"},
        {"event_ts": "2026-03-08T04:00:00+05:45"},
        {"market_id": "  "},
        {"asset_id": ABSENT},
        {"price": "0.5"},
        {"price": 1.5, "size": -1},
        {"price": "0.5", "size": "-1"},
        {"size": -0.5},
        {"size": True},
        {"Price": 1},
    ]
    rows = []
    for index, row in enumerate(events):
        size = (
            row["size"]
            if row["size"] is not None and math.isfinite(row["size"])
            else None
        )
        text = payload(
            row, **{"size": size} | (rng.choice(faults) if rng.random() < 0.1 else {})
        )
        if rng.random() < 0.02:
            text = rng.choice([None, "", "[]", "7", text[:-9], text + "}"])
        rows.append(
            record(index, text, row["received_at"]) | {"record_key": row["asset_id"]}
        )
    return rows


def _make_edge_case_message(rng: random.Random, row: dict) -> object:
    epoch_millis = round(row["event_ts"].replace(tzinfo=UTC).timestamp() * 1000)
    edge_case_timestamps = [
        epoch_millis,
        "",
        None,
        "soon",
        "2026-03-08T02:30:00",
        "2026-03-08",
    ]
    envelope = {
        rng.choice(["market", "condition_id"]): row["market_id"],
        "timestamp": rng.choice([str(epoch_millis)] * 9 + edge_case_timestamps),
    }
    tick = {
        "asset_id": row["asset_id"],
        "price": rng.choice(
            [str(row["price"])] * 9 + [row["price"], " 5e-1 ", "NaN", "0,5"]
        ),
        "size": rng.choice(["2", "0", "-1", 3, None]),
        "side": row["side"],
    }
    prices = rng.choices(
        ["0.4", "0.45", "0.5", "0.50", "0.6", "n/a"], k=rng.randrange(5)
    )
    levels = [
        {"price": price, "size": rng.choice(["1", "2.5", 4, "0", "-1", None])}
        for price in prices
    ]
    return rng.choice(
        [
            {"event_type": "last_trade_price", **envelope, **tick},
            {
                "event_type": "price_change",
                **envelope,
                rng.choice(["price_changes", "changes"]): [tick, tick],
            },
            {
                "event_type": "price_change",
                **envelope,
                "price_changes": rng.choice([[], None]),
                "changes": [tick],
            },
            {
                "event_type": "book",
                **envelope,
                "asset_id": row["asset_id"],
                "bids": levels,
                "asks": levels[::-1],
            },
            {
                "event_type": "book",
                **envelope,
                "asset_id": row["asset_id"],
                "bids": [],
                "buys": levels,
            },
            rng.choice([{"event_type": "heartbeat"}, {}, 7, None, "text", []]),
        ]
    )


def _make_edge_case_frames(rng: random.Random, events: list[dict]) -> list[tuple]:
    frames = []
    for index, row in enumerate(events):
        messages = [
            _make_edge_case_message(rng, row) for _ in range(rng.randrange(1, 4))
        ]
        text = json.dumps(messages if len(messages) > 1 else messages[0])
        frames.append(
            (
                index,
                row["received_at"],
                rng.choice([text] * 20 + [None, "PONG", text[:-1]]),
            )
        )
    return frames


def _make_edge_case_listings() -> list[dict]:
    return [
        make_listing(
            1,
            -2 * SECONDS_PER_DAY,
            closed=False,
            conditionId="m1",
            clobTokenIds=["a", "b"],
        ),
        make_listing(
            2,
            0,
            conditionId="m1",
            clobTokenIds='["a", "b"]',
            outcomePrices='["0", "1"]',
        ),
        make_listing(
            3,
            SECONDS_PER_DAY,
            conditionId="m1",
            clobTokenIds=["a", "b"],
            outcomePrices=[0.99, "NaN"],
            outcomes=["Yes"],
        ),
        make_listing(
            4,
            SECONDS_PER_DAY / 2,
            conditionId="",
            condition_id="m2",
            clobTokenIds=[],
            clob_token_ids=["c", None, "é", "c"],
        ),
        make_listing(
            5,
            12 * 3600,
            conditionId=None,
            clobTokenIds=["f", "🌿", "never-traded"],
            outcomePrices="junk",
        ),
        make_listing(6, 0, closed=False, conditionId="m4", clobTokenIds=["g", "h"]),
        make_listing(7, 0, closed=None, conditionId="m4", clobTokenIds=["h"]),
        make_listing(8, 0, clobTokenIds='["cut'),
        make_listing(9) | {"payload": None},
    ]


def write_edge_case_captures(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    events = make_edge_case_events(rng)
    upload_times = [0, 0, 1800.9, 3601, 5402, 9000, 3 * SECONDS_PER_DAY]
    tables = {
        "market_events": events,
        "event_topic": _make_edge_case_records(
            rng, events[:300] + make_edge_case_events(rng, 1200)
        ),
        "venue_frames": _make_edge_case_frames(rng, events[:600]),
        "standby_events": _make_edge_case_standby_events(rng),
        "market_listings": _make_edge_case_listings(),
        "mart_uploads": [
            (index, f"mart-{seconds > SECONDS_PER_DAY}", at(seconds), 10)
            for index, seconds in enumerate(upload_times)
        ],
    }
    for name, rows in tables.items():
        write_capture(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_empty_captures(output_dir: Path) -> str:
    for name in CAPTURE_SCHEMAS:
        write_capture(output_dir / f"{name}.parquet", name, [])
    return str(output_dir)
