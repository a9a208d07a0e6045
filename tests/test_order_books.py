from oddsguard.operators.order_books import extract_book_updates, build_minute_books
from tests.builders import at, make_frames_df, make_json
from tests.comparison import collect_rows


def make_book_snapshot(seconds, asset="a", **levels_by_side):
    entries_by_side = {
        side: [{"price": price, "size": size} for price, size in levels]
        for side, levels in levels_by_side.items()
    }
    return make_json(
        event_type="book",
        asset_id=asset,
        timestamp=at(seconds).isoformat(),
        **entries_by_side
    )


def changes(seconds, *levels):
    entries = [
        {"asset_id": "a", "side": side, "price": price, "size": size}
        for side, price, size in levels
    ]
    return make_json(
        event_type="price_change",
        timestamp=at(seconds).isoformat(),
        price_changes=entries,
    )


def collect_minute_books(spark, *frames):
    return [
        row[1:]
        for row in collect_rows(
            build_minute_books(extract_book_updates(make_frames_df(spark, frames)))
        )
    ]


def test_price_levels_persist_until_updated_or_reset_by_snapshot(spark):
    assert collect_minute_books(
        spark,
        make_book_snapshot(
            0, bids=[("0.25", "1"), ("0.5", "2")], sells=[("0.75", "4")]
        ),
        changes(600, ("BUY", "0.50", "0"), ("sell", "0.125", "8")),
        changes(700, ("buy", "0.25", "16")),
        changes(900, ("buy", "0.875", "32")),
        make_book_snapshot(901, asks=[("1", "64")]),
        changes(902, ("sell", "0.75", "128")),
        make_book_snapshot(1000),
    ) == [
        (at(0), 0.5, 0.75, 3.0, 4.0),
        (at(600), 0.25, 0.125, 1.0, 12.0),
        (at(660), 0.25, 0.125, 16.0, 12.0),
        (at(900), None, 0.75, 0.0, 192.0),
        (at(960), None, None, 0.0, 0.0),
    ]


def test_updates_with_same_timestamp_apply_in_frame_then_array_order(spark):
    before_snapshot = changes(0, ("buy", "0.75", "9"))
    after_snapshot = changes(0, ("buy", "0.25", "1"), ("buy", "0.25", "2"))
    assert collect_minute_books(
        spark,
        before_snapshot,
        make_book_snapshot(0, bids=[("0.5", "8"), ("0.5", "4")]),
        after_snapshot,
    ) == [(at(0), 0.5, None, 6.0, 0.0)]


def test_ignores_invalid_updates_and_updates_before_first_snapshot(spark):
    assert collect_minute_books(
        spark,
        changes(-60, ("buy", "0.5", "1")),
        make_book_snapshot(
            0, bids=[("n/a", "1"), ("0.75", "-1"), ("0.625", None), ("0.25", 2)]
        ),
        changes(
            60,
            ("buy", "0.25", "-1"),
            ("cross", "0.5", "1"),
            (None, "0.5", "1"),
            ("buy", "NaN", "1"),
        ),
        make_book_snapshot(120, asset=""),
    ) == [(at(0), 0.25, None, 2.0, 0.0)]
