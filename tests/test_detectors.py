"""Example-based tests for minute bars and the three detectors. `test_definitions` covers them on full tables."""

import math

import pytest

from oddsguard.functions.times import to_timestamp_column
from oddsguard.operators import (
    arrivals,
    calibration,
    coherence,
    freshness,
    reconciliation,
    swings,
    trades,
    volume,
)
from oddsguard.operators.bars import minute_bars
from oddsguard.operators.windows import (
    WindowConfig,
    simulate_stream_flags,
    sliding_window_stats,
)
from oddsguard.schemas import RESOLUTION_SCHEMA
from tests.builders import at, event, make_events_df, make_scores_df, table, trade
from tests.comparison import assert_rows, collect_rows


def build_minute_bars(spark, rows):
    return minute_bars(make_events_df(spark, rows))


def make_trades_per_minute(sizes, **fields):
    return [trade(60 * minute, size, **fields) for minute, size in enumerate(sizes)]


def test_bar_last_price_breaks_timestamp_ties_by_smallest_id_then_lowest_price(spark):
    rows = [event(1, 0.1, event_id="aaaaaa"), event(2, 0.2, event_id="cccccc")]
    rows += [event(2, price, event_id="bbbbbb") for price in (0.9, 0.7, 0.7)]
    assert_rows(build_minute_bars(spark, rows), [("m", "yes", at(0), 5, 0.8, 0.0, 0.7)])


def test_volume_is_null_only_if_every_event_is_a_trade_of_unknown_size(spark):
    rows = [
        trade(0, None),
        trade(1, math.nan),
        trade(60, math.inf),
        event(61, size=9.0),
    ]
    rows += [trade(120, 2.0), trade(121, None)]
    assert collect_rows(build_minute_bars(spark, rows), "minute", "volume") == [
        (at(0), None),
        (at(60), 0.0),
        (at(120), 2.0),
    ]


def test_coherence_compares_unrounded_doubles(spark):
    rows = [
        event(0, 0.53),
        event(0, 0.5, asset_id="no"),
        event(60, 0.52),
        event(60, 0.5, asset_id="no"),
        event(120),
    ]
    assert collect_rows(coherence.market_coherence(build_minute_bars(spark, rows))) == [
        ("m", at(0), 2, 1.03, 0.03, True),
        ("m", at(60), 2, 1.02, 0.02, False),
    ]


def test_sums_prices_in_asset_order_regardless_of_partitioning(spark):
    rows = [("m", "c", 0.3), ("m", "b", 0.2), ("m", "a", 0.1)]
    prices_df = table(spark, rows, "market_id string, asset_id string, price double")
    totals_df = coherence.sum_outcome_prices(
        prices_df.repartition(3), ["market_id"], "price"
    )
    assert totals_df.first().total == 0.1 + 0.2 + 0.3 != 0.3 + 0.2 + 0.1


def test_forward_fill_prevents_false_positive_for_outcome_without_ticks(spark):
    first_minute = [
        event(0, price, asset_id=asset)
        for asset, price in {"a": 0.25, "b": 0.25, "c": 0.5}.items()
    ]
    bars_df = build_minute_bars(
        spark,
        [*first_minute, event(600, 0.25, asset_id="a"), event(600, 0.25, asset_id="b")],
    )
    assert collect_rows(
        coherence.incoherent_series(coherence.market_coherence(bars_df))
    ) == [("m", at(600), -0.5, 0.5)]
    assert collect_rows(coherence.compute_forward_filled_coherence(bars_df)) == [
        ("m", at(0), 3, 3, 1.0, 0.0, False),
        ("m", at(600), 3, 2, 1.0, 0.0, False),
    ]


def test_forward_filled_total_at_tolerance_follows_floating_point_sum(spark):
    # Each minute sums to 1.25 in exact arithmetic, but floating-point summation order decides whether it is flagged.
    prices_by_minute = [
        (0.1, 0.2, 0.3, 0.65),
        (0.01, 0.34, 0.8, 0.1),
        (0.01, 0.05, 0.6, 0.59),
        (0.4, 0.4, 0.4, 0.05),
    ]
    rows = [
        event(60 * minute, price, asset_id=asset)
        for minute, prices in enumerate(prices_by_minute)
        for position, (asset, price) in enumerate(zip("abcd", prices, strict=True))
        if minute == 0 or price != prices_by_minute[minute - 1][position]
    ]
    expected = [a + b + c + d - 1 > 0.25 for a, b, c, d in prices_by_minute]
    result_df = coherence.compute_forward_filled_coherence(
        build_minute_bars(spark, rows), tolerance=0.25
    )
    assert [
        is_incoherent
        for _, is_incoherent in collect_rows(result_df, "minute", "is_incoherent")
    ] == expected
    assert set(expected) == {False, True}


def test_coherence_flags_require_two_prices_and_include_explanation(spark):
    markets = {
        "high": [0.6, 0.6],
        "low": [0.25, 0.25, 0.25],
        "fair": [0.62, 0.38],
        "lone": [0.62, None],
    }
    rows = [
        event(0, price, market_id=market, asset_id=str(i))
        for market, prices in markets.items()
        for i, price in enumerate(prices)
    ]
    assert collect_rows(
        coherence.build_coherence_flags(
            coherence.get_latest_ticks(make_events_df(spark, rows))
        )
    ) == [
        ("high", 2, "coherence", 0.2, "outcomes sum to 1.200 (off by +0.200)"),
        ("low", 3, "coherence", -0.25, "outcomes sum to 0.750 (off by -0.250)"),
    ]


def test_latest_volume_is_scored_against_earlier_minutes_only(spark):
    baseline = [100, 120, 90, 110, 105, 95]
    series = {
        "burst": [*baseline, 1000],
        "calm": [*baseline, 108],
        "young": [100, 1000],
        "flat": [0.1] * 6 + [1000],
    }
    rows = [
        row
        for asset, sizes in series.items()
        for row in make_trades_per_minute(sizes, asset_id=asset)
    ]
    events_df = make_events_df(spark, rows)
    assert collect_rows(
        volume.latest_volume_flags(volume.volume_buckets(events_df))
    ) == [
        (
            "burst",
            at(360),
            1000.0,
            "volume_zscore",
            90.94,
            "volume 1000 is 90.9σ above mean 103",
        )
    ]
    assert volume.volume_anomalies(minute_bars(events_df)).isEmpty()


def test_flags_z_score_of_exactly_three_and_ignores_overflow(spark):
    rows = make_trades_per_minute([0.1] * 9 + [0.7]) + make_trades_per_minute(
        [1, 2] * 5 + [1e308, 1e308], asset_id="huge"
    )
    assert collect_rows(
        volume.volume_anomalies(build_minute_bars(spark, rows)), "asset_id", "volume_z"
    ) == [("yes", 3.0)]


def test_sigma_clipping_detects_outliers_masked_by_larger_ones(spark):
    sizes = [1, 3] * 15 + [0, 50, 50, 5_000, 500_000]
    assert_rows(
        volume.sigma_clipped_baseline(
            build_minute_bars(spark, make_trades_per_minute(sizes))
        ),
        [("yes", 34, 4, 3, 2.0, 1.0)],
    )


def test_trailing_window_includes_start_and_compares_unrounded_doubles(spark):
    series = {
        "edge": [(0, 0.5), (60, 0.72)],
        "past": [(0, 0.5), (60.000001, 0.72)],
        "short": [(0, 0.2), (1, 0.35)],
    }
    events_df = make_events_df(
        spark,
        [
            event(*tick, asset_id=asset)
            for asset, ticks in series.items()
            for tick in ticks
        ],
    )
    expected_flag = ("edge", at(60), 2, "price_range", 0.22)
    assert collect_rows(swings.trailing_range_flags(events_df)) == [
        (*expected_flag, "price moved 0.220 in 60s")
    ]
    assert collect_rows(swings.rolling_range_flags(events_df)) == [expected_flag]


def test_explicit_now_sets_only_lower_bound_of_trailing_window(spark):
    events_df = make_events_df(spark, [event(0, 0.9), event(50, 0.5), event(500, 0.75)])
    flags_df = swings.trailing_range_flags(events_df, now=to_timestamp_column(at(100)))
    assert collect_rows(flags_df, "n_ticks", "score") == [(2, 0.25)]


def test_window_duration_and_slide_are_configurable(spark):
    stats_df = sliding_window_stats(
        make_events_df(spark, [event(25)]), WindowConfig(seconds=30, slide_seconds=10)
    )
    assert collect_rows(stats_df, "window_start", "window_end") == [
        (at(start), at(start + 30)) for start in (0, 10, 20)
    ]
    with pytest.raises(ValueError, match="multiple"):
        swings.swing_incidents(
            make_events_df(spark, []), windowing=WindowConfig(seconds=45)
        )


def test_merges_adjacent_swing_windows_into_one_incident(spark):
    ticks = [(10, 0.2), (40, 0.5), (70, 0.5), (100, 0.8), (160, 0.8), (190, 0.3)]
    assert collect_rows(
        swings.swing_incidents(make_events_df(spark, [event(*tick) for tick in ticks]))
    ) == [
        ("m", "yes", at(0), at(120), 2, 4, 0.2, 0.2, 0.8, 0.8),
        ("m", "yes", at(150), at(210), 1, 2, 0.8, 0.3, 0.8, 0.3),
    ]


def test_prevailing_quote_expires_after_sixty_seconds(spark):
    rows = [event(30, 0.25), event(80, 0.75, event_type="book")]
    rows += [trade(seconds, price=0.75) for seconds in (29, 30, 90, 90, 90.000001)]
    result_df = trades.off_quote_trades(make_events_df(spark, rows))
    assert collect_rows(result_df, "event_ts", "quote_ts", "price_gap") == [
        (at(seconds), at(30), 0.5) for seconds in (30, 90, 90)
    ]


def test_offsetting_trade_can_fall_in_next_minute_and_match_multiple_trades(spark):
    rows = [
        trade(49.9, 4.0),
        trade(50, 4.0),
        trade(55, 4.0),
        trade(55, 8.0),
        trade(60, 4.0, side="sell"),
    ]
    events_df = make_events_df(spark, rows)
    share_df = trades.wash_trade_share(
        events_df, minute_bars(events_df).filter("ticks > 1")
    )
    assert collect_rows(share_df) == [("m", "yes", at(0), 20.0, 4, 2, 8.0, 0.4)]


def test_classifies_every_stream_batch_mismatch_by_cause(spark):
    rows = [event(5, 0.5), event(20, 0.7)]
    rows += [event(650, 0.5), event(670, 0.7)]
    rows += [event(1205, 0.5), event(1220, 0.7, delay=600)]
    rows += [event(1805, 0.5), event(1820, 0.7)]
    events_df = make_events_df(spark, rows)
    reconciled_df = reconciliation.reconcile(
        simulate_stream_flags(events_df), minute_bars(events_df)
    )
    assert_rows(reconciliation.reconcile_events(events_df), reconciled_df)
    assert collect_rows(reconciliation.classify_disagreements(events_df)) == [
        ("yes", at(-60), "STREAM_ONLY", "next_minute", 0),
        ("yes", at(600), "STREAM_ONLY", "across_boundary", 0),
        ("yes", at(1200), "BATCH_ONLY", "late_data", 1),
        ("yes", at(1800), "BATCH_ONLY", "window_open", 0),
    ]
    assert collect_rows(reconciliation.agreement_rate(reconciled_df)) == [(0.2,)]


def test_final_price_uses_smallest_market_id_in_latest_minute(spark):
    rows = [
        event(0, 0.1, market_id="A"),
        event(61, 0.8, market_id="M"),
        event(119, 0.3, market_id="m"),
    ]
    events_df = make_events_df(spark, rows)
    resolutions_df = table(
        spark,
        [("listed", "yes", "Yes", 1), ("listed", "unseen", "No", 0)],
        RESOLUTION_SCHEMA,
    )
    for prices_df in (
        calibration.get_final_prices(minute_bars(events_df)),
        calibration.get_final_prices_from_events(events_df),
    ):
        assert collect_rows(
            calibration.calibration_scores(prices_df, resolutions_df)
        ) == [("listed", "yes", "Yes", 1, 0.8, 0.04)]


def test_mean_brier_score_rounds_half_up(spark):
    assert collect_rows(
        calibration.summarize_brier_scores(
            make_scores_df(spark, [("m", 0.0, 0), ("m", 0.03, 0)])
        )
    ) == [(0.0005, 2)]


def test_outage_requires_gap_strictly_above_threshold(spark):
    events_df = make_events_df(
        spark,
        [event(seconds) for seconds in (1, 301, 601.5, 200_000)]
        + [event(9000, source=None)],
    )
    outages_df = arrivals.feed_outages(events_df)
    assert collect_rows(outages_df, "gap_start", "gap_seconds") == [
        (at(301), 300.5),
        (at(601.5), 199_398.5),
    ]


def test_freshness_uses_whole_seconds_and_marks_stale_only_above_threshold(spark):
    events_df = make_events_df(
        spark,
        [
            event(-0.1, market_id="a"),
            event(0, market_id="b"),
            event(1802, market_id="c"),
        ],
    )
    report_df = freshness.freshness(
        events_df, "market_id", "event_ts", to_timestamp_column(at(1800.9))
    )
    assert collect_rows(report_df.drop("last_event_ts")) == [
        ("a", 1801, True),
        ("b", 1800, False),
        ("c", -2, False),
    ]
