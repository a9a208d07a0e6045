"""Tests for reports against hand-computed results, including ties and boundary values."""

from datetime import date

import pytest

from oddsguard.operators import (
    arrivals,
    calibration,
    coherence,
    listings,
    reports,
    scorecards,
)
from oddsguard.operators.bars import minute_bars
from oddsguard.schemas import MART_SCHEMAS, RESOLUTION_SCHEMA, SWING_FLAG_SCHEMA
from tests.builders import (
    at,
    event,
    make_events_df,
    make_listing,
    make_listings_df,
    make_scores_df,
    table,
    trade,
)
from tests.comparison import assert_rows, collect_rows

HOUR = 3600


@pytest.fixture
def eventful(spark):
    """Return events that trigger all three rules in minute 9 of market m.

    The volume rule triggers at a z-score of exactly 3. Markets n and o trigger fewer rules.
    """
    rows = [trade(60 * minute, 1.0) for minute in range(9)]
    rows += [
        trade(540, 7.0, price=0.5),
        trade(541, 7.0, price=0.75),
        event(541, 0.5, asset_id="no", delay=120),
    ]
    rows += [
        event(0, 0.25, market_id="n", asset_id="a"),
        event(1, 0.5, market_id="n", asset_id="a", delay=121),
    ]
    rows += [event(2, 0.53125, market_id="n", asset_id="b")]
    rows += [
        event(0, 0.2, market_id="o", asset_id="c"),
        event(1, 0.35, market_id="o", asset_id="c"),
    ]
    return make_events_df(spark, rows)


def test_multi_rule_alert_requires_at_least_two_rules(eventful):
    assert collect_rows(scorecards.multi_rule_alerts(minute_bars(eventful))) == [
        ("m", at(540), 3, 1, 1, True, 0.25, 0.25),
        ("n", at(0), 2, 1, 0, True, 0.25, 0.0313),
    ]


def test_threshold_sweep_is_inclusive_for_swing_and_zscore_but_exclusive_for_coherence(
    eventful,
):
    thresholds = {
        "price_range": (0.1, 0.15, 0.25, 0.3),
        "coherence": (0.03, 0.03125),
        "volume_zscore": (3, 3.001),
    }
    assert collect_rows(
        scorecards.threshold_sweep(minute_bars(eventful), thresholds)
    ) == [
        ("coherence", 0.03125, 1, 1),
        ("coherence", 0.03, 2, 2),
        ("price_range", 0.3, 0, 0),
        ("price_range", 0.15, 2, 2),
        ("price_range", 0.25, 2, 2),
        ("price_range", 0.1, 3, 3),
        ("volume_zscore", 3.001, 0, 0),
        ("volume_zscore", 3.0, 1, 1),
    ]


def test_scorecard_defaults_counts_to_zero_and_counts_delays_over_two_minutes_as_late(
    spark, eventful
):
    resolutions_df = table(
        spark, [("m", "yes", "Yes", 1), ("m", "no", "No", 0)], RESOLUTION_SCHEMA
    )
    assert collect_rows(scorecards.trust_scorecard(eventful, resolutions_df)) == [
        ("m", 12, 0, 11, 1, 1, 1, 1, (0.0625 + 0.25) / 2),
        ("n", 3, 1, 2, 1, 0, 1, 1, None),
        ("o", 2, 0, 1, 0, 0, 0, 0, None),
    ]


def test_incoherence_episode_ends_at_coherent_or_missing_minute(spark):
    deviations = {0: 0.1, 1: -0.2, 2: 0.0, 3: 0.1, 5: 0.1, 6: 0.3, 7: 0.1}
    rows = [
        ("m", at(60 * minute), 2, 1 + deviation, deviation, deviation != 0)
        for minute, deviation in deviations.items()
    ]
    coherence_df = table(
        spark,
        [*rows, ("n", at(240), 2, 1.1, 0.1, True)],
        MART_SCHEMAS["market_coherence"],
    )
    assert collect_rows(coherence.incoherence_episodes(coherence_df)) == [
        ("m", at(0), at(60), 2, -0.2, 0.1),
        ("m", at(300), at(420), 3, 0.1, 0.3),
    ]


def test_duplicate_ids_are_classified_by_comparing_all_ten_fields(spark):
    rows = [
        event(event_id="replay"),
        event(event_id="replay", delay=9),
        event(event_id="single"),
    ]
    rows += [event(event_id="collide", side=None), event(event_id="collide", side="")]
    rows += [event(event_id="mixed!", size=size) for size in (None, None, 0.0)]
    assert collect_rows(arrivals.find_duplicate_ids(make_events_df(spark, rows))) == [
        ("collide", 2, 2, "collision", at(0), at(0)),
        ("mixed!", 3, 2, "mixed", at(0), at(0)),
        ("replay", 2, 1, "replay", at(0), at(9)),
    ]


def test_window_ending_at_watermark_from_previous_triggers_counts_as_missed(spark):
    same_trigger_events = [event(300), event(0, delay=359)]
    next_trigger_events = [
        event(seconds, delay=360 - seconds) for seconds in (149, 150, 179, 180)
    ]
    losses_df = arrivals.estimate_watermark_losses(
        make_events_df(spark, same_trigger_events + next_trigger_events),
        delays=(0, 120, 121),
    )
    assert collect_rows(losses_df) == [(0, 6, 0, 4), (120, 6, 2, 1), (121, 6, 1, 0)]


def test_counts_only_watermark_losses_caused_by_future_dated_events(spark):
    future_dated_events = [
        event(120, delay=-120, source="fast"),
        event(600, delay=-570, source="fast"),
    ]
    subsequent_events = [
        event(seconds, delay=450 - seconds, source=None)
        for seconds in (-31, -30, 449, 450)
    ]
    assert collect_rows(
        arrivals.estimate_future_dated_losses(
            make_events_df(spark, future_dated_events + subsequent_events)
        )
    ) == [
        ("fast", date(2026, 3, 7), 2, 1, 570.0, 0),
        ("unknown", date(2026, 3, 7), 4, 0, None, 2),
    ]


def test_calibration_curve_assigns_boundary_price_to_upper_bin(spark):
    scores_df = make_scores_df(
        spark,
        [("m", 0.0, 0), ("m", 0.4999, 0), ("m", 0.5, 1), ("m", 0.9, 0), ("m", 1.0, 1)],
    )
    lower_bins = [(0, 1, 0, 0.0, 0.0, 0.0), (4, 1, 0, 0.4999, 0.0, 0.2499)]
    upper_bins = [(5, 1, 1, 0.5, 1.0, 0.25), (9, 2, 1, 0.95, 0.5, 0.405)]
    assert_rows(calibration.calibration_curve(scores_df), lower_bins + upper_bins)


def test_calibration_horizon_uses_latest_tick_at_or_before_cutoff(spark):
    rows = [
        event(-HOUR, 0.25, event_id="aaaaaa"),
        event(-HOUR, 0.1, event_id="bbbbbb"),
        event(1 - HOUR, 0.5),
    ]
    closings_df = table(
        spark, [("yes", at(0), 1)], "asset_id string, closed_at timestamp, won long"
    )
    scores_df = calibration.calibration_by_horizon(
        make_events_df(spark, [*rows, event(1e-6, 1.0)]), closings_df, (0, 1, 6)
    )
    assert collect_rows(scores_df) == [(0, 1, 0.25), (1, 1, 0.5625), (6, 0, None)]


def test_token_coverage_classifies_listed_only_events_only_and_both(spark):
    listings_df = make_listings_df(
        spark,
        [
            make_listing(1),
            make_listing(2),
            make_listing(3, closed=None, clobTokenIds=["open"]),
        ],
    )
    events_df = make_events_df(
        spark, [event(5), event(5), event(9, asset_id="YES"), event(1, asset_id="open")]
    )
    assert collect_rows(listings.token_coverage(events_df, listings_df)) == [
        ("YES", "events_only", False, 1, at(9)),
        ("no", "listed_only", True, 0, None),
        ("open", "both", False, 1, at(1)),
        ("yes", "both", True, 2, at(5)),
    ]


def test_dead_letter_reasons_break_count_ties_by_name(spark):
    dlq_df = table(
        spark, [("z",), ("b",), ("b",), ("a",), ("Z",)], "reject_reason string"
    )
    assert collect_rows(reports.dead_letter_reasons(dlq_df)) == [
        ("Z", 1, 2),
        ("a", 1, 3),
        ("b", 2, 1),
        ("z", 1, 4),
    ]


def test_top_n_reports_break_ties_by_id(spark):
    windows = [
        ("b", "m", 30),
        ("a", "n", 30),
        ("a", "m", 30),
        ("z", "m", 60),
        ("a", "a", 0),
    ]
    flags_df = table(
        spark,
        [{"asset_id": a, "market_id": m, "window_start": at(s)} for a, m, s in windows],
        SWING_FLAG_SCHEMA,
    )
    recent_flags_df = reports.recent_flags(flags_df, n=3)
    assert collect_rows(recent_flags_df, "place", "asset_id", "market_id") == [
        (1, "z", "m"),
        (2, "a", "m"),
        (3, "a", "n"),
    ]

    minutes = [("newest", 120, False), ("c", 60, True), ("b", 0, True), ("a", 0, True)]
    coherence_df = table(
        spark,
        [(m, at(s), 2, 1.1, 0.1, is_incoherent) for m, s, is_incoherent in minutes],
        MART_SCHEMAS["market_coherence"],
    )
    assert collect_rows(
        reports.recent_incoherent(coherence_df, n=2), "place", "market_id"
    ) == [(1, "c"), (2, "a")]

    worst_calibrated_df = reports.worst_calibrated(
        make_scores_df(spark, [("m", 0.25, 1), ("m", 0.75, 0), ("m", 1.0, 0)]), n=2
    )
    assert collect_rows(worst_calibrated_df, "place", "asset_id") == [
        (1, "token-2"),
        (2, "token-0"),
    ]
