import math
import random
from collections import defaultdict

import pytest

from oddsguard.operators.bars import minute_bars
from oddsguard.operators.relational import kth_largest
from oddsguard.operators.tuning import simulate_detection_rates, equal_rate_thresholds
from oddsguard.plans.definitions import build_standalone_sql
from oddsguard.plans.learning import queries
from tests.builders import event, make_events_df, table, trade
from tests.comparison import assert_rows, collect_rows, sql_rows


def test_kth_largest_counts_ties_and_distinguishes_adjacent_doubles(spark):
    rng = random.Random(1)
    values = [
        rng.choice([0.25, math.nextafter(0.25, 1), 1e-8, 1e300, rng.random()])
        for _ in range(60)
    ]
    values_df = table(
        spark,
        [(k, value) for k in range(1, 63) for value in values],
        "key int, value double",
    )
    ranks_df = table(spark, [(k, k) for k in range(1, 63)], "key int, k long")
    descending = sorted(values, reverse=True)
    assert collect_rows(kth_largest(values_df, ranks_df, ["key"])) == [
        (k, descending[:k][-1]) for k in range(1, 63)
    ]


def test_target_alert_count_is_not_rounded_up_by_floating_point_error(spark):
    rows = [
        event(60 * minute + tick, tick * minute / 128)
        for minute in range(100)
        for tick in (0, 1)
    ]
    bars_df = minute_bars(make_events_df(spark, [*rows, event(asset_id="flat")]))
    peer_groups_df = table(
        spark, [("yes", 0), ("flat", 1)], "asset_id string, peer_group int"
    )
    assert collect_rows(
        equal_rate_thresholds(bars_df, peer_groups_df, alert_rate=0.07)
    ) == [
        ("flat", 1, 1, None, None, 0, 0),
        ("yes", 0, 100, 93 / 128, None, 7, 0),
    ]


@pytest.mark.parametrize("captures", ["sample_dir", "odd_dir", "empty_dir"])
def test_peer_group_thresholds_match_sort_based_reference(spark, request, captures):
    capture_dir = request.getfixturevalue(captures)
    group_by_asset = dict(
        collect_rows(
            queries.learn_asset_peer_groups(spark, capture_dir),
            "asset_id",
            "peer_group",
        )
    )
    scores_by_asset = defaultdict(list)
    scores_by_group = defaultdict(list)
    for asset, *scores in sql_rows(
        f"SELECT asset_id, price_range, z FROM ({build_standalone_sql('scored_bars')})",
        capture_dir,
    ):
        scores_by_asset[asset].append(scores)
        scores_by_group[group_by_asset[asset]].append(scores)

    def compute_threshold(scores):
        candidates = sorted(
            (score for score in scores if (score or 0) > 1e-9), reverse=True
        )
        return candidates[: -(-len(scores) // 100)][-1] if candidates else None

    def count_alerts(scores, threshold):
        return sum(
            threshold is not None and score is not None and score >= threshold - 1e-9
            for score in scores
        )

    def build_expected_row(asset, bars):
        thresholds = thresholds_by_group[group_by_asset[asset]]
        return (
            asset,
            group_by_asset[asset],
            len(bars),
            *thresholds,
            *map(count_alerts, zip(*bars, strict=True), thresholds),
        )

    thresholds_by_group = {
        group: list(map(compute_threshold, zip(*bars, strict=True)))
        for group, bars in scores_by_group.items()
    }
    assert_rows(
        queries.peer_group_thresholds(spark, capture_dir),
        [build_expected_row(*entry) for entry in scores_by_asset.items()],
    )


def compute_recall(spark, rows, scenario):
    rates_df = simulate_detection_rates(make_events_df(spark, rows)).filter(
        f"scenario = '{scenario}'"
    )
    return collect_rows(rates_df, "n_trials", "n_caught", "recall")[0]


def test_price_spike_is_undetected_when_price_is_already_near_one(spark):
    rows = [
        event(0, 0.5),
        event(60, 0.9),
        event(120, 0.8),
        event(121, 0.9),
        event(180, 0.1),
        event(181, 0.9),
    ]
    assert compute_recall(spark, rows, "price_spike") == (3, 2, 2 / 3)


@pytest.mark.parametrize(
    ("sizes", "n_caught"),
    [
        ([1.0] * 9, 0),
        ([1.0] * 10, 10),
        ([1.0] * 9 + [None], 1),
        ([4800.0] * 12 + [0.0], 0),
        ([1e6, 2e6] * 10, 0),
    ],
)
def test_volume_burst_is_undetected_with_short_or_high_variance_history(
    spark, sizes, n_caught
):
    rows = [trade(60 * minute, size) for minute, size in enumerate(sizes)]
    assert compute_recall(spark, rows, "volume_burst")[:2] == (len(sizes), n_caught)


def test_incoherence_is_undetected_when_only_one_outcome_has_ticks(spark):
    rows = [
        event(0),
        event(0, asset_id="no"),
        event(60),
        event(120, 0.9),
        event(120, asset_id="no"),
    ]
    assert compute_recall(spark, rows, "incoherence") == (3, 2, 2 / 3)
    assert compute_recall(spark, rows[3:], "incoherence") == (0, 0, None)
