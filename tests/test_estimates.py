"""Compare sketch and bootstrap estimates with exact results."""

import bisect
import itertools
import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddsguard.jobs.incremental import SummaryStore
from oddsguard.jobs.upkeep import prune_lake
from oddsguard.operators import sketches
from oddsguard.operators.bootstrap import bootstrap_brier_interval
from oddsguard.plans.monitoring import queries
from oddsguard.sources.captures import Captures
from tests.builders import event, make_events_df, make_scores_df
from tests.comparison import collect_dicts, collect_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(
    values: list[float], estimates: dict[float, float], rank_error: float
) -> None:
    values = sorted(values)
    for quantile, estimate in estimates.items():
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        tolerance = rank_error * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_lag_quantiles_are_within_rank_error(spark, folder):
    lags = defaultdict(list)
    for source, event_ts, received_at in collect_rows(
        Captures(spark, folder).events(), "source", "event_ts", "received_at"
    ):
        lags["unknown" if source is None else source, received_at.date()].append(
            (received_at - event_ts).total_seconds()
        )
    actual = collect_rows(queries.approx_lag_quantiles(spark, folder))
    assert {row[:2] for row in actual} == set(lags)
    for source, day, n_events, n_late, p50, p95, p99, max_lag in actual:
        group_lags = lags[source, day]
        assert (n_events, n_late, max_lag) == (
            len(group_lags),
            sum(lag > 120 for lag in group_lags),
            max(group_lags),
        )
        assert_quantiles(group_lags, {0.5: p50, 0.95: p95, 0.99: p99}, rank_error=0.002)


def test_trade_size_quantiles_are_within_rank_error(spark, folder):
    sizes = defaultdict(list)
    for market, size in collect_rows(
        Captures(spark, folder).events().filter("event_type = 'trade'"),
        "market_id",
        "size",
    ):
        if size is not None and math.isfinite(size):
            sizes[market].append(size)
    actual = collect_rows(queries.approx_trade_size_quantiles(spark, folder))
    assert [row[0] for row in actual] == sorted(sizes)
    for market, n_trades, p50, p90, p99, max_size in actual:
        assert (n_trades, max_size) == (len(sizes[market]), max(sizes[market]))
        assert_quantiles(
            sizes[market], {0.5: p50, 0.9: p90, 0.99: p99}, rank_error=0.005
        )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    ids_by_period = defaultdict(list)
    for event_ts, *ids in collect_rows(
        Captures(spark, folder).events(),
        "event_ts",
        "event_id",
        "asset_id",
        "market_id",
    ):
        ids_by_period[event_ts.date().isoformat()].append(ids)
        ids_by_period["all"].append(ids)
    actual = collect_rows(queries.approx_daily_distincts(spark, folder))
    assert [row[0] for row in actual] == sorted(ids_by_period)
    for period, n_events, *estimates in actual:
        assert n_events == len(ids_by_period[period])
        exact_counts = [
            len(set(column)) for column in zip(*ids_by_period[period], strict=True)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_daily_summary_merge_is_idempotent_per_load(spark, tmp_path):
    store = SummaryStore(spark, str(tmp_path))
    assert collect_rows(store.distinct_counts()) == [("all", 0, 0, 0, 0)]
    store.merge(make_events_df(spark, [event(0), event(86_400)]), load=1)
    for _ in range(2):
        store.merge(make_events_df(spark, [event(86_401, asset_id="no")]), load=2)
    assert collect_rows(store.distinct_counts(), "period", "n_events", "assets") == [
        ("2026-03-07", 1, 1),
        ("2026-03-08", 2, 2),
        ("all", 3, 2),
    ]


def test_late_event_increments_summary_of_pruned_partition(
    spark, lake, sample_dir, tmp_path
):
    def refresh_event_counts():
        store.follow(lake)
        return dict(collect_rows(store.distinct_counts(), "period", "n_events"))

    store = SummaryStore(spark, str(tmp_path / "store"))
    lake.valid.append(Captures(spark, sample_dir).events())
    initial_counts = refresh_event_counts()
    assert "2026-03-02" in prune_lake(lake, date(2026, 3, 9))["valid"]
    lake.valid.append(make_events_df(spark, [event(-5 * 86_400)]))
    expected = initial_counts | {
        period: initial_counts[period] + 1 for period in ("2026-03-02", "all")
    }
    assert refresh_event_counts() == expected
    prune_lake(lake, date(2026, 3, 9))
    assert refresh_event_counts() == expected


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    frequent_key = (
        F.when(bucket < 333, "")
        .when(bucket < 338, "borderline")
        .when(bucket < 341, "small")
    )
    key = frequent_key.otherwise(F.col("id").cast("string"))
    records_df = spark.range(300_000, numPartitions=5).select(key.alias("record_key"))
    hot_keys = collect_rows(sketches.find_hot_keys(records_df))
    assert [(record_key, total) for record_key, _, total in hot_keys] == [
        ("", 300_000),
        ("borderline", 300_000),
    ]
    assert [estimate for _, estimate, _ in hot_keys] == pytest.approx(
        [99_900, 1_500], abs=300
    )


def test_hot_keys_match_exact_counts_on_sample_data(spark, sample_dir):
    counts = Counter(
        key
        for (key,) in collect_rows(Captures(spark, sample_dir).topic(), "record_key")
    )
    estimates = {
        key: estimate
        for key, estimate, _ in collect_rows(
            queries.approx_busiest_assets(spark, sample_dir)
        )
    }
    assert {
        key for key, count in counts.items() if count >= 0.005 * counts.total()
    } <= set(estimates)
    assert all(
        estimate == counts[key] >= 0.004 * counts.total()
        for key, estimate in estimates.items()
    )


@pytest.mark.parametrize("block_size", [100, 2])
def test_bootstrap_interval_matches_exhaustive_resampling(spark, block_size):
    tokens = [
        ("a", 0.1, 0),
        ("a", 0.9, 1),
        ("b", 0.6, 0),
        ("c", 0.3, 0),
        ("c", 0.2, 0),
        (None, 0.0, 1),
        (None, 0.5, 1),
    ]
    groups = [[0.01, 0.01], [0.36], [0.09, 0.04], [1.0], [0.25]]
    means = [
        np.mean(np.concatenate(resample))
        for resample in itertools.product(groups, repeat=len(groups))
    ]
    scores_df = make_scores_df(spark, tokens)
    (result,) = collect_dicts(
        bootstrap_brier_interval(scores_df, block_size=block_size)
    )
    assert (result["n_tokens"], result["n_groups"], result["mean_brier"]) == (
        7,
        5,
        pytest.approx(1.76 / 7),
    )
    assert np.percentile(means, 1) <= result["ci_low"] <= np.percentile(means, 4)
    assert np.percentile(means, 96) <= result["ci_high"] <= np.percentile(means, 99)
    assert collect_dicts(
        bootstrap_brier_interval(scores_df.repartition(3), block_size=block_size)
    ) == [result]
