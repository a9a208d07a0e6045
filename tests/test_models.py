import math
import random

import numpy as np
import pandas as pd
import pytest

from oddsguard.models import peer_groups, recalibration, swing_risk, unusual_minutes
from oddsguard.models.logistic import Logistic
from oddsguard.models.store import load_model, save_model
from oddsguard.operators.bars import minute_bars
from oddsguard.plans.definitions import build_standalone_sql
from oddsguard.plans.learning import queries
from oddsguard.schemas import MART_SCHEMAS
from tests.builders import at, event, make_events_df, make_scores_df, table
from tests.comparison import assert_rows, collect_dicts, collect_rows, sql_rows

PROFILE_SCHEMA = (
    "asset_id string, log_events double, trade_share double, mean_range double"
)


def compute_min_log_loss(prices: np.ndarray, labels: np.ndarray) -> float:
    """Compute the minimum log loss using Newton's method with a step-halving line search."""
    clipped_prices = prices.clip(0.001, 0.999)
    design_matrix = np.column_stack(
        [np.ones(len(labels)), np.log(clipped_prices / (1 - clipped_prices))]
    )

    def compute_loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ weights)).mean()

    weights = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        step = (
            np.linalg.pinv(design_matrix.T * (probs * (1 - probs)) @ design_matrix)
            @ design_matrix.T
            @ (labels - probs)
        )
        weights = min(
            (weights + step / 2**halvings for halvings in range(30)), key=compute_loss
        )
    return compute_loss(weights)


def make_noisy_outcomes() -> list[tuple[float, int]]:
    rng = random.Random(1)
    prices = [round(rng.random(), 2) for _ in range(400)]
    return [(price, int(rng.random() < price**2)) for price in prices]


@pytest.mark.parametrize(
    "tokens",
    [
        make_noisy_outcomes(),
        [(0.0, 0), (0.5, 0), (0.501, 1), (1.0, 1)],
        [(0.2, 0), (0.9, 0)],
        [(0.7, 1)],
        [(0.4, 0), (0.4, 1), (0.4, 1)],
    ],
    ids=["noisy", "separable", "no winner", "one token", "one price"],
)
def test_recalibration_minimizes_log_loss_with_finite_coefficients(spark, tokens):
    scores_df = make_scores_df(spark, [("m", *token) for token in tokens])
    result_pdf = recalibration.recalibrate(
        scores_df, recalibration.fit_recalibration(scores_df)
    ).toPandas()
    assert np.isfinite(result_pdf[["intercept", "slope"]].to_numpy()).all()
    log_loss = -np.log(
        np.where(
            result_pdf.won == 1,
            result_pdf.win_probability,
            1 - result_pdf.win_probability,
        )
    ).mean()
    assert (
        log_loss
        <= compute_min_log_loss(
            result_pdf.final_price.to_numpy(), result_pdf.won.to_numpy()
        )
        + 0.0002
    )


def test_saved_model_recalibrates_open_market_prices(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_model(spark, path, Logistic)
    save_model(spark, path, Logistic(9.0, {"price_log_odds": 1.0}))
    save_model(spark, path, Logistic(0.0, {"price_log_odds": 2.0}))
    model = load_model(spark, path, Logistic)
    recalibrated_df = recalibration.recalibrate(
        make_events_df(spark, [event(0, 0.75)]), model, "price"
    )
    assert recalibrated_df.first().win_probability == pytest.approx(0.9)


def test_isotonic_calibration_pools_prices_with_non_monotonic_win_rates(spark):
    scores_df = make_scores_df(
        spark,
        [("m", 0.1, 0), ("m", 0.3, 1), ("m", 0.5, 0), ("m", 0.5, 0), ("m", 0.9, 1)],
    )
    assert_rows(
        recalibration.fit_isotonic_calibration(scores_df),
        [(0.1, 1, 0, 0.0), (0.3, 1, 1, 1 / 3), (0.5, 2, 0, 1 / 3), (0.9, 1, 1, 1.0)],
    )


def test_swing_features_do_not_leak_future_data(spark):
    past_events = [
        event(seconds, 0.4 + seconds / 1000) for seconds in range(0, 180, 20)
    ]
    stable_examples, volatile_examples = (
        collect_dicts(
            swing_risk.build_swing_examples(
                minute_bars(
                    make_events_df(spark, [*past_events, event(180), event(190, price)])
                )
            )
        )
        for price in (0.5, 0.9)
    )
    assert [
        example.pop("swung") for example in stable_examples + volatile_examples
    ] == [False] * 5 + [True]
    assert stable_examples == volatile_examples


def test_swing_risk_outperforms_price_range_baseline_on_holdout_days(
    spark, large_sample_dir
):
    predictions_pdf = pd.DataFrame(
        collect_dicts(queries.learn_swing_risk(spark, large_sample_dir))
    )
    expected_rows = sql_rows(
        f"""WITH bars AS ({build_standalone_sql("minute_bars")})
            SELECT market_id, asset_id, bar.minute, next.price_range >= 15e-2, bar.price_range
            FROM bars AS bar JOIN bars AS next USING (market_id, asset_id)
            WHERE next.minute = bar.minute + INTERVAL 1 MINUTE
              AND bar.minute >= (SELECT make_timestamp(epoch_us(max(received_at)))::DATE - 1 FROM market_events)""",
        large_sample_dir,
    )
    assert list(
        predictions_pdf.drop(columns="risk").itertuples(index=False, name=None)
    ) == [row[:4] for row in expected_rows]

    def compute_roc_auc(scores: pd.Series) -> float:
        return (
            scores.rank()[predictions_pdf.swung].mean()
            - (predictions_pdf.swung.sum() + 1) / 2
        ) / (~predictions_pdf.swung).sum()

    assert predictions_pdf.risk.between(0, 1).all()
    assert (
        compute_roc_auc(predictions_pdf.risk)
        > compute_roc_auc(pd.Series([row[4] for row in expected_rows])) + 0.05
    )


def assert_cluster_quality(groups_pdf: pd.DataFrame) -> None:
    groups_pdf = groups_pdf.sort_values(["log_events", "asset_id"])
    features_pdf = groups_pdf[list(peer_groups.FEATURES)]
    points = (
        (
            (features_pdf - features_pdf.mean())
            / features_pdf.std(ddof=0).where(features_pdf.nunique() > 1)
        )
        .fillna(0)
        .to_numpy()
    )
    labels = groups_pdf.peer_group.to_numpy()
    n_clusters = min(4, len(np.unique(points, axis=0)))
    assert sorted(set(labels)) == list(range(n_clusters))

    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(n_clusters)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    quartiles = [quartile for quartile in np.array_split(points, 4) if len(quartile)]
    assert (
        assigned_sq_distances.sum()
        <= sum(
            ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
        )
        + 1e-9
    )


def test_peer_groups_on_sample_data(spark, sample_dir):
    groups_df = queries.learn_asset_peer_groups(spark, sample_dir)
    assert_cluster_quality(groups_df.toPandas())
    profiles_df = groups_df.drop("peer_group")
    reference_sql = f"""SELECT asset_id, ln(count(*)), mean((event_type IS NOT DISTINCT FROM 'trade')::INT), max(mean_range)
                   FROM market_events
                   JOIN (SELECT asset_id, mean(price_range) AS mean_range
                         FROM ({build_standalone_sql("minute_bars")}) GROUP BY ALL)
                   USING (asset_id)
                   GROUP BY ALL"""
    assert_rows(profiles_df, sql_rows(reference_sql, sample_dir))
    assert collect_rows(
        peer_groups.fit_peer_groups(profiles_df.repartition(3)).assign(profiles_df)
    ) == collect_rows(groups_df)


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 0.1, 0.3)] * 7,
        [(1.0, 0.1, 0.0), (1.0, 0.7, 0.0)] * 4,
        [(0.0, 0.0, 0.0)] * 40 + [(n, 0.5, 0.1) for n in (1.0, 2.0, 5.0)],
    ],
    ids=["one point", "two points", "rare points"],
)
def test_peer_groups_with_few_distinct_points(spark, points):
    profiles_df = table(
        spark, [(f"a{i:02d}", *point) for i, point in enumerate(points)], PROFILE_SCHEMA
    )
    assert_cluster_quality(
        peer_groups.fit_peer_groups(profiles_df).assign(profiles_df).toPandas()
    )


def test_multivariate_outlier_ranks_first_and_flagged_minutes_are_excluded(spark):
    rng = random.Random(2)
    bars = []
    for minute in range(300):
        n_ticks = rng.randint(1, 60)
        price_range = n_ticks * rng.uniform(0.001, 0.002)
        volume = n_ticks * rng.uniform(5, 9)
        bars.append(("m", "yes", at(60 * minute), n_ticks, price_range, volume, 0.5))
    bars += [
        ("m", "yes", at(-60), 2, 0.11, 14.0, 0.5),
        ("m", "yes", at(-120), 2, 0.9, 14.0, 0.5),
    ]
    unflagged_df = unusual_minutes.get_unflagged_minutes(
        table(spark, bars, MART_SCHEMAS["minute_bars"])
    )
    first, second = collect_dicts(
        unusual_minutes.get_top_anomalies(
            unflagged_df, unusual_minutes.fit_anomaly_model(unflagged_df), n=2
        )
    )
    assert first["minute"] == at(-60) and second["minute"] != at(-120)
    assert math.isfinite(first["score"]) and first["score"] > 1.5 * second["score"]
