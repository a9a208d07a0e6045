"""Detector tuning: calibrate thresholds to equal alert rates across peer groups and find detection gaps."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.operators.bars import finalize_bars, is_swing, build_partial_bars
from oddsguard.operators.coherence import (
    is_incoherent,
    deterministic_sum,
    sum_outcome_prices,
)
from oddsguard.operators.relational import kth_largest, salted_join
from oddsguard.operators.volume import is_outlier, score_bars
from oddsguard.schemas import BAR_KEY_SCHEMA
from oddsguard.settings import DEFAULT_THRESHOLDS, Thresholds
from oddsguard.sources.workspace import write_aside

ALERT_RATE = 0.01
# Tolerance for score comparisons. Scores this close to zero do not warrant an alert.
_EPSILON = 1e-9

# Simulated manipulation patterns: a price ramp, a burst of equal-sized trades, and an increase in all outcome prices.
_SPIKE_TRADES, _SPIKE_STEP = 4, 0.25
_BURST_TRADES, _BURST_SIZE = 6, 800.0
_INJECTED_PRICE_INCREASE = 0.15
_MAX_INJECTED_PRICE = 0.98


def equal_rate_thresholds(
    bars: DataFrame, peer_groups: DataFrame, alert_rate: float = ALERT_RATE
) -> DataFrame:
    """Return each asset's swing and volume thresholds, shared by its `peer_group`, and the resulting alert counts.

    A threshold is the exact k-th largest positive price range or z-score, where k is `alert_rate` times the group's
    bar count, rounded up. It is the smallest such value if there are fewer than k, and null if there are none.
    """
    if not 0 < alert_rate <= 1:
        raise ValueError("alert_rate must be in (0, 1]")
    score_cols = {"swing": "price_range", "volume": "z"}
    scored = score_bars(bars.select(*BAR_KEY_SCHEMA.names, "price_range", "volume"))
    peer_scores = salted_join(
        scored,
        peer_groups.select("asset_id", "peer_group"),
        "asset_id",
        ["market_id", "minute"],
    )
    peer_scores = write_aside(
        peer_scores.select("asset_id", "peer_group", *score_cols.values())
    )

    unpivoted = peer_scores.unpivot(
        "peer_group", list(score_cols.values()), "score", "value"
    )
    # Use Decimal: with doubles, 7 percent of 100 bars would round up to 8.
    ranks = unpivoted.groupBy("peer_group", "score").agg(
        F.ceil(F.count("*") * Decimal(str(alert_rate))).alias("k")
    )
    kth_values = kth_largest(
        unpivoted.filter(F.col("value") > _EPSILON), ranks, ["peer_group", "score"]
    )
    threshold_aggs = (
        F.max(F.when(F.col("score") == score, F.col("value"))).alias(rule)
        for rule, score in score_cols.items()
    )
    thresholds = write_aside(kth_values.groupBy("peer_group").agg(*threshold_aggs))

    def count_alerts(rule: str) -> Column:
        return F.count_if(F.col(score_cols[rule]) >= F.col(rule) - _EPSILON).alias(
            f"{rule}_alerts"
        )

    return (
        peer_scores.join(thresholds, "peer_group", "left")
        .groupBy("asset_id", "peer_group")
        .agg(
            F.count("*").alias("n_bars"),
            *(F.max(rule).alias(f"{rule}_threshold") for rule in score_cols),
            *map(count_alerts, score_cols),
        )
    )


def simulate_detection_rates(
    events: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute recall per market and pattern: the share of unflagged bars its rule would flag after injecting it.

    Each bar is an independent trial against an otherwise unchanged history. No synthetic events are generated: a
    pattern's effect on a bar, its asset's baseline and its market's total is derived from their aggregates.
    """

    def increase_price(increment: float) -> Column:
        return F.least(F.lit(_MAX_INJECTED_PRICE), F.col("last_price") + increment)

    ramp_prices = [
        increase_price(_SPIKE_STEP * step) for step in range(1, _SPIKE_TRADES + 1)
    ]
    spike_detected = (
        F.greatest("highest", *ramp_prices) - F.least("lowest", *ramp_prices)
        >= thresholds.swing_range
    )
    has_normal_range = ~is_swing(thresholds.swing_range)
    has_normal_volume = ~F.coalesce(is_outlier(thresholds.volume_z), F.lit(False))
    burst_detected = is_outlier(thresholds.volume_z, F.col("burst_z"))

    keys = ["market_id", "minute"]
    bars = finalize_bars(
        build_partial_bars(events).withColumns(
            {"lowest": F.col("low"), "highest": F.col("high")}
        )
    )
    scored = score_bars(bars, burst=_BURST_TRADES * _BURST_SIZE)
    market_minutes = sum_outcome_prices(
        scored.withColumn(
            "lifted_total",
            deterministic_sum(increase_price(_INJECTED_PRICE_INCREASE), keys),
        ),
        keys,
        "last_price",
        F.max("lifted_total").alias("lifted_total"),
        F.array(
            F.count_if(has_normal_range), F.count_if(has_normal_range & spike_detected)
        ).alias("price_spike"),
        F.array(
            F.count_if(has_normal_volume),
            F.count_if(has_normal_volume & burst_detected),
        ).alias("volume_burst"),
    )
    n_trials = F.when(is_incoherent(thresholds.coherence_tolerance), 0).otherwise(
        F.col("n_outcomes")
    )
    incoherence_detected = (F.col("n_outcomes") >= 2) & (
        F.abs(F.col("lifted_total") - 1.0) > thresholds.coherence_tolerance
    )
    return (
        market_minutes.withColumn(
            "incoherence",
            F.array(n_trials, F.when(incoherence_detected, n_trials).otherwise(0)),
        )
        .unpivot(
            "market_id",
            ["price_spike", "volume_burst", "incoherence"],
            "scenario",
            "counts",
        )
        .groupBy("market_id", "scenario")
        .agg(
            F.sum(F.col("counts")[0]).alias("n_trials"),
            F.sum(F.col("counts")[1]).alias("n_caught"),
        )
        .withColumn("recall", F.try_divide("n_caught", "n_trials"))
    )
