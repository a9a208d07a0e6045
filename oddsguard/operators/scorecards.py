"""Reports that combine the three batch detectors: multi-rule alerts, per-market totals and threshold tuning.

Each report scores the bars once and groups them by market and minute, instead of running each detector
separately and joining the results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.numbers import round_half_up
from oddsguard.functions.times import add_seconds
from oddsguard.operators.bars import is_swing, minute_bars
from oddsguard.operators.calibration import calibration_scores, get_final_prices
from oddsguard.operators.coherence import deviation, is_incoherent, sum_outcome_prices
from oddsguard.operators.volume import is_outlier, score_bars
from oddsguard.settings import DEFAULT_THRESHOLDS, LATENESS_SECONDS, Thresholds
from oddsguard.sources.workspace import materialize

CANDIDATE_THRESHOLDS = {
    "price_range": (0.05, 0.1, 0.15, 0.2, 0.3),
    "coherence": (0.01, 0.02, 0.03, 0.05, 0.1),
    "volume_zscore": (2.0, 3.0, 4.0, 5.0, 6.0),
}


def _aggregate_market_minutes(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    return sum_outcome_prices(
        score_bars(bars), ["market_id", "minute"], "last_price", *extra_aggs
    )


def run_minute_detectors(
    bars: DataFrame, thresholds: Thresholds, *extra_aggs: Column
) -> DataFrame:
    """Compute the price `total`, each detector's result and any `extra_aggs` per market and minute."""
    incoherent = F.coalesce(is_incoherent(thresholds.coherence_tolerance), F.lit(False))
    return _aggregate_market_minutes(
        bars,
        F.count_if(is_swing(thresholds.swing_range)).alias("swing_assets"),
        F.count_if(is_outlier(thresholds.volume_z)).alias("volume_assets"),
        *extra_aggs,
    ).withColumn("is_incoherent", incoherent)


def multi_rule_alerts(
    bars: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, min_rules: int = 2
) -> DataFrame:
    """Return the market-minutes in which at least `min_rules` detectors fired, on the same or different assets."""
    rule_conditions = [
        F.col("swing_assets") > 0,
        F.col("volume_assets") > 0,
        F.col("is_incoherent"),
    ]
    return (
        run_minute_detectors(
            bars, thresholds, F.max("price_range").alias("max_price_range")
        )
        .select(
            "market_id",
            "minute",
            sum(condition.cast("int") for condition in rule_conditions).alias(
                "n_rules"
            ),
            "swing_assets",
            "volume_assets",
            "is_incoherent",
            "max_price_range",
            round_half_up(deviation(), 4).alias("deviation"),
        )
        .filter(F.col("n_rules") >= min_rules)
    )


def trust_scorecard(
    events: DataFrame,
    resolutions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Summarize each market's late events, price swings, volume outliers, incoherence and calibration."""
    is_late = F.col("received_at") > add_seconds("event_ts", LATENESS_SECONDS)
    bars = materialize(minute_bars(events, F.count_if(is_late).alias("late")))
    market_metrics = (
        run_minute_detectors(
            bars, thresholds, F.sum("ticks").alias("ticks"), F.sum("late").alias("late")
        )
        .groupBy("market_id")
        .agg(
            F.sum("ticks").alias("n_events"),
            F.sum("late").alias("late_events"),
            F.sum("n_outcomes").alias("n_bars"),
            F.sum("swing_assets").alias("swing_bars"),
            F.sum("volume_assets").alias("volume_flags"),
            F.count("total").alias("tested_minutes"),
            F.count_if("is_incoherent").alias("incoherent_minutes"),
        )
    )
    calibration = calibration_scores(get_final_prices(bars), resolutions).groupBy(
        "market_id"
    )
    return market_metrics.join(
        calibration.agg(F.avg("brier_score").alias("mean_brier")), "market_id", "left"
    )


def threshold_sweep(
    bars: DataFrame, candidates: Mapping[str, Sequence[float]] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the flags and flagged markets for each rule and candidate threshold."""
    bar_rules = {"price_range": is_swing, "volume_zscore": is_outlier}
    trials = [
        (rule, float(threshold))
        for rule, thresholds in candidates.items()
        for threshold in thresholds
    ]
    trial_columns = {
        trial: f"trial_{position}" for position, trial in enumerate(trials)
    }

    bar_aggs = [
        F.count_if(bar_rules[rule](threshold)).alias(name)
        for (rule, threshold), name in trial_columns.items()
        if rule != "coherence"
    ]
    market_aggs = [
        (
            F.count_if(is_incoherent(threshold)) if rule == "coherence" else F.sum(name)
        ).alias(name)
        for (rule, threshold), name in trial_columns.items()
    ]
    results = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(threshold).alias("threshold"),
            F.coalesce(F.sum(name), F.lit(0)).alias("n_flags"),
            F.count_if(F.col(name) > 0).alias("n_markets"),
        )
        for (rule, threshold), name in trial_columns.items()
    ]
    per_market = (
        _aggregate_market_minutes(bars, *bar_aggs)
        .groupBy("market_id")
        .agg(*market_aggs)
    )
    return per_market.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )
