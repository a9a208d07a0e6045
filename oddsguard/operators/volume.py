"""Detect minutes with traded volume far above the asset's baseline, an indicator of wash trading.

`volume_anomalies` compares a bar with the asset's full history, including that bar. `score_against_history`
uses only earlier minutes, so a burst cannot inflate its own baseline.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oddsguard.functions.binding import bind_once
from oddsguard.functions.numbers import finite, format_fixed_point, round_half_up
from oddsguard.functions.ticks import traded_volume
from oddsguard.functions.times import minute_of
from oddsguard.operators.relational import enable_shuffle_reuse, salted_join
from oddsguard.schemas import BAR_KEY_SCHEMA, DOUBLE, LONG, columns
from oddsguard.settings import VOLUME_Z_THRESHOLD

RULE = "volume_zscore"
MIN_BARS = 6
MIN_HISTORY = 5

# Tolerance for rounding errors at the threshold: nine equal volumes and a larger one give a z-score of exactly 3.
_Z_EPSILON = 1e-9

# Summary statistics for a set of volumes. Two summaries can be merged into one for the combined set.
MOMENTS_SCHEMA = columns(n=LONG, mu=DOUBLE, variance=DOUBLE, low=DOUBLE, high=DOUBLE)


def _moments(window_spec: WindowSpec | None = None) -> Column:
    agg_funcs = dict(
        zip(
            MOMENTS_SCHEMA.names, (F.count, F.avg, F.var_pop, F.min, F.max), strict=True
        )
    )
    return F.struct(
        *(
            (
                agg_func("volume")
                if window_spec is None
                else agg_func("volume").over(window_spec)
            ).alias(name)
            for name, agg_func in agg_funcs.items()
        )
    )


def _merge_moments(left: Column, right: Column) -> Column:
    """Merge two sets of moments (Chan, Golub and LeVeque, 1979). Either may be null or empty."""
    n = left["n"] + right["n"]
    right_weight = F.try_divide(right["n"], n)
    delta = right["mu"] - left["mu"]
    within_variance = (1 - right_weight) * left["variance"] + right_weight * right[
        "variance"
    ]
    merged = F.struct(
        n.alias("n"),
        (left["mu"] + right_weight * delta).alias("mu"),
        (within_variance + right_weight * (1 - right_weight) * delta * delta).alias(
            "variance"
        ),
        F.least(left["low"], right["low"]).alias("low"),
        F.greatest(left["high"], right["high"]).alias("high"),
    )
    return (
        F.when(left["mu"].isNull(), right)
        .when(right["mu"].isNull(), left)
        .otherwise(merged)
    )


def _z_score(volume: Column, baseline: Column) -> Column:
    """Return the z-score, or null if the baseline is constant, which `variance` alone cannot detect reliably."""
    z = F.try_divide(volume - baseline["mu"], F.sqrt(baseline["variance"]))
    return F.when(baseline["high"] > baseline["low"], finite(z))


def is_outlier(
    threshold: float = VOLUME_Z_THRESHOLD, z: Column | None = None
) -> Column:
    """Check whether a z-score (column `z` by default) reaches the threshold. Low volumes are never outliers."""
    return (F.col("z") if z is None else z) >= threshold - _Z_EPSILON


def _compute_baselines(bars: DataFrame) -> DataFrame:
    return bars.groupBy("asset_id").agg(
        F.count("*").alias("n_bars"), _moments().alias("baseline")
    )


def volume_baseline(bars: DataFrame) -> DataFrame:
    """Return each asset's mean volume, population standard deviation and bar count (including null-volume bars)."""
    return _compute_baselines(bars).select(
        "asset_id",
        "baseline.mu",
        F.sqrt("baseline.variance").alias("sigma"),
        F.col("n_bars").alias("n"),
    )


def score_bars(
    bars: DataFrame, min_bars: int = MIN_BARS, burst: float | None = None
) -> DataFrame:
    """Add `z`, each bar's z-score against all bars of its asset, or null if the asset has no usable baseline.

    If `burst` is set, also add `burst_z`: the score after adding that volume to this bar only and updating its baseline.
    """
    volume = F.col("volume")
    baseline = F.col("baseline")
    scores = {"z": _z_score(volume, baseline)}
    if burst is not None:
        scores["burst_z"] = _z_score_after_substitution(
            volume, F.coalesce(volume, F.lit(0.0)) + burst, baseline
        )
    bars = enable_shuffle_reuse(bars)
    joined = salted_join(
        bars, _compute_baselines(bars), "asset_id", spread_by=["market_id", "minute"]
    )
    return joined.select(
        *bars.columns,
        *(
            F.when(F.col("n_bars") >= min_bars, z).alias(name)
            for name, z in scores.items()
        )
    )


def _z_score_after_substitution(
    old_volume: Column, new_volume: Column, baseline: Column
) -> Column:
    """Return the z-score of `new_volume` after substituting it for `old_volume` in the baseline."""

    def to_moments(volume: Column, weight: int) -> Column:
        return F.struct(F.lit(weight), volume, F.lit(0.0), volume, volume).cast(
            MOMENTS_SCHEMA
        )

    def compute_score(new_baseline: Column) -> Column:
        # If the new volume equals all the others, any difference from the mean is only rounding error.
        return F.when(
            F.abs(new_volume - new_baseline["mu"]) > _Z_EPSILON * new_volume,
            _z_score(new_volume, new_baseline),
        )

    return bind_once(
        bind_once(
            _merge_moments(baseline, to_moments(new_volume, 1)),
            lambda merged: _merge_moments(merged, to_moments(old_volume, -1)),
        ),
        compute_score,
    )


def volume_anomalies(
    bars: DataFrame, threshold: float = VOLUME_Z_THRESHOLD, min_bars: int = MIN_BARS
) -> DataFrame:
    """Return bars whose volume is at least `threshold` standard deviations above their asset's mean."""
    return (
        score_bars(bars.select(*BAR_KEY_SCHEMA.names, "volume"), min_bars)
        .filter(is_outlier(threshold))
        .select(
            *BAR_KEY_SCHEMA.names,
            "volume",
            round_half_up(F.col("z"), 2).alias("volume_z"),
            F.lit(RULE).alias("rule")
        )
    )


def volume_buckets(events: DataFrame) -> DataFrame:
    """Aggregate traded volume per asset and minute across markets, dropping minutes with null volume."""
    buckets = events.groupBy("asset_id", minute_of("event_ts").alias("minute"))
    return buckets.agg(traded_volume().alias("volume")).filter(
        F.col("volume").isNotNull()
    )


def score_from_moments(buckets: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Replace `past`, the moments of the preceding buckets, with `n_history`, `mu`, `sigma` and the bucket's `z`."""
    baseline = F.col("past")
    scores = {
        "n_history": baseline["n"],
        "mu": baseline["mu"],
        "sigma": F.sqrt(baseline["variance"]),
        "z": F.when(baseline["n"] >= min_history, _z_score(F.col("volume"), baseline)),
    }
    return buckets.withColumns(scores).drop("past")


def score_against_history(
    buckets: DataFrame, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Score each bucket against the preceding buckets of its asset.

    An asset has at most one bucket per minute, so its window partition is bounded by time range, not event count.
    """
    asset_window = Window.partitionBy("asset_id").orderBy("minute")
    baseline = _moments(asset_window.rowsBetween(Window.unboundedPreceding, -1)).alias(
        "past"
    )
    is_latest = F.lead("minute").over(asset_window).isNull().alias("is_latest")
    return score_from_moments(
        buckets.select("asset_id", "minute", "volume", baseline, is_latest), min_history
    )


def rolling_volume_flags(
    buckets: DataFrame,
    threshold: float = VOLUME_Z_THRESHOLD,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Return every bucket that is an outlier relative to its asset's preceding buckets."""
    return (
        score_against_history(buckets, min_history)
        .filter(is_outlier(threshold))
        .drop("is_latest")
    )


def latest_volume_flags(
    buckets: DataFrame,
    threshold: float = VOLUME_Z_THRESHOLD,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Flag each asset whose latest bucket is an outlier relative to its history, with a readable `detail` message."""
    volume = F.col("volume")
    z = F.col("z")
    mu = F.col("mu")
    detail = F.format_string(
        "volume %s is %sσ above mean %s",
        format_fixed_point(volume, 0),
        format_fixed_point(z, 1),
        format_fixed_point(mu, 0),
    )
    return (
        score_against_history(buckets, min_history)
        .filter(F.col("is_latest") & is_outlier(threshold))
        .select(
            "asset_id",
            "minute",
            "volume",
            F.lit(RULE).alias("rule"),
            round_half_up(z, 2).alias("score"),
            detail.alias("detail"),
        )
    )


def sigma_clipped_baseline(
    bars: DataFrame, threshold: float = VOLUME_Z_THRESHOLD, min_bars: int = MIN_BARS
) -> DataFrame:
    """Compute a baseline of each asset's positive volumes, iteratively removing outliers until none remain.

    No iterative Spark jobs are needed. Clipping only removes the largest volumes, so the remainder is always a
    prefix of the sorted volumes, and a running window computes the baseline of every prefix. Larger volumes
    can only lower a value's z-score, so clipping converges exactly at the largest value that is not an outlier
    in its own prefix. Only the distinct volumes above it are collected, to count the clipping iterations.
    """
    running_window = Window.partitionBy("asset_id").orderBy("volume")
    asset_window = running_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    volume = F.col("volume")
    running_moments = F.col("up_to_here")
    is_inlier = ~F.coalesce(
        is_outlier(threshold, _z_score(volume, running_moments)), F.lit(False)
    )
    volume_levels = (
        bars.filter(volume > 0)
        .select("asset_id", "volume", _moments(running_window).alias("up_to_here"))
        .withColumns(
            {
                "ceiling": F.max(F.when(is_inlier, volume)).over(asset_window),
                "is_new_level": ~F.lag("volume")
                .over(running_window)
                .eqNullSafe(volume),
            }
        )
        .filter(F.col("is_new_level") & (volume >= F.col("ceiling")))
    )

    def update_clipping_state(state: Column, moments: Column) -> Column:
        is_already_clipped = is_outlier(
            threshold, _z_score(moments["high"], state["baseline"])
        )
        next_state = F.struct(
            (state["steps"] + 1).alias("steps"), moments.alias("baseline")
        )
        return F.when(is_already_clipped, state).otherwise(next_state)

    clipped_levels = F.sort_array(
        F.collect_list(F.when(volume > F.col("ceiling"), running_moments)), asc=False
    )
    initial_state = F.struct(
        F.lit(0).alias("steps"), F.lit(None).cast(MOMENTS_SCHEMA).alias("baseline")
    )
    n_bars = F.max(running_moments["n"])
    inlier_moments = F.min(running_moments)
    return (
        volume_levels.groupBy("asset_id")
        .agg(
            n_bars.alias("n_bars"),
            (n_bars - inlier_moments["n"]).alias("n_removed"),
            F.aggregate(clipped_levels, initial_state, update_clipping_state)[
                "steps"
            ].alias("rounds"),
            inlier_moments["mu"].alias("mu"),
            F.sqrt(inlier_moments["variance"]).alias("sigma"),
        )
        .filter(F.col("n_bars") >= min_bars)
    )
