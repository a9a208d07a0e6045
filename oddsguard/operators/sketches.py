"""Approximate aggregations using fixed-size mergeable sketches, where exact results would need a full shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.numbers import is_finite
from oddsguard.functions.ticks import is_trade
from oddsguard.functions.times import seconds_between, utc_date
from oddsguard.settings import LATENESS_SECONDS

_DISTINCT_COUNT_COLUMNS = {
    "event_ids": "event_id",
    "assets": "asset_id",
    "markets": "market_id",
}

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# Track this multiple of the maximum number of hot keys to keep count errors within 10% of the hot key threshold.
_TRACKING_MARGIN = 30
# Per-task sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def daily_summaries(events: DataFrame) -> DataFrame:
    """Return one DAILY_SUMMARY_SCHEMA row per UTC date, with its event count and HyperLogLog sketches of its ids."""
    sketches = (
        F.hll_sketch_agg(column, _HLL_BITS).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    return events.groupBy(utc_date("event_ts").alias("day")).agg(
        F.count("*").alias("n_events"), *sketches
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge each date's summaries by summing event counts and unioning sketches."""
    sketches = (F.hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS)
    return summaries.groupBy("day").agg(F.sum("n_events").alias("n_events"), *sketches)


def distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct event ids, assets and markets per date and overall ('all'), using only the summaries."""
    aggs = [F.coalesce(F.sum("n_events"), F.lit(0)).alias("n_events")] + [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    by_day = summaries.groupBy(F.col("day").cast("string").alias("period")).agg(*aggs)
    return by_day.unionByName(summaries.agg(F.lit("all").alias("period"), *aggs))


def _approx_quantiles(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    estimates = F.percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[position].alias(name) for position, name in enumerate(quantiles)]


def lag_quantiles(
    events: DataFrame, late_after_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Estimate median and tail ingestion lag in seconds, per source and arrival date."""
    lag = seconds_between("event_ts", "received_at")
    source = F.coalesce("source", F.lit("unknown")).alias("source")
    return events.groupBy(source, utc_date("received_at").alias("received_date")).agg(
        F.count("*").alias("n_events"),
        F.count_if(lag > late_after_seconds).alias("n_late"),
        *_approx_quantiles(lag, {"p50": 0.5, "p95": 0.95, "p99": 0.99}),
        F.max(lag).alias("max_lag"),
    )


def trade_size_quantiles(events: DataFrame) -> DataFrame:
    """Estimate median and tail trade sizes per market."""
    size = F.col("size")
    return (
        events.filter(is_trade() & is_finite(size))
        .groupBy("market_id")
        .agg(
            F.count("*").alias("n_trades"),
            *_approx_quantiles(size, {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
            F.max(size).alias("max_size"),
        )
    )


def find_hot_keys(records: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find every record_key with at least `min_share` of all records, using a frequent-items sketch.

    Keys with as little as 80% of that share may also be reported. Payloads are not read.
    """
    share_threshold = 0.9 * min_share
    max_hot_keys = int(1 / share_threshold) + 1
    max_items_tracked = round(_TRACKING_MARGIN / min_share)
    partial_sketches = records.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("record_key"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.count("*").alias("n"),
    )
    # A grouped merge returns no rows for empty input, whereas a global merge would fail.
    merged = partial_sketches.groupBy((F.col("n") > 0).alias("has_records")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("n").alias("total_records"),
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_hot_keys)
    )
    return merged.select(
        F.inline(estimates).alias("record_key", "est_records"), "total_records"
    ).filter(F.col("est_records") >= share_threshold * F.col("total_records"))
