"""Metrics and top-N lists for the feed health dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsguard.functions.numbers import round_ratio
from oddsguard.functions.times import HOUR, floor_timestamp
from oddsguard.operators.reconciliation import agreement_rate
from oddsguard.operators.relational import with_rank, top, union_all
from oddsguard.settings import AGREEMENT_TARGET, REJECT_RATE_WARNING


def _validation_counts() -> list[Column]:
    reason = F.col("reject_reason")
    return [
        F.count_if(reason.isNull()).alias("valid_count"),
        F.count(reason).alias("dlq_count"),
    ]


def _reject_grade() -> Column:
    return F.when(F.col("reject_rate") < REJECT_RATE_WARNING, "good").otherwise("warn")


def _with_reject_rate(counts: DataFrame) -> DataFrame:
    rate = round_ratio(F.col("dlq_count"), F.col("valid_count") + F.col("dlq_count"), 4)
    return counts.withColumn("reject_rate", F.coalesce(rate, F.lit(0.0)))


def ingest_summary(validated: DataFrame) -> DataFrame:
    """Return one row with the valid and rejected record counts and the reject rate to four decimal places."""
    return _with_reject_rate(validated.agg(*_validation_counts()))


def lake_validation_summary(bars: DataFrame, dlq: DataFrame) -> DataFrame:
    """Return the `ingest_summary` row for a lake, reusing the bars' tick counts for the valid zone."""
    combined = union_all(
        [bars.select("ticks"), dlq.select(F.lit(True).alias("is_reject"))]
    )
    counts = F.coalesce(F.sum("ticks"), F.lit(0)).alias("valid_count"), F.count(
        "is_reject"
    ).alias("dlq_count")
    return _with_reject_rate(combined.agg(*counts))


def hourly_reject_rate(validated: DataFrame) -> DataFrame:
    """Return the unrounded reject rate and its grade per UTC arrival hour. Supports batch and streaming input."""
    return (
        validated.groupBy(floor_timestamp("received_at", HOUR).alias("hour_start"))
        .agg(*_validation_counts())
        .withColumn(
            "reject_rate",
            F.col("dlq_count") / (F.col("valid_count") + F.col("dlq_count")),
        )
        .withColumn("grade", _reject_grade())
    )


def dead_letter_reasons(dlq: DataFrame, ascending: bool = False) -> DataFrame:
    """Rank reject reasons by record count. The result is small, with at most one row per validation rule."""
    counts = dlq.groupBy("reject_reason").agg(F.count("*").alias("n"))
    by_count = F.asc("n") if ascending else F.desc("n")
    return with_rank(counts, by_count, "reject_reason").select(
        "reject_reason", "n", "place"
    )


def dead_letter_sample(
    dlq: DataFrame, per_reason: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of rejects, stratified by reason so that rare failures are included.

    Selects the records with the smallest seeded hashes. For sample sizes up to 1,000, Spark applies the limit
    in each task before the shuffle, so a common reason does not cause skew.
    """
    sample_window = Window.partitionBy("reject_reason").orderBy(
        F.xxhash64(F.lit(seed), "record_id"), "record_id"
    )
    sampled = dlq.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= per_reason
    )
    totals = dlq.groupBy("reject_reason").agg(F.count("*").alias("reason_total"))
    return sampled.join(totals, "reject_reason").select(
        "record_id", "reject_reason", "raw_json", "reason_total"
    )


def recent_flags(flags: DataFrame, n: int = 200) -> DataFrame:
    report = flags.select(
        "asset_id", "market_id", "window_start", "price_range", "volume"
    )
    return top(report, n, F.desc("window_start"), "asset_id", "market_id")


def recent_incoherent(coherence: DataFrame, n: int = 50) -> DataFrame:
    report = coherence.filter("is_incoherent").select(
        "market_id", "minute", "outcome_sum", "deviation"
    )
    return top(report, n, F.desc("minute"), "market_id")


def worst_calibrated(scores: DataFrame, n: int = 50) -> DataFrame:
    report = scores.select(
        "market_id", "asset_id", "outcome", "final_price", "won", "brier_score"
    )
    return top(report, n, F.desc("brier_score"), "asset_id")


def coherence_violations(coherence: DataFrame) -> DataFrame:
    """Return one row with the number of incoherent market-minutes."""
    return coherence.agg(F.count_if("is_incoherent").alias("violations"))


def health_kpis(
    summary: DataFrame, coherence: DataFrame, reconciled: DataFrame
) -> DataFrame:
    """Return one row of metrics and grades for reject rate, coherence and stream/batch agreement."""
    combined = union_all(
        [summary, coherence_violations(coherence), agreement_rate(reconciled)]
    )
    metrics = combined.agg(
        *(F.max(name).alias(name) for name in combined.columns)
    ).fillna(0, summary.columns)
    return metrics.withColumns(
        {
            "reject_grade": _reject_grade(),
            "coherence_grade": F.when(F.col("violations") == 0, "good").otherwise(
                "bad"
            ),
            "agreement_grade": F.when(
                F.col("agreement") >= AGREEMENT_TARGET, "good"
            ).otherwise("warn"),
        }
    )
