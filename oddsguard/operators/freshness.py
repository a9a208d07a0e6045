"""Freshness checks for markets and published marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.times import floor_timestamp
from oddsguard.operators.arrivals import compute_activity_spans
from oddsguard.settings import MAX_AGE_SECONDS


def _freshness_columns(
    latest_col: str, as_of: Column, max_age_seconds: int
) -> dict[str, Column]:
    age = F.unix_seconds(as_of) - F.unix_seconds(latest_col)
    return {"age_seconds": age, "is_stale": age > max_age_seconds}


def freshness(
    df: DataFrame,
    key: str,
    time_col: str,
    as_of: Column,
    max_age_seconds: int = MAX_AGE_SECONDS,
) -> DataFrame:
    """Return each key's latest timestamp as `last_<time_col>`, its age in whole seconds and a staleness flag."""
    latest_col = f"last_{time_col}"
    return (
        df.groupBy(key)
        .agg(F.max(time_col).alias(latest_col))
        .withColumns(_freshness_columns(latest_col, as_of, max_age_seconds))
    )


def upload_freshness(
    uploads: DataFrame, as_of: Column, max_age_seconds: int = MAX_AGE_SECONDS
) -> DataFrame:
    """Return each published object's age and the number of times it went stale between earlier uploads."""
    bucketed_uploads = uploads.withColumn("second", floor_timestamp("last_modified", 1))
    max_last_modified = F.max("last_modified").alias("last_modified")
    return (
        compute_activity_spans(
            bucketed_uploads, "object_key", "second", max_age_seconds, max_last_modified
        )
        .groupBy("object_key")
        .agg(max_last_modified, F.count_if("follows_gap").alias("earlier_lapses"))
        .withColumns(_freshness_columns("last_modified", as_of, max_age_seconds))
        .select(
            "object_key", "last_modified", "age_seconds", "is_stale", "earlier_lapses"
        )
    )
