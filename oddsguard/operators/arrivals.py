"""Event arrival diagnostics: feed outages, duplicate IDs, future-dated events and estimated watermark data loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsguard.functions.times import (
    floor_timestamp,
    minute_of,
    seconds_between,
    add_seconds,
    utc_date,
)
from oddsguard.operators.relational import (
    prefilter_by_keys,
    enable_shuffle_reuse,
    salted_join,
)
from oddsguard.schemas import EVENT_FIELDS
from oddsguard.settings import LATENESS_SECONDS, SLIDE_SECONDS, WINDOW_SECONDS

OUTAGE_SECONDS = 300
MAX_LEAD_SECONDS = 120
WATERMARK_DELAYS = (0, 30, 120, 600, 3600)


def compute_activity_spans(
    df: DataFrame, key_col: str, time_col: str, gap_seconds: int, *extra_aggs: Column
) -> DataFrame:
    """Return the `first` timestamp, the `previous` one before it and a `follows_gap` flag per key and time bucket.

    Buckets are `gap_seconds` wide, so any longer gap must cross a bucket boundary. Only each bucket's
    min and max timestamps are therefore shuffled and sorted, however many rows a key has.
    """
    bucket = floor_timestamp(time_col, max(gap_seconds, 1)).alias("block")
    spans = df.groupBy(key_col, bucket).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last"), *extra_aggs
    )
    previous = F.lag("last").over(Window.partitionBy(key_col).orderBy("block"))
    return spans.withColumn("previous", previous).withColumn(
        "follows_gap", F.col("first") > add_seconds("previous", gap_seconds)
    )


def feed_outages(events: DataFrame, gap_seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """Find periods longer than `gap_seconds` in which a source delivered no events."""
    return (
        compute_activity_spans(
            events.filter(F.col("source").isNotNull()),
            "source",
            "received_at",
            gap_seconds,
        )
        .filter("follows_gap")
        .select(
            "source",
            F.col("previous").alias("gap_start"),
            F.col("first").alias("gap_end"),
            seconds_between("previous", "first").alias("gap_seconds"),
        )
    )


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Find duplicate event IDs and classify each as a replay (same event), a collision (distinct events) or mixed.

    IDs are counted first, so the full-row comparison runs only on rows with a duplicate ID.
    """
    duplicate_ids = events.groupBy("event_id").count().filter(F.col("count") >= 2)
    candidates = prefilter_by_keys(events, duplicate_ids, ["event_id"])
    variants = candidates.groupBy(*EVENT_FIELDS).agg(
        F.count("*").alias("n_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    n_rows, n_variants = F.sum("n_rows"), F.count("*")
    kind = (
        F.when(n_variants == 1, "replay")
        .when(n_variants == n_rows, "collision")
        .otherwise("mixed")
    )
    return (
        variants.groupBy("event_id")
        .agg(
            n_rows.alias("n_rows"),
            n_variants.alias("n_variants"),
            kind.alias("kind"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def _aggregate_by_trigger_and_pane(
    events: DataFrame, keys: Sequence[Column], *extra_aggs: Column, **filters: Column
) -> DataFrame:
    """Count events as `n` by `keys`, `trigger` and `pane`, and add the max event time seen in earlier triggers.

    A trigger is one minute of received_at, and a pane is a 30-second bucket of event_ts. Each entry in `filters`
    names a max event time column and selects the groups that advance it. The only unpartitioned window
    processes a single row per minute.
    """
    trigger = minute_of("received_at").alias("trigger")
    pane = floor_timestamp("event_ts", SLIDE_SECONDS).alias("pane")
    base_aggs = F.count("*").alias("n"), F.max("event_ts").alias("newest")
    counts = enable_shuffle_reuse(
        events.groupBy(trigger, pane, *keys).agg(*base_aggs, *extra_aggs)
    )
    max_times = (
        F.max(F.when(condition, F.col("newest"))).alias(name)
        for name, condition in filters.items()
    )
    preceding = Window.orderBy("trigger").rowsBetween(Window.unboundedPreceding, -1)
    progress = (
        counts.groupBy("trigger")
        .agg(*max_times)
        .withColumns({name: F.max(name).over(preceding) for name in filters})
    )
    return salted_join(counts, progress, "trigger", spread_by=["pane"])


def is_future_dated(max_lead_seconds: int = MAX_LEAD_SECONDS) -> Column:
    return F.col("event_ts") > add_seconds("received_at", max_lead_seconds)


def lead_seconds() -> Column:
    """Return the number of seconds by which the event time is ahead of the arrival time."""
    return seconds_between("received_at", "event_ts")


def estimate_future_dated_losses(
    events: DataFrame,
    max_lead_seconds: int = MAX_LEAD_SECONDS,
    delay: int = LATENESS_SECONDS,
) -> DataFrame:
    """Count future-dated events, and the other events they would cause to be dropped, per source and arrival date.

    An event counts as lost if a single global watermark across all sources drops it from both of its windows,
    but would not do so without the future-dated events.
    """
    is_future = F.col("is_future")
    keys = F.coalesce("source", F.lit("unknown")).alias("source"), is_future_dated(
        max_lead_seconds
    ).alias("is_future")
    counts = _aggregate_by_trigger_and_pane(
        events,
        keys,
        F.max(lead_seconds()).alias("lead"),
        by_all=F.lit(True),
        by_sound=~is_future,
    )

    def is_dropped(max_time_col: str) -> Column:
        return F.coalesce(
            add_seconds("pane", WINDOW_SECONDS + delay) <= F.col(max_time_col),
            F.lit(False),
        )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return counts.groupBy("source", utc_date("trigger").alias("received_date")).agg(
        F.sum("n").alias("n_events"),
        count_where(is_future).alias("n_future"),
        F.max(F.when(is_future, F.col("lead"))).alias("max_lead_seconds"),
        count_where(~is_future & is_dropped("by_all") & ~is_dropped("by_sound")).alias(
            "n_lost"
        ),
    )


def estimate_watermark_losses(
    events: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Count the events that would be dropped from one or both windows for each watermark delay, given in seconds."""

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    def count_losses(delay: int) -> Column:
        watermark = add_seconds("newest_before", -delay)
        misses_first = add_seconds("pane", SLIDE_SECONDS) <= watermark
        misses_second = add_seconds("pane", WINDOW_SECONDS) <= watermark
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            count_where(F.lit(True)).alias("n_events"),
            count_where(misses_first & ~misses_second).alias("missed_one"),
            count_where(misses_second).alias("missed_both"),
        )

    counts = _aggregate_by_trigger_and_pane(events, [], newest_before=F.lit(True))
    return counts.agg(F.array(*map(count_losses, delays)).alias("losses")).select(
        F.inline("losses")
    )
