"""Streaming jobs that write to the lake. Each micro-batch updates all of its tables in one commit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.times import HOUR, SECONDS_PER_MINUTE
from oddsguard.jobs.landing import (
    reduce_output_files,
    route_records,
    drop_accepted_payloads,
)
from oddsguard.operators.checking import accepted, check_events
from oddsguard.operators.relational import enable_shuffle_reuse, union_all
from oddsguard.operators.sifting import split_by_uniqueness
from oddsguard.operators.windows import SLIDING_WINDOW, swing_flags, window_stats
from oddsguard.schemas import BINARY, EVENT_FIELDS, LONG, columns
from oddsguard.settings import SWING_THRESHOLD
from oddsguard.sources.lake import Lake
from oddsguard.sources.table import Batch, Change, Partitioning, Table
from oddsguard.sources.workspace import cached
from oddsguard.streaming.clock import WatermarkClock
from oddsguard.streaming.runner import StreamJob


@dataclass
class PriceFlagJob(StreamJob):
    """Detects price swings in closed windows of validated events and appends them to the flagged zone."""

    lake: Lake
    threshold: float = SWING_THRESHOLD
    name = "price_flags"

    def transform(self, stream: DataFrame, clock: WatermarkClock) -> DataFrame:
        return swing_flags(
            window_stats(clock.timely_windows(stream, SLIDING_WINDOW, stream)),
            self.threshold,
        )

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        self.lake.flagged.append(reduce_output_files(batch_df), batch)


@dataclass
class LakeLandingJob(StreamJob):
    """The main streaming job: validates every topic record and writes to the valid, dlq and flagged zones.

    With a file source, each record is parsed once because the window and zone branches reuse the same shuffle. With
    Kafka, Spark creates a separate subscription for each branch. Late and duplicate events are kept in valid.
    """

    lake: Lake
    threshold: float = SWING_THRESHOLD
    name = "lake"

    def transform(self, stream: DataFrame, clock: WatermarkClock) -> DataFrame:
        validated = enable_shuffle_reuse(
            drop_accepted_payloads(check_events(stream)).repartition(
                "record_id", "event_id", "received_at"
            )
        )
        flags = swing_flags(
            window_stats(
                clock.timely_windows(accepted(validated), SLIDING_WINDOW, stream)
            ),
            self.threshold,
        )
        return union_all([validated, flags.select(F.struct("*").alias("flag"))])

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        is_flag = F.col("flag").isNotNull()
        with cached(batch_df):
            batch_df.count()
            flags = {
                self.lake.flagged: reduce_output_files(
                    batch_df.filter(is_flag).select("flag.*")
                )
            }
            Change(self.lake).add(
                route_records(self.lake, batch_df.filter(~is_flag)) | flags
            ).commit(batch)


class DeduplicationJob(StreamJob):
    """Writes each distinct event to the valid zone once, no matter how late a duplicate arrives.

    Deduplication state is stored in the narrow `seen` table: each event's minute and a SHA-256 of all ten fields.
    A batch looks up only the minutes it contains, so a late event costs one extra minute lookup and the zone is not
    scanned. Events in the zone before the job's first run count as seen; those added later by other jobs do not.

    Only potential duplicates are shuffled as full rows. Other events are written by the task that read them.
    """

    name = "distinct_events"

    def __init__(self, lake: Lake) -> None:
        by_hour = Partitioning(
            "event_hour",
            LONG,
            lambda: F.floor(F.col("event_minute") * SECONDS_PER_MINUTE / HOUR),
        )
        self.lake = lake
        self.seen = Table(
            lake, "seen", columns(event_minute=LONG, digest=BINARY), by_hour
        )

    def transform(self, stream: DataFrame, clock: WatermarkClock) -> DataFrame:
        if self.lake.valid.exists() and not self.seen.exists():
            self.seen.append(_cluster_by_minute(_with_digest(self.lake.valid.rows())))
        return stream.select(*EVENT_FIELDS)

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(_with_digest(batch_df)) as incoming_df:
            unique_df, potential_duplicates, seen_digests = split_by_uniqueness(
                incoming_df, self.seen_around(incoming_df), ["digest"]
            )
            with cached(
                potential_duplicates.distinct().join(
                    seen_digests, "digest", "left_anti"
                )
            ) as deduplicated_df:
                if deduplicated_df.count() or not unique_df.isEmpty():
                    new_df = union_all([unique_df, deduplicated_df])
                    Change(self.lake).add(
                        {self.lake.valid: new_df, self.seen: _cluster_by_minute(new_df)}
                    ).commit(batch)

    def seen_around(self, incoming_df: DataFrame) -> DataFrame:
        """Read the stored digests for the minutes in `incoming_df`. The collect is bounded by its time range."""
        minutes = [
            minute
            for (minute,) in incoming_df.select("event_minute").distinct().collect()
        ]
        partitions = {
            f"event_hour={minute * SECONDS_PER_MINUTE // HOUR}" for minute in minutes
        }.intersection(self.seen.parts())
        return self.seen.read(partitions).filter(
            f"event_minute IN ({', '.join(map(str, minutes)) or 'NULL'})"
        )


def _with_digest(events: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, so equal values get the same hash.
    normalized = {
        "event_ts": F.unix_micros("event_ts"),
        "price": F.col("price") + 0.0,
        "size": F.col("size") + 0.0,
    }
    event_json = F.to_json(
        F.struct(
            *(normalized.get(name, F.col(name)).alias(name) for name in EVENT_FIELDS)
        )
    )
    minute = F.floor(F.unix_seconds("event_ts") / SECONDS_PER_MINUTE)
    return events.withColumns(
        {"event_minute": minute, "digest": F.unhex(F.sha2(event_json, 256))}
    )


def _cluster_by_minute(events: DataFrame) -> DataFrame:
    """Sort digests by minute so that lookups can skip row groups using Parquet statistics."""
    return events.select("event_minute", "digest").orderBy("event_minute", "digest")
