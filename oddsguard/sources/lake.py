"""Table definitions for the data lake zones and marts."""

from pyspark.sql import SparkSession

from oddsguard import schemas
from oddsguard.sources.table import Partitioning, Store, Table


class Marts(Store):
    """A directory with one table per mart, used as either a build or a serving location."""

    def __getitem__(self, name: str) -> Table:
        return Table(self, name, schemas.MART_SCHEMAS[name])


class Lake(Store):
    """The tables under one lake path. A missing or empty zone reads as an empty table.

    valid        accepted events, partitioned by event_date
    dlq          rejected records with their raw payload and reason, partitioned by rejected_date
    flagged      price swings detected by the streaming job, partitioned by window_date
    resolutions  one winner-or-loser row per outcome token
    ingest_dlq   backfill frames and messages that produced no event, partitioned by received_date
    recovered    keys of dead letters redriven to valid, partitioned by rejected_date
    expired      daily summaries of events removed from valid by the retention policy
    marts        tables built from the zones
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        by_date = Partitioning.by_date
        by_rejected_date = by_date("rejected_date", of="rejected_at")
        self.valid = Table(
            self, "valid", schemas.EVENT_SCHEMA, by_date("event_date", of="event_ts")
        )
        self.dlq = Table(self, "dlq", schemas.REJECTED_RECORD_SCHEMA, by_rejected_date)
        self.flagged = Table(
            self,
            "flagged",
            schemas.SWING_FLAG_SCHEMA,
            by_date("window_date", of="window_start"),
        )
        self.resolutions = Table(self, "resolutions", schemas.RESOLUTION_SCHEMA)
        self.ingest_dlq = Table(
            self,
            "ingest_dlq",
            schemas.INGEST_DEAD_LETTER_SCHEMA,
            by_date("received_date", of="received_at"),
        )
        self.recovered = Table(
            self, "recovered", schemas.DEAD_LETTER_KEY_SCHEMA, by_rejected_date
        )
        self.expired = Table(self, "expired", schemas.DAILY_SUMMARY_SCHEMA)
        self.marts = Marts(spark, f"{self.path}/marts")

    @property
    def dated_zones(self) -> dict[str, Table]:
        return {
            zone.name: zone
            for zone in (self.valid, self.dlq, self.flagged, self.ingest_dlq)
        }
