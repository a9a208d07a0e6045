"""Streaming monitors. Each writes its results to tables under one directory for dashboards to read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsguard.functions.ticks import is_trade
from oddsguard.jobs.landing import reduce_output_files
from oddsguard.operators import volume
from oddsguard.operators.checking import check_events
from oddsguard.operators.coherence import flag_incoherent_totals
from oddsguard.operators.listings import closings
from oddsguard.operators.reports import hourly_reject_rate
from oddsguard.operators.trades import trades_after_close
from oddsguard.schemas import BOOLEAN, DOUBLE, TIMESTAMP, LONG, STRING, columns
from oddsguard.settings import COHERENCE_TOLERANCE, VOLUME_Z_THRESHOLD
from oddsguard.sources.table import Batch, Partitioning, Store, Table
from oddsguard.streaming.clock import WatermarkClock
from oddsguard.streaming.runner import StreamJob
from oddsguard.streaming.state import emit_market_updates, emit_closed_minutes


class VolumeBurstMonitor(StreamJob):
    """Scores each minute's volume against the asset's history as the minute closes. Only outliers are written."""

    name = "volume_bursts"
    FLAG = columns(
        asset_id=STRING,
        minute=TIMESTAMP,
        volume=DOUBLE,
        n_history=LONG,
        z=DOUBLE,
        rule=STRING,
    )

    def __init__(
        self, spark: SparkSession, path: str, threshold: float = VOLUME_Z_THRESHOLD
    ) -> None:
        self.threshold = threshold
        self.flags = Table(
            Store(spark, path),
            "flags",
            self.FLAG,
            Partitioning.by_date("flag_date", of="minute"),
        )

    def transform(self, stream: DataFrame, clock: WatermarkClock) -> DataFrame:
        scored = volume.score_from_moments(emit_closed_minutes(stream, clock))
        return scored.filter(volume.is_outlier(self.threshold)).withColumn(
            "rule", F.lit(volume.RULE)
        )

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        self.flags.append(reduce_output_files(batch_df), batch)


class CoherenceMonitor(StreamJob):
    """Tracks each market's current sum of outcome prices, regardless of tick arrival order.

    Each batch appends only the changed markets to `markets`, where the highest `revision` per market is current.
    Every `batches_per_fold` batches, the table is compacted to remove superseded revisions.
    """

    name, output_mode = "live_coherence", "update"
    MARKET = columns(
        market_id=STRING,
        revision=LONG,
        n_outcomes=LONG,
        last_event_ts=TIMESTAMP,
        outcome_sum=DOUBLE,
        deviation=DOUBLE,
        is_incoherent=BOOLEAN,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tolerance: float = COHERENCE_TOLERANCE,
        batches_per_fold: int = 60,
    ) -> None:
        self.tolerance = tolerance
        self.batches_per_fold = batches_per_fold
        self.markets = Table(Store(spark, path), "markets", self.MARKET)

    def transform(self, stream: DataFrame, clock: WatermarkClock) -> DataFrame:
        return flag_incoherent_totals(emit_market_updates(stream), self.tolerance)

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        if (batch.number + 1) % self.batches_per_fold:
            self.markets.append(reduce_output_files(batch_df), batch)
        else:
            self.markets.merge(
                batch_df,
                lambda existing, updates: self._latest(existing.unionByName(updates)),
                batch,
            )

    def current(self) -> DataFrame:
        """Return the latest row for each market with at least two assets."""
        return self._latest(self.markets.read()).drop("revision")

    def _latest(self, revisions: DataFrame) -> DataFrame:
        agg_exprs = (
            F.max_by(name, "revision").alias(name) for name in self.MARKET.names[1:]
        )
        return revisions.groupBy("market_id").agg(*agg_exprs)


class RejectRateMonitor(StreamJob):
    """Tracks the reject rate and grade per arrival hour. Each batch rewrites only the affected date partitions.

    There is no watermark: the state is just two counters per hour, and late records are always counted.
    """

    name, output_mode = "reject_rate", "update"
    HOUR = columns(
        hour_start=TIMESTAMP,
        valid_count=LONG,
        dlq_count=LONG,
        reject_rate=DOUBLE,
        grade=STRING,
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.hours = Table(
            Store(spark, path),
            "hours",
            self.HOUR,
            Partitioning.by_date("day", of="hour_start"),
        )

    def transform(self, stream: DataFrame, clock: WatermarkClock) -> DataFrame:
        return hourly_reject_rate(check_events(stream))

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return reduce_output_files(
                existing.join(updates, "hour_start", "left_anti").unionByName(updates)
            )

        self.hours.merge(batch_df, upsert, batch)


class TradesAfterCloseMonitor(StreamJob):
    """Reports every trade timestamped after the catalogue listed its market as closed."""

    name = "trades_after_close"
    CLOSING = columns(asset_id=STRING, closed_at=TIMESTAMP, won=LONG)
    ALERT = columns(
        event_id=STRING,
        market_id=STRING,
        asset_id=STRING,
        event_ts=TIMESTAMP,
        price=DOUBLE,
        size=DOUBLE,
        closed_at=TIMESTAMP,
        won=LONG,
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        store = Store(spark, path)
        self.closings = Table(store, "closings", self.CLOSING)
        self.alerts = Table(
            store,
            "alerts",
            self.ALERT,
            Partitioning.by_date("event_date", of="event_ts"),
        )

    def refresh_catalogue(self, listings: DataFrame) -> None:
        """Overwrite the stored token close times. If called between micro-batches, it applies from the next one."""
        self.closings.replace(closings(listings))

    def transform(self, stream: DataFrame, clock: WatermarkClock) -> DataFrame:
        return stream.filter(is_trade())

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        self.alerts.append(trades_after_close(batch_df, self.closings.read()), batch)
