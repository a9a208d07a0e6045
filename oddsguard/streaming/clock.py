"""Watermarking that closes an event-time window exactly when no more on-time events can arrive for it."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsguard.functions.times import add_seconds
from oddsguard.operators.relational import union_all
from oddsguard.operators.windows import WindowConfig
from oddsguard.sources.files import Folder

# An effectively infinite tolerance for out-of-order arrivals, in seconds.
UNBOUNDED_DELAY = 10**12

# Sentinels in epoch seconds: one later than any event, and an even later one near Spark's maximum timestamp.
_END_OF_STREAM_TIME = 8 * 10**12
_UNREACHABLE_TIME = 9 * 10**12


class WatermarkClock:
    """Manages the event-time and arrival-time watermarks of a windowed query.

    A watermark on event_ts alone would let one future-dated event close every open window, making results depend
    on micro-batch boundaries. Arrival time therefore drives a second watermark, and Spark uses the minimum.

    Input may be out of arrival order by up to `disorder_seconds`. With UNBOUNDED_DELAY, windows stay open until
    `end_input` is called.
    """

    def __init__(
        self, spark: SparkSession, checkpoint_dir: str, disorder_seconds: int = 0
    ) -> None:
        self._spark = spark
        self._disorder_seconds = disorder_seconds
        self._checkpoint = Folder(spark, checkpoint_dir)
        self._signals = Folder(spark, f"{checkpoint_dir}-clock")
        self._awaits_end = False

    def timely_windows(
        self,
        events: DataFrame,
        window_config: WindowConfig,
        arrivals: DataFrame,
        latest_start: Column | None = None,
    ) -> DataFrame:
        """Assign streaming events to the windows they arrived on time for, based on received_at.

        `arrivals` provides received_at for all input rows, including those that produced no event. Spark checkpoints
        only the minimum watermark, so event time is restored from the state store after a restart. `latest_start`
        extracts a state row's latest window start in epoch seconds, for state not keyed by an aggregation window.
        """
        self._awaits_end = True
        self._signals.make()
        self._resume(
            F.unix_seconds("key.window.start") if latest_start is None else latest_start
        )
        signals = self._spark.readStream.json(
            self._signals.path, "event_time long, arrival_time long"
        )
        event_streams = [
            events,
            _heartbeat_rows(signals, F.timestamp_seconds("event_time")),
        ]
        arrival_bound = add_seconds("received_at", -self._disorder_seconds)
        arrival_streams = [
            _heartbeat_rows(arrivals, arrival_bound),
            _heartbeat_rows(signals, F.timestamp_seconds("arrival_time")),
        ]
        delay = f"{window_config.lateness_seconds} seconds"
        watermarked = (
            union_all(dfs).withWatermark("event_ts", delay)
            for dfs in (event_streams, arrival_streams)
        )
        return window_config.assign_in_time(union_all(watermarked))

    def end_input(self) -> None:
        """Signal end of input. After this, only the event-time watermark keeps windows open."""
        if self._awaits_end:
            self._awaits_end = False
            self._signal(arrival_time=_END_OF_STREAM_TIME)

    def _resume(self, latest_start: Column) -> None:
        if self._checkpoint.names("commits"):
            (max_start,) = (
                self._spark.read.load(self._checkpoint.path, "statestore")
                .agg(F.max(latest_start))
                .first()
            )
            self._signal(event_time=max_start)

    def _signal(self, **epoch_seconds: int | None) -> None:
        self._signals.add_json(f"{uuid.uuid4().hex}.json", epoch_seconds)


def _heartbeat_rows(df: DataFrame, timestamp: Column) -> DataFrame:
    """Build heartbeat rows that advance a watermark but arrive too late to count in any window."""
    sentinel_ts = F.timestamp_seconds(F.lit(_UNREACHABLE_TIME))
    return df.filter(timestamp.isNotNull()).select(
        timestamp.alias("event_ts"), sentinel_ts.alias("received_at")
    )
