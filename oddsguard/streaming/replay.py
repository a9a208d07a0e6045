"""Utilities for replaying a captured table in arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oddsguard.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    floor_timestamp,
)
from oddsguard.settings import REPLAY_PERIOD_SECONDS
from oddsguard.sources.files import Folder
from oddsguard.sources.workspace import new_temp_path
from oddsguard.streaming.runner import Runner, StreamJob


def _write_by_period(
    rows: DataFrame, time: str, period_seconds: int, folder: Folder, subdir: str
) -> list[str]:
    """Write one partition per non-empty, epoch-aligned period and return the paths, oldest first.

    Runs in a single pass without a shuffle.
    """
    period = F.unix_seconds(floor_timestamp(time, period_seconds))
    rows.withColumn("period", period).write.partitionBy("period").parquet(
        f"{folder.path}/{subdir}"
    )
    return [
        f"{subdir}/{name}"
        for name in sorted(
            folder.names(subdir), key=lambda name: int(name.partition("=")[2])
        )
    ]


class Replay:
    """Replays captured rows through a streaming job as a single query, with one micro-batch per received_at period.

    Results therefore depend only on the rows and `period_seconds`, not on the file layout or the cluster. The
    period also bounds the state size of windowed jobs. Checkpoints are stored under `path`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period_seconds: int = REPLAY_PERIOD_SECONDS,
    ) -> None:
        self._folder = Folder(spark, path)
        self._period_seconds = period_seconds

    def play(
        self, job: StreamJob, rows: DataFrame, input_complete: bool = True
    ) -> StreamingQuery:
        """Run the job over `rows`. Call again with later-arriving rows to resume from the checkpoint."""
        folder = self._folder
        staging_dir = f"waiting/{len(folder.names('waiting'))}"
        pending_dirs = iter(
            _write_by_period(
                rows, "received_at", self._period_seconds, folder, staging_dir
            )
        )

        def publish_next_period() -> bool:
            period_dir = next(pending_dirs, None)
            return period_dir is not None and folder.move(
                period_dir, period_dir.replace("waiting", "inbox", 1)
            )

        folder.make("inbox")
        publish_next_period()
        stream = folder.spark.readStream.schema(rows.schema).parquet(
            f"{folder.path}/inbox", recursiveFileLookup=True
        )
        return Runner(f"{folder.path}/checkpoints", input_complete=input_complete).run(
            job, stream, publish_next_period
        )


def daily_loads(rows: DataFrame, time: str) -> list[DataFrame]:
    """Split `rows` into one Parquet-backed DataFrame per UTC date present, oldest first, computing the input once."""
    folder = Folder(rows.sparkSession, new_temp_path(rows.sparkSession, "loads"))
    partitions = _write_by_period(rows, time, SECONDS_PER_DAY, folder, "days")
    return [
        folder.spark.read.schema(rows.schema).parquet(f"{folder.path}/{partition}")
        for partition in partitions
    ]


def last_days_apart(rows: DataFrame, days: int) -> list[DataFrame]:
    """Split `rows` into a historical load followed by one load for each of the last `days` UTC arrival dates present.

    Always returns `days + 1` DataFrames. The leading ones are empty if there are too few dates.
    """
    received_at = F.col("received_at")
    day_starts_df = rows.select(
        F.unix_micros(floor_timestamp(received_at, SECONDS_PER_DAY)).alias("start")
    ).distinct()
    day_starts = sorted(
        start
        for (start,) in day_starts_df.orderBy(F.desc("start")).limit(days).collect()
    )

    def arrived_before(micros: int) -> Column:
        return received_at < F.timestamp_micros(F.lit(micros))

    daily_dfs = [
        rows.filter(
            ~arrived_before(start)
            & arrived_before(start + SECONDS_PER_DAY * MICROS_PER_SECOND)
        )
        for start in day_starts
    ]
    history_df = rows.filter(arrived_before(day_starts[0])) if day_starts else rows
    return [history_df, *[rows.limit(0)] * (days - len(day_starts)), *daily_dfs]


def latest_arrival_time(rows: DataFrame) -> Column:
    """Return a capture's max received_at as a literal to use as the current time, or the epoch if it is empty."""
    (max_micros,) = rows.agg(F.max(F.unix_micros("received_at"))).first()
    return F.timestamp_micros(F.lit(max_micros or 0))
