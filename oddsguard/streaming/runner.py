"""Base class for streaming jobs and the runner that executes them."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from oddsguard.session import setting
from oddsguard.settings import TRIGGER_SECONDS
from oddsguard.sources.table import Batch
from oddsguard.streaming.clock import WatermarkClock

_ADAPTIVE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query, defined by a transformation of the input and a write for each output micro-batch."""

    name: str
    output_mode = "append"

    def transform(self, stream: DataFrame, clock: WatermarkClock) -> DataFrame:
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch. After a restart, Spark may replay it with the same `batch`.

        A replayed batch must still be evaluated, because Spark rebuilds its state from it.
        """


@dataclass(frozen=True)
class Runner:
    """Runs streaming jobs with a shared checkpoint root and trigger configuration.

    With `trigger_seconds=None`, a job processes the available input and stops. Windows that later events could still
    update stay open for the next run, unless `input_complete` signals the end of the input. See `WatermarkClock` for
    `disorder_seconds`.
    """

    checkpoints: str
    trigger_seconds: int | None = TRIGGER_SECONDS
    input_complete: bool = False
    disorder_seconds: int = 0

    def start(self, job: StreamJob, stream: DataFrame) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint, without blocking."""
        return self._start(
            job, stream, self._clock(job, stream), self.trigger_seconds, lambda: None
        )

    def run(
        self,
        job: StreamJob,
        stream: DataFrame,
        produce_input: Callable[[], bool] | None = None,
    ) -> StreamingQuery:
        """Run the job to completion, raising its exception if it fails.

        Callers that generate the input can pass `produce_input`, which is called after each batch and returns False
        once the input is exhausted.
        """
        if not (self.input_complete or produce_input):
            query = self.start(job, stream)
            query.awaitTermination()
            return query

        def after_batch() -> None:
            if produce_input and not produce_input() and self.input_complete:
                clock.end_input()

        clock = self._clock(job, stream)
        query = self._start(job, stream, clock, 0, after_batch)
        try:
            query.processAllAvailable()
            if self.input_complete:
                clock.end_input()
                query.processAllAvailable()
        finally:
            query.stop()
        return query

    def _clock(self, job: StreamJob, stream: DataFrame) -> WatermarkClock:
        return WatermarkClock(
            stream.sparkSession, f"{self.checkpoints}/{job.name}", self.disorder_seconds
        )

    def _start(
        self,
        job: StreamJob,
        stream: DataFrame,
        clock: WatermarkClock,
        trigger_seconds: int | None,
        after_batch: Callable[[], None],
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a new query whose batch IDs restart at 0 is not mistaken
            # for an earlier one.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            # Spark disables adaptive query execution for stateful queries, including their batch writes, so restore it.
            with setting(
                batch_df.sparkSession,
                _ADAPTIVE_ENABLED_KEY,
                spark.conf.get(_ADAPTIVE_ENABLED_KEY),
            ):
                job.absorb(batch_df, Batch(f"{job.name}-{query_id}", batch_id))
            after_batch()

        spark = stream.sparkSession
        trigger = (
            {"availableNow": True}
            if trigger_seconds is None
            else {"processingTime": f"{trigger_seconds} seconds"}
        )
        writer = (
            job.transform(stream, clock)
            .writeStream.outputMode(job.output_mode)
            .foreachBatch(process_batch)
        )
        with _START_LOCK, setting(
            spark, _SHUFFLE_PARTITIONS_KEY, _num_state_partitions(spark)
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.checkpoints}/{job.name}"
            )


def _num_state_partitions(spark: SparkSession) -> str:
    """Return the session's shuffle partition count if set explicitly, otherwise one partition per core.

    Every partition commits its state in every batch, so Spark's default of 200 is too expensive on a small cluster.
    """
    return spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
