"""First streaming stage: ingest raw venue frames into the event topic."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsguard.operators.encoding import encode_dead_letters, encode_events
from oddsguard.operators.frames import (
    DEFAULT_SOURCE,
    extract_dead_letters,
    decode,
    extract_events,
)
from oddsguard.sources.table import Batch
from oddsguard.sources.topics import Topic
from oddsguard.sources.workspace import cached, run_concurrently
from oddsguard.streaming.runner import StreamJob


@dataclass
class IngestJob(StreamJob):
    """Decodes each frame once and routes each message to either the event topic or the dead-letter topic.

    The job is stateless and needs no shuffle. Unparseable timestamps are passed through as the venue sent them.
    """

    events: Topic
    dead_letters: Topic
    source: str = DEFAULT_SOURCE
    name = "ingest"

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(decode(batch_df)) as decoded:
            decoded.count()
            records = encode_events(
                extract_events(decoded, self.source),
                unreadable_time=F.col("raw_timestamp"),
            )
            outputs = (self.events, records), (
                self.dead_letters,
                encode_dead_letters(extract_dead_letters(decoded)),
            )
            run_concurrently(
                batch_df.sparkSession,
                [partial(topic.publish, df, batch) for topic, df in outputs],
            )


@dataclass
class TopicMirrorJob(StreamJob):
    """Mirrors a subscription's records to another topic as text. Use it to capture a Kafka topic in a directory."""

    copy: Topic
    name = "tail"

    def absorb(self, batch_df: DataFrame, batch: Batch) -> None:
        self.copy.publish(batch_df, batch)
