"""Topics of keyed JSON records, backed by Kafka or a directory.

Both backends are read as a stream of record_id, received_at, record_key and payload.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsguard.schemas import CAPTURE_SCHEMAS
from oddsguard.sources.captures import read_capture, stream_capture
from oddsguard.sources.files import Folder
from oddsguard.sources.table import Batch

_KAFKA_SCHEME = "kafka://"
# A Kafka record's id packs the partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 47


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files of UTF-8 text. Each batch is published atomically as a subdirectory."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_capture(spark, self.path, "event_topic", nested=True)

    def subscribe(
        self, spark: SparkSession, max_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream all existing and new records, with at most `max_per_trigger` files per micro-batch."""
        Folder(spark, self.path).make()
        return stream_capture(
            spark, self.path, "event_topic", max_per_trigger, nested=True
        )

    def publish(self, records: DataFrame, batch: Batch | None = None) -> None:
        """Publish records, with exactly-once semantics if `batch` is given."""
        if "received_at" not in records.columns:
            records = records.withColumn("received_at", F.current_timestamp())
        folder = Folder(records.sparkSession, self.path)
        staging_id = uuid.uuid4().hex
        output_df = records.select(
            *(
                name
                for name in CAPTURE_SCHEMAS["event_topic"].names
                if name in records.columns
            )
        )
        output_df.write.parquet(f"{folder.path}/_{staging_id}")
        folder.move(f"_{staging_id}", (batch or Batch(staging_id)).name)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath.

    A new subscription starts at `starting_offsets`. On restart, it resumes from its checkpointed offsets.
    """

    servers: str
    name: str
    starting_offsets: str = "latest"

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka")
            .options(**self._options(subscribe=self.name))
            .load()
        )

    def subscribe(
        self, spark: SparkSession, max_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream the topic, with at most `max_per_trigger` records per micro-batch."""
        options = self._options(
            subscribe=self.name, startingOffsets=self.starting_offsets
        )
        if max_per_trigger:
            options["maxOffsetsPerTrigger"] = str(max_per_trigger)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, records: DataFrame, batch: Batch | None = None) -> None:
        """Publish records. `batch` is ignored because the connector only supports at-least-once delivery."""
        to_kafka_records(records).write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()

    def _options(self, **options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options}


Topic = FolderTopic | KafkaTopic


def open_topic(location: str) -> Topic:
    """Return a KafkaTopic for kafka://HOST:PORT[,HOST:PORT]/NAME, or a FolderTopic for any other path."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}HOST:PORT/NAME, got {location}")
    return KafkaTopic(servers, name)


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to topic records, decoding the key and value as strings."""
    return kafka_df.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("record_id"),
        F.col("timestamp").alias("received_at"),
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("record_key"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Encode topic records as UTF-8 keys and values. Records without a key are spread across all partitions."""
    key = F.nullif(F.col("record_key"), F.lit(""))
    return records.select(
        key.cast("binary").alias("key"), F.col("payload").cast("binary").alias("value")
    )
