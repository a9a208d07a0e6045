"""Readers for captured inputs: Parquet tables of frames, topic records, events, listings and uploads."""

from pyspark.sql import DataFrame, SparkSession

from oddsguard.schemas import CAPTURE_SCHEMAS


def read_capture(
    spark: SparkSession, path: str, name: str, nested: bool = False
) -> DataFrame:
    """Read the Parquet file or directory at `path` using the declared schema of capture `name`.

    Set `nested` to read files recursively from subdirectories that are not partitions.
    """
    return spark.read.schema(CAPTURE_SCHEMAS[name]).parquet(
        path, recursiveFileLookup=nested
    )


def stream_capture(
    spark: SparkSession,
    path: str,
    name: str,
    max_per_trigger: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Stream a capture's files as they appear, oldest first, with at most `max_per_trigger` per micro-batch."""
    reader = spark.readStream.schema(CAPTURE_SCHEMAS[name]).option(
        "recursiveFileLookup", nested
    )
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    # The file stream source only accepts a single file if its path is a glob pattern.
    return reader.parquet(
        path.removesuffix("t") + "[t]" if path.endswith(".parquet") else path
    )


class Captures:
    """Reader for a directory of captures stored as NAME.parquet."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def events(self) -> DataFrame:
        return self.read("market_events")

    def listings(self) -> DataFrame:
        return self.read("market_listings")

    def topic(self) -> DataFrame:
        return self.read("event_topic")

    def frames(self) -> DataFrame:
        return self.read("venue_frames")

    def read(self, name: str) -> DataFrame:
        return read_capture(self.spark, self.path_of(name), name)

    def stream(self, name: str) -> DataFrame:
        return stream_capture(self.spark, self.path_of(name), name)

    def path_of(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
