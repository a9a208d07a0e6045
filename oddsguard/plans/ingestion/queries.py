"""Ingestion and normalization of venue frames into canonical events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsguard.jobs.landing import backfill_frames
from oddsguard.operators import encoding, frames, order_books, wire_audits
from oddsguard.schemas import EVENT_FIELDS
from oddsguard.sources.captures import Captures
from oddsguard.sources.lake import Lake
from oddsguard.sources.topics import FolderTopic
from oddsguard.sources.workspace import materialize, new_temp_path
from oddsguard.streaming.ingest import IngestJob
from oddsguard.streaming.runner import Runner

_PRICE_EVENT_COLUMNS = (
    "event_id",
    "event_ts",
    "market_id",
    "asset_id",
    "outcome",
    "price",
)


def _normalize_messages(
    spark: SparkSession, data_dir: str, message_type: frames.MessageType, *columns: str
) -> DataFrame:
    messages = frames.decode(Captures(spark, data_dir).frames()).filter(
        F.col("message_type") == message_type.name
    )
    return frames.extract_events(messages).select("frame_id", "message_pos", *columns)


def split_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode parseable frames into one row per message, handling both single messages and arrays."""
    return frames.split_frames(Captures(spark, data_dir).frames())


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each trade message into a canonical event."""
    return _normalize_messages(
        spark, data_dir, frames.TRADES, *_PRICE_EVENT_COLUMNS, "size", "side"
    )


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each entry of each price-change message into a canonical quote."""
    return _normalize_messages(
        spark,
        data_dir,
        frames.QUOTES,
        "change_pos",
        *_PRICE_EVENT_COLUMNS,
        "size",
        "side",
    )


def normalize_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each order book into a canonical event priced at its first bid."""
    return _normalize_messages(spark, data_dir, frames.BOOKS, *_PRICE_EVENT_COLUMNS)


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize trades, quotes and books in one pass over the frames, keeping lineage to the source message."""
    events = frames.normalize_frames(Captures(spark, data_dir).frames())
    return events.select("frame_id", "message_pos", "change_pos", *EVENT_FIELDS)


def ingest_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish frames and messages that yield no event to a dead-letter topic, and return them with the reason."""
    dead_letters = materialize(
        frames.extract_dead_letters(frames.decode(Captures(spark, data_dir).frames()))
    )
    FolderTopic(new_temp_path(spark, "dead-letters")).publish(
        encoding.encode_dead_letters(dead_letters)
    )
    return dead_letters.select("frame_id", "message_pos", "raw", "reject_reason")


def ingest_venue_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the frames to an event topic and a dead-letter topic, and read the events back."""
    base_dir = new_temp_path(spark, "ingest")
    event_topic = FolderTopic(f"{base_dir}/events")
    dead_letter_topic = FolderTopic(f"{base_dir}/dead_letters")
    runner = Runner(f"{base_dir}/checkpoints", trigger_seconds=None)
    runner.run(
        IngestJob(event_topic, dead_letter_topic),
        Captures(spark, data_dir).stream("venue_frames"),
    )
    return encoding.decode_events(event_topic.read(spark))


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake's events to a topic as keyed JSON records, preserving nulls and microsecond precision."""
    records = encoding.encode_events(Captures(spark, data_dir).events())
    FolderTopic(new_temp_path(spark, "replay")).publish(records)
    return records.select("record_key", "event_id", "event_ts", "payload")


def frames_to_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a lake from the frames and return its coherence mart."""
    lake = Lake(spark, new_temp_path(spark, "lake"))
    backfill_frames(lake, Captures(spark, data_dir).frames(), name="venue_frames")
    return lake.marts["market_coherence"].read()


def wire_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: the fields of each message type, their JSON types and when they were seen."""
    return wire_audits.profile_message_fields(Captures(spark, data_dir).frames())


def book_top_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order book lists its best bid first and whether it is crossed."""
    return wire_audits.audit_top_of_book(Captures(spark, data_dir).frames())


def rebuild_order_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild best bid, best ask and depths per asset and minute from snapshots and price-level updates."""
    return order_books.build_minute_books(
        order_books.extract_book_updates(Captures(spark, data_dir).frames())
    )
