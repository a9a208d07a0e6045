"""CLI subcommands. Each public function defines a command, and its parameters define the command's options."""

import json
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsguard import settings
from oddsguard.functions.times import to_timestamp_column
from oddsguard.jobs import incremental, landing, marts, reviews, training, upkeep
from oddsguard.jobs.collector import run_collector
from oddsguard.jobs.redrive import redrive_dead_letters
from oddsguard.models.unusual_minutes import DEFAULT_TOP_N
from oddsguard.operators.arrivals import MAX_LEAD_SECONDS
from oddsguard.operators.checking import check_events
from oddsguard.operators.encoding import encode_events
from oddsguard.operators.frames import DEFAULT_SOURCE
from oddsguard.operators.listings import active_tokens, extract_settlements
from oddsguard.operators.tuning import ALERT_RATE
from oddsguard.operators.validation import schema_violations
from oddsguard.plans.directory import discover_queries
from oddsguard.schemas import EVENT_JSON_SCHEMA
from oddsguard.settings import Thresholds
from oddsguard.sources.captures import read_capture
from oddsguard.sources.lake import Lake, Marts
from oddsguard.sources.topics import Topic
from oddsguard.streaming import monitors
from oddsguard.streaming.ingest import IngestJob, TopicMirrorJob
from oddsguard.streaming.landing import DeduplicationJob, LakeLandingJob, PriceFlagJob
from oddsguard.streaming.runner import Runner
from oddsguard.streaming.windows import WatermarkedWindowJob

_MAX_DISPLAY_ROWS = 50


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _to_utc_date(timestamp: datetime | None) -> date:
    return (timestamp or datetime.now(UTC)).astimezone(UTC).date()


def ingest(
    frame_stream: DataFrame,
    topic: Topic,
    dead_letters: Topic,
    runner: Runner,
    source: str = DEFAULT_SOURCE,
) -> None:
    """Stream raw frames to the event topic, routing input that yields no event to the dead-letter topic."""
    runner.run(IngestJob(topic, dead_letters, source), frame_stream)


def stream(
    subscription: DataFrame,
    lake: Lake,
    runner: Runner,
    swing_range: float = settings.SWING_THRESHOLD,
) -> None:
    """Stream the event topic into the valid, dlq and flagged zones."""
    runner.run(LakeLandingJob(lake, swing_range), subscription)


def collect(
    frame_stream: DataFrame,
    listings: str,
    topic: Topic,
    dead_letters: Topic,
    lake: Lake,
    serving: Marts,
    runner: Runner,
    thresholds: Thresholds,
    source: str = DEFAULT_SOURCE,
) -> None:
    """Run the collector once: ingest new frames, land them in the lake, then run the batch cycle."""
    read_listings = partial(read_capture, lake.spark, listings, "market_listings")
    ingest_job = IngestJob(topic, dead_letters, source)
    run_collector(
        frame_stream, read_listings, ingest_job, lake, serving, runner, thresholds
    ).show()


def tail(subscription: DataFrame, copy: Topic, runner: Runner) -> None:
    """Copy a topic's records as text to another topic or directory."""
    runner.run(TopicMirrorJob(copy), subscription)


def deduplicate(event_stream: DataFrame, lake: Lake, runner: Runner) -> None:
    """Deduplicate an event stream and write it to the valid zone."""
    runner.run(DeduplicationJob(lake), event_stream)


def watch_swings(
    event_stream: DataFrame,
    lake: Lake,
    runner: Runner,
    swing_range: float = settings.SWING_THRESHOLD,
) -> None:
    """Flag price swings in a stream of validated events."""
    runner.run(PriceFlagJob(lake, swing_range), event_stream)


def watch_windows(event_stream: DataFrame, lake: Lake, runner: Runner) -> None:
    """Maintain sliding-window aggregates with a standard watermark, landing all events and counting late arrivals."""
    runner.run(WatermarkedWindowJob(lake), event_stream)


def watch_volume(
    spark: SparkSession,
    event_stream: DataFrame,
    store: str,
    runner: Runner,
    volume_z: float = settings.VOLUME_Z_THRESHOLD,
) -> None:
    """Flag volume bursts as each one-minute window closes."""
    runner.run(monitors.VolumeBurstMonitor(spark, store, volume_z), event_stream)


def watch_coherence(
    spark: SparkSession,
    event_stream: DataFrame,
    store: str,
    runner: Runner,
    coherence_tolerance: float = settings.COHERENCE_TOLERANCE,
) -> None:
    """Maintain a live table of the sum of outcome prices per market."""
    runner.run(
        monitors.CoherenceMonitor(spark, store, coherence_tolerance), event_stream
    )


def watch_rejects(
    spark: SparkSession, subscription: DataFrame, store: str, runner: Runner
) -> None:
    """Maintain a live table of hourly reject rates."""
    runner.run(monitors.RejectRateMonitor(spark, store), subscription)


def watch_closed(
    spark: SparkSession,
    event_stream: DataFrame,
    listings: str,
    store: str,
    runner: Runner,
) -> None:
    """Raise an alert for every trade timestamped after its market closed."""
    monitor = monitors.TradesAfterCloseMonitor(spark, store)
    monitor.refresh_catalogue(read_capture(spark, listings, "market_listings"))
    runner.run(monitor, event_stream)


def print_schema() -> None:
    """Print the event schema as a JSON Schema document for producers."""
    print(json.dumps(EVENT_JSON_SCHEMA, indent=2))


def write_schema(spark: SparkSession, schema: str) -> None:
    """Write the event schema to a new JSON Schema file."""
    reviews.write_schema(spark, schema)


def check_schema(
    spark: SparkSession,
    topic: Topic,
    schema: str,
    proposed: str | None = None,
    output: str | None = None,
) -> None:
    """Count a topic's schema violations by field and keyword, or compare the schema with a proposed one."""
    if proposed:
        report_df = reviews.compare_schema_files(topic.read(spark), schema, proposed)
    else:
        violations_df = schema_violations(
            topic.read(spark), reviews.read_schema(spark, schema)
        )
        report_df = (
            violations_df.groupBy("field", "keyword").count().orderBy(F.desc("count"))
        )
    _write_or_show(report_df, output)


def check_clocks(
    spark: SparkSession,
    events: str,
    store: str,
    max_lead_seconds: int = MAX_LEAD_SECONDS,
    output: str | None = None,
) -> None:
    """Store future-dated events (event time well after arrival) for review, and report them by source and day."""
    _write_or_show(
        reviews.review_future_dated(
            read_capture(spark, events, "market_events"), store, max_lead_seconds
        ),
        output,
    )


def subscriptions(
    spark: SparkSession,
    listings: str,
    max_markets: int | None = None,
    output: str | None = None,
) -> None:
    """List the tokens of markets that are active and not closed."""
    _write_or_show(
        active_tokens(read_capture(spark, listings, "market_listings"), max_markets),
        output,
    )


def resolve(spark: SparkSession, listings: str, lake: Lake) -> None:
    """Rebuild the resolutions zone from the catalogue's closed listings."""
    marts.refresh_resolutions(lake, read_capture(spark, listings, "market_listings"))


def build(lake: Lake, thresholds: Thresholds) -> None:
    """Rebuild and test the marts. Exit with status 1 if a data test fails."""
    print(f"{len(marts.build_marts(lake, thresholds))} data tests passed")


def publish(lake: Lake, serving: Marts) -> None:
    """Copy the dashboard's marts to the serving directory."""
    print(json.dumps(marts.publish_marts(lake.marts, serving)))


def cycle(
    spark: SparkSession,
    listings: str,
    lake: Lake,
    serving: Marts,
    thresholds: Thresholds,
) -> None:
    """Run resolve, build and publish, then show the reconciliation counts. Intended to run every 15 minutes."""
    marts.run_batch_cycle(
        lake,
        serving,
        lambda: read_capture(spark, listings, "market_listings"),
        thresholds,
    ).show()


def health(serving: Marts) -> None:
    """Print feed health metrics and their grades from the published marts."""
    print(json.dumps(marts.get_serving_health(serving).first().asDict()))


def freshness(
    spark: SparkSession,
    serving: Marts | None = None,
    uploads: str | None = None,
    as_of: datetime | None = None,
    max_age_seconds: int = settings.MAX_AGE_SECONDS,
) -> None:
    """Check published mart freshness. If any are stale, report their names and ages and exit with status 1."""
    if (serving is None) == (uploads is None):
        raise SystemExit("give either --serving or --uploads")
    if serving:
        upload_log_df = upkeep.list_published_files(serving, marts.PUBLISHED_MARTS)
    else:
        upload_log_df = read_capture(spark, uploads, "mart_uploads")
    now = to_timestamp_column(as_of) if as_of else F.current_timestamp()
    upkeep.require_fresh_marts(upload_log_df, now, max_age_seconds).show(truncate=False)


def prune(
    lake: Lake, as_of: datetime | None = None, days: int = settings.RETENTION_DAYS
) -> None:
    """Remove expired date partitions from the valid and dlq zones."""
    print(json.dumps(upkeep.prune_lake(lake, _to_utc_date(as_of), days)))


def compact(lake: Lake, target_file_bytes: int = upkeep.TARGET_FILE_BYTES) -> None:
    """Compact small files in every date-partitioned zone."""
    for zone in lake.dated_zones.values():
        upkeep.compact(zone, target_file_bytes)


def maintain(
    lake: Lake,
    as_of: datetime | None = None,
    days: int = settings.RETENTION_DAYS,
    target_file_bytes: int = upkeep.TARGET_FILE_BYTES,
) -> None:
    """Remove expired partitions, then compact small files. Intended to run daily."""
    print(
        json.dumps(
            upkeep.run_maintenance(lake, _to_utc_date(as_of), days, target_file_bytes)
        )
    )


def land(
    spark: SparkSession,
    records: str,
    lake: Lake,
    name: str,
    swing_range: float = settings.SWING_THRESHOLD,
) -> None:
    """Batch-load a captured topic into the lake zones, with the same result as the streaming job."""
    landing.land_capture(
        lake, read_capture(spark, records, "event_topic"), name, swing_range
    )


def backfill(spark: SparkSession, records: str, lake: Lake) -> None:
    """Backfill events from a captured topic that are not yet in the lake."""
    landing.backfill_topic(
        lake, check_events(read_capture(spark, records, "event_topic"))
    )


def backfill_frames(
    spark: SparkSession,
    frames: str,
    lake: Lake,
    name: str,
    source: str = DEFAULT_SOURCE,
    coherence_tolerance: float = settings.COHERENCE_TOLERANCE,
) -> None:
    """Run the full pipeline from captured frames to the coherence mart."""
    landing.backfill_frames(
        lake,
        read_capture(spark, frames, "venue_frames"),
        name,
        source,
        coherence_tolerance,
    )


def redrive(lake: Lake) -> None:
    """Redrive dead-letter records that have only formatting errors into the valid zone."""
    redrive_dead_letters(lake).groupBy("old_reason", "recovered").count().show(
        truncate=False
    )


def replay(lake: Lake, topic: Topic) -> None:
    """Republish events from the valid zone to a topic."""
    topic.publish(encode_events(lake.valid.rows()))


def merge_bars(spark: SparkSession, events: str, store: str, load: int) -> None:
    """Merge a numbered batch of events into the stored minute bars."""
    incremental.BarStore(spark, store).merge(
        read_capture(spark, events, "market_events"), load
    )


def merge_resolutions(spark: SparkSession, listings: str, store: str) -> None:
    """Merge a batch of listings into the stored resolutions."""
    settlements_df = extract_settlements(
        read_capture(spark, listings, "market_listings")
    )
    incremental.ResolutionStore(spark, store).merge(settlements_df)


def merge_summaries(spark: SparkSession, events: str, store: str, load: int) -> None:
    """Merge a numbered batch of events into the stored daily summaries."""
    incremental.SummaryStore(spark, store).merge(
        read_capture(spark, events, "market_events"), load
    )


def summarize(
    spark: SparkSession, lake: Lake, store: str, output: str | None = None
) -> None:
    """Store daily summaries of the lake's full event history and use them to estimate distinct counts."""
    summary_store = incremental.SummaryStore(spark, store)
    summary_store.follow(lake)
    _write_or_show(summary_store.distinct_counts().orderBy(F.desc("period")), output)


def learn_prices(lake: Lake, model: str, output: str | None = None) -> None:
    """Train a price recalibration model on the calibration mart and save it."""
    _write_or_show(
        training.train_recalibration(lake.marts["calibration_scores"].read(), model),
        output,
    )


def correct_prices(lake: Lake, model: str, output: str | None = None) -> None:
    """Turn the latest prices of open markets into probabilities with a model from learn-prices."""
    bars_df = lake.marts["minute_bars"].read()
    _write_or_show(
        training.recalibrate_open_prices(bars_df, lake.resolutions.read(), model),
        output,
    )


def learn_swings(
    lake: Lake, model: str, as_of: datetime | None = None, output: str | None = None
) -> None:
    """Train a model of next-minute price swing risk and score the last two days."""
    now = to_timestamp_column(as_of or datetime.now(UTC))
    _write_or_show(
        training.train_swing_risk(lake.marts["minute_bars"].read(), now, model), output
    )


def learn_peers(lake: Lake, model: str, output: str | None = None) -> None:
    """Cluster the lake's assets into peer groups by trading pattern."""
    _write_or_show(training.train_peer_groups(lake.valid.read(), model), output)


def learn_thresholds(
    lake: Lake, model: str, alert_rate: float = ALERT_RATE, output: str | None = None
) -> None:
    """Derive swing and volume thresholds that give every peer group the same alert rate."""
    _write_or_show(
        training.train_peer_thresholds(lake.valid.read(), model, alert_rate), output
    )


def learn_minutes(
    lake: Lake, model: str, top: int = DEFAULT_TOP_N, output: str | None = None
) -> None:
    """Train an anomaly detection model on minute bars and list the top anomalies not flagged by any rule."""
    _write_or_show(
        training.train_anomaly_model(lake.marts["minute_bars"].read(), model, top),
        output,
    )


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query on a directory of captures."""
    available_queries = discover_queries()
    if name not in available_queries:
        raise SystemExit(
            f"there is no query named {name}; the command 'queries' lists them"
        )
    _write_or_show(available_queries[name](spark, data), output)


def queries() -> None:
    """List the predefined queries."""
    for name, query_fn in sorted(discover_queries().items()):
        print(f"{name:30}{query_fn.__doc__.splitlines()[0]}")
