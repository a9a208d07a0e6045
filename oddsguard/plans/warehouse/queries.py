"""Building, publishing and maintaining stored tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsguard.functions.times import utc_date
from oddsguard.jobs import landing, marts, redrive, upkeep
from oddsguard.jobs.collector import run_collector
from oddsguard.jobs.incremental import BarStore
from oddsguard.operators.checking import accepted, check_events, get_rejected_records
from oddsguard.operators.relational import union_all
from oddsguard.settings import RETENTION_DAYS
from oddsguard.sources.captures import Captures
from oddsguard.sources.lake import Lake, Marts
from oddsguard.sources.table import Batch, Change
from oddsguard.sources.topics import FolderTopic
from oddsguard.sources.workspace import (
    materialize,
    new_temp_path,
    run_concurrently,
    write_aside,
)
from oddsguard.streaming.ingest import IngestJob
from oddsguard.streaming.replay import last_days_apart
from oddsguard.streaming.runner import Runner

# The expression summed to get each mart's control total, for quick comparison between builds.
_CONTROL_TOTAL_EXPRS = {
    "minute_bars": "ticks",
    "market_coherence": "outcome_sum",
    "volume_anomalies": "volume",
    "calibration_scores": "brier_score",
    "reconcile_stream_batch": "int(reconciliation_status = 'BOTH')",
    "ingest_summary": "valid_count",
    "dead_letter_reasons": "n",
    "recent_flags": "price_range",
}


def _create_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_temp_path(spark, "lake"))


def _create_lake_from_topic(captures: Captures) -> Lake:
    lake = _create_lake(captures.spark)
    landing.land_capture(lake, captures.topic(), name="event_topic")
    return lake


def _publish_without_catalogue(captures: Captures) -> tuple[Marts, dict[str, str]]:
    lake = _create_lake_from_topic(captures)
    marts.build_marts(lake, skip=["calibration_scores"])
    serving = Marts(captures.spark, new_temp_path(captures.spark, "serving"))
    return serving, marts.publish_marts(lake.marts, serving)


def _count_by_key(keys: list[str], **count_dfs: DataFrame) -> DataFrame:
    """Combine the inputs' `count` values by key into one column per input, filling missing keys with 0."""
    combined_df = union_all(
        df.withColumnRenamed("count", name) for name, df in count_dfs.items()
    )
    return combined_df.groupBy(*keys).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_dfs)
    )


def _control_totals(mart_store: Marts, mart_names: Iterable[str]) -> DataFrame:
    return union_all(
        mart_store[name]
        .read()
        .agg(
            F.lit(name).alias("mart"),
            F.count("*").alias("n_rows"),
            F.coalesce(
                F.sum(F.expr(_CONTROL_TOTAL_EXPRS[name])).cast("double"), F.lit(0.0)
            ).alias("control_total"),
        )
        for name in mart_names
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic, build and test the eight marts, and return each mart's row count and control total."""
    captures = Captures(spark, data_dir)
    lake = _create_lake(spark)
    load_tasks = [
        lambda: landing.land_capture(lake, captures.topic(), name="event_topic"),
        lambda: marts.refresh_resolutions(lake, captures.listings()),
    ]
    run_concurrently(spark, load_tasks)
    marts.build_marts(lake)
    return _control_totals(lake.marts, _CONTROL_TOTAL_EXPRS)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts and return their statuses and row counts. Skips calibration, as the lake has no catalogue."""
    serving, statuses = _publish_without_catalogue(Captures(spark, data_dir))
    return union_all(
        serving[name]
        .read()
        .agg(
            F.lit(name).alias("mart"),
            F.lit(status).alias("status"),
            F.when(F.lit(status == "exported"), F.count("*")).alias("n_rows"),
        )
        for name, status in statuses.items()
    )


def dashboard_health_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts, then compute feed health KPIs using only the serving layer."""
    serving, _ = _publish_without_catalogue(Captures(spark, data_dir))
    return marts.get_serving_health(serving)


def scheduled_batch_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic, run one full batch cycle and return the counts by reconciliation status."""
    captures = Captures(spark, data_dir)
    return marts.run_batch_cycle(
        _create_lake_from_topic(captures),
        Marts(spark, new_temp_path(spark, "serving")),
        captures.listings,
    )


def frames_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full collector before and after the last day's frames arrive, and return published control totals."""
    captures = Captures(spark, data_dir)
    base_dir = new_temp_path(spark, "collector")
    source = Captures(spark, base_dir)
    lake = Lake(spark, f"{base_dir}/lake")
    serving = Marts(spark, f"{base_dir}/serving")
    ingest_job = IngestJob(
        FolderTopic(f"{base_dir}/events"), FolderTopic(f"{base_dir}/dead_letters")
    )
    for frames, is_last in zip(
        last_days_apart(captures.frames(), days=1), (False, True), strict=True
    ):
        frames.write.mode("append").parquet(source.path_of("venue_frames"))
        runner = Runner(f"{base_dir}/checkpoints", input_complete=is_last)
        run_collector(
            source.stream("venue_frames"),
            captures.listings,
            ingest_job,
            lake,
            serving,
            runner,
        )
    return _control_totals(serving, marts.PUBLISHED_MARTS)


def merge_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update stored bars in three batches: the history, then each of the last two arrival dates."""
    store = BarStore(spark, new_temp_path(spark, "bars"))
    batches = last_days_apart(Captures(spark, data_dir).events(), days=2)
    for batch_id, batch_df in enumerate(batches, start=1):
        store.merge(batch_df, batch_id)
    return store.read()


def backfill_valid_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a topic replay into a valid zone seeded with the captured events, and count the rows by date."""
    captures = Captures(spark, data_dir)
    lake = _create_lake(spark)
    checked_df = landing.drop_accepted_payloads(check_events(captures.topic()))
    setup_tasks = [
        partial(lake.valid.append, captures.events()),
        partial(write_aside, checked_df),
    ]
    _, replay_df = run_concurrently(spark, setup_tasks)
    files_before = {file.name for file in lake.valid.files()}
    landing.backfill_topic(lake, replay_df)
    dfs_by_metric = {
        "rows_before": lake.valid.read(files_before),
        "offered": accepted(replay_df).withColumn("event_date", utc_date("event_ts")),
        "inserted": lake.valid.read(
            {file.name for file in lake.valid.files()} - files_before
        ),
        "rows_after": lake.valid.read(),
    }
    return _count_by_key(
        ["event_date"],
        **{
            name: df.groupBy("event_date").count() for name, df in dfs_by_metric.items()
        },
    )


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic, reprocess its dead letters with lenient parsing, and report which were recovered."""
    lake = _create_lake(spark)
    landing.land_validated_records(
        lake, check_events(Captures(spark, data_dir).topic()), Batch("event_topic")
    )
    return redrive.redrive_dead_letters(lake)


def prune_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply five-day retention as of the latest arrival, and count rows per zone and date before and after."""
    captures = Captures(spark, data_dir)
    lake = _create_lake(spark)
    events = captures.events()
    dead_letters = get_rejected_records(check_events(captures.topic()))
    Change(lake).add({lake.valid: events, lake.dlq: dead_letters}).commit()

    def count_rows_by_partition() -> DataFrame:
        zones = (lake.dated_zones[name] for name in upkeep.RETENTION_ZONES)
        zone_dfs = (
            zone.read().select(F.lit(zone.name), zone.partitioning.column)
            for zone in zones
        )
        return (
            union_all(df.toDF("zone", "zone_date") for df in zone_dfs)
            .groupBy("zone", "zone_date")
            .count()
        )

    counts_before = materialize(count_rows_by_partition())
    (as_of,) = (
        union_all([events, captures.read("event_topic")])
        .agg(utc_date(F.max("received_at")))
        .first()
    )
    if as_of:
        upkeep.prune_lake(lake, as_of)
    is_retained = F.col("zone_date") >= F.date_sub(F.lit(as_of), RETENTION_DAYS)
    counts = _count_by_key(
        ["zone", "zone_date"],
        rows_before=counts_before,
        rows_after=count_rows_by_partition(),
    )
    return counts.select(
        "zone", "zone_date", "rows_before", is_retained.alias("is_kept"), "rows_after"
    )
