"""Maintenance jobs for the lake and the serving folder: retention, compaction and freshness checks."""

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.operators.freshness import upload_freshness
from oddsguard.operators.relational import union_all
from oddsguard.operators.sketches import daily_summaries
from oddsguard.settings import MAX_AGE_SECONDS, RETENTION_DAYS
from oddsguard.sources.lake import Lake, Marts
from oddsguard.sources.table import Change, Table
from oddsguard.sources.workspace import run_concurrently

RETENTION_ZONES = ("valid", "dlq")
TARGET_FILE_BYTES = 128 * 1024 * 1024


class StaleMarts(RuntimeError):
    """Raised when published marts are stale or missing, which may mean that publishing is broken."""


def prune_lake(
    lake: Lake,
    as_of: date,
    retention_days: int = RETENTION_DAYS,
    zones: Collection[str] = RETENTION_ZONES,
) -> dict[str, list[str]]:
    """Drop partitions more than `retention_days` older than `as_of` and return the dropped dates per zone.

    The same commit saves a daily summary for each date dropped from the valid zone.
    """
    cutoff_date = (as_of - timedelta(days=retention_days)).isoformat()
    change, pruned_dates = Change(lake), {}
    for name in zones:
        zone = lake.dated_zones[name]
        dates = {partition: partition.partition("=")[2] for partition in zone.parts()}
        # ISO dates sort lexicographically, except for years after 9999, which have a leading plus sign.
        expired = [
            partition
            for partition, day in dates.items()
            if day < cutoff_date and not day.startswith("+")
        ]
        if expired and zone is lake.valid:
            change.add({lake.expired: daily_summaries(zone.read(expired))})
        change.retire(zone, expired)
        pruned_dates[name] = [dates[partition] for partition in expired]
    change.commit()
    return pruned_dates


def compact(zone: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition that has more files than needed for the target file size.

    Files are merged without a shuffle or sort, and each partition is committed separately. Rows appended
    concurrently by a stream are preserved.
    """

    def compact_partition(partition: str) -> None:
        file_sizes = dict(zone.files(partition))
        target_file_count = max(1, ceil(sum(file_sizes.values()) / target_file_bytes))
        if target_file_count < len(file_sizes):
            Change(zone.store).merge_files(
                zone, partition, file_sizes, target_file_count
            ).commit()

    run_concurrently(
        zone.store.spark,
        [partial(compact_partition, partition) for partition in zone.parts()],
    )


def run_maintenance(
    lake: Lake,
    as_of: date,
    retention_days: int = RETENTION_DAYS,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, list[str]]:
    """Drop expired partitions, compact every date-partitioned zone and return the dropped dates per zone."""
    pruned_dates = prune_lake(lake, as_of, retention_days)
    for zone in lake.dated_zones.values():
        compact(zone, target_file_bytes)
    return pruned_dates


def list_published_files(serving: Marts, names: Collection[str]) -> DataFrame:
    """Build an upload log by listing the serving folder, for stores without one. Only file metadata is read."""
    if missing := [name for name in names if not serving[name].exists()]:
        raise StaleMarts(f"never published: {', '.join(missing)}")
    return union_all(
        serving.spark.read.load(serving[name].path, "binaryFile").select(
            F.lit(name).alias("object_key"),
            F.col("modificationTime").alias("last_modified"),
        )
        for name in names
    )


def require_fresh_marts(
    uploads: DataFrame, as_of: Column, max_age_seconds: int = MAX_AGE_SECONDS
) -> DataFrame:
    """Return an upload log's freshness report, or raise `StaleMarts` listing each stale object and its age."""
    report = upload_freshness(uploads, as_of, max_age_seconds)
    if stale_rows := report.filter("is_stale").orderBy("object_key").collect():
        details = ", ".join(
            f"{row.object_key} is {row.age_seconds}s old" for row in stale_rows
        )
        raise StaleMarts(f"older than {max_age_seconds}s: {details}")
    return report
