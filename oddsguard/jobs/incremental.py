"""Incrementally maintained tables, updated per load without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsguard.operators.bars import (
    PARTIAL_BAR_SCHEMA,
    combine_partial_bars,
    finalize_bars,
    build_partial_bars,
)
from oddsguard.operators.listings import (
    SETTLEMENT_SCHEMA,
    merge_settlements,
    resolution_history,
)
from oddsguard.operators.sketches import (
    merge_summaries,
    daily_summaries,
    distinct_counts,
)
from oddsguard.schemas import DAILY_SUMMARY_SCHEMA, INT, columns
from oddsguard.sources.lake import Lake
from oddsguard.sources.table import Batch, Partitioning, Store, Table


class BarStore:
    """Date-partitioned minute bars that can be updated by late-arriving events."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        by_date = Partitioning.by_date("bar_date", of="minute")
        self.table = Table(
            Store(spark, path),
            "bars",
            columns(PARTIAL_BAR_SCHEMA, last_load=INT),
            by_date,
        )

    def merge(self, events: DataFrame, load: int) -> None:
        """Merge a load of events, rewriting only the affected date partitions. Idempotent per load number."""

        def merge_bars(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return combine_partial_bars(
                existing.unionByName(incoming), F.max("last_load").alias("last_load")
            )

        if not self.table.store.has(batch := Batch("bar-loads", load)):
            self.table.merge(
                build_partial_bars(events).withColumn("last_load", F.lit(load)),
                merge_bars,
                batch,
            )

    def read(self) -> DataFrame:
        """Return the finalized bars, each with the highest load number that contributed to it."""
        return finalize_bars(self.table.rows())


class ResolutionStore:
    """Cumulative resolution history that retains tokens after their markets leave the catalogue."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(Store(spark, path), "settlements", SETTLEMENT_SCHEMA)

    def merge(self, settlements: DataFrame) -> None:
        """Merge the output of `extract_settlements`. Loads are idempotent and may arrive in any order."""
        self.table.merge(
            settlements,
            lambda existing, incoming: merge_settlements(
                existing.unionByName(incoming)
            ),
        )

    def read(self) -> DataFrame:
        return resolution_history(self.table.rows())


class SummaryStore:
    """Compact daily summaries that persist after retention deletes the underlying events.

    Populate a store either with `merge` or with `follow` on a single lake, but not both.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(Store(spark, path), "summaries", DAILY_SUMMARY_SCHEMA)

    def merge(self, events: DataFrame, load: int) -> None:
        """Merge a load of events into the daily summaries. Idempotent per load number."""
        if not self.table.store.has(batch := Batch("summary-loads", load)):
            self.table.merge(
                daily_summaries(events),
                lambda existing, incoming: merge_summaries(existing.union(incoming)),
                batch,
            )

    def follow(self, lake: Lake) -> None:
        """Rebuild the summaries from the lake's current events and the summaries saved for expired ones."""
        self.table.replace(
            merge_summaries(
                lake.expired.read().union(daily_summaries(lake.valid.read()))
            )
        )

    def distinct_counts(self) -> DataFrame:
        return distinct_counts(self.table.rows())
