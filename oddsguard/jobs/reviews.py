"""Producer-facing outputs: event schema files, schema change impact reports and future-dated event reviews."""

import posixpath
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from oddsguard.operators import arrivals, validation
from oddsguard.schemas import CAPTURE_SCHEMAS, DOUBLE, EVENT_JSON_SCHEMA, columns
from oddsguard.sources.files import Folder
from oddsguard.sources.table import Store, Table


def _split_path(spark: SparkSession, path: str) -> tuple[Folder, str]:
    folder, filename = posixpath.split(path)
    return Folder(spark, folder or "."), filename


def write_schema(
    spark: SparkSession, path: str, schema: Mapping[str, Any] = EVENT_JSON_SCHEMA
) -> None:
    """Write a JSON Schema (the event schema by default) to a new file. Fails if the file already exists."""
    folder, filename = _split_path(spark, path)
    if folder.exists(filename) or not folder.add_json(filename, schema, indent=2):
        raise FileExistsError(path)


def read_schema(spark: SparkSession, path: str) -> dict[str, Any]:
    folder, filename = _split_path(spark, path)
    if (schema := folder.read_json(filename)) is None:
        raise FileNotFoundError(path)
    return schema


def compare_schema_files(
    records: DataFrame, current_path: str, proposed_path: str
) -> DataFrame:
    """Count, per producer, the topic records that the proposed schema would newly reject or accept."""
    schemas = (
        read_schema(records.sparkSession, path)
        for path in (current_path, proposed_path)
    )
    return validation.schema_change_impact(records, *schemas)


def get_future_dated_table(spark: SparkSession, path: str) -> Table:
    return Table(
        Store(spark, path),
        "future_dated",
        columns(CAPTURE_SCHEMAS["market_events"], lead_seconds=DOUBLE),
    )


def review_future_dated(
    events: DataFrame, path: str, max_lead_seconds: int = arrivals.MAX_LEAD_SECONDS
) -> DataFrame:
    """Overwrite the review table at `path` with future-dated events and estimate the data loss they would cause."""
    future_dated = events.filter(arrivals.is_future_dated(max_lead_seconds))
    get_future_dated_table(events.sparkSession, path).replace(
        future_dated.withColumn("lead_seconds", arrivals.lead_seconds()).hint(
            "rebalance"
        )
    )
    return arrivals.estimate_future_dated_losses(events, max_lead_seconds)
