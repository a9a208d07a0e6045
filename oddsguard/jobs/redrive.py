"""Reprocess dead letters with lenient parsing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsguard.jobs.landing import route_records
from oddsguard.operators.checking import check_events, with_raw_digest
from oddsguard.sources.lake import Lake
from oddsguard.sources.table import Change
from oddsguard.sources.workspace import write_aside


def redrive_dead_letters(lake: Lake) -> DataFrame:
    """Move dead letters that had only formatting errors to the valid zone, and return each record's outcome.

    Records that still fail stay in the dlq zone with their raw payload and new reject reason. Both zones are updated
    in a single commit, which also tracks the recovered records so that later backfills do not quarantine them again.
    """
    dlq_files = [file.name for file in lake.dlq.files()]
    dead_letters = with_raw_digest(lake.dlq.read(dlq_files)).withColumn(
        "received_at", F.col("rejected_at")
    )
    dead_letters = dead_letters.withColumnsRenamed(
        {"raw_json": "payload", "reject_reason": "old_reason"}
    )
    validated = write_aside(
        check_events(dead_letters, lenient=True).withColumn(
            "recovered", F.isnull("reject_reason")
        )
    )
    rows_by_table = route_records(lake, validated) | {
        lake.recovered: validated.filter("recovered")
    }
    Change(lake).add(rows_by_table).retire(lake.dlq, dlq_files).commit()
    return validated.select(
        "record_id",
        "old_reason",
        F.col("reject_reason").alias("new_reason"),
        "recovered",
        "event_id",
        "event_type",
        "price",
        "size",
    )
