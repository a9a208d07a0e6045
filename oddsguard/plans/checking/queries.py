"""Validation queries for event topic records."""

from pyspark.sql import DataFrame, SparkSession

from oddsguard.functions.times import utc_date
from oddsguard.jobs import reviews
from oddsguard.operators import checking, quality, reports, validation
from oddsguard.schemas import EVENT_FIELDS
from oddsguard.sources.captures import Captures
from oddsguard.sources.workspace import materialize, new_temp_path


def _load_checked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return checking.check_events(Captures(spark, data_dir).topic())


def check_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ten event fields and its first failed validation rule, if any."""
    return _load_checked_events(spark, data_dir).select(
        "record_id", *EVENT_FIELDS, "reject_reason"
    )


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that streaming validation accepts into the lake."""
    return checking.accepted(_load_checked_events(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail streaming validation, with their raw payload and reject reason."""
    return checking.get_rejected_records(_load_checked_events(spark, data_dir))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict, type-aware validation and return all errors for each record."""
    validated_df = validation.validate_records(Captures(spark, data_dir).topic())
    return validated_df.select("record_id", "valid", "n_errors", "reason")


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's violations of the event JSON Schema, by field and keyword."""
    return validation.schema_violations(Captures(spark, data_dir).topic())


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of a proposed schema change on each producer.

    The proposed schema requires `size` and event IDs of at least 16 characters, and allows additional properties.
    """
    schema_dir = new_temp_path(spark, "schemas")
    current_path = f"{schema_dir}/current.schema.json"
    proposed_path = f"{schema_dir}/proposed.schema.json"
    reviews.write_schema(spark, current_path)
    proposed_schema = reviews.read_schema(spark, current_path) | {
        "additionalProperties": True
    }
    proposed_schema["required"].append("size")
    proposed_schema["properties"]["event_id"]["minLength"] = 16
    reviews.write_schema(spark, proposed_path, proposed_schema)
    return reviews.compare_schema_files(
        Captures(spark, data_dir).topic(), current_path, proposed_path
    )


def validator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of streaming, strict and JSON Schema validation on the same records."""
    return validation.validator_agreement(Captures(spark, data_dir).topic())


def feed_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging data quality checks per arrival date, before rejected records are filtered out."""
    events = checking.parse_events(Captures(spark, data_dir).topic())
    dated_events = events.withColumn("received_date", utc_date("received_at"))
    return quality.run_checks(dated_events, quality.EVENT_CHECKS, by=["received_date"])


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted and rejected record counts and the reject rate."""
    return reports.ingest_summary(_load_checked_events(spark, data_dir))


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by reason, most frequent first."""
    return reports.dead_letter_reasons(rejected_records(spark, data_dir))


def dead_letter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 rejected records per reason."""
    return reports.dead_letter_sample(materialize(rejected_records(spark, data_dir)))
