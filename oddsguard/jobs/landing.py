"""Jobs that land records in the lake: the streaming micro-batch step and backfills of full captures."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.times import from_iso
from oddsguard.operators.bars import minute_bars
from oddsguard.operators.checking import (
    accepted,
    check_events,
    reject_reason,
    get_rejected_records,
    with_raw_digest,
)
from oddsguard.operators.coherence import market_coherence
from oddsguard.operators.encoding import encode_events
from oddsguard.operators.frames import (
    DEFAULT_SOURCE,
    extract_dead_letters,
    decode,
    extract_events,
)
from oddsguard.operators.relational import union_all
from oddsguard.operators.sifting import split_by_uniqueness
from oddsguard.operators.windows import simulate_stream_flags
from oddsguard.schemas import DEAD_LETTER_KEY_SCHEMA, EVENT_FIELDS
from oddsguard.settings import COHERENCE_TOLERANCE, SWING_THRESHOLD
from oddsguard.sources.lake import Lake
from oddsguard.sources.table import Batch, Change, Table
from oddsguard.sources.workspace import cached, run_concurrently


def drop_accepted_payloads(validated: DataFrame) -> DataFrame:
    """Select the columns needed for landing, keeping the raw payload only for rejected records."""
    names = [
        name
        for name in (*EVENT_FIELDS, "received_at", "record_id", "reject_reason")
        if name in validated.columns
    ]
    return validated.select(
        *names,
        F.when(F.col("reject_reason").isNotNull(), F.col("payload")).alias("payload"),
    )


def reduce_output_files(df: DataFrame) -> DataFrame:
    """Rebalance to avoid small files, since dead letters and flags are a tiny fraction of each task's input."""
    return df.hint("rebalance")


def route_records(lake: Lake, validated: DataFrame) -> dict[Table, DataFrame]:
    """Route accepted events to the valid zone and rejected records to the dlq zone."""
    return {
        lake.valid: accepted(validated),
        lake.dlq: reduce_output_files(get_rejected_records(validated)),
    }


def land_validated_records(
    lake: Lake, validated: DataFrame, batch: Batch, swing_range: float | None = None
) -> None:
    """Write validated records to the lake, plus stream flags if `swing_range` is set. Idempotent per `batch`."""
    if lake.has(batch):
        return
    with cached(drop_accepted_payloads(validated)) as records:
        records.count()
        rows_by_table = route_records(lake, records)
        if swing_range is not None:
            rows_by_table[lake.flagged] = simulate_stream_flags(
                accepted(records), swing_range
            )
        Change(lake).add(rows_by_table).commit(batch)


def land_capture(
    lake: Lake, records: DataFrame, name: str, threshold: float = SWING_THRESHOLD
) -> None:
    """Load a captured topic into the valid, dlq and flagged zones as the stream would, but in a single batch.

    Idempotent per capture `name`.
    """
    land_validated_records(
        lake, check_events(records), Batch(f"capture-{name}"), threshold
    )


def _read_overlapping_rows(
    zone: Table, incoming: DataFrame, time_col: str
) -> DataFrame:
    """Read the zone's rows within the time range of `incoming`, scanning only the date partitions it touches."""
    if not (partitions := zone.parts_touched_by(incoming)):
        return zone.rows(partitions)
    start, end = incoming.agg(
        F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))
    ).first()
    return zone.rows(partitions).filter(
        F.col(time_col).between(*(F.timestamp_micros(F.lit(ts)) for ts in (start, end)))
    )


def _find_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return deduplicated incoming rows whose keys are not in `existing`. Only candidate duplicates are anti-joined."""
    unique, candidates, possible_matches = split_by_uniqueness(incoming, existing, keys)
    possible_matches = possible_matches.select(
        *(F.col(key).alias(f"stored_{key}") for key in keys)
    )
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(f"stored_{key}")) for key in keys)
    )
    return union_all(
        [
            unique,
            candidates.distinct().join(
                possible_matches.distinct(), join_condition, "left_anti"
            ),
        ]
    )


def _find_new_events(lake: Lake, events: DataFrame) -> DataFrame:
    return _find_new_rows(
        events.select(*EVENT_FIELDS),
        _read_overlapping_rows(lake.valid, events, "event_ts"),
        EVENT_FIELDS,
    )


def _find_new_dead_letters(lake: Lake, letters: DataFrame) -> DataFrame:
    quarantined, recovered = (
        _read_overlapping_rows(zone, letters, "rejected_at")
        for zone in (lake.dlq, lake.recovered)
    )
    existing = union_all([with_raw_digest(quarantined), recovered])
    return reduce_output_files(
        _find_new_rows(with_raw_digest(letters), existing, DEAD_LETTER_KEY_SCHEMA.names)
    )


def backfill_topic(lake: Lake, validated: DataFrame) -> None:
    """Merge a validated topic replay into the lake. The merge is insert-only and idempotent.

    An event is a duplicate only if a stored event matches on all ten fields. Rejected records that a redrive has
    already moved to the valid zone are not quarantined again.
    """
    with cached(drop_accepted_payloads(validated)) as records:
        records.count()
        new_events, new_dead_letters = run_concurrently(
            lake.spark,
            [
                partial(_find_new_events, lake, accepted(records)),
                partial(_find_new_dead_letters, lake, get_rejected_records(records)),
            ],
        )
        Change(lake).add({lake.valid: new_events, lake.dlq: new_dead_letters}).commit()


def backfill_frames(
    lake: Lake,
    frames: DataFrame,
    name: str,
    source: str = DEFAULT_SOURCE,
    tolerance: float = COHERENCE_TOLERANCE,
) -> None:
    """Run the full pipeline from captured frames to the coherence mart, bypassing the topic.

    Frames and messages without events go to ingest_dlq, rejected events to dlq and the rest to valid.
    Landing is idempotent per capture `name`. The mart is rebuilt from the entire valid zone.
    """
    raw_timestamp = F.col("raw_timestamp")
    with cached(decode(frames)) as decoded:
        if not lake.has(batch := Batch(f"dead-frames-{name}")):
            lake.ingest_dlq.append(
                reduce_output_files(extract_dead_letters(decoded)), batch
            )
        records = encode_events(
            extract_events(decoded, source), unreadable_time=raw_timestamp
        )
        # Match stream validation, which parses timestamps that ingestion passes through and accepts date-only values.
        events = records.withColumn(
            "event_ts", F.coalesce("event_ts", from_iso(raw_timestamp))
        )
        land_validated_records(
            lake,
            events.withColumn("reject_reason", reject_reason()),
            Batch(f"frames-{name}"),
        )
    lake.marts["market_coherence"].replace(
        market_coherence(minute_bars(lake.valid.read()), tolerance)
    )
