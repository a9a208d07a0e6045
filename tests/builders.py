"""Test data builders. Times are offsets in seconds from NOON."""

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from oddsguard.schemas import CAPTURE_SCHEMAS, EVENT_FIELDS, MART_SCHEMAS

NOON = datetime(2026, 3, 7, 12)
ABSENT = object()


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def event(seconds: float = 0, price: float = 0.5, delay: float = 0, **fields) -> dict:
    """Build a quote for asset 'yes' in market 'm' that arrives `delay` seconds after its event time."""
    defaults = {
        "source": "feed",
        "event_type": "quote",
        "event_id": "event-1",
        "event_ts": at(seconds),
        "market_id": "m",
        "asset_id": "yes",
        "outcome": None,
        "price": price,
        "size": None,
        "side": None,
        "received_at": at(seconds + delay),
    }
    return defaults | fields


def trade(seconds: float = 0, size: float | None = 1.0, **fields) -> dict:
    return event(
        seconds, **{"event_type": "trade", "size": size, "side": "buy"} | fields
    )


def make_json(**members) -> str:
    return json.dumps(
        {name: value for name, value in members.items() if value is not ABSENT}
    )


def payload(base: Mapping | None = None, **members) -> str:
    """Serialize an event as a JSON topic payload. `members` overrides fields, and ABSENT omits a field."""
    base = base or trade()
    base_fields = {name: base[name] for name in EVENT_FIELDS} | {
        "event_ts": base["event_ts"].isoformat() + "Z"
    }
    return make_json(**base_fields | members)


def record(record_id: int, text: str | None, received_at: datetime = NOON) -> dict:
    return {
        "record_id": record_id,
        "received_at": received_at,
        "record_key": "",
        "payload": text,
    }


def records_for(events: Iterable[Mapping], first: int = 0) -> list[dict]:
    return [
        record(record_id, payload(row), row["received_at"])
        for record_id, row in enumerate(events, first)
    ]


def make_listing(
    listing_id: int,
    seconds: float = 0,
    active: bool | None = True,
    closed: bool | None = True,
    **members,
):
    """Build a listing, by default for closed market 'm' in which token 'yes' won over 'no'."""
    defaults = {
        "conditionId": "m",
        "clobTokenIds": ["yes", "no"],
        "outcomes": ["Yes", "No"],
        "outcomePrices": ["1", "0"],
    }
    text = make_json(**defaults | members)
    return {
        "listing_id": listing_id,
        "fetched_at": at(seconds),
        "active": active,
        "closed": closed,
        "payload": text,
    }


def _to_arrow_table(rows: Iterable[Mapping | Sequence], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: StructType | str
) -> DataFrame:
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_events_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, rows, CAPTURE_SCHEMAS["market_events"])


def make_topic_df(spark: SparkSession, payloads: Iterable[str | None]) -> DataFrame:
    return table(
        spark,
        (record(record_id, text) for record_id, text in enumerate(payloads)),
        CAPTURE_SCHEMAS["event_topic"],
    )


def make_frames_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(
        spark,
        ((frame_id, NOON, text) for frame_id, text in enumerate(texts)),
        CAPTURE_SCHEMAS["venue_frames"],
    )


def make_listings_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, rows, CAPTURE_SCHEMAS["market_listings"])


def make_scores_df(
    spark: SparkSession, tokens: Iterable[tuple[str | None, float, int]]
) -> DataFrame:
    """Build a DataFrame of calibration scores from (market_id, final_price, won) tuples."""
    rows = (
        (market_id, f"token-{index}", None, won, price, round((price - won) ** 2, 4))
        for index, (market_id, price, won) in enumerate(tokens)
    )
    return table(spark, rows, MART_SCHEMAS["calibration_scores"])


def write_capture(
    path: Path, capture_name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    pq.write_table(_to_arrow_table(rows, CAPTURE_SCHEMAS[capture_name]), path)


def write_stream_batches(
    source_dir: Path, capture_name: str, *batches: Iterable[Mapping | Sequence]
) -> None:
    """Append one file per batch, with increasing modification times so the stream reads them in order."""
    source_dir.mkdir(exist_ok=True)
    for rows in batches:
        file_index = len(list(source_dir.iterdir()))
        temp_path = source_dir / ".being-written"
        write_capture(temp_path, capture_name, rows)
        os.utime(temp_path, (1e9 + file_index, 1e9 + file_index))
        temp_path.rename(source_dir / f"{file_index:04d}.parquet")
