"""A content-addressed archive of WARC records (ISO 28500).

An archive is a directory with two Parquet tables. `payloads` stores each distinct payload once, keyed by SHA-256.
`heads` stores the exact bytes preceding each record's payload, along with the payload's address. Reading joins
the tables to reconstruct the original records byte for byte, and verifies every payload.

Records are appended in named *loads*, one load at a time. A load writes only payloads not already in the archive.
Loads are idempotent: an interrupted load can be retried, and a completed load is not appended again.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsguard.functions.binding import once
from oddsguard.llm.corpus import cast_id, eager_shuffle_cleanup, stored, text_or_empty
from oddsguard.sources.files import Folder

PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_LINE_END = "\r\n"
_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADERS_SCHEMA = "head binary, holds_payload boolean, address string, checksum long"
_PAYLOADS_SCHEMA = "address string, payload binary"
_RECORDS_PER_BATCH = 256


def archive_pages(
    pages: DataFrame,
    path: str,
    load: str = "first",
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Archive one record per row of `page_id`, `url` and `html`. The payload is the full HTML encoded as UTF-8.

    When pages in a load share a payload of at least `min_revisit_bytes`, the highest page_id becomes the response
    and the rest become revisit records referencing it. Smaller payloads are all responses, but still stored once.

    Null html is treated as empty, and a null url as `about:blank`. A null page_id sorts lowest. Rows tied for the
    highest page_id are all responses, and duplicate rows produce duplicate records. Other columns are ignored, and
    an empty input adds no records.
    """
    payload = text_or_empty("html").cast("binary")
    df = pages.select(
        cast_id("page_id").alias("page_id"),
        text_or_empty("url").alias("url"),
        payload.alias("payload"),
    )
    metadata = stored(
        df.select(
            "page_id",
            "url",
            *_payload_key_columns(),
            F.sha1("payload").alias("sha1"),
            F.length("payload").alias("size"),
        )
    )
    by_address = metadata.filter(F.col("size") >= min_revisit_bytes).groupBy("address")
    originals = by_address.agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")
    ).filter(F.col("n") > 1)
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    records = metadata.join(stored(originals), "address", "left").withColumn(
        "refers_to", refers_to
    )
    header = (
        _build_page_header((captured_at or datetime.now(UTC)).astimezone(UTC))
        .cast("binary")
        .alias("head")
    )
    headers = records.select(
        header,
        F.col("refers_to").isNull().alias("holds_payload"),
        "address",
        "checksum",
    )
    _write_load(headers, df, path, load)


def archive_records(records: DataFrame, path: str, load: str = "first") -> None:
    """Archive complete WARC records of any type from the binary `record` column, skipping nulls.

    The payload is the body after the HTTP header, or the entire content block for non-HTTP records.
    """
    record = F.col("record")
    content = F.substring(record, 1, F.length(record) - len(_BLANK_LINE))
    is_terminated = F.endswith(record, F.lit(_BLANK_LINE.encode()))
    content = F.when(is_terminated, content).otherwise(
        F.raise_error("a WARC record must end with a blank line")
    )
    is_http = F.lower(get_header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    headers = F.when(
        is_http, F.substring_index(record.cast("string"), _BLANK_LINE, 2)
    ).otherwise(_extract_header(record))
    header_length = F.octet_length(headers) + len(_BLANK_LINE)
    contents = records.filter(record.isNotNull()).select(
        once(content=content, n=header_length)
    )
    parsed = contents.select(
        F.substring("content", 1, F.col("n")).alias("head"),
        F.substring("content", F.col("n") + 1, F.length("content")).alias("payload"),
    )
    _write_load(
        parsed.select(
            "head", F.lit(True).alias("holds_payload"), *_payload_key_columns()
        ),
        parsed,
        path,
        load,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each original `record` with its full `payload`, which is also populated for page revisit records.

    The job fails if a payload is missing, does not hash to its address, or does not match its record's checksum.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/heads")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    is_valid = F.struct(*_payload_key_columns()) == F.struct("address", "checksum")
    error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), F.col("address"))
    )
    joined = headers.join(payloads, "address", "left")
    verified = joined.select(
        "head",
        "holds_payload",
        once(payload=F.when(is_valid, F.col("payload")).otherwise(error)),
    )
    block = F.when(F.col("holds_payload"), F.col("payload")).otherwise(F.lit(b""))
    return verified.select(
        F.concat("head", block, F.lit(_BLANK_LINE.encode())).alias("record"), "payload"
    )


def get_header_field(record: Column, name: str) -> Column:
    """Return the value of the first WARC header field matching `name`, or null if it is absent."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.get(F.regexp_extract_all(_extract_header(record), F.lit(pattern), 1), 0)


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 20_000
) -> None:
    """Export the `record` column to a new directory `path` as gzipped WARC files, for use with standard tools."""
    # The text writer passes bytes through unchanged and appends the terminating blank line itself.
    content = F.substring("record", 1, F.length("record") - len(_BLANK_LINE)).cast(
        "string"
    )
    writer = records.select(content).write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=_BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a `record` column.

    Each task holds one raw file in memory at a time. A malformed file fails the task.
    """

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for file in batch["content"]
            for record in _iter_records(file.as_py())
        )
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.record_batch({"record": pa.array(chunk, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse_files, "record binary")
    )


def _iter_records(content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while header := stream.readline():
        while not header.endswith(_BLANK_LINE.encode()) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        terminator = stream.read(len(_BLANK_LINE))
        if terminator != _BLANK_LINE.encode():
            raise ValueError(f"a WARC record is cut short: {header[:200]!r}")
        yield header + block + terminator


def _extract_header(record: Column) -> Column:
    return F.substring_index(record.cast("string"), _BLANK_LINE, 1)


def _payload_key_columns() -> list[Column]:
    """Return the payload's content address and an independent checksum used to detect hash collisions."""
    return [
        F.sha2("payload", 256).alias("address"),
        F.xxhash64("payload").alias("checksum"),
    ]


def _write_load(headers: DataFrame, payloads: DataFrame, path: str, load: str) -> None:
    """Write a load's new payloads, then commit its headers.

    This order ensures no header is visible without its payload. Payloads are deduplicated map-side before the shuffle.
    """
    spark = headers.sparkSession
    staging_dir = f"drafts/{uuid.uuid4().hex}"
    archive = Folder(spark, path)
    target_dir = f"heads/load={quote(load, safe='')}"
    if archive.exists(target_dir):
        return
    collision_error = F.raise_error(
        F.concat(F.lit("different payloads have the address "), F.col("address"))
    )
    verified = F.when(
        F.min("checksum") == F.max("checksum"), F.first("payload")
    ).otherwise(collision_error)
    new_payloads = (
        payloads.select(*_payload_key_columns(), "payload")
        .groupBy("address")
        .agg(verified.alias("payload"))
    )
    if archive.names("payloads"):
        existing = (
            spark.read.schema(_PAYLOADS_SCHEMA)
            .parquet(f"{path}/payloads")
            .select("address", F.lit(True).alias("is_held"))
        )
        # An anti-join would be pushed below the aggregation and shuffle every duplicate.
        new_payloads = (
            new_payloads.join(existing, "address", "left")
            .filter(F.col("is_held").isNull())
            .drop("is_held")
        )
    with eager_shuffle_cleanup(spark):
        new_payloads.write.mode("append").parquet(
            f"{path}/payloads", compression="zstd"
        )
        headers.write.parquet(f"{path}/{staging_dir}", compression="zstd")
    archive.move(staging_dir, target_dir)


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID, so revisits can reference their response and task retries write identical bytes."""
    digest = F.md5(F.concat_ws("/", page_id.cast("string"), "address"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_page_header(captured_at: datetime) -> Column:
    is_revisit = F.col("refers_to").isNotNull()
    http_lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: %d{_BLANK_LINE}",
    ]
    http_header = F.format_string(_LINE_END.join(http_lines), "size")
    # Percent-encode whitespace, which could otherwise terminate the field or allow header injection.
    uri = F.when(F.col("url") == "", "about:blank").otherwise(F.col("url"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("refers_to"))),
        PAGE_ID: F.col("page_id"),
        REFERS_TO_PAGE_ID: F.col("refers_to"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines),
        F.lit(_BLANK_LINE),
        http_header,
    )
