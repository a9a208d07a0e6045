import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from oddsguard.llm import queries, warc
from oddsguard.llm.corpus import load_sql
from tests.llm.corpora import collect_multiset, table, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. Some imitate WARC records or attempt header injection.
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://example.com/{page_id}", "é" * 500)
        for page_id in (3, 9, None, -1)
    ),
    *((page_id, "http://example.com/small", "x" * 999) for page_id in (4, 5)),
    *[(6, "http://example.com/twice", "y" * 1000)] * 2,
    *[(None, "http://example.com/nameless", "z" * 1000)] * 2,
    (7, None, None),
    (8, "", ""),
    (
        10,
        "http://example.com/a b\r\nWARC-Type: revisit\r\n\r\n",
        "WARC/1.1\r\nPage-ID: 99\r\n\r\n\x00😀\r\n\r\n",
    ),
    (11, "http://example.com/日本", "<p>long</p>" * 300_000),
]


def record(warc_type, content_type, block):
    header = f"WARC/1.0\r\nwarc-type:{warc_type}\r\nContent-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.fixture
def archive(spark, tmp_path):
    pages_df = with_clashing_columns(
        table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), "payload", "address", "size"
    )
    warc.archive_pages(
        pages_df,
        str(tmp_path / "archive"),
        captured_at=datetime(2026, 3, 2, tzinfo=UTC),
    )
    return str(tmp_path / "archive")


def test_rebuilt_records_are_well_formed_and_payloads_are_deduplicated(spark, archive):
    rows = warc.read_archive(spark, archive).collect()
    responses = {}
    revisits = []
    assert Counter(row.payload for row in rows) == Counter(
        (html or "").encode() for _, _, html in EDGE_CASE_PAGES
    )
    for record_bytes, payload in rows:
        header, rest = record_bytes.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, len(fields), fields["WARC-Date"]) == (
            "WARC/1.1",
            len(lines),
            "2026-03-02T00:00:00Z",
        )
        assert (
            fields["WARC-Payload-Digest"] == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        )
        assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        body = rest[:-4].split(b"\r\n\r\n", 1)[1]
        if fields["WARC-Type"] == "response":
            responses[fields["WARC-Record-ID"]] = fields.get("Page-ID")
            assert body == payload
        else:
            revisits.append((fields.get("Page-ID"), fields["WARC-Refers-To"], body))
    resolved_revisits = {
        (page_id, responses[refers_to], body) for page_id, refers_to, body in revisits
    }
    assert resolved_revisits == {(page_id, "9", b"") for page_id in ("3", "-1", None)}
    distinct_payloads = {(html or "").encode() for _, _, html in EDGE_CASE_PAGES}
    stored_payloads = collect_multiset(spark.read.parquet(f"{archive}/payloads"))
    assert stored_payloads == Counter(
        (hashlib.sha256(payload).hexdigest(), payload) for payload in distinct_payloads
    )


def test_incremental_load_is_idempotent_and_stores_only_new_payloads(spark, archive):
    def count_payloads():
        return spark.read.parquet(f"{archive}/payloads").count()

    initial_count = count_payloads()
    new_pages = [
        (20, "http://example.com/again", "y" * 1000),
        (21, "http://example.com/new", "new"),
    ]
    for _ in range(2):
        warc.archive_pages(
            table(spark, new_pages, PAGES_SCHEMA), archive, load="next week"
        )
    assert count_payloads() == initial_count + 1
    payloads = collect_multiset(warc.read_archive(spark, archive), "payload")
    assert payloads == Counter(
        ((html or "").encode(),) for _, _, html in EDGE_CASE_PAGES + new_pages
    )


def test_payload_hash_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        F, "sha2", lambda payload, bits: F.length(payload).cast("string")
    )
    with pytest.raises(Exception, match="different payloads have the address 1000"):
        warc.archive_pages(table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), str(tmp_path))
    assert not (tmp_path / "heads").exists()


def test_external_records_round_trip_through_files_and_archive_byte_for_byte(
    spark, tmp_path
):
    body = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
    records = [
        record("warcinfo", "application/warc-fields", b"software: made up\r\n"),
        record(
            "request", "application/http;msgtype=request", b"GET / HTTP/1.1\r\n\r\n"
        ),
        record(
            "response", "application/http", b"HTTP/1.1 200 OK\r\nX: \xff\r\n\r\n" + body
        ),
        record(
            "response", "application/http", b"HTTP/1.1 404 Not Found\r\n\r\n" + body
        ),
        record("response", "application/http", b"HTTP/1.1 200 cut off"),
        *[record("resource", "application/octet-stream", body)] * 2,
        record("metadata", "text/plain", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[3:]))
    )
    warc.archive_records(
        warc.read_warc_files(spark, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    warc.write_warc_files(
        warc.read_archive(spark, str(tmp_path / "archive")), str(tmp_path / "out")
    )
    assert collect_multiset(
        warc.read_warc_files(spark, str(tmp_path / "out"))
    ) == Counter((record_bytes,) for record_bytes in records)
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 3


@pytest.mark.parametrize("damage", ["changed", "missing"])
def test_corrupt_archive_raises(spark, archive, tmp_path, damage):
    payloads_df = spark.read.parquet(f"{archive}/payloads")
    truncated_df = payloads_df.withColumn("payload", F.substring("payload", 1, 2000))
    corrupt_df = (
        truncated_df
        if damage == "changed"
        else payloads_df.filter("length(payload) > 0")
    )
    corrupt_df.write.parquet(str(tmp_path / "payloads"))
    (tmp_path / "heads").symlink_to(f"{archive}/heads")
    with pytest.raises(SparkRuntimeException, match="missing or damaged payload"):
        warc.read_archive(spark, str(tmp_path)).select("record").collect()


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record("resource", "text/plain", b"made up")[:-6]
    )
    with pytest.raises(PythonException, match="cut short"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_PAGES, []], ids=["sample", "odd", "empty"]
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, rows):
    if rows is not None:
        table(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    data_dir = sample_dir if rows is None else str(tmp_path)
    with duckdb.connect() as connection:
        connection.register(
            "pages", spark.read.parquet(f"{data_dir}/pages.parquet").toArrow()
        )
        expected = Counter(connection.sql(load_sql("archived_pages")).fetchall())
    assert collect_multiset(queries.archived_pages(spark, data_dir)) == expected
