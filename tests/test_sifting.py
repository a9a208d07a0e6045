"""Only potential duplicates are shuffled for an exact comparison."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oddsguard.operators.sifting import MAX_FILTER_WORDS, KeyBloomFilter
from oddsguard.sources.table import Batch
from oddsguard.streaming.landing import DeduplicationJob
from tests.builders import event, make_events_df
from tests.comparison import collect_rows


@pytest.mark.parametrize(
    ("max_words", "most_matches"), [(MAX_FILTER_WORDS, 1090), (64, 7000), (1, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_and_preserves_all_rows(
    spark, max_words, most_matches
):
    bloom_filter = KeyBloomFilter(
        spark.range(1000).select(F.xxhash64("id")), ["id"], max_words
    )
    df = spark.range(10_000)
    matched = collect_rows(bloom_filter.matching(df))
    unmatched = collect_rows(bloom_filter.others(df))
    assert (
        matched[:1000] == [(i,) for i in range(1000)] and len(matched) <= most_matches
    )
    assert sorted(matched + unmatched) == collect_rows(df)


def test_unique_events_are_written_without_a_shuffle(spark, lake):
    job = DeduplicationJob(lake)
    events = [
        event(second, size=-0.0, event_id=f"e{second:05d}") for second in range(1000)
    ]
    job.absorb(
        make_events_df(spark, events[:5]).drop("received_at"), Batch("stream", 0)
    )
    job.absorb(
        make_events_df(spark, events + events[-5:]).drop("received_at").coalesce(2),
        Batch("stream", 1),
    )
    written_rows = collect_rows(lake.valid.read(), "event_id", "size")
    assert [(event_id, str(size)) for event_id, size in written_rows] == [
        (row["event_id"], "0.0") for row in events
    ]
    ids_per_file = (
        pq.ParquetFile(file).read()["event_id"].to_pylist()
        for file in Path(lake.valid.path).rglob("*.parquet")
    )
    # A shuffle would have reordered the rows. The few Bloom filter false positives are in a separate file.
    largest_id_lists = sorted(ids_per_file, key=len)[-2:]
    assert sum(map(len, largest_id_lists)) >= 970 and all(
        ids == sorted(ids) for ids in largest_id_lists
    )
