"""Tests for the number of full-width rows shuffled during a backfill."""

import pytest
from pyspark.sql import functions as F

from oddsguard.jobs.landing import _find_new_rows
from oddsguard.operators.relational import prefilter_by_keys


@pytest.fixture
def numbered(spark):
    """Return a factory for (id, text) DataFrames, with AQE off to keep plans static and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda *bounds: session.range(*bounds).withColumn(
        "text", F.when(F.col("id") % 7 > 0, F.hex("id"))
    )


def collect_ids_and_text_shuffle_count(df) -> tuple[list[int], int]:
    def count_shuffled_rows(node) -> int:
        is_text_shuffle = (
            node.nodeName() == "Exchange" and "text#" in node.output().toString()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_text_shuffle
            else 0
        )
        return records_written + sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sorted(row.id for row in df.collect()), count_shuffled_rows(
        df._jdf.queryExecution().executedPlan()
    )


def test_backfill_shuffles_only_candidate_duplicates(numbered):
    incoming_df = numbered(9950, 15_000).union(numbered(14_950, 15_000))
    ids, n_shuffled = collect_ids_and_text_shuffle_count(
        _find_new_rows(incoming_df, numbered(10_000), ["id", "text"])
    )
    assert ids == list(range(10_000, 15_000))
    assert 0 < n_shuffled < 1000


def test_prefilters_rows_before_shuffle_when_keys_exceed_broadcast_limit(numbered):
    filtered_df = prefilter_by_keys(
        numbered(20_000), numbered(1000), ["id", "text"], max_broadcast_keys=999
    )
    ids, n_shuffled = collect_ids_and_text_shuffle_count(filtered_df)
    assert ids == list(range(1000))
    assert 1000 <= n_shuffled < 1500
