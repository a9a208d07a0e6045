"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from oddsguard.operators.relational import (
    prefilter_by_keys,
    salted_join,
    with_row_index,
)
from oddsguard.operators.trades import trades_after_close
from oddsguard.plans.directory import discover_queries
from oddsguard.sources.workspace import materialize, new_temp_path, get_shared_dir
from oddsguard.streaming.monitors import TradesAfterCloseMonitor
from tests.builders import at, make_events_df, make_listing, make_listings_df, trade
from tests.comparison import collect_rows

QUERIES = discover_queries()
ANALYSIS_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if re.search("checking|detection|monitoring", query.__module__)
]


def get_formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_formatted_plan(df), re.MULTILINE)


@pytest.fixture
def nothing_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def plans_run_by(spark, odd_dir, monkeypatch):
    """Return a function that captures a query's checkpoint, intermediate write and final plans as text."""
    session, plans = spark.newSession(), []
    # Disable AQE, which only shows a reused exchange in the plan after execution.
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def with_plan_capture(action, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(get_formatted_plan(get_df(self)))
            return action(self, *args, **kwargs)

        return wrapper

    dataframe_cls = type(session.range(0))
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        with_plan_capture(dataframe_cls.checkpoint, lambda df: df),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )

    def capture_plans(query_name: str) -> str:
        final_plan = get_formatted_plan(QUERIES[query_name](session, odd_dir))
        return "\n".join([*plans, final_plan])

    return capture_plans


@pytest.mark.parametrize("name", ANALYSIS_QUERY_NAMES)
def test_analysis_queries_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    plans_run_by, name
):
    assert not re.findall(
        r"^\(\d+\) \w*(?:Python|Pandas|Arrow|Cartesian|NestedLoop)",
        plans_run_by(name),
        re.MULTILINE,
    )


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("volume_anomalies", "market_events.parquet"),
        ("reconcile_stream_batch", "market_events.parquet"),
        ("reconciliation_causes", "market_events.parquet"),
        ("multi_rule_alerts", "market_events.parquet"),
        ("threshold_sweep", "market_events.parquet"),
        ("watermark_loss_sweep", "market_events.parquet"),
        ("detector_blind_spots", "market_events.parquet"),
        ("peer_group_thresholds", "market_events.parquet"),
        ("rebuild_order_books", "venue_frames.parquet"),
        ("schema_change_impact", "event_topic.parquet"),
        ("merge_resolutions", "market_listings.parquet"),
        ("build_marts", "valid"),
    ],
)
def test_large_input_is_scanned_once(plans_run_by, name, source):
    assert (
        len(re.findall(rf"^Location: .*/{source}\]", plans_run_by(name), re.MULTILINE))
        == 1
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("normalize_feed", 0),
        ("check_events", 0),
        ("schema_violations", 0),
        ("minute_bars", 1),
        ("sliding_window_stats", 1),
        ("market_coherence", 2),
        ("rolling_volume_flags", 2),
        ("clipped_volume_baseline", 2),
        ("swing_incidents", 2),
        ("feed_outages", 2),
    ],
)
def test_query_has_single_scan_and_expected_shuffle_count(
    spark, odd_dir, name, shuffles
):
    operators = get_plan_operators(QUERIES[name](spark, odd_dir))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)


def test_filter_on_validation_result_does_not_reparse_json(spark, odd_dir):
    unfiltered_plan, filtered_plan = (
        get_formatted_plan(QUERIES[name](spark, odd_dir))
        for name in ("check_events", "valid_events")
    )
    assert filtered_plan.count("from_json") == unfiltered_plan.count("from_json")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_formatted_plan(QUERIES["approx_trade_size_quantiles"](spark, odd_dir))
    assert "EqualTo(event_type,trade)" in plan
    assert "ReadSchema: struct<event_type:string,market_id:string,size:double>" in plan
    assert "ReadSchema: struct<record_key:string>" in get_formatted_plan(
        QUERIES["approx_busiest_assets"](spark, odd_dir)
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_plan_operators(
        QUERIES["recent_flags"](spark, odd_dir)
    )
    assert (
        get_plan_operators(QUERIES["dead_letter_sample"](spark, odd_dir)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, nothing_is_small):
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", spread_by=["id"]
    )
    assert (
        len(
            re.findall(
                r"hashpartitioning\(key#\w+, salt#", get_formatted_plan(joined_df)
            )
        )
        == 2
    )
    assert collect_rows(joined_df.groupBy("count").agg(F.count("*"))) == [
        (1, 2000),
        (1000, 1000),
    ]


def test_trades_after_close_does_not_broadcast_catalogue(spark, tmp_path):
    monitor = TradesAfterCloseMonitor(spark, str(tmp_path))
    monitor.refresh_catalogue(make_listings_df(spark, [make_listing(1)]))
    trades_df = make_events_df(
        spark, [trade(0), trade(1), trade(1), trade(1, asset_id="unlisted")]
    )
    alerts_df = trades_after_close(trades_df, monitor.closings.read())
    assert len(
        alerts_df.collect()
    ) == 2 and "BroadcastExchange" not in get_plan_operators(alerts_df)
    assert (
        collect_rows(alerts_df, "asset_id", "event_ts", "closed_at", "won")
        == [("yes", at(1), at(0), 1)] * 2
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_prefilter_broadcasts_only_when_key_count_is_within_limit(
    spark, nothing_is_small, limit, is_broadcast
):
    filtered_df = prefilter_by_keys(
        spark.range(100), spark.range(10), ["id"], max_broadcast_keys=limit
    )
    assert ("BroadcastExchange" in get_plan_operators(filtered_df)) == is_broadcast
    assert collect_rows(filtered_df) == [(i,) for i in range(10)]


def test_row_index_is_contiguous_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        indexed_df = with_row_index(spark.range(500), F.desc("id"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert collect_rows(indexed_df) == [(i, 499 - i) for i in range(500)]


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert (
        new_temp_path(spark, "x").startswith(shared_dir)
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_shared_dir_must_be_configured_outside_local_mode():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    session.sparkContext.master = "local[2]"
    shared_dir = get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
