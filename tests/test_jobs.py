"""Tests for batch jobs: their effects on stored tables, idempotency and crash recovery."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from oddsguard.functions.times import to_timestamp_column
from oddsguard.jobs import landing, marts, upkeep
from oddsguard.jobs.incremental import BarStore, ResolutionStore
from oddsguard.jobs.redrive import redrive_dead_letters
from oddsguard.operators.bars import minute_bars
from oddsguard.operators.checking import check_events
from oddsguard.operators.listings import extract_settlements
from oddsguard.schemas import CAPTURE_SCHEMAS, MART_SCHEMAS
from oddsguard.settings import Thresholds
from oddsguard.sources.lake import Marts
from oddsguard.sources.table import Batch
from tests.builders import (
    at,
    event,
    make_events_df,
    make_frames_df,
    make_json,
    make_listing,
    make_listings_df,
    payload,
    records_for,
    table,
    make_topic_df,
    trade,
)
from tests.comparison import assert_rows, collect_rows, read_parquet_rows
from tests.failures import AFTER_COMMIT, AMONG_MOVES, BEFORE_COMMIT, stopped

SECONDS_PER_DAY = 86_400
PRICE_SWING_EVENTS = [
    event(5, 0.5),
    event(20, 0.7),
    event(21, 0.4, asset_id="no"),
    event(900, 0.8),
]


@pytest.fixture
def serving(spark, tmp_path) -> Marts:
    return Marts(spark, str(tmp_path / "serving"))


def test_empty_lake_builds_marts_with_expected_schemas(spark, lake):
    assert [result.passed for result in marts.build_marts(lake)] == [True] * 9
    for name, schema in MART_SCHEMAS.items():
        mart_df = spark.read.parquet(lake.marts[name].path)
        assert mart_df.schema == schema
        assert collect_rows(mart_df) == (
            [(0, 0, 0.0)] if name == "ingest_summary" else []
        )
    assert spark.table(marts.STAGING_VIEW).columns[0] == "event_id"


def test_batch_cycle_is_idempotent_tolerates_catalogue_failure_and_never_publishes_failed_build(
    spark, lake, serving, caplog
):
    def collect_published_marts():
        return {
            name: collect_rows(serving[name].read())
            for name in MART_SCHEMAS
            if serving[name].exists()
        }

    landing.land_capture(
        lake,
        table(spark, records_for(PRICE_SWING_EVENTS), CAPTURE_SCHEMAS["event_topic"]),
        "swing",
    )
    report_df = marts.run_batch_cycle(
        lake, serving, lambda: make_listings_df(spark, [make_listing(1)])
    )
    initial_marts = collect_published_marts()
    assert collect_rows(report_df) == [("BOTH", 1), ("STREAM_ONLY", 1)]
    assert (
        set(initial_marts) == set(marts.PUBLISHED_MARTS)
        and len(initial_marts["calibration_scores"]) == 2
    )

    failing_listings_df = make_listings_df(spark, [make_listing(1)]).withColumn(
        "payload", F.raise_error(F.lit("down")).cast("string")
    )
    assert collect_rows(
        marts.run_batch_cycle(lake, serving, lambda: failing_listings_df)
    ) == collect_rows(report_df)
    assert (
        "could not refresh resolutions" in caplog.text
        and collect_published_marts() == initial_marts
    )

    initial_bars = collect_rows(lake.marts["minute_bars"].read())
    lake.valid.append(make_events_df(spark, [event(30, price=1.7)]))
    with pytest.raises(
        marts.BuildFailed, match=r"stage_events.price accepted_range \(1 of 5 rows\)"
    ):
        marts.run_batch_cycle(
            lake, serving, lambda: make_listings_df(spark, [make_listing(1)])
        )
    assert (
        collect_published_marts() == initial_marts
        and collect_rows(lake.marts["minute_bars"].read()) == initial_bars
    )


def test_build_marts_applies_custom_thresholds(spark, lake):
    lake.valid.append(make_events_df(spark, PRICE_SWING_EVENTS))
    marts.build_marts(lake, Thresholds(swing_range=0.25, coherence_tolerance=0.2))
    assert lake.marts["reconcile_stream_batch"].read().isEmpty()
    assert collect_rows(
        lake.marts["market_coherence"].read(), "outcome_sum", "is_incoherent"
    ) == [(1.1, False)]


def test_external_readers_see_only_latest_published_version(spark, lake, serving):
    for summary_row in [(49, 1, 0.02), (99, 1, 0.01)]:
        lake.marts["ingest_summary"].replace(
            table(spark, [summary_row], MART_SCHEMAS["ingest_summary"])
        )
        marts.publish_marts(lake.marts, serving)
        path = f"{serving.path}/ingest_summary"
        assert (
            collect_rows(spark.read.parquet(path))
            == read_parquet_rows(path)
            == [summary_row]
        )
    assert serving.names() == ["ingest_summary"]


def test_publish_skips_unbuilt_mart_and_keeps_previous_version(spark, lake, serving):
    assert collect_rows(marts.get_serving_health(serving)) == [
        (0, 0, 0.0, 0, None, "good", "good", "warn")
    ]
    serving["ingest_summary"].replace(
        table(spark, [(49, 1, 0.02)], MART_SCHEMAS["ingest_summary"])
    )
    assert set(marts.publish_marts(lake.marts, serving).values()) == {"skipped"}
    assert collect_rows(marts.get_serving_health(serving)) == [
        (49, 1, 0.02, 0, None, "warn", "good", "warn")
    ]


def test_freshness_check_reports_stale_mart_name_and_age(spark):
    uploads_df = table(
        spark,
        [(1, "old", at(0), 1), (2, "new", at(60), 1)],
        CAPTURE_SCHEMAS["mart_uploads"],
    )
    assert (
        upkeep.require_fresh_marts(uploads_df, to_timestamp_column(at(1800))).count()
        == 2
    )
    with pytest.raises(upkeep.StaleMarts, match=r": old is 1801s old$"):
        upkeep.require_fresh_marts(uploads_df, to_timestamp_column(at(1801)))


def test_topic_backfill_inserts_missing_records_exactly_once(spark, lake):
    existing_trade = trade()
    colliding_trade = trade(side=None)
    lake.valid.append(make_events_df(spark, [existing_trade, existing_trade]))
    # The last two payloads are deliberately malformed.
    replay_df = check_events(
        make_topic_df(
            spark,
            [
                payload(existing_trade),
                payload(colliding_trade),
                payload(colliding_trade),
                "{",
                "{",
            ],
        )
    )
    with stopped(lake, AMONG_MOVES):
        landing.backfill_topic(lake, replay_df)
    for _ in range(2):
        landing.backfill_topic(lake, replay_df)
        assert collect_rows(lake.valid.read(), "side") == [("buy",), ("buy",), (None,)]
        assert (
            collect_rows(lake.dlq.read(), "raw_json", "reject_reason")
            == [("{", "bad event_id")] * 2
        )


def test_frame_backfill_separates_ingest_and_validation_dead_letters(spark, lake):
    price_changes = [
        {"asset_id": asset, "price": price}
        for asset, price in [("a", "0.6"), ("b", "0.6"), ("c", "7")]
    ]
    frames_df = make_frames_df(
        spark,
        [
            make_json(
                event_type="price_change", market="m", price_changes=price_changes
            ),
            "PONG",
        ],
    )
    with stopped(lake, after_moves=4):
        landing.backfill_frames(lake, frames_df, "capture")
    for _ in range(2):
        landing.backfill_frames(lake, frames_df, "capture")
    assert collect_rows(lake.valid.read(), "asset_id") == [("a",), ("b",)]
    assert collect_rows(lake.ingest_dlq.read(), "raw") == [("PONG",)]
    ((raw_json, reason),) = collect_rows(lake.dlq.read(), "raw_json", "reject_reason")
    assert '"price":7.0' in raw_json and reason == "price outside [0,1]"
    assert collect_rows(lake.marts["market_coherence"].read()) == [
        ("m", at(0), 2, 1.2, 0.2, True)
    ]


@pytest.mark.parametrize("moment", [BEFORE_COMMIT, AFTER_COMMIT, AMONG_MOVES])
def test_redrive_retry_after_crash_leaves_each_record_in_exactly_one_zone(
    spark, lake, moment
):
    payloads = [
        payload(),
        payload(price="0.25"),
        payload(price="0.25"),
        payload(event_type="BOOK", size=-1),
    ]
    landing.land_validated_records(
        lake, check_events(make_topic_df(spark, payloads)), Batch("stream", 0)
    )
    with stopped(lake, moment):
        redrive_dead_letters(lake)
    landing.land_validated_records(
        lake,
        check_events(make_topic_df(spark, [payload(price="0.75")])),
        Batch("stream", 1),
    )
    for _ in range(2):
        redrive_dead_letters(lake)
        assert collect_rows(lake.valid.read(), "price") == [
            (0.25,),
            (0.25,),
            (0.5,),
            (0.75,),
        ]
        assert collect_rows(lake.dlq.read(), "raw_json", "reject_reason") == [
            (payloads[3], "negative size")
        ]


def test_backfill_does_not_requarantine_redriven_records(spark, lake):
    payloads = [payload(price="0.25"), payload(event_type="BOOK", size=-1)]
    for _ in range(2):
        landing.backfill_topic(lake, check_events(make_topic_df(spark, payloads)))
        assert lake.valid.read().count() + lake.dlq.read().count() == 2
        redrive_dead_letters(lake)
        assert collect_rows(lake.valid.read(), "price") == [(0.25,)]
        assert collect_rows(lake.dlq.read(), "reject_reason") == [("negative size",)]

    topic_with_duplicate_payload_df = make_topic_df(spark, [*payloads, payloads[0]])
    landing.backfill_topic(lake, check_events(topic_with_duplicate_payload_df))
    redrive_dead_letters(lake)
    assert collect_rows(lake.valid.read(), "price") == [(0.25,), (0.25,)]


def test_late_data_updates_bars_without_rewriting_other_date_partitions(
    spark, tmp_path
):
    store = BarStore(spark, str(tmp_path))
    initial_events = [
        event(-SECONDS_PER_DAY),
        trade(10, None, price=0.4, event_id="bbbbbb"),
        trade(70, None),
    ]
    late_events = [
        trade(10, 3.0, price=0.6, event_id="aaaaaa"),
        trade(75, None),
        event(600),
    ]
    store.merge(make_events_df(spark, initial_events), 1)
    unaffected_file = store.table.files()[0]
    with stopped(store.table.store, AMONG_MOVES):
        store.merge(make_events_df(spark, late_events), 2)
    for load_id, events in [(2, late_events), (2, late_events), (1, initial_events)]:
        store.merge(make_events_df(spark, events), load_id)
    assert_rows(
        store.read().drop("last_load"),
        minute_bars(make_events_df(spark, initial_events + late_events)),
    )
    assert [
        last_load for _, last_load in collect_rows(store.read(), "minute", "last_load")
    ] == [1, 2, 2, 2]
    assert unaffected_file in store.table.files()


def test_resolution_merge_handles_out_of_order_loads(spark, tmp_path):
    store = ResolutionStore(spark, str(tmp_path))
    original = make_listing(1)
    revision = make_listing(
        2, SECONDS_PER_DAY, clobTokenIds=["yes"], outcomes=None, outcomePrices=["0"]
    )
    for listing in (revision, original, original):
        store.merge(extract_settlements(make_listings_df(spark, [listing])))
    assert collect_rows(store.read()) == [
        ("m", "no", "No", 0, at(0), at(0), False),
        ("m", "yes", None, 0, at(0), at(SECONDS_PER_DAY), True),
    ]


def test_retention_drops_only_partitions_older_than_five_days(spark, lake):
    expired_swing_events = [
        event(-6 * SECONDS_PER_DAY, 0.1),
        event(-6 * SECONDS_PER_DAY + 1, 0.9),
    ]
    records = records_for(
        [
            *expired_swing_events,
            event(-5 * SECONDS_PER_DAY),
            event(0),
            event(400 * SECONDS_PER_DAY),
        ]
    )
    landing.land_capture(
        lake, table(spark, records, CAPTURE_SCHEMAS["event_topic"]), "week"
    )
    assert upkeep.prune_lake(lake, date(2026, 3, 7)) == {
        "valid": ["2026-03-01"],
        "dlq": [],
    }
    assert upkeep.prune_lake(lake, date(2026, 3, 7)) == {"valid": [], "dlq": []}
    assert collect_rows(lake.valid.read(), "event_ts") == [
        (at(-5 * SECONDS_PER_DAY),),
        (at(0),),
        (at(400 * SECONDS_PER_DAY),),
    ]
    assert read_parquet_rows(lake.valid.path, "count(*)") == [(3,)]
    assert lake.flagged.read().count() == 2


def test_compaction_preserves_rows_and_uses_target_file_size(spark, lake):
    zone = lake.valid
    zone.append(make_events_df(spark, [event(-SECONDS_PER_DAY)]))
    for _ in range(6):
        zone.append(
            make_events_df(spark, [event(second) for second in range(50)]).coalesce(1)
        )
    expected_rows = collect_rows(zone.read())
    partition_bytes = sum(file.n_bytes for file in zone.files(zone.parts()[1]))
    with stopped(lake):
        upkeep.compact(zone)
    for target_bytes, n_files in [
        (1, 6),
        (partition_bytes // 2 + 1, 2),
        (upkeep.TARGET_FILE_BYTES, 1),
    ]:
        upkeep.compact(zone, target_bytes)
        assert [len(zone.files(partition)) for partition in zone.parts()] == [
            1,
            n_files,
        ]
        assert (
            collect_rows(zone.read())
            == collect_rows(spark.read.parquet(zone.path))
            == expected_rows
        )
    compacted_files = zone.files()
    upkeep.compact(zone)
    assert zone.files() == compacted_files


def test_compaction_avoids_in_memory_sort_from_partition_by(spark, lake, monkeypatch):
    for second in range(3):
        lake.valid.append(
            make_events_df(spark, [event(second), event(-SECONDS_PER_DAY)])
        )
    expected_rows = collect_rows(lake.valid.read())
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    upkeep.compact(lake.valid)
    assert [len(lake.valid.files(partition)) for partition in lake.valid.parts()] == [
        1,
        1,
    ]
    assert collect_rows(spark.read.parquet(lake.valid.path)) == expected_rows


@pytest.mark.parametrize("after_moves", [2, 6])
def test_maintenance_retry_after_crash_does_not_lose_or_duplicate_retained_rows(
    spark, lake, after_moves
):
    for second in range(3):
        lake.valid.append(
            make_events_df(spark, [event(second), event(-9 * SECONDS_PER_DAY)])
        )
    with stopped(lake, after_moves):
        upkeep.run_maintenance(lake, date(2026, 3, 7))
    upkeep.run_maintenance(lake, date(2026, 3, 7))
    assert read_parquet_rows(lake.valid.path, "event_ts") == [
        (at(0),),
        (at(1),),
        (at(2),),
    ]
    assert len(lake.valid.files()) == 1 and collect_rows(
        lake.expired.read(), "n_events"
    ) == [(3,)]
