"""Streaming jobs match a single batch run, even across several micro-batches, a crash and a restart."""

import re
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from oddsguard.jobs import upkeep
from oddsguard.jobs.landing import land_capture
from oddsguard.operators.encoding import decode_events
from oddsguard.operators.frames import extract_dead_letters, decode
from oddsguard.plans.definitions import build_standalone_sql
from oddsguard.plans.live.queries import stream_watermark_windows
from oddsguard.sources.captures import Captures, stream_capture
from oddsguard.sources.files import Folder
from oddsguard.sources.lake import Lake
from oddsguard.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from oddsguard.streaming import landing, monitors
from oddsguard.streaming.ingest import IngestJob
from oddsguard.streaming.replay import Replay, daily_loads, last_days_apart
from oddsguard.streaming.runner import Runner
from oddsguard.streaming.windows import WatermarkedWindowJob
from tests.builders import (
    NOON,
    at,
    write_stream_batches,
    event,
    make_events_df,
    records_for,
    table,
    trade,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    collect_dicts,
    collect_rows,
    read_parquet_rows,
    sql_rows,
)
from tests.failures import AFTER_COMMIT, AMONG_MOVES, BEFORE_COMMIT, stopped

SECONDS_PER_DAY = 86_400


class FileStreamSource:
    """A directory that a job reads as a stream, one file per micro-batch."""

    def __init__(self, spark, base_dir, runner, name="market_events"):
        self.inbox = base_dir / "inbox"
        self.runner = runner
        self.name = name
        self.inbox.mkdir()
        self.stream = stream_capture(spark, str(self.inbox), name, max_per_trigger=1)

    def send(self, job, *batches, input_complete=False):
        write_stream_batches(self.inbox, self.name, *batches)
        return replace(self.runner, input_complete=input_complete).run(job, self.stream)

    def send_with_crash(self, job, batches, store, failure_point=AFTER_COMMIT):
        """Inject a crash in the first batch, then restart the job and process all three batches."""
        with stopped(store, failure_point):
            self.send(job, batches[0])
        self.send(job, batches[1])
        return self.send(job, batches[2], input_complete=True)


@pytest.fixture
def feed_of(spark, tmp_path, runner):
    return partial(FileStreamSource, spark, tmp_path, runner)


@pytest.fixture
def parts_of(spark, odd_dir):
    """Return a function that splits an edge-case capture into three batches in arrival order."""

    def split_capture(name="market_events"):
        rows = sorted(
            collect_dicts(Captures(spark, odd_dir).read(name)),
            key=lambda row: row["received_at"],
        )
        first_end = 2 * len(rows) // 5
        second_end = 3 * len(rows) // 5
        return [rows[:first_end], rows[first_end:second_end], rows[second_end:]]

    return split_capture


def test_ingest_resumes_after_crash(spark, feed_of, parts_of, odd_dir, tmp_path):
    event_topic = FolderTopic(str(tmp_path / "events"))
    dlq_topic = FolderTopic(str(tmp_path / "letters"))
    job = IngestJob(event_topic, dlq_topic)
    batches = parts_of("venue_frames")
    feed_of("venue_frames").send_with_crash(
        job, batches, Folder(spark, dlq_topic.path), BEFORE_COMMIT
    )
    assert_matches_sql(
        decode_events(event_topic.read(spark)),
        build_standalone_sql("ingest_venue_feed"),
        odd_dir,
    )
    assert (
        dlq_topic.read(spark).count()
        == extract_dead_letters(decode(Captures(spark, odd_dir).frames())).count()
    )


def test_ingest_reads_each_frame_once_for_both_topics(feed_of, parts_of, tmp_path):
    job, (frames, *_) = IngestJob(
        *(FolderTopic(str(tmp_path / name)) for name in "ab")
    ), parts_of("venue_frames")
    assert feed_of("venue_frames").send(job, frames).lastProgress.numInputRows == len(
        frames
    )


def test_landing_stream_matches_batch_load_in_each_zone(
    spark, feed_of, parts_of, lake, odd_dir, tmp_path
):
    feed_of("event_topic").send_with_crash(
        landing.LakeLandingJob(lake), parts_of("event_topic"), lake, AMONG_MOVES
    )
    batch_lake = Lake(spark, str(tmp_path / "at-once"))
    land_capture(batch_lake, Captures(spark, odd_dir).topic(), "everything")
    for zone in ("valid", "dlq", "flagged"):
        assert not lake.dated_zones[zone].read().isEmpty()
        assert_rows(lake.dated_zones[zone].read(), batch_lake.dated_zones[zone].read())


def test_landing_stream_reads_and_parses_each_record_once(spark, feed_of, lake):
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        query = feed_of("event_topic").send(
            landing.LakeLandingJob(lake), records_for(map(event, range(7)))
        )
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    plan = query._jsq.explainInternal(False)
    assert (
        len(re.findall(r"FileScan parquet \[.*payload#", plan)),
        plan.count("ReusedExchange"),
    ) == (1, 1)


def test_running_stream_tolerates_compaction_and_retention(spark, lake, tmp_path):
    topic_dir = tmp_path / "topic"
    runner = Runner(str(tmp_path / "checkpoints"), trigger_seconds=1)
    query = runner.start(
        landing.LakeLandingJob(lake), FolderTopic(str(topic_dir)).subscribe(spark)
    )

    def send_events(*events):
        write_stream_batches(topic_dir, "event_topic", records_for(events))
        query.processAllAvailable()

    try:
        send_events(event(-10 * 86_400), event(5, 0.5))
        send_events(event(20, 0.7))
        assert lake.flagged.read().isEmpty()
        upkeep.compact(lake.valid)
        upkeep.prune_lake(lake, NOON.date())
        send_events(event(150))
    finally:
        query.stop()
    assert collect_rows(lake.valid.read(), "event_ts") == [
        (at(5),),
        (at(20),),
        (at(150),),
    ]
    assert collect_rows(lake.flagged.read(), "window_end") == [(at(30),)]


def test_price_flags_tolerate_far_future_event_and_evict_closed_windows(
    feed_of, parts_of, lake, odd_dir
):
    batches = parts_of()
    assert any(row["asset_id"] == "early" for row in batches[0])
    query = feed_of().send_with_crash(landing.PriceFlagJob(lake), batches, lake)
    assert_matches_sql(
        lake.flagged.read(), build_standalone_sql("stream_price_flags"), odd_dir
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_windows_stay_open_for_out_of_order_events(spark, lake, runner, tmp_path):
    source = FileStreamSource(spark, tmp_path, replace(runner, disorder_seconds=300))
    source.send(
        landing.PriceFlagJob(lake),
        [event(5, 0.5), event(310)],
        [event(311)],
        [event(20, 0.9)],
        [event(600)],
    )
    assert collect_rows(lake.flagged.read(), "window_start") == [(at(-30),), (at(0),)]


@pytest.mark.parametrize("moment", [BEFORE_COMMIT, AFTER_COMMIT])
def test_volume_burst_baseline_is_restored_after_crash(
    spark, feed_of, parts_of, odd_dir, tmp_path, moment
):
    source = feed_of()
    batches = parts_of()
    monitor = monitors.VolumeBurstMonitor(spark, str(tmp_path / "store"))
    source.send(monitor, batches[0][:400])
    source.send_with_crash(
        monitor, [batches[0][400:], *batches[1:]], monitor.flags.store, moment
    )
    assert_matches_sql(
        monitor.flags.rows(), build_standalone_sql("stream_volume_bursts"), odd_dir
    )


def test_volume_burst_state_is_updated_only_for_assets_in_batch(
    spark, feed_of, tmp_path
):
    source = feed_of()
    monitor = monitors.VolumeBurstMonitor(spark, str(tmp_path / "store"))
    far_future_trade = trade(event_ts=NOON.replace(year=9000))
    source.send(
        monitor,
        [*(trade(asset_id=f"a{i}") for i in range(200)), far_future_trade, trade(600)],
    )
    query = source.send(monitor, [trade(601, asset_id="a7")])
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert (
        sum(metrics.numRowsUpdated for metrics in state_metrics),
        state_metrics[-1].numRowsTotal,
    ) == (1, 201)


def test_assets_sharing_state_rows_keep_separate_baselines(
    spark, feed_of, tmp_path, monkeypatch
):
    monkeypatch.setattr("oddsguard.streaming.state.ASSET_GROUPS", 4, raising=False)
    source = feed_of()
    monitor = monitors.VolumeBurstMonitor(spark, str(tmp_path / "store"))
    scales = {f"a{scale:02d}": float(scale) for scale in range(1, 41)}
    trades = [
        trade(60 * minute, size * scale, asset_id=asset)
        for minute, size in enumerate([1, 3, 1, 3, 1, 3, 9])
        for asset, scale in scales.items()
    ]
    source.send(monitor, trades[:210])
    query = source.send(monitor, [*trades[210:], event(600)], input_complete=True)
    flags = collect_rows(
        monitor.flags.read(), "asset_id", "minute", "volume", "n_history", "z"
    )
    assert flags == [
        (asset, at(360), 9 * scale, 6, pytest.approx(7))
        for asset, scale in scales.items()
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 4


def test_deduplicates_against_all_previously_written_events(
    feed_of, parts_of, lake, odd_dir
):
    batches = parts_of()
    batches[2] += batches[0] + batches[1]
    feed_of().send_with_crash(
        landing.DeduplicationJob(lake), batches, lake, AMONG_MOVES
    )
    assert_matches_sql(
        lake.valid.rows(), build_standalone_sql("stream_dedup_events"), odd_dir
    )


def test_removes_day_old_duplicate_without_scanning_valid_zone_or_unrelated_partitions(
    spark, feed_of, lake
):
    lake.valid.append(
        make_events_df(
            spark,
            [event(seconds, size=0.0) for seconds in range(-SECONDS_PER_DAY, 0, 1800)],
        )
    )
    source = feed_of()
    job = landing.DeduplicationJob(lake)
    source.send(job, [event(0)])
    unrelated_partitions = (
        Path(job.seen.path, hour) for hour in job.seen.parts()[1:-1]
    )
    existing_files = [
        file
        for directory in (Path(lake.valid.path), *unrelated_partitions)
        for file in directory.rglob("*.parquet")
    ]
    for file in existing_files:
        # Deliberately corrupted: reading any of these would fail.
        file.write_text("not parquet")
    source.send(
        job,
        [
            event(-SECONDS_PER_DAY, size=-0.0),
            event(-SECONDS_PER_DAY, size=1.0),
            event(0),
            event(1),
        ],
    )
    new_files = {
        file.name
        for file in lake.valid.files()
        if Path(lake.valid.path, file.name) not in existing_files
    }
    assert collect_rows(lake.valid.read(new_files), "event_ts", "size") == [
        (at(-SECONDS_PER_DAY), 1.0),
        (at(1), None),
    ]


def test_live_coherence_handles_out_of_order_ticks(
    spark, feed_of, parts_of, odd_dir, tmp_path
):
    (first, second, third), monitor = parts_of(), monitors.CoherenceMonitor(
        spark, str(tmp_path / "store")
    )
    feed_of().send_with_crash(
        monitor, [third, first + second[1:], second[:1]], monitor.markets.store
    )
    assert_matches_sql(
        monitor.current(), build_standalone_sql("stream_live_coherence"), odd_dir
    )


def test_live_coherence_writes_only_changed_markets_and_compacts_old_revisions(
    spark, feed_of, tmp_path
):
    source = feed_of()
    monitor = monitors.CoherenceMonitor(
        spark, str(tmp_path / "store"), batches_per_fold=3
    )
    source.send(
        monitor,
        [
            event(market_id=f"m{i}", asset_id=asset)
            for i in range(100)
            for asset in "ab"
        ],
    )
    stale_tick = event(-1, 0.9, market_id="m8", asset_id="a")
    source.send(monitor, [event(1, 0.75, market_id="m7", asset_id="a"), stale_tick])
    assert read_parquet_rows(monitor.markets.store.path, "count(*)") == [(101,)]
    source.send(monitor, [stale_tick])
    assert monitor.markets.read().count() == 100
    assert collect_rows(monitor.current().filter("is_incoherent")) == [
        ("m7", 2, at(1), 1.25, 0.25, True)
    ]


def test_reject_rate_counts_each_record_once(
    spark, feed_of, parts_of, odd_dir, tmp_path
):
    monitor = monitors.RejectRateMonitor(spark, str(tmp_path / "store"))
    feed_of("event_topic").send_with_crash(
        monitor, parts_of("event_topic"), monitor.hours.store
    )
    assert_matches_sql(
        monitor.hours.rows(), build_standalone_sql("stream_reject_rate"), odd_dir
    )


def test_each_trade_after_close_is_reported_once(
    spark, feed_of, parts_of, odd_dir, tmp_path
):
    monitor = monitors.TradesAfterCloseMonitor(spark, str(tmp_path / "store"))
    monitor.refresh_catalogue(Captures(spark, odd_dir).listings())
    feed_of().send_with_crash(monitor, parts_of()[::-1], monitor.alerts.store)
    assert_matches_sql(
        monitor.alerts.rows(),
        build_standalone_sql("stream_trades_after_close"),
        odd_dir,
    )


def test_late_events_are_excluded_from_windows_but_written_and_counted(feed_of, lake):
    source = feed_of()
    job = WatermarkedWindowJob(lake)
    source.send(job, [event(5, 0.5), event(600)])
    with stopped(lake, AMONG_MOVES):
        source.send(job, [*[event(20, 0.9)] * 50, event(610)])
    source.send(job)
    assert collect_rows(job.windows.read(), "window_start", "tick_count") == [
        (at(-30), 1),
        (at(0), 1),
    ]
    assert collect_rows(
        job.losses.read(), "n_events", "late_events", "missed_windows"
    ) == [(53, 50, 100)]
    assert lake.valid.read().count() == 53


def test_each_event_window_is_counted_or_reported_as_missed(feed_of, lake):
    job = WatermarkedWindowJob(lake)
    batch_times = range(0, 1200, 300)
    batches = [[event(now - age) for age in range(0, 900, 10)] for now in batch_times]
    feed_of().send(job, *batches, [event(SECONDS_PER_DAY)])
    ((n_events, missed_windows),) = collect_rows(
        job.losses.read(), "n_events", "missed_windows"
    )
    assert missed_windows > 0 and read_parquet_rows(
        job.windows.path, "sum(tick_count)"
    ) == [(2 * (n_events - 1) - missed_windows,)]


@pytest.mark.parametrize("captures", ["sample_dir", "odd_dir"])
def test_watermarked_windows_drop_only_late_events(spark, request, captures):
    capture_dir = request.getfixturevalue(captures)
    count_bounds = sql_rows(
        f"""SELECT asset_id, market_id, window_start, count(*) FILTER (NOT overdue), count(*)
            FROM (SELECT *, max(event_ts) OVER (ORDER BY received_at) >= window_end + INTERVAL 2 MINUTES AS overdue
                  FROM ({build_standalone_sql("windowed_ticks")})
                  QUALIFY window_end + INTERVAL 2 MINUTES <= max(event_ts) OVER ())
            GROUP BY ALL""",
        capture_dir,
    )
    batch_by_window = {
        row[:3]: row
        for row in sql_rows(build_standalone_sql("sliding_window_stats"), capture_dir)
    }
    emitted_rows = collect_rows(stream_watermark_windows(spark, capture_dir))
    emitted_by_window = {row[:3]: row for row in emitted_rows}
    assert len(emitted_by_window) == len(emitted_rows) and set(emitted_by_window) <= {
        row[:3] for row in count_bounds
    }
    for *window_key, min_count, max_count in count_bounds:
        row = emitted_by_window.get(tuple(window_key))
        assert min_count <= (row[-1] if row else 0) <= max_count
        if min_count == max_count:
            assert row[4:] == pytest.approx(batch_by_window[tuple(window_key)][4:])


def test_replay_drops_same_events_regardless_of_file_layout_or_partitioning(
    spark, odd_dir, tmp_path
):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "5")
    other_session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    events_df = Captures(spark, odd_dir).events().repartition(7)
    events_df.write.parquet(f"{tmp_path}/market_events.parquet", compression="none")
    assert_rows(
        stream_watermark_windows(other_session, str(tmp_path)),
        stream_watermark_windows(spark, odd_dir),
    )


def test_replay_runs_one_query_with_one_batch_per_non_empty_period(
    spark, lake, tmp_path
):
    events_df = make_events_df(
        spark,
        [event(seconds) for seconds in (400 * SECONDS_PER_DAY, 0, 3599, 3600, -1, 1)],
    )
    hourly_replay = Replay(spark, str(tmp_path / "replay"), period_seconds=3600)
    query = hourly_replay.play(monitors.CoherenceMonitor(spark, lake.path), events_df)
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [1, 3, 1, 1]


def test_stream_defaults_to_one_state_partition_per_core(
    spark, odd_dir, runner, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    monitor = monitors.RejectRateMonitor(session, str(tmp_path / "store"))
    query = runner.run(monitor, Captures(session, odd_dir).stream("event_topic"))
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


def test_loads_are_split_by_date_and_left_padded(spark):
    def get_load_sizes(split_fn, day_offsets, *args):
        return [
            load.count()
            for load in split_fn(
                make_events_df(
                    spark, [event(day * SECONDS_PER_DAY) for day in day_offsets]
                ),
                *args,
            )
        ]

    assert get_load_sizes(daily_loads, [0, 0, 5], "received_at") == [2, 1]
    assert get_load_sizes(last_days_apart, [3], 2) == [0, 0, 1]
    assert get_load_sizes(last_days_apart, [0, 1, 2, 7, 9, 9], 2) == [3, 1, 2]


def test_open_topic_resolves_topic_from_uri():
    assert open_topic("kafka://one:9092,two:9092/events") == KafkaTopic(
        "one:9092,two:9092", "events", "latest"
    )
    assert open_topic("hdfs:///topics/events") == FolderTopic("hdfs:///topics/events")
    with pytest.raises(ValueError, match="NAME"):
        open_topic("kafka://one:9092")


def test_new_kafka_subscription_starts_from_latest_offsets(spark):
    session = MagicMock()
    open_topic("kafka://broker:9092/events").subscribe(session, max_per_trigger=5000)
    session.readStream.format.assert_called_once_with("kafka")
    assert session.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5000",
    }


def test_kafka_record_round_trip_preserves_text(spark):
    records_df = table(
        spark, [("山", '{"a":"🌿"}'), ("", None)], "record_key string, payload string"
    )
    sent_rows = collect_rows(to_kafka_records(records_df))
    assert sent_rows == [("山".encode(), '{"a":"🌿"}'.encode()), (None, None)]
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    received_df = from_kafka_records(
        table(
            spark,
            [(*row, partition, 5, NOON) for partition, row in enumerate(sent_rows)],
            kafka_schema,
        )
    )
    assert_rows(received_df.select("record_key", "payload"), records_df)
    assert received_df.select("record_id").distinct().count() == 2
