import json
import shlex

import pyarrow.parquet as pq
import pytest

from oddsguard.cli import main
from oddsguard.plans.definitions import build_standalone_sql
from oddsguard.sources.lake import Marts
from tests.builders import (
    write_stream_batches,
    event,
    make_events_df,
    records_for,
    trade,
)
from tests.comparison import assert_matches_sql, read_parquet_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, status: int = 0) -> str:
        assert main(shlex.split(command)) == status
        return "".join(capsys.readouterr())

    return run_command


def test_pipeline_runs_end_to_end_from_frames_to_serving(spark, run, odd_dir, tmp_path):
    lake_arg, topic_arg, serving_arg = (
        f"--{name} {tmp_path}/{name}" for name in ("lake", "topic", "serving")
    )
    once_args = f"--once --checkpoints {tmp_path}/checkpoints"
    assert "never published" in run(f"freshness {serving_arg}", status=1)
    run(
        f"ingest --frames {odd_dir}/venue_frames.parquet {topic_arg} --dead-letters {tmp_path}/letters {once_args}"
    )
    run(f"stream {topic_arg} {lake_arg} {once_args}")
    run(f"compact {lake_arg}")
    assert "reconciliation_status" in run(
        f"cycle --listings {odd_dir}/market_listings.parquet {lake_arg} {serving_arg}"
    )

    published_df = Marts(spark, f"{tmp_path}/serving")["market_coherence"].read()
    assert_matches_sql(
        published_df, build_standalone_sql("frames_to_coherence"), odd_dir
    )
    assert (
        json.loads(run(f"health {serving_arg}"))["violations"]
        == published_df.filter("is_incoherent").count()
    )
    run(f"freshness {serving_arg}")
    assert "ingest_summary is" in run(
        f"freshness {serving_arg} --as-of 2999-01-01", status=1
    )
    assert (
        json.loads(run(f"prune {lake_arg} --as-of 2026-03-08"))["valid"][0]
        == "2026-02-28"
    )
    assert json.loads(run(f"maintain {lake_arg} --as-of 2026-03-08")) == {
        "valid": [],
        "dlq": [],
    }


def test_validates_topic_against_schema_files(run, tmp_path):
    current_path = tmp_path / "current.json"
    proposed_path = tmp_path / "proposed.json"
    topic_path = tmp_path / "topic"
    write_stream_batches(
        topic_path,
        "event_topic",
        records_for([trade(size=5.0), trade(size=50.0), trade(size=50.0, side="both")]),
    )
    run(f"write-schema --schema {current_path}")
    json_schema = json.loads(current_path.read_text())
    assert (
        json_schema == json.loads(run("print-schema"))
        and "2020-12" in json_schema["$schema"]
    )
    with pytest.raises(FileExistsError):
        run(f"write-schema --schema {current_path}")
    assert "|side |enum   |1 " in run(
        f"check-schema --topic {topic_path} --schema {current_path}"
    )

    json_schema["properties"] |= {
        "size": {"exclusiveMinimum": 5},
        "side": {"pattern": "^b", "maxLength": 4},
    }
    proposed_path.write_text(json.dumps(json_schema))
    run(
        f"check-schema --topic {topic_path} --schema {current_path} --proposed {proposed_path} --output {tmp_path}/impact"
    )
    assert read_parquet_rows(f"{tmp_path}/impact") == [("feed", 3, 1, 1, 1, 0)]


@pytest.mark.parametrize(
    ("line", "findings"),
    [
        ("stream --topic {inbox} --lake {out}", "flagged"),
        ("watch-swings --events {inbox} --lake {out}", "flagged"),
        ("watch-volume --events {inbox} --store {out}", "flags"),
    ],
)
def test_input_complete_flushes_pending_windows(run, tmp_path, line, findings):
    # The last minute has a price swing and a volume spike. Only an event timestamped an hour ahead marks its end.
    baseline = [trade(60 * minute, 1.0 + minute % 2) for minute in range(6)]
    batches = [
        [trade(380, 50.0, price=0.9)],
        [event(3600, delay=-3215, asset_id="early")],
        [*baseline, trade(365, 50.0)],
    ]
    if "--topic" in line:
        write_stream_batches(
            tmp_path / "inbox", "event_topic", *map(records_for, batches)
        )
    else:
        write_stream_batches(tmp_path / "inbox", "market_events", *batches)

    def run_and_count_flags(name: str, options: str) -> int:
        output_dir = tmp_path / name
        run(
            f"{line.format(inbox=tmp_path / 'inbox', out=output_dir)} --checkpoints {output_dir}-checkpoints {options}"
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in (output_dir / findings).rglob("*.parquet")
        )

    expected = 2 if findings == "flagged" else 1
    assert run_and_count_flags("resumed", "--once") == 0
    assert run_and_count_flags("resumed", "--input-complete") == expected
    assert (
        run_and_count_flags("limited", "--input-complete --max-per-trigger 1")
        == expected
    )
    assert len(list(tmp_path.glob("limited-checkpoints/*/commits/[0-9]*"))) > len(
        batches
    )


@pytest.mark.parametrize(
    "line",
    [
        "tail --topic {records} --copy {out}/copy {once}",
        "deduplicate --events {events} --lake {out} {once}",
        "watch-swings --events {events} --lake {out} {once}",
        "watch-windows --events {events} --lake {out} {once}",
        "watch-volume --events {events} --store {out} {once}",
        "watch-coherence --events {events} --store {out} {once}",
        "watch-rejects --topic {records} --store {out} {once}",
        "watch-closed --events {events} --listings {listings} --store {out} {once}",
        "subscriptions --listings {listings} --max-markets 8 --output {out}",
        "resolve --listings {listings} --lake {out}",
        "backfill --records {records} --lake {lake}; redrive --lake {lake}; replay --lake {lake} --topic {out}",
        "land --records {records} --lake {lake} --name one; summarize --lake {lake} --store {out}",
        "backfill-frames --frames {frames} --lake {lake} --name one; publish --lake {lake} --serving {out}",
        "collect --frames {frames} --listings {listings} --topic {lake}/topic --dead-letters {lake}/dead "
        "--lake {lake} --serving {out} {once}",
        "check-clocks --events {events} --store {out}",
        "merge-summaries --events {events} --store {out} --load 1",
        "merge-bars --events {events} --store {out} --load 1",
        "merge-resolutions --listings {listings} --store {out}",
        "query --name minute_bars --data {data} --output {out}",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_rows(spark, run, odd_dir, tmp_path, line):
    input_tables = {
        "records": "event_topic",
        "events": "market_events",
        "listings": "market_listings",
        "frames": "venue_frames",
    }
    input_paths = {
        option: f"{odd_dir}/{name}.parquet" for option, name in input_tables.items()
    }
    output_dir = tmp_path / "out"
    once_args = f"--once --checkpoints {tmp_path}/checkpoints"
    for command in line.format(
        **input_paths,
        data=odd_dir,
        lake=tmp_path / "lake",
        out=output_dir,
        once=once_args,
    ).split(";"):
        run(command)
    assert (
        sum(pq.read_metadata(file).num_rows for file in output_dir.rglob("*.parquet"))
        > 0
    )


def test_trains_models_on_lake_and_applies_saved_models(spark, run, odd_dir, tmp_path):
    lake_arg = f"--lake {tmp_path}/lake"
    run(f"land --records {odd_dir}/event_topic.parquet {lake_arg} --name everything")
    run(f"resolve --listings {odd_dir}/market_listings.parquet {lake_arg}")
    run(f"build {lake_arg}")
    assert "peer_group" in run(f"learn-peers {lake_arg} --model {tmp_path}/peers")
    assert "swing_threshold" in run(
        f"learn-thresholds {lake_arg} --model {tmp_path}/peers --alert-rate 0.05"
    )
    assert "main_signal" in run(
        f"learn-minutes {lake_arg} --model {tmp_path}/minutes --top 500"
    )

    run(f"learn-swings {lake_arg} --model {tmp_path}/swings --as-of 2026-03-08")
    saved_model = json.loads(next((tmp_path / "swings").glob("*.json")).read_text())
    assert (
        saved_model["quality"]["n_swings"] > 0
        and 0 < saved_model["quality"]["roc_area"] < 1
    )

    run(f"learn-prices {lake_arg} --model {tmp_path}/prices")
    run(
        f"correct-prices {lake_arg} --model {tmp_path}/prices --output {tmp_path}/corrected"
    )
    corrected = pq.read_table(tmp_path / "corrected").to_pydict()
    assert sorted(corrected["asset_id"]) == ["d", "early", "g", "h", "i", "unsized"]
    assert all(0 <= probability <= 1 for probability in corrected["win_probability"])


def test_build_fails_when_data_test_fails(spark, run, lake):
    lake.valid.append(make_events_df(spark, [event(event_type="cancel")]))
    assert "stage_events.event_type accepted_values" in run(
        f"build --lake {lake.path}", status=1
    )


def test_lists_queries_with_descriptions(run):
    assert "Ticks, price range" in run("queries")
