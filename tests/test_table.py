from datetime import date
from functools import partial
from pathlib import Path

import pytest

from oddsguard.schemas import TIMESTAMP, LONG, columns
from oddsguard.sources.files import Folder
from oddsguard.sources.table import (
    Batch,
    Change,
    ConcurrentChange,
    Partitioning,
    Store,
    Table,
)
from oddsguard.sources.workspace import run_concurrently
from tests.builders import at, table
from tests.comparison import collect_rows, read_parquet_rows
from tests.failures import stopped

SECONDS_PER_DAY = 86_400
SCHEMA = columns(n=LONG, at=TIMESTAMP)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def dated(store) -> Table:
    return Table(store, "dated", SCHEMA, Partitioning.by_date("day", of="at"))


def days(spark, *day_offsets: int):
    return table(
        spark,
        [(offset, at(offset * SECONDS_PER_DAY)) for offset in day_offsets],
        SCHEMA,
    ).coalesce(1)


def read_numbers(source_table: Table) -> list[int]:
    rows = collect_rows(source_table.read(), "n")
    assert (
        rows
        == read_parquet_rows(source_table.path, "n")
        == collect_rows(source_table.store.spark.read.parquet(source_table.path), "n")
    )
    return [number for (number,) in rows]


def list_file_names(source_table: Table) -> list[str]:
    return [file.name for file in source_table.files()]


def test_missing_or_empty_table_has_schema_and_no_rows(spark, dated):
    assert not dated.exists()
    missing_table_df = dated.read()
    dated.replace(days(spark))
    for df in (missing_table_df, dated.read()):
        assert (
            df.dtypes == [("n", "bigint"), ("at", "timestamp"), ("day", "date")]
            and df.isEmpty()
        )


def test_staged_write_is_invisible_until_commit_and_replaced_files_are_archived(
    spark, store, dated
):
    dated.append(days(spark, 0))
    change = Change(store).replace({dated: days(spark, 1)})
    assert read_numbers(dated) == [0]
    assert collect_rows(change.draft(dated).read()) == [
        (1, at(SECONDS_PER_DAY), date(2026, 3, 8))
    ]
    change.commit()
    assert read_numbers(dated) == [1]
    assert read_parquet_rows(f"{store.path}/_replaced", "n") == [(0,)]


def test_stale_read_raises_after_files_are_replaced(spark, dated):
    dated.append(days(spark, 0))
    stale_df = dated.read()
    dated.replace(days(spark, 1))
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stale_df.collect()


@pytest.mark.parametrize("after_moves", range(7))
def test_multi_table_commit_is_atomic_at_every_failure_point(
    spark, store, dated, after_moves
):
    unpartitioned = Table(store, "plain", SCHEMA)
    Change(store).add(
        {dated: days(spark, 0, 1), unpartitioned: days(spark, 5)}
    ).commit()
    change = (
        Change(store)
        .add({dated: days(spark, 2, 3)})
        .replace({unpartitioned: days(spark, 6)})
    )
    with stopped(store, after_moves):
        change.retire(dated, dated.parts()[:1]).commit(Batch("job"))
    assert store.has(Batch("job")) == (after_moves > 0)
    assert (read_numbers(dated), read_numbers(unpartitioned)) == (
        ([1, 2, 3], [6]) if after_moves else ([0, 1], [5])
    )


def test_batch_append_is_idempotent(spark, dated):
    for i, batch in enumerate(
        [Batch("a", 0), Batch("a", 0), Batch("_b:/", 0), Batch("a", 1), Batch("a", 0)]
    ):
        dated.append(days(spark, i), batch)
    assert read_numbers(dated) == [0, 2, 3]


def test_commit_write_and_listing_costs_do_not_grow_with_history(
    store, dated, monkeypatch
):
    original_entries = Folder._entries
    listings = []
    log_bytes = {}
    monkeypatch.setattr(
        Folder,
        "_entries",
        lambda *args: listings.append(original_entries(*args)) or listings[-1],
    )
    for batch_id in range(100, 600):
        change = Change(store)
        # An empty file stands in for what Spark would write.
        file = Path(
            change.draft(dated).path, "day=2026-03-07", f"part-{batch_id}.parquet"
        )
        file.parent.mkdir(parents=True)
        file.touch()
        change._extended.append(dated.name)
        change.commit(Batch("stream", batch_id))
        if batch_id in (199, 599):
            log_bytes[batch_id] = sum(
                path.stat().st_size
                for path in Path(store.path).rglob("*")
                if path.is_file()
            )
    assert log_bytes[599] == 5 * log_bytes[199]
    assert max(map(len, listings)) == 1
    assert len(dated.files()) == 500


def test_concurrent_appends_are_all_committed(spark, dated):
    run_concurrently(spark, [partial(dated.append, days(spark, i)) for i in range(8)])
    assert read_numbers(dated) == list(range(8))


def test_rewrite_preserves_concurrent_appends_and_rejects_concurrent_rewrites(
    spark, store, dated
):
    dated.append(days(spark, 0))
    snapshot_files = list_file_names(dated)
    dated.append(days(spark, 0, 1))
    Change(store).add({dated: days(spark, 2)}).retire(dated, snapshot_files).commit()
    with pytest.raises(ConcurrentChange):
        Change(store).add({dated: days(spark, 3)}).retire(
            dated, snapshot_files
        ).commit()
    assert read_numbers(dated) == [0, 1, 2]


def test_externally_written_partition_is_read_by_column_name(spark, dated):
    table(spark, [("extra", 7)], "other string, n long").write.parquet(
        f"{dated.path}/day=2026-03-07"
    )
    dated.append(days(spark, 1))
    assert collect_rows(dated.rows()) == [(1, at(SECONDS_PER_DAY)), (7, None)]


def test_read_rejects_files_outside_partition_directories(spark, dated):
    days(spark, 0).write.parquet(dated.path)
    with pytest.raises(ValueError, match="day="):
        dated.read()


def test_date_filter_prunes_partitions(spark, dated):
    dated.append(days(spark, 0, 1))
    (file,) = Path(dated.path).glob("day=2026-03-07/*.parquet")
    # Deliberately corrupted: reading this partition would fail.
    file.write_text("not parquet")
    assert collect_rows(dated.read().filter("day = '2026-03-08'"), "n") == [(1,)]
