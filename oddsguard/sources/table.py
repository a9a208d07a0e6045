"""Plain Parquet tables with crash-safe, idempotent commits.

A table directory contains only live data files, so any tool can read it. Spark writes each change to a staging
directory next to the tables. Writing a small manifest of file moves commits the change. If a job stops partway
through the moves, the next reader or writer completes them. Replaced files are archived.

    lake/valid/event_date=2026-03-02/part-*.parquet
    lake/_changes/drafts/<id>/valid/...
    lake/_changes/committed/<name>.json, and then lake/_changes/done/<name>.json
    lake/_replaced/<id>/valid/...
"""

import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from oddsguard.functions.times import utc_date
from oddsguard.schemas import DATE, columns
from oddsguard.sources.files import File, Folder
from oddsguard.sources.workspace import cached, run_concurrently

_DRAFTS = "_changes/drafts"
_COMMITTED = "_changes/committed"
_DONE = "_changes/done"
_REPLACED = "_replaced"
_MOVE_LOCK = threading.RLock()


class ConcurrentChange(RuntimeError):
    """Raised when another job replaced data that this job had read. Nothing was committed; retry the job."""


class Batch(NamedTuple):
    """Idempotency key that ensures a store applies a change only once."""

    writer: str
    number: int = 0

    @property
    def name(self) -> str:
        return f"{self.number}-of-{quote(self.writer, safe='')}"


class Store(Folder):
    """A directory of tables that can be updated in a single transaction."""

    def has(self, batch: Batch) -> bool:
        return any(
            self.exists(f"{log_dir}/{batch.name}.json")
            for log_dir in (_COMMITTED, _DONE)
        )

    def settle(self) -> None:
        """Apply the pending file moves of committed changes, skipping any already applied."""
        with _MOVE_LOCK:
            for manifest in self.names(_COMMITTED):
                for source, target in self.read_json(f"{_COMMITTED}/{manifest}") or ():
                    self.move(source, target)
                self.move(f"{_COMMITTED}/{manifest}", f"{_DONE}/{manifest}")


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the expression that derives its value."""

    column: str
    data_type: DataType
    value: Callable[[], Column]

    @classmethod
    def by_date(cls, column: str, of: str) -> "Partitioning":
        return cls(column, DATE, lambda: utc_date(of))


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table with a declared schema. File columns are resolved by name."""

    store: Store
    name: str
    schema: StructType
    partitioning: Partitioning | None = None

    @property
    def path(self) -> str:
        return f"{self.store.path}/{self.name}"

    def parts(self) -> list[str]:
        """List the table's partition directories, or its files if it is unpartitioned."""
        self.store.settle()
        names = self.store.names(self.name)
        if self.partitioning and not all(
            name.startswith(f"{self.partitioning.column}=") for name in names
        ):
            raise ValueError(
                f"{self.path} holds files outside {self.partitioning.column}= folders"
            )
        return names

    def files(self, partition: str = "") -> list[File]:
        """List the data files in the table or in one partition, with paths relative to the table."""
        self.store.settle()
        data_files = self.store.files(f"{self.name}/{partition}")
        return [
            File(f"{partition}/{file.name}".lstrip("/"), file.n_bytes)
            for file in data_files
        ]

    def exists(self) -> bool:
        """Return whether the table has files. An empty write to an unpartitioned table still creates a file."""
        return bool(self.parts())

    def read(self, paths: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions or files. A missing table reads as empty, with its schema."""
        spark, schema = self.store.spark, self.schema
        if self.partitioning:
            schema = columns(
                schema, **{self.partitioning.column: self.partitioning.data_type}
            )
        if paths is None and self.exists():
            return spark.read.schema(schema).parquet(self.path)
        if paths:
            return spark.read.load(
                [f"{self.path}/{path}" for path in paths],
                "parquet",
                schema,
                basePath=self.path,
            )
        return (
            spark.range(0)
            .select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in schema
                )
            )
            .limit(0)
        )

    def rows(self, paths: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but without the partition column."""
        return self.read(paths).select(*self.schema.names)

    def parts_touched_by(self, df: DataFrame) -> list[str]:
        """List the existing partitions affected by `df`, or all files if the table is unpartitioned."""
        paths = self.parts()
        if not paths or not self.partitioning:
            return paths
        partition_values = (
            df.select(self.partitioning.value().cast("string")).distinct().collect()
        )
        return sorted(
            {
                f"{self.partitioning.column}={value}" for (value,) in partition_values
            }.intersection(paths)
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        Change(self.store).add({self: df}).commit(batch)

    def replace(self, df: DataFrame) -> None:
        Change(self.store).replace({self: df}).commit()

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the partitions affected by `updates` with `merge_fn(existing rows, updates)`."""
        with cached(updates, needed=bool(self.partitioning) and self.exists()):
            paths = self.parts_touched_by(updates)
            if self.partitioning:
                paths = [
                    file.name for partition in paths for file in self.files(partition)
                ]
            Change(self.store).add({self: merge_fn(self.rows(paths), updates)}).retire(
                self, paths
            ).commit(batch)


class Change:
    """A transaction across the tables of one store. All edits take effect at `commit`, or none do."""

    def __init__(self, store: Store) -> None:
        self._store, self._id = store, uuid.uuid4().hex
        self._extended: list[str] = []
        self._replaced: list[str] = []
        self._retired: list[str] = []

    def add(self, dfs_by_table: Mapping[Table, DataFrame]) -> "Change":
        self._write(dfs_by_table)
        self._extended += [table.name for table in dfs_by_table]
        return self

    def merge_files(
        self, table: Table, partition: str, files: Collection[str], max_files: int
    ) -> "Change":
        """Compact the given files of one partition into at most `max_files` files.

        Writes directly to the staged partition directory to avoid the per-task sort of a partitioned write.
        """
        table.rows(files).coalesce(max_files).write.parquet(
            f"{self.draft(table).path}/{partition}"
        )
        if table.name not in self._extended:
            self._extended.append(table.name)
        return self.retire(table, files)

    def replace(self, dfs_by_table: Mapping[Table, DataFrame]) -> "Change":
        """Stage full table overwrites. Whole directories are swapped, so readers never mix old and new data."""
        self._write(dfs_by_table)
        self._replaced += [table.name for table in dfs_by_table]
        return self

    def retire(self, table: Table, paths: Iterable[str]) -> "Change":
        """Mark files or partition directories for removal from a table."""
        self._retired += [f"{table.name}/{path}" for path in paths]
        return self

    def draft(self, table: Table) -> Table:
        """Return this change's staging table for `table`, which can be read before the commit."""
        return replace(table, name=f"{_DRAFTS}/{self._id}/{table.name}")

    def commit(self, batch: Batch | None = None) -> None:
        """Apply the change, unless `batch` has already been committed."""
        store = self._store
        staging_dir = f"{_DRAFTS}/{self._id}"
        batch = batch or Batch(self._id)
        added = [
            f"{name}/{file.name}"
            for name in self._extended
            for file in store.files(f"{staging_dir}/{name}")
        ]
        with _MOVE_LOCK:
            store.settle()
            if store.has(batch):
                return
            if not all(map(store.exists, self._retired)):
                raise ConcurrentChange(
                    f"another job has rewritten a table in {store.path}"
                )
            removed = [*self._retired, *filter(store.exists, self._replaced)]
            moves = [(path, f"{_REPLACED}/{self._id}/{path}") for path in removed]
            moves += [
                (f"{staging_dir}/{path}", path) for path in self._replaced + added
            ]
            store.add_json(f"{_COMMITTED}/{batch.name}.json", moves)
            store.settle()

    def _write(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        def stage_table(table: Table, df: DataFrame) -> None:
            typed = df.select(
                *(F.col(field.name).cast(field.dataType) for field in table.schema)
            )
            if spec := table.partitioning:
                typed.withColumn(spec.column, spec.value()).write.partitionBy(
                    spec.column
                ).parquet(self.draft(table).path)
            else:
                typed.write.parquet(self.draft(table).path)

        run_concurrently(
            self._store.spark,
            [partial(stage_table, *entry) for entry in dfs_by_table.items()],
        )
