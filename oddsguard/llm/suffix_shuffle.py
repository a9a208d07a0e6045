"""Shuffle that co-locates potentially equal suffixes in shards of bounded size.

Segments are partitioned by anchor hash. Suffixes with a very frequent anchor are partitioned by a hash of their full
substring instead, so shard size does not grow with the corpus. Segments are shuffled in compressed *blocks*. Routing
directly to millions of shards would leave a single segment per block. So, as in a radix sort, segments are first
routed to groups of shards, where any shard in the group can forward them to the next stage.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from oddsguard.llm.arrays import changes, iter_batch_slices, release_memory
from oddsguard.llm.corpus import limit_arrow_batch_size, stored
from oddsguard.llm.suffix_segments import Segments, cut, pack_segments, unpack_segments
from oddsguard.llm.suffix_verdicts import DECISION_COLUMNS, deduplicate_suffixes
from oddsguard.operators.relational import union_all

# Caps the size of the only broadcast, at eight bytes per anchor.
MAX_FREQUENT_ANCHORS = 1_000_000

# A block with null text holds map-side deduplication decisions.
_SHUFFLE_BLOCK_SCHEMA = "shard long, fields binary, text binary"
_BLOCK_BYTES_PER_BATCH = 2**20
# The session's shuffle partitions are sized for the texts, but segments are almost four times as large.
_TASKS_PER_PARTITION = 4

Batches = Iterator[pa.RecordBatch]


class ShuffleConfig(NamedTuple):
    """Shuffle tuning parameters. These never affect the result.

    A task sorts about `segments_per_shard` segments at a time, using roughly 600 bytes of memory each, and partitions
    them into at most `fan_out` blocks. Anchors are processed in `waves`. Each wave rereads the texts and needs only its
    share of the shuffle space, which totals over three times the size of the compressed texts.
    """

    segments_per_shard: int = 250_000
    fan_out: int = 2**14
    waves: int = 2


DEFAULT_SHUFFLE_CONFIG = ShuffleConfig()


class _ShuffleLayout(NamedTuple):
    n_tasks: int
    n_shards: int
    frequent_anchors: Broadcast


def compute_dedup_decisions(
    texts: DataFrame, length: int, config: ShuffleConfig
) -> DataFrame:
    """Return the deduplication decisions from all sorts over rows of `doc_id`, `variant` and binary `text`."""
    shard_size = config.segments_per_shard
    spark = texts.sparkSession
    n_segments, frequent_anchors = _estimate_segment_stats(
        limit_arrow_batch_size(texts), length, shard_size
    )
    min_shards = n_segments // (shard_size * config.waves) + 1
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(max(min_shards, n_partitions), _TASKS_PER_PARTITION * n_partitions)
    layout = _ShuffleLayout(
        n_tasks,
        n_tasks * math.ceil(min_shards / n_tasks),
        spark.sparkContext.broadcast(frequent_anchors),
    )
    *earlier, last = (
        _compute_wave_decisions(texts, length, config, layout, wave)
        for wave in range(config.waves)
    )
    return union_all([*map(stored, earlier), last])


def _compute_wave_decisions(
    texts: DataFrame,
    length: int,
    config: ShuffleConfig,
    layout: _ShuffleLayout,
    wave: int,
) -> DataFrame:
    shard_size, (n_tasks, n_shards, frequent_anchors) = (
        config.segments_per_shard,
        layout,
    )

    def in_wave(anchors: np.ndarray) -> np.ndarray:
        return (anchors >> 40) % config.waves == wave

    def partition_segments(table: pa.Table, width: int, salt: int) -> Batches:
        anchors = Segments(table).anchor_hashes()
        is_frequent = np.isin(anchors, frequent_anchors.value)
        yield _pack_segment_blocks(
            table, np.flatnonzero(~is_frequent), anchors % n_shards, width, salt
        )
        for suffixes in Segments(table.filter(is_frequent)).singly(length):
            hashes = Segments(suffixes).hashes(0, length)
            yield _pack_segment_blocks(
                suffixes, np.arange(len(suffixes)), hashes % n_shards, width, salt
            )

    def dedup_and_partition(width: int, batches: Batches) -> Batches:
        for table in _rebatch_tables(
            (table for batch in batches for table in cut(batch, length, in_wave)),
            shard_size,
        ):
            salt = hash((table["doc_id"][0].as_py(), table["start"][0].as_py()))
            decisions, table = deduplicate_suffixes(table, length)
            yield _pack_decision_block(decisions, salt % n_shards)
            yield from partition_segments(table, width, salt)
            release_memory()

    def make_forwarder(width: int) -> Callable:
        def forward_blocks(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            map_decisions: list[pa.RecordBatch] = []
            for table in _rebatch_tables(
                _unpack_shuffle_blocks(batches, length, map_decisions), 2 * shard_size
            ):
                yield from partition_segments(table, width, salt=key[-1].as_py())
            yield from (
                _pack_decision_block(decisions, key[-1].as_py())
                for decisions in map_decisions
            )

        return forward_blocks

    def reduce_shard(batches: Batches) -> Batches:
        map_decisions: list[pa.RecordBatch] = []
        yield from _deduplicate_shard(
            _unpack_shuffle_blocks(batches, length, map_decisions),
            length,
            limit=2 * shard_size,
        )
        yield from map_decisions
        release_memory()

    def group_by_shard(blocks: DataFrame) -> GroupedData:
        with_task = blocks.withColumn("task", (F.col("shard") % n_tasks).cast("int"))
        return with_task.repartitionById(n_tasks, "task").groupBy("task", "shard")

    first_width, *widths = _compute_group_widths(n_shards, config.fan_out)
    blocks = _sort_deterministically(texts).mapInArrow(
        partial(dedup_and_partition, first_width), _SHUFFLE_BLOCK_SCHEMA
    )
    for width in widths:
        blocks = group_by_shard(blocks).applyInArrow(
            make_forwarder(width), _SHUFFLE_BLOCK_SCHEMA
        )
    return group_by_shard(blocks).applyInArrow(
        reduce_shard, ", ".join(f"{name} long" for name in DECISION_COLUMNS)
    )


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions, since a task retried after executor loss must produce identical output."""
    return texts.sortWithinPartitions("doc_id", "variant")


def _estimate_segment_stats(
    texts: DataFrame, length: int, shard_size: int
) -> tuple[int, np.ndarray]:
    """Estimate the segment count and which anchors exceed a quarter of a shard. Both affect only load balancing."""
    stride = max(shard_size // 256, 1)

    def sample_anchors(batches: Batches) -> Batches:
        for batch in batches:
            if sampled := list(
                cut(
                    batch, length, lambda anchors: np.arange(len(anchors)) % stride == 0
                )
            ):
                yield pa.record_batch(
                    {"anchor": Segments(pa.concat_tables(sampled)).anchor_hashes()}
                )

    anchors = stored(texts.mapInArrow(sample_anchors, "anchor long"))
    frequent = (
        anchors.groupBy("anchor")
        .count()
        .filter(F.col("count") * stride > shard_size / 4)
    )
    most_frequent = frequent.orderBy(F.desc("count"), "anchor").limit(
        MAX_FREQUENT_ANCHORS
    )
    return anchors.count() * stride, most_frequent.toArrow()["anchor"].to_numpy()


def _compute_group_widths(n_shards: int, fan_out: int) -> list[int]:
    """Return the shards per group at each shuffle stage, using as few stages as `fan_out` allows. The last is 1."""
    n_stages = max(math.ceil(math.log(n_shards, fan_out)), 1)
    return [
        math.ceil(n_shards ** (1 / n_stages)) ** n_remaining
        for n_remaining in reversed(range(n_stages))
    ]


def _rebatch_tables(tables: Iterable[pa.Table], n_rows: int) -> Iterator[pa.Table]:
    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= n_rows:
            buffer = [pa.concat_tables(buffer).combine_chunks()]
            yield buffer.pop()
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _deduplicate_shard(tables: Iterable[pa.Table], length: int, limit: int) -> Batches:
    """Yield the decisions for a shard, deduplicating incrementally whenever the buffer exceeds `limit` segments."""
    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > limit:
            decisions, undecided = deduplicate_suffixes(
                pa.concat_tables(buffer), length
            )
            buffer = [undecided]
            limit = max(limit, 2 * len(undecided))
            yield decisions
    if buffer:
        yield deduplicate_suffixes(pa.concat_tables(buffer), length)[0]


def _build_shuffle_blocks(
    shards: Iterable[int], fields: Iterable[bytes], texts: Iterable[bytes | None]
) -> pa.RecordBatch:
    columns = (
        pa.array(shards, pa.int64()),
        pa.array(fields, pa.binary()),
        pa.array(texts, pa.binary()),
    )
    return pa.record_batch(list(columns), ["shard", "fields", "text"])


def _pack_segment_blocks(
    table: pa.Table, indices: np.ndarray, shard_ids: np.ndarray, width: int, salt: int
) -> pa.RecordBatch:
    """Pack the selected rows into one block per group of `width` shards. `salt` selects each group's target shard."""
    group_ids = shard_ids[indices] // width
    order = np.argsort(group_ids, kind="stable")
    starts = np.flatnonzero(changes(group_ids[order]))
    return _build_shuffle_blocks(
        group_ids[order[starts]] * width + salt % width,
        *pack_segments(table.take(indices[order]), starts),
    )


def _pack_decision_block(decisions: pa.RecordBatch, shard: int) -> pa.RecordBatch:
    return _build_shuffle_blocks(
        [shard], [zstandard.compress(np.array(decisions.columns).tobytes(), 1)], [None]
    )


def _unpack_shuffle_blocks(
    blocks: Batches, length: int, decisions: list[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield the blocks' segments in batches, and append any unpacked decision blocks to `decisions`."""
    for batch in blocks:
        for packed in batch["fields"].filter(batch["text"].is_null()).to_pylist():
            columns = np.frombuffer(zstandard.decompress(packed), np.int64).reshape(
                len(DECISION_COLUMNS), -1
            )
            decisions.append(pa.record_batch(list(columns), DECISION_COLUMNS))
        batch = batch.drop_null()
        for row_slice in iter_batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), _BLOCK_BYTES_PER_BATCH
        ):
            yield unpack_segments(
                batch["fields"][row_slice].to_pylist(),
                batch["text"][row_slice].to_pylist(),
                length,
            )
