import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddsguard.llm import queries
from oddsguard.llm.corpus import read_table
from oddsguard.llm.sharding import (
    Shard,
    assign_shards,
    compute_shard_id,
    uniform_layout,
    write_shards,
)
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    assert_native_plan,
    collect_multiset,
    documents,
    edge_case_rows,
    with_clashing_columns,
)

N_KEYS = 100_000
WEIGHTED_SHARDS = [
    Shard("north", "a", 0, 1.0),
    Shard("north", "a", 1, 3.0),
    Shard("north", "b", 2, 0.5),
    Shard("north", "b", 3, 4.0, vacant=True),
    Shard("south", "a", 4, 2.0),
    Shard("south", "b", 5, 2.0, vacant=True),
    Shard("west", "a", 6, 1.5),
    Shard("west", "b", 7, 1.0),
    Shard("west", "b", 8, 1.0),
]


def collect_shard_assignments(spark, *layouts):
    shard_columns = (
        compute_shard_id(F.col("id"), layout).alias(f"shard_{i}")
        for i, layout in enumerate(layouts)
    )
    return [
        column.to_numpy()
        for column in spark.range(N_KEYS).select(*shard_columns).toArrow().columns
    ]


def assert_contiguous_slots(shard_slot_pairs):
    slots_by_shard = defaultdict(list)
    for shard, slot in shard_slot_pairs:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "layout", [WEIGHTED_SHARDS, uniform_layout(33), uniform_layout(40)]
)
def test_key_distribution_matches_active_shard_weights(spark, layout):
    weights = np.array([0 if shard.vacant else shard.weight for shard in layout])
    expected = N_KEYS * weights / weights.sum()
    counts = np.bincount(
        collect_shard_assignments(spark, layout)[0], minlength=len(layout)
    )
    assert (abs(counts - expected) <= 4 * np.sqrt(expected)).all()


@pytest.mark.parametrize("counts", [(1, 2), (15, 16, 17), (39, 40, 41)])
def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(spark, counts):
    for new_shard_id, (before, after) in zip(
        counts,
        pairwise(collect_shard_assignments(spark, *map(uniform_layout, counts))),
        strict=False,
    ):
        assert set(after[before != after]) == {new_shard_id}
        assert np.mean(before != after) == pytest.approx(
            1 / (new_shard_id + 1), rel=0.08
        )


def test_increasing_shard_weight_only_moves_keys_closer_to_it_in_hierarchy(spark):
    reweighted_layout = [
        shard._replace(weight=5.0) if shard.number == 7 else shard
        for shard in WEIGHTED_SHARDS
    ]
    before, after = collect_shard_assignments(spark, WEIGHTED_SHARDS, reweighted_layout)
    levels_shared = np.array(
        [
            sum(shard[:depth] == WEIGHTED_SHARDS[7][:depth] for depth in (1, 2, 3))
            for shard in WEIGHTED_SHARDS
        ]
    )
    moved = before != after
    assert (
        moved.any()
        and (levels_shared[after[moved]] > levels_shared[before[moved]]).all()
    )


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(spark):
    rows = edge_case_rows() + [
        (doc_id % 3000 if doc_id % 3 else None, str(doc_id)) for doc_id in range(9000)
    ]
    single_partition_df, multi_partition_df = (
        assign_shards(
            with_clashing_columns(documents(spark, rows, partitions), "shard", "slot"),
            WEIGHTED_SHARDS,
        )
        for partitions in (1, 5)
    )
    assert collect_multiset(single_partition_df, "doc_id", "text") == Counter(
        rows
    ) and collect_multiset(single_partition_df) == collect_multiset(multi_partition_df)
    assert_contiguous_slots(
        collect_multiset(single_partition_df, "shard", "slot").elements()
    )
    assert set(collect_multiset(single_partition_df, "region", "rack", "shard")) == {
        shard[:3] for shard in WEIGHTED_SHARDS if not shard.vacant
    }
    assert_clashing_columns_kept(single_partition_df)


def test_slots_for_skewed_key_are_assigned_across_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3000).withColumn("host", F.lit("example.com"))
    assignments = collect_multiset(
        assign_shards(skewed_df, WEIGHTED_SHARDS, key="host"),
        "shard",
        "slot",
        F.spark_partition_id(),
    )
    assert_contiguous_slots(row[:2] for row in assignments.elements())
    assert (
        len({shard for shard, _, _ in assignments})
        == 1
        < len({partition_id for _, _, partition_id in assignments})
    )


def test_written_shards_contain_all_rows(spark, tmp_path):
    write_shards(
        documents(spark, edge_case_rows()), uniform_layout(5), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(written_df, "doc_id", "text") == Counter(edge_case_rows())
    assert_contiguous_slots(collect_multiset(written_df, "shard", "slot").elements())


def test_accepts_empty_input_and_rejects_invalid_layouts(spark):
    assert assign_shards(documents(spark, []), uniform_layout(3)).isEmpty()
    for layout in (
        uniform_layout(0),
        WEIGHTED_SHARDS + WEIGHTED_SHARDS[:1],
        [Shard("r", "r", 0, weight=0.0)],
    ):
        with pytest.raises(ValueError, match="shard"):
            assign_shards(documents(spark, []), layout)


def test_query_satisfies_sharding_invariants_on_sample_data(spark, sample_dir):
    result_df = queries.document_shards(spark, sample_dir)
    encoded_texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    expected = Counter(
        (doc_id, len(data) + 16, zlib.crc32(data))
        for doc_id, data in encoded_texts.items()
    )
    rows = result_df.collect()
    assert Counter(row[:3] for row in rows) == expected
    assert {row.shard for row in rows} == set(range(40)) and all(
        row.grown_shard in (row.shard, 40) for row in rows
    )
    assert_contiguous_slots((row.shard, row.slot) for row in rows)
    assert_native_plan(result_df)
