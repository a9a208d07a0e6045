import random
import re
from collections import Counter, defaultdict

import pytest

from oddsguard.llm import mixing, queries
from oddsguard.llm.corpus import read_table, stored
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    collect_multiset,
    edge_case_rows,
    table,
    with_clashing_columns,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes, weights, budget=1.0):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while pending_sources := [
        source for source in sizes if source not in targets and weights.get(source)
    ]:
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, pending_sources))
            for source in pending_sources
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source in pending_sources
            if allocations[source] > 3 * sizes[source]
        }
        targets |= capped_targets or allocations
        remaining_budget -= sum(capped_targets.values())
    return {source: targets.get(source, 0) for source in sizes}


def test_threshold_sampling_matches_sort_and_is_monotonic_in_budget(spark):
    rng = random.Random(8)
    counts = {
        "hot": 30_000,
        "plain": 9000,
        "small": 40,
        "capped later": 2500,
        None: 6000,
        "unweighted": 50,
    }
    sources = [source for source, n in counts.items() for _ in range(n)]
    rows = [
        (doc_id, "w " * rng.randint(0, 9), source)
        for doc_id, source in enumerate(sources)
    ] + [(-1, "", "empty")]
    weights = {
        "hot": 1.0,
        "plain": 2.0,
        "small": 9.0,
        "capped later": 2.0,
        None: 2.0,
        "empty": 1.0,
    }
    sizes_df = stored(mixing.add_sampling_columns(table(spark, rows, DOCS_SCHEMA)))
    plan = mixing.plan_mix(
        sizes_df,
        table(spark, [*weights.items(), ("hot", None)], WEIGHTS_SCHEMA),
        budgets=[0, 0.3, 1, 9],
    )
    rows_by_budget = defaultdict(lambda: defaultdict(list))
    copies_by_doc = defaultdict(list)
    for row in (
        mixing.apply_mix(sizes_df, plan).orderBy("budget", "draw").toArrow().to_pylist()
    ):
        rows_by_budget[row["budget"]][row["source"]].append(row)
        copies_by_doc[row["doc_id"]].append(row["copies"])

    assert len(copies_by_doc) == len(rows) and all(
        copies == sorted(copies) and copies[-1] <= 3
        for copies in copies_by_doc.values()
    )
    for budget, rows_by_source in rows_by_budget.items():
        totals = {
            source: sum(row["size"] for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
        for source, target in reference_targets(totals, weights, budget).items():
            source_rows = rows_by_source[source]
            assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
                totals[source],
                pytest.approx(target),
            )
            assert abs(sum(row["taken"] for row in source_rows) - target) <= 5
            copies_in_draw_order = [row["copies"] for row in source_rows]
            assert (
                copies_in_draw_order == sorted(copies_in_draw_order, reverse=True)
                and copies_in_draw_order[0] - copies_in_draw_order[-1] <= 1
            )


def test_weights_cycle_over_sources_by_code_point_with_null_last(spark):
    sources = ["", "B", "a", "src10", "src2", "\uffee", "😀", None]
    docs_df = table(
        spark, [(1, "", source) for source in reversed(sources * 2)], DOCS_SCHEMA
    )
    assert dict(mixing.assign_cyclic_weights(docs_df, [5, 2, 1]).collect()) == dict(
        zip(sources, [5, 2, 1] * 3, strict=False)
    )


def test_sizes_and_mixes_edge_cases_independently_of_partitioning(spark):
    rows = [
        (*row, source)
        for row in edge_case_rows()
        if len(row[1] or "") < 9999
        for source in ("a", None)
    ]
    assert collect_multiset(
        mixing.add_sampling_columns(table(spark, rows, DOCS_SCHEMA)), "size"
    ) == Counter((count_words(row[1]),) for row in rows)
    weights_df = table(spark, [("a", 1.0), (None, 4.0)], WEIGHTS_SCHEMA)
    single_partition_df, multi_partition_df = (
        mixing.mix_corpus(
            with_clashing_columns(
                table(spark, rows, DOCS_SCHEMA, num_partitions), "size", "copies"
            ),
            weights_df,
        )
        for num_partitions in (1, 5)
    )
    mixed_rows = collect_multiset(single_partition_df, "doc_id", "text", "source")
    assert collect_multiset(single_partition_df) == collect_multiset(
        multi_partition_df
    ) and set(mixed_rows) <= set(rows)
    sampled_word_count = sum(
        count_words(text) for _, text, source in mixed_rows.elements() if source is None
    )
    assert sampled_word_count == pytest.approx(
        0.8 * sum(count_words(row[1]) for row in rows), abs=71
    )
    assert set(collect_multiset(single_partition_df, "size", "copies")) == {
        ("my size", "my copies")
    }
    assert_clashing_columns_kept(single_partition_df)


def test_empty_input_produces_empty_mix(spark):
    docs_df = table(spark, [], DOCS_SCHEMA)
    assert mixing.mix_corpus(
        docs_df, mixing.assign_cyclic_weights(docs_df, [1])
    ).isEmpty()


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    result = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in result} == {
        row.doc_id: count_words(row.text) for row in docs
    }
    sizes = {
        source: sum(row.size for row in result if row.source == source)
        for source in {row.source for row in docs}
    }
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    for source, target in reference_targets(sizes, weights).items():
        source_rows = [row for row in result if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
