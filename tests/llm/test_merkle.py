import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oddsguard.functions.binding import once
from oddsguard.llm.merkle import (
    find_edited_paragraphs,
    fingerprint,
    tree_similarity,
    build_merkle_tree,
)
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    assert_native_plan,
    collect_multiset,
    documents,
    edge_case_rows,
    table,
    with_clashing_columns,
)


def digest(node_type, content):
    return hashlib.sha256(f"{node_type}:{content}".encode()).hexdigest()


def reference_sections(text):
    sections = [[]]
    for index, paragraph in enumerate((text or "").split("\n")):
        sections[-1].append((index, leaf := digest("paragraph", paragraph)))
        if not paragraph or leaf[0] in "01":
            sections.append([])
    return [
        (digest("section", "".join(leaf for _, leaf in leaves)), leaves)
        for leaves in sections
        if leaves
    ]


def reference_root(text):
    return digest(
        "document", "".join(section for section, _ in reference_sections(text))
    )


def reference_comparison(text, original):
    def get_changed_section_leaves(source_text, other_text):
        other_sections = dict(reference_sections(other_text))
        return [
            leaf
            for section, leaves in reference_sections(source_text)
            if section not in other_sections
            for leaf in leaves
        ]

    def count_chars(paragraphs):
        return sum(len(paragraph) + 1 for paragraph in paragraphs)

    new_paragraphs, old_paragraphs = (
        set(document.split("\n")) for document in (text, original)
    )
    old_leaves = {leaf for _, leaf in get_changed_section_leaves(original, text)}
    similarity = (
        1
        if text == original
        else 2
        * count_chars(new_paragraphs & old_paragraphs)
        / (count_chars(new_paragraphs) + count_chars(old_paragraphs) + 2)
    )
    return pytest.approx(similarity), [
        index
        for index, leaf in get_changed_section_leaves(text, original)
        if leaf not in old_leaves
    ]


def run_comparison(spark, pairs):
    pairs_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n long, text string, original string",
    )
    trees_df = pairs_df.select(
        "n",
        once(
            new=build_merkle_tree(F.col("text")),
            old=build_merkle_tree(F.col("original")),
        ),
    )
    result_df = trees_df.select(
        "n",
        tree_similarity(F.col("new"), F.col("old")),
        find_edited_paragraphs(F.col("new"), F.col("old")),
    )
    return [row[1:] for row in sorted(result_df.collect())]


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    rows = [
        *edge_case_rows(),
        *enumerate(["a\nb", "b\na", "ab", "a\nb\n", "a\n\nb", "a\nb\nb", "\n", "\n\n"]),
    ]
    result_df = fingerprint(
        with_clashing_columns(documents(spark, rows), "tree", "fingerprint")
    )
    roots = collect_multiset(result_df, "doc_id", "fingerprint")
    assert roots == Counter((doc_id, reference_root(text)) for doc_id, text in rows)
    assert len({root for _, root in roots}) == len({text or "" for _, text in rows})
    assert_clashing_columns_kept(result_df)
    assert_native_plan(result_df)


def test_locates_edits_in_very_long_text(spark):
    lines = [f"paragraph {index}" for index in range(50_000)]
    edited = [
        *lines[:7],
        "inserted",
        *lines[7:30_000],
        "rewritten",
        *lines[30_001:49_000],
        *lines[49_001:],
    ]
    old = "\n".join(lines)
    new = "\n".join(edited)
    unrelated = "\n".join(line.upper() for line in lines)
    forward_diff, reverse_diff, unrelated_diff = run_comparison(
        spark, [(new, old), (old, new), (unrelated, old)]
    )
    assert (forward_diff[1], reverse_diff[1]) == ([7, 30_001], [30_000, 49_000])
    assert 0.999 < forward_diff[0] == reverse_diff[0] < 1
    assert unrelated_diff == (0, list(range(50_000)))


def test_comparisons_match_python_reference(spark):
    rng = random.Random(9)
    paragraphs = ["", *(f"é{index}" * index for index in range(1, 25))]
    pairs = []
    for _ in range(200):
        lines = rng.choices(paragraphs, k=rng.randint(1, 40))
        edit_index = rng.randrange(len(lines))
        edited = (
            lines[:edit_index]
            + rng.choices(paragraphs, k=rng.randint(0, 3))
            + lines[edit_index + rng.randint(0, 3) :]
        )
        pairs.append(("\n".join(edited), "\n".join(lines)))
    assert run_comparison(spark, pairs) == [
        reference_comparison(*pair) for pair in pairs
    ]


def test_comparison_treats_null_as_empty_and_is_order_sensitive(spark):
    assert run_comparison(spark, [(None, ""), ("a", None), ("a\nb", "b\na")]) == [
        (1, []),
        (0, [0]),
        (0.8, []),
    ]


def test_empty_input_produces_no_fingerprints(spark):
    assert fingerprint(documents(spark, [])).isEmpty()
