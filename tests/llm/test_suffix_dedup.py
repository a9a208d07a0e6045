import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oddsguard.llm import queries
from oddsguard.llm.arrays import changes
from oddsguard.llm.corpus import read_table, text_or_empty
from oddsguard.llm.suffix_dedup import (
    remove_byte_spans,
    remove_repeated_spans,
    find_repeated_spans,
)
from oddsguard.llm.suffix_shuffle import ShuffleConfig
from oddsguard.llm.suffix_sort import PADDING, sort_suffixes
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    collect_multiset,
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
)

BYTE_CHUNKS = st.sampled_from([b"\0" * 19, b"\0", b"\1", b"\xff", b"ab" * 9, b"\x80"])


def brute_force_dedup(rows, min_length=50):
    """Yield (doc_id, repeated spans, remaining bytes) per row, using an index of all `min_length`-byte substrings."""
    encoded_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_substring = {}
    for doc_order, data in sorted(encoded_docs):
        for start in range(len(data) - min_length + 1):
            first_doc_by_substring.setdefault(
                data[start : start + min_length], doc_order
            )
    for (doc_id, _), (doc_order, data) in zip(rows, encoded_docs, strict=True):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_doc_by_substring[data[start : start + min_length]] < doc_order:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, spans, bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )


def run_suffix_dedup(docs_df, **options):
    result_df = find_repeated_spans(docs_df, **options).select(
        "doc_id", "spans", remove_byte_spans(text_or_empty(), F.col("spans"))
    )
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(remaining_bytes))
        for doc_id, spans, remaining_bytes in result_df.collect()
    )


def make_overlapping_documents(seed):
    """Build documents from fragments of shared passages, repeating patterns and unique text."""
    rng = random.Random(seed)
    passages = [prose(rng, 40) for _ in range(6)] + [
        "a" * 300,
        "ab" * 150,
        "to be " * 50,
        (prose(rng, 9) + "\n") * 9,
    ]

    def sample_fragment():
        passage = rng.choice([*passages, prose(rng, 20)])
        start = rng.randrange(len(passage) // 2)
        return passage[start : start + rng.choice([20, 48, 49, 50, 51, 120, 400])]

    return [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randint(1, 8))))
        for doc_id in rng.sample(range(500), 120)
    ]


@settings(max_examples=150, deadline=None)
@given(st.lists(BYTE_CHUNKS, max_size=60), st.integers(1, 70))
def test_deep_shallow_sort_is_stable_within_each_bucket(chunks, depth):
    data = b"".join(chunks) + bytes(depth)
    starts = np.arange(len(data) - depth + 1)
    buckets = starts // 200
    order, is_new_key = sort_suffixes(
        np.frombuffer(data + b"\7" * PADDING, np.uint8), starts, changes(buckets), depth
    )
    keys = [(buckets[start], data[start : start + depth]) for start in starts]
    assert order.tolist() == sorted(starts.tolist(), key=keys.__getitem__)
    assert is_new_key.tolist() == [
        i == 0 or keys[start] != keys[order[i - 1]] for i, start in enumerate(order)
    ]


@pytest.mark.parametrize(
    ("length", "sizing", "partitions"),
    [
        (50, ShuffleConfig(), 1),
        (50, ShuffleConfig(segments_per_shard=60), 5),
        (50, ShuffleConfig(segments_per_shard=60, fan_out=4, waves=1), 3),
        (16, ShuffleConfig(segments_per_shard=5000, waves=3), 2),
        (256, ShuffleConfig(segments_per_shard=300), 3),
    ],
)
def test_spans_match_brute_force_regardless_of_partitioning(
    spark, length, sizing, partitions
):
    rows = make_overlapping_documents(length)
    assert run_suffix_dedup(
        documents(spark, rows, partitions), length=length, sizing=sizing
    ) == Counter(brute_force_dedup(rows, length))


def test_handles_edge_cases_and_very_long_repeats(spark):
    rows = edge_case_rows()
    long_text = max((text or "" for _, text in rows), key=len)
    rows += [
        (20_000, f"x{long_text[1000:]}y"),
        (1, "z" * 400_000),
        (2, "z" * 300_000 + "!"),
        (3, "q" * 200_000),
    ]
    assert run_suffix_dedup(documents(spark, rows)) == Counter(brute_force_dedup(rows))


def test_match_requires_fifty_bytes_from_single_earlier_document(spark):
    text = "".join(f"{number:02d}" for number in range(25))
    rows = [
        (1, text[:25]),
        (2, text[25:]),
        (3, text),
        (4, f"[{text[:49]}]"),
        (5, f"<{text}{text}>"),
    ]
    assert {
        doc_id: spans
        for doc_id, spans, _ in run_suffix_dedup(documents(spark, rows))
        if spans
    } == {5: ((1, 101),)}


def test_span_removal_preserves_valid_utf8_and_other_columns(spark):
    passage = "".join(f"{number:02d}" for number in range(30))
    # The two-byte characters around the passage share one byte across documents, so the span starts and ends mid-character.
    rows = [
        (1, f"é{passage}é"),
        (2, f"\ufffdaĩ{passage}èb\ufffd"),
        (3, passage),
        (4, None),
    ]
    result_df = remove_repeated_spans(
        with_clashing_columns(documents(spark, rows), "spans")
    )
    assert dict(collect_multiset(result_df, "doc_id", "text").keys()) == {
        1: rows[0][1],
        2: "\ufffdab\ufffd",
        3: "",
        4: None,
    }
    assert_clashing_columns_kept(result_df)


def test_empty_input_returns_no_spans(spark):
    assert not run_suffix_dedup(documents(spark, []))


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    sizes = (len(row.text.encode()) for row in rows)
    expected = Counter(
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for size, (doc_id, spans, remaining_bytes) in zip(
            sizes, brute_force_dedup(rows), strict=True
        )
    )
    assert collect_multiset(queries.repeated_passages(spark, sample_dir)) == expected
