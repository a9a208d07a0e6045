import random
import re
import string
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from oddsguard.llm import queries, simhash
from oddsguard.llm.corpus import read_table
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    collect_multiset,
    documents,
    edge_case_rows,
    prose,
    table,
    with_clashing_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(bits)))
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_groups(fingerprints, max_distance=3):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def brute_force_simhash(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_groups({fingerprint for _, fingerprint in doc_fingerprints})
    min_id_by_group = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_id_by_group.setdefault(groups[fingerprint], doc_id)
    return Counter(
        (doc_id, f"{fingerprint:016x}", min_id_by_group.get(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


def make_near_duplicate_chains():
    """Build chains of near-duplicates through successive one-word edits, so that groups form transitively."""
    rng, texts = random.Random(3), []
    for _ in range(6):
        words = prose(rng, 500).split()
        for _ in range(20):
            words[rng.randrange(len(words))] = "edited"
            texts += [" ".join(words), "\n".join(words).replace("k", "K")]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force_with_edge_cases(spark):
    rows = make_near_duplicate_chains() + edge_case_rows()
    docs_df = with_clashing_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )
    assert collect_multiset(
        simhash.find_near_duplicate_groups(docs_df)
    ) == brute_force_simhash(rows)


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(3, 4096), (3, 8), (0, 2), (6, 100)]
)
def test_splitting_and_tiling_oversized_buckets_preserves_connectivity(
    spark, distance, cell_size
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        bits = rng.getrandbits(64)
        for n_flips in (0, distance, distance + 1, 1, distance):
            bits ^= sum(1 << bit_index for bit_index in rng.sample(range(64), n_flips))
            fingerprints.add(bits)
    fingerprints |= {bits ^ rng.getrandbits(20) for _ in range(500)}
    signed_fingerprints = {bits - (bits >> 63 << 64) for bits in fingerprints}
    edges_df = simhash.find_spanning_edges(
        table(spark, [(bits,) for bits in signed_fingerprints], "bits long"),
        distance,
        cell_size,
    )
    assert find_connected_components(
        signed_fingerprints, edges_df.distinct().collect()
    ) == brute_force_groups(signed_fingerprints, distance)


def test_segment_counts_cover_each_bit_once(spark):
    counts = [
        F.array(*simhash.segment_counts(F.lit(bits).cast("long"), n))
        for bits, n in ((0x7F1, 0), (-1, 2))
    ]
    assert spark.range(1).select(*counts).first() == (
        [1, 0, 2, 2, 2, 1] + [0] * 26,
        [2] * 32,
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = make_near_duplicate_chains() + edge_case_rows()
    deduplicated_df = simhash.remove_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    actual = collect_multiset(deduplicated_df, "doc_id", "text")
    assert set(actual) <= set(rows)
    expected = Counter(
        doc_id
        for doc_id, _, min_doc_id in brute_force_simhash(rows)
        if doc_id == min_doc_id
    )
    assert Counter(doc_id for doc_id, _ in actual.elements()) == expected
    assert_clashing_columns_kept(deduplicated_df)


def test_deduplication_shuffles_text_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df = simhash.remove_near_duplicates(
        read_table(session, sample_dir, "documents")
    )
    plan = session._jvm.PythonSQLUtils.explainString(
        deduplicated_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"Exchange\nInput .*row#", plan)) == 1


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert collect_multiset(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_simhash(rows)
