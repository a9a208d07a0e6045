import hashlib
import itertools
import random
import struct
from collections import Counter

import pytest
import tiktoken
from pyspark.errors import PythonException

from oddsguard.llm import bpe, queries
from oddsguard.llm.corpus import read_table
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    get_physical_plan,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


def make_tiktoken_encoder(vocabulary):
    ranks = vocabulary.ranks
    pattern = vocabulary.pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_encodes_like_tiktoken(spark, rows, vocabulary):
    reference_encoder = make_tiktoken_encoder(vocabulary)
    encoded_df = bpe.encode(
        with_clashing_columns(documents(spark, rows), "ids"),
        vocabulary,
        keep=["doc_id", "ids"],
    )
    assert Counter((doc_id, *ids) for doc_id, ids in encoded_df.collect()) == Counter(
        (doc_id, *reference_encoder(text or "")) for doc_id, text in rows
    )


def test_encode_matches_tiktoken_on_edge_cases(spark, vocabulary):
    texts = [
        "it's they'll 'S  a\n\n b \t",
        "<|endoftext|>",
        "aaaaa 00000 ....... 1½²",
        "  \x1c\x85x\u3000 y",
    ]
    assert_encodes_like_tiktoken(
        spark, [*edge_case_rows(), *enumerate(texts)], vocabulary
    )


def test_encode_matches_tiktoken_across_unicode_scripts(spark, vocabulary):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 23),
        *range(0xE000, 0x34000, 23),
    ]
    rows = [
        (code_point, f"a{chr(code_point)}'s 1{chr(code_point)}1  {chr(code_point)}")
        for code_point in code_points
    ]
    assert_encodes_like_tiktoken(spark, rows, vocabulary)


def test_encode_matches_tiktoken_on_very_long_words(spark, vocabulary):
    rng = random.Random(1)
    random_words = [
        "".join(rng.choices(letters, k=4000))
        for letters in ("ACGT", "abcdefghijklmnopqrstuvwxyz", "日本語の文")
    ]
    texts = [
        "x" * 30_001,
        " " * 20_000 + "a",
        " " + "word" * 5000,
        "=-" * 3000 + "=" * 777,
        *random_words,
    ]
    assert_encodes_like_tiktoken(spark, list(enumerate(texts)), vocabulary)


def test_encode_matches_tiktoken_with_random_merge_ranks(spark):
    rng = random.Random(2)
    multibyte_tokens = [
        bytes(letters)
        for n in (2, 3, 4, 5)
        for letters in itertools.product(b"ab", repeat=n)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 50)
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = [
        "".join(rng.choices("aab", k=rng.choice([2, 4, 5, 9, 64, 65, 150])))
        for _ in range(300)
    ]
    assert_encodes_like_tiktoken(spark, list(enumerate(texts)), vocabulary)


def test_encode_decode_round_trips_without_shuffle(spark, vocabulary):
    rows = edge_case_rows()
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert collect_multiset(decoded_df) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    assert "hashpartitioning" not in get_physical_plan(decoded_df)


def test_decode_accepts_null_and_partial_utf8_and_rejects_unknown_ids(
    spark, vocabulary
):
    def decode_ids(*id_lists):
        return collect_multiset(
            bpe.decode(
                spark.createDataFrame(
                    enumerate(id_lists), "doc_id long, ids array<long>"
                ),
                vocabulary,
            )
        )

    assert decode_ids(None, [], [vocabulary.ranks[b"\xc3"]]) == Counter(
        [(0, b""), (1, b""), (2, b"\xc3")]
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_ids([len(vocabulary.ranks)])


def test_empty_input_produces_no_tokens(spark, vocabulary):
    assert bpe.round_trip(documents(spark, []), vocabulary).isEmpty()


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="single byte"):
        bpe.Vocabulary({b"a": 0})


def test_query_matches_tiktoken_on_sample_data(spark, sample_dir, vocabulary):
    reference_encoder = make_tiktoken_encoder(vocabulary)

    def compute_digests(doc_id, text):
        ids = reference_encoder(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert collect_multiset(queries.token_round_trips(spark, sample_dir)) == Counter(
        compute_digests(*row) for row in rows
    )
