"""Byte-level BPE implemented in recursive SQL and run by an in-process DuckDB in each Spark partition.

Each partition's texts are split into words. Uncached words are expanded into rows of tokens and positions, which are
joined to the merge table until no mergeable pair remains (`sql/contract_pairs.sql`). Decoding joins ids to the
vocabulary and aggregates in order. No shuffle is needed, and the token ids match tiktoken's.
"""

import base64
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, filterfalse, islice, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddsguard.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    iter_batch_slices,
    release_memory,
)
from oddsguard.llm.corpus import limit_arrow_batch_size, load_sql, text_or_empty

# The GPT-2 pre-tokenization pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary size is capped because every task holds it in memory.
MAX_TOKENS = 2**20

# Code points assigned as letters or digits after Unicode 16. tiktoken's pattern still treats them as unassigned.
_NEWER_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_LETTER = (
    "["
    + regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_LETTERS)
    + "]"
)
_NONCHARACTER = "\uffff"

_BYTES_PER_BATCH = 2**20
_IDS_PER_BATCH = 2**17
# Each partition caches the first words it sees, which include the frequent ones.
_WORD_CACHE_SIZE = 2**18
_LONG_WORD_BYTES = 64


class Vocabulary:
    """A BPE vocabulary: each token's rank, which is also its id, and the pre-tokenization pattern."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if len(ranks) > MAX_TOKENS or len(set(ranks.values())) < len(ranks):
            raise ValueError(
                f"a vocabulary has at most {MAX_TOKENS} tokens, each with a rank of its own"
            )
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for each single byte")
        self.ranks, self.pattern = dict(ranks), pattern
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.inner_pairs = {
            token[i : i + 2] for token in ranks for i in range(len(token) - 1)
        }
        self.tokens = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "bytes": pa.array(ranks.keys()),
            }
        )
        splits = (
            (token[:i], token[i:]) for token in ranks for i in range(1, len(token))
        )
        merges = [
            (ranks[a], ranks[b], ranks[a + b])
            for a, b in splits
            if a in ranks and b in ranks
        ]
        self.merges = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "next_token", "merged"],
        )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local `.tiktoken` file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


class _Codec:
    """Per-partition tokenizer. Token ids are packed as little-endian 32-bit integers."""

    _CONTRACT_PAIRS = load_sql("contract_pairs")
    _CONTRACT_RUNS = load_sql("contract_runs")
    _DECODE = load_sql("decode_tokens")

    def __init__(
        self, database: "duckdb.DuckDBPyConnection", vocabulary: Vocabulary
    ) -> None:
        self._database = database
        self._vocabulary = vocabulary
        self._pattern = regex.compile(vocabulary.pattern)
        self._known: dict[str, bytes] = {}
        for name, table in (
            ("merges", vocabulary.merges),
            ("vocabulary", vocabulary.tokens),
        ):
            database.register("arriving", table)
            database.execute(f"CREATE TABLE {name} AS FROM arriving")

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        is_cache_full = len(self._known) >= _WORD_CACHE_SIZE
        word_lists = list(
            map(
                self._words,
                texts.to_pylist(),
                pc.match_substring_regex(texts, _NEWER_LETTER).to_pylist(),
            )
        )
        uncached = {
            word: word.encode()
            for word in set(
                filterfalse(self._known.__contains__, chain.from_iterable(word_lists))
            )
        }
        self._known.update(
            zip(uncached, self._encode_words(list(uncached.values())), strict=True)
        )
        packed = pa.array(
            [b"".join(map(self._known.__getitem__, words)) for words in word_lists],
            pa.binary(),
        )
        for word in [
            word
            for word, data in uncached.items()
            if is_cache_full or len(data) > _LONG_WORD_BYTES
        ]:
            del self._known[word]
        return packed

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        tokens = ids.flatten()
        text_ids = np.repeat(
            np.arange(len(ids), dtype=np.int32),
            ids.value_lengths().fill_null(0).to_numpy(),
        )
        occurrences = pa.table(
            {
                "text": text_ids,
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        chunks, sizes = [], np.zeros(len(ids), np.int64)
        for start in range(0, len(tokens), _IDS_PER_BATCH):
            decoded = self._query(
                self._DECODE, occurrences=occurrences.slice(start, _IDS_PER_BATCH)
            )
            parts = decoded["parts"].combine_chunks()
            if parts.values.null_count:
                raise ValueError("an id is not in the vocabulary")
            chunk, offsets = get_bytes_and_offsets(parts.values)
            chunks.append(chunk)
            sizes[decoded["text"].to_numpy()] += np.diff(
                offsets[parts.offsets.to_numpy()]
            )
        return to_binary_array(b"".join(chunks), sizes)

    def _words(self, text: str, has_newer_letters: bool) -> list[str]:
        if not has_newer_letters:
            return self._pattern.findall(text, concurrent=False)
        masked_text = regex.sub(_NEWER_LETTER, _NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        ranks = self._vocabulary.ranks
        # As in tiktoken, a word that is already in the vocabulary skips pair merging.
        packed = {
            word: ranks[word].to_bytes(4, "little") for word in words if word in ranks
        }
        short_words = [
            word
            for word in words
            if len(word) <= _LONG_WORD_BYTES and word not in packed
        ]
        packed.update(
            zip(
                short_words,
                self._contract(self._CONTRACT_PAIRS, short_words),
                strict=True,
            )
        )
        long_word_parts = {
            word: self._independent_parts(word) for word in words if word not in packed
        }
        encoded_parts = iter(
            self._contract(
                self._CONTRACT_RUNS, list(chain.from_iterable(long_word_parts.values()))
            )
        )
        packed.update(
            (word, b"".join(islice(encoded_parts, len(parts))))
            for word, parts in long_word_parts.items()
        )
        return [packed[word] for word in words]

    def _independent_parts(self, word: bytes) -> list[bytes]:
        """Split a word between bytes that are never adjacent in any token. No merge can cross these boundaries."""
        boundaries = (
            i
            for i in range(1, len(word))
            if word[i - 1 : i + 1] not in self._vocabulary.inner_pairs
        )
        return [
            word[start:stop] for start, stop in pairwise([0, *boundaries, len(word)])
        ]

    def _contract(self, query: str, words: Sequence[bytes]) -> list[bytes]:
        packed = []
        for batch_slice in iter_batch_slices(
            np.fromiter(map(len, words), np.int64), _IDS_PER_BATCH
        ):
            data, offsets = get_bytes_and_offsets(
                pa.array(words[batch_slice], pa.binary())
            )
            ids = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), self._vocabulary.byte_ids[data]
            )
            merged = self._query(
                query,
                words=pa.table(
                    {"word": np.arange(len(ids), dtype=np.int32), "ids": ids}
                ),
            )
            packed += _pack_ids(merged["ids"].combine_chunks()).to_pylist()
        return packed

    def _query(self, query: str, **inputs: pa.Table) -> pa.Table:
        for name, table in inputs.items():
            self._database.register(name, table)
        return pa.table(self._database.sql(query))


def _pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    return to_binary_array(
        ids.flatten().to_numpy().astype("<u4").view(np.uint8),
        4 * ids.value_lengths().to_numpy(),
    )


def _unpack_ids(packed: pa.BinaryArray) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(packed)
    return pa.ListArray.from_arrays(
        pa.array(offsets // 4, pa.int32()), pa.array(data.view("<i4"))
    )


def _map_with_codec(
    df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str],
    source: Column,
    result_ddl: str,
    convert: Callable[[_Codec, pa.Array], list[pa.Array]],
) -> DataFrame:
    """Apply `convert` to `source` a few megabytes at a time, returning the `keep` columns and the result columns."""
    result_schema = StructType.fromDDL(result_ddl)
    inputs = df.select(
        *(name for name in keep if name.lower() not in result_schema.names),
        source.alias(result_schema.names[0]),
    )
    output_schema = StructType([*inputs.schema.fields[:-1], *result_schema.fields])

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as database:
            codec = None
            for batch in batches:
                codec = codec or _Codec(database, vocabulary)
                *passthrough, values = batch.columns
                sizes = (
                    values.value_lengths()
                    if pa.types.is_list(values.type)
                    else pc.binary_length(values)
                )
                for batch_slice in iter_batch_slices(
                    sizes.fill_null(0).to_numpy(), _BYTES_PER_BATCH
                ):
                    columns = [column[batch_slice] for column in passthrough] + convert(
                        codec, values[batch_slice]
                    )
                    yield pa.record_batch(columns, output_schema.names)
                release_memory()

    return limit_arrow_batch_size(inputs).mapInArrow(process_partition, output_schema)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize the full `text` without special tokens, returning the `keep` columns and `ids`.

    Produces exactly one row per input row, including duplicates and rows with a null id. Null or empty text yields an
    empty list. Texts and words may have any length, and ties between equal pairs are merged leftmost first. Columns
    not in `keep` are dropped, and a result column replaces any `keep` column of the same name.
    """

    def encode_batch(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
        return [_unpack_ids(codec.encode(texts))]

    return _map_with_codec(
        docs, vocabulary, keep, text_or_empty(), "ids array<int>", encode_batch
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode `ids` to bytes, returning the `keep` columns and `decoded`, which may contain partial characters.

    A null or empty list yields empty bytes. An out-of-vocabulary id fails the job.
    """

    def decode_batch(codec: _Codec, ids: pa.Array) -> list[pa.Array]:
        return [codec.decode(ids)]

    return _map_with_codec(
        encoded,
        vocabulary,
        keep,
        F.col("ids").cast("array<int>"),
        "decoded binary",
        decode_batch,
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in a single pass, handling edge cases as `encode` and `decode` do.

    Returns `packed_ids` (little-endian unsigned 32-bit integers, the format training jobs read) and `decoded`.
    """

    def round_trip_batch(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
        packed = codec.encode(texts)
        return [packed, codec.decode(_unpack_ids(packed))]

    return _map_with_codec(
        docs,
        vocabulary,
        keep,
        text_or_empty(),
        "packed_ids binary, decoded binary",
        round_trip_batch,
    )
