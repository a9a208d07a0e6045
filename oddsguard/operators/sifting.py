"""Hash-based prefilters that find the rows needing an exact comparison, so the rest can skip the shuffle."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.sources.workspace import materialize

# This many 64-bit words make a broadcast table of about 100 MB.
MAX_FILTER_WORDS = 2**21

_KEYS_PER_WORD = 2
# The low bits of a hash select its word, and the six bits at each of these offsets select a bit in that word.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


class KeyBloomFilter:
    """A Bloom filter built from `hashes`, a materialized single-column table of xxhash64 key hashes.

    The filter is broadcast, so rows are tested map-side. It has no false negatives and a false positive rate
    below 1%. Its size is capped at `max_words`, beyond which additional keys raise the false positive rate.
    """

    def __init__(
        self, hashes: DataFrame, keys: Sequence[str], max_words: int = MAX_FILTER_WORDS
    ) -> None:
        target_words = max(1, min(hashes.count() // _KEYS_PER_WORD, max_words))
        self._keys = keys
        self._n_words = 2 ** (target_words.bit_length() - 1)
        by_word = self._placed(hashes.toDF("filter_hash")).groupBy("filter_word")
        self._words = materialize(
            by_word.agg(F.bit_or("filter_mask").alias("filter_bits"))
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys may be in the filter."""
        return self._tested(df, True)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are definitely not in the filter."""
        return self._tested(df, False)

    def _tested(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        probe_df = self._placed(df.withColumn("filter_hash", F.xxhash64(*self._keys)))
        mask = F.col("filter_mask")
        return (
            probe_df.join(F.broadcast(self._words), "filter_word", "left")
            .filter(
                F.col("filter_bits").bitwiseAND(mask).eqNullSafe(mask) == keep_matches
            )
            .drop("filter_word", "filter_mask", "filter_bits")
        )

    def _placed(self, hashed_df: DataFrame) -> DataFrame:
        key_hash = F.col("filter_hash")

        def build_bit_mask(offset: int) -> Column:
            bit_index = F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
            return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

        mask = reduce(
            lambda left, right: left.bitwiseOR(right),
            map(build_bit_mask, _HASH_BIT_OFFSETS),
        )
        word_index = key_hash.bitwiseAND(self._n_words - 1)
        return hashed_df.withColumns(
            {"filter_word": word_index, "filter_mask": mask}
        ).drop("filter_hash")


class UniquenessSplit(NamedTuple):
    """Incoming rows split into `unique` rows and possible duplicates (`doubtful`).

    `alike` holds all existing rows that may match an incoming row.
    """

    unique: DataFrame
    doubtful: DataFrame
    alike: DataFrame


def split_by_uniqueness(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> UniquenessSplit:
    """Separate the incoming rows whose keys are unique across both inputs, shuffling only one hash per row.

    Both inputs are scanned more than once. Incoming -0.0 values are normalized to 0.0, as in `distinct`, so a row
    has the same output values on either side of the split.
    """
    key_hash = F.xxhash64(*keys).alias("key_hash")
    hashes = incoming.select(key_hash, F.lit(True).alias("is_offered")).union(
        existing.select(key_hash, F.lit(False))
    )
    hash_flags = hashes.groupBy("key_hash").agg(
        (F.bool_or("is_offered") & (F.count("*") > 1)).alias("is_repeated")
    )
    duplicate_filter = KeyBloomFilter(
        materialize(hash_flags.filter("is_repeated").select("key_hash")), keys
    )
    incoming = incoming.withColumns(
        {
            name: F.col(name) + 0.0
            for name, dtype in incoming.dtypes
            if dtype == "double"
        }
    )
    return UniquenessSplit(
        duplicate_filter.others(incoming),
        duplicate_filter.matching(incoming),
        duplicate_filter.matching(existing),
    )
