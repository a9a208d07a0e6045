"""General-purpose DataFrame operations that handle data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsguard.operators.sifting import KeyBloomFilter
from oddsguard.sources.workspace import materialize

NUM_SALT_BUCKETS = 2**3
# This many 64-bit hashes make a broadcast table of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000
# A Bloom filter with fewer 64-bit words is not worth the Spark jobs needed to build it.
_MIN_FILTER_WORDS = 64

# Adjacent histogram bin boundaries differ by about 0.025%.
_BINS_PER_LOG_UNIT = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def enable_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Add an optimization barrier so that a plan using `df` more than once runs its shuffles only once.

    Spark reuses a shuffle only if its subplan is identical in every branch. The barrier blocks each branch's
    predicate pushdown and column pruning, and leaves the rows unchanged.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    key: str,
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join a per-key summary to `df` with a salted inner or left join.

    Joining directly to an aggregate reuses its partitioning, which sends a hot key to one task and prevents
    adaptive query execution (AQE) from splitting it. Salting distributes the key and forces a shuffle on both
    sides, so that AQE can split any partitions that are still skewed. The salt is a hash of `spread_by` rather
    than a random number, which keeps partitioning deterministic across task retries.
    """
    # Unlike modulo, a bitmask is non-nullable, so Catalyst does not push a redundant null check down to the scan.
    salted = df.withColumn("salt", F.hash(*spread_by).bitwiseAND(NUM_SALT_BUCKETS - 1))
    replicated = summary_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Keep rows whose keys occur in `keys_df`, with rare false positives, ahead of an expensive exact step.

    Keys are compared by 64-bit hash, so the key count bounds their total size. Up to `max_broadcast_keys` are
    broadcast, which filters `df` map-side. Larger key sets use a shuffle join, where AQE splits hot keys.
    A Bloom filter, no larger than the broadcast limit, drops most non-matching rows before that shuffle.
    """
    hashes = materialize(
        keys_df.select(F.xxhash64(*keys).alias("wanted_hash")).distinct()
    )
    if hashes.count() <= max_broadcast_keys:
        hashes = F.broadcast(hashes)
    elif max_broadcast_keys >= _MIN_FILTER_WORDS:
        df = KeyBloomFilter(hashes, keys, max_broadcast_keys).matching(df)
    return df.join(hashes, F.xxhash64(*keys) == F.col("wanted_hash"), "left_semi")


def with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Prepend a 1-based row number column, `place`. Intended for small DataFrames."""
    return df.select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")


def top(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top n rows with their rank in `place`. Each task emits only its local top n."""
    return with_rank(df.orderBy(*order_by).limit(n), *order_by)


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in another plan."""
    return df.agg(aggregate).scalar()


def kth_largest(
    values: DataFrame, target_ranks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the exact k-th largest positive `value` per key, or the smallest if there are fewer than k.

    `k` comes from `target_ranks`. A fine-grained logarithmic histogram locates the bin containing the value. Only
    that bin's distinct values are sorted, so no task sorts all of a key's rows. `values` is scanned twice.
    """

    def select_at_rank(counts: DataFrame, column: str) -> DataFrame:
        n_larger = F.sum("count").over(
            Window.partitionBy(*keys).orderBy(F.desc(column))
        ) - F.col("count")
        candidates = counts.withColumn("k", F.col("k") - n_larger).filter(
            F.col("k") > 0
        )
        return candidates.groupBy(*keys).agg(
            F.min(column).alias(column), F.min("k").alias("k")
        )

    binned = values.withColumn("band", F.floor(F.log("value") * _BINS_PER_LOG_UNIT))
    target_bins = select_at_rank(
        binned.groupBy(*keys, "band").count().join(target_ranks, list(keys)), "band"
    )
    value_counts = (
        binned.join(materialize(target_bins), [*keys, "band"])
        .groupBy(*keys, "k", "value")
        .count()
    )
    return select_at_rank(value_counts, "value").drop("k")


def with_row_index(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a global 0-based row index, `position`, without sorting in a single partition."""
    indexed = df.orderBy(*order_by).withColumns(
        {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    indexed = materialize(indexed)
    partition_stats = indexed.groupBy("part").agg(
        F.count("*").alias("n"), F.min("serial").alias("first_serial")
    )
    rows_before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    offsets = partition_stats.select(
        "part", (rows_before - F.col("first_serial")).alias("shift")
    )
    return indexed.join(offsets, "part").select(
        *df.columns, (F.col("serial") + F.col("shift")).alias("position")
    )
