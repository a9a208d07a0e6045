"""Mix sources to target weights with hash-based sampling, without sorting the documents.

Every document has a deterministic sampling hash, `draw`. A source is repeated in full as many times as fit in its
target, and documents whose hash is below a threshold are included once more. The threshold comes from a histogram
of word counts by source and hash bucket, in which only the bucket containing the boundary is refined.

Hashes do not depend on the budget, so the mix for a smaller budget is a subset of the mix for any larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsguard.llm.corpus import (
    WORD_PATTERN,
    cast_id,
    stored,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from oddsguard.operators.relational import with_row_index

_BUCKET_BITS = 12
_SAMPLE_HASH_BITS = 3 * _BUCKET_BITS


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def add_sampling_columns(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add or replace `size`, the word count of `text` (0 if null), and `draw`, a hash of doc_id, text and seed."""
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), cast_id(), text_or_empty()), 64 - _SAMPLE_HASH_BITS
    )
    return unwrap_rows(
        wrap_rows(docs, size=word_count(text_or_empty()), draw=sample_hash),
        "size",
        "draw",
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by repeating `cycle` over the sources in code point order, nulls last."""
    sources = with_row_index(
        docs.select(_source_join_key()["source"].alias("source")).distinct(),
        F.asc_nulls_last("source"),
    )
    weights = F.lit([float(weight) for weight in cycle])
    return sources.select(
        "source",
        F.get(weights, (F.col("position") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: float = 3.0,
) -> DataFrame:
    """Compute `source_size`, `target`, full `passes` and the partial pass's `threshold` per `source` and `budget`.

    `doc_sizes` has the `source`, `size` and `draw` of every document. It is scanned several times, so materialize it
    first. A budget is a fraction of the total word count, allocated to sources by `weight`. Each target is capped at
    `max_repeats` times the source size; the excess is redistributed by weight, and left unused once all sources are
    capped. A source's sampled word count differs from its target by at most half a document. Exact duplicate rows
    are sampled together and count as one document for this bound.

    Null is treated as a separate source. A source with no positive weight or no words has a target of zero. Multiple
    weights for the same source are summed.
    """
    if not budgets or min(budgets) < 0 or max_repeats <= 0:
        raise ValueError(
            "give at least one budget, none negative, and a positive max_repeats"
        )
    doc_sizes = doc_sizes.select(_source_join_key().alias("key"), "size", "draw")
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(_source_join_key().alias("key")).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = source_sizes.join(source_weights, "key", "left").fillna(0.0, "weight")
    sources = stored(
        sources.withColumn("limit", F.col("source_size") * float(max_repeats))
    )

    def compute_target(budget: float) -> Column:
        allocated_words = F.least(
            "limit", F.col("weight") * _solve_words_per_weight(sources, budget)
        )
        return F.struct(
            F.lit(float(budget)).alias("budget"), allocated_words.alias("target")
        )

    targets = sources.select(
        "key",
        "source_size",
        F.inline(F.array(*map(compute_target, sorted(set(budgets))))),
    )
    target_words = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    targets = targets.withColumns(
        {
            "passes": F.floor(target_words / source_size),
            "wanted": target_words % source_size,
        }
    )
    thresholds = _compute_sampling_thresholds(
        doc_sizes, targets.filter(F.col("wanted") > 0).select("key", "budget", "wanted")
    )
    plan = targets.join(thresholds, ["key", "budget"], "left").fillna(0, "threshold")
    return stored(
        plan.select(
            "key.source", "budget", "source_size", "target", "passes", "threshold"
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the output of `add_sampling_columns` to the plan, returning each row once per budget.

    Adds or replaces `budget`, the source's `source_size` and `target`, `copies`, and the sampled word count `taken`.
    Rows whose source is not in the plan are dropped.
    """
    wrapped = wrap_rows(
        docs, key=_source_join_key(), size=F.col("size"), draw=F.col("draw")
    )
    joined = wrapped.join(plan.withColumn("key", _source_join_key()), "key")
    copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")
    with_counts = joined.withColumns(
        {"copies": copies, "taken": copies * F.col("size")}
    )
    return unwrap_rows(
        with_counts, "budget", "source_size", "target", "copies", "taken"
    )


def mix_corpus(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Sample the corpus deterministically using `plan_mix`, returning each row, with all its columns, once per copy.

    Texts are never truncated. A null or empty text has no words and is sampled like any other. Null is treated as a
    separate source or id. Duplicate rows get the same number of copies, and empty input produces empty output.
    """
    prepared = add_sampling_columns(
        wrap_rows(
            docs,
            doc_id=cast_id(),
            text=text_or_empty(),
            source=F.col("source").cast("string"),
        ),
        seed,
    )
    plan = plan_mix(
        stored(prepared.select("source", "size", "draw")),
        weights,
        [budget],
        max_repeats,
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return unwrap_rows(apply_mix(prepared, plan).select("row", exploded_copies))


def _source_join_key() -> Column:
    """Return `source` as a null-safe join key. Unlike a bare null, a struct containing null equals itself."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find words per unit weight by water-filling: raise the rate until uncapped sources absorb the capped ones' excess."""
    rate = 0.0
    while True:
        is_capped = (F.col("limit") <= F.col("weight") * rate).cast("int")
        remaining_words = F.sum("source_size") * float(budget) - F.sum(
            F.col("limit") * is_capped
        )
        next_rate = sources.agg(
            F.try_divide(remaining_words, F.sum(F.col("weight") * (1 - is_capped)))
        ).first()[0]
        if next_rate is None or next_rate <= rate * (1 + 1e-12):
            return rate
        rate = next_rate


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, remainders: DataFrame
) -> DataFrame:
    """For each source and budget, find the hash threshold whose sampled word count is closest to `wanted`."""
    boundaries = remainders.withColumn("prefix", F.lit(0).cast("long"))
    bucket_window = Window.partitionBy("key", "budget").orderBy("bucket")
    for remaining_bits in range(_SAMPLE_HASH_BITS, 0, -_BUCKET_BITS):
        candidates = doc_sizes.withColumn(
            "prefix", F.shiftright("draw", remaining_bits)
        )
        if remaining_bits < _SAMPLE_HASH_BITS:
            candidates = candidates.join(boundaries, ["key", "prefix"], "left_semi")
        bucket = F.shiftright("draw", remaining_bits - _BUCKET_BITS).alias("bucket")
        histogram = candidates.groupBy("key", "prefix", bucket).agg(
            F.sum("size").alias("words")
        )
        preceding_words = F.sum("words").over(bucket_window) - F.col("words")
        buckets = histogram.join(
            boundaries.select("key", "prefix", "budget", "wanted"), ["key", "prefix"]
        )
        buckets = buckets.withColumn("wanted", F.col("wanted") - preceding_words)
        boundary_buckets = buckets.filter(
            (F.col("wanted") >= 0) & (F.col("wanted") < F.col("words"))
        )
        boundaries = stored(
            boundary_buckets.select(
                "key", "budget", F.col("bucket").alias("prefix"), "wanted", "words"
            )
        )
    include_boundary = (2 * F.col("wanted") >= F.col("words")).cast("long")
    return boundaries.select(
        "key", "budget", (F.col("prefix") + include_boundary).alias("threshold")
    )
