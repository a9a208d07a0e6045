"""Exact substring deduplication with a distributed suffix array (based on Lee et al., 2022).

1. Each text is split into segments of suffixes that share an anchor (`suffix_segments`).
2. Each task sorts its input (`suffix_sort`) and emits only the first occurrence of each substring, so even a
   passage that makes up a third of the corpus is shuffled only once per few megabytes.
3. The remaining suffixes are sharded by anchor (`suffix_shuffle`), and the same sort finds duplicates across tasks.
4. The deduplication decisions are aggregated into spans per document (`suffix_verdicts`) and joined back to the texts.

Hashes are used only for partitioning. Substring equality is always checked by comparing bytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.binding import bind_once
from oddsguard.llm.corpus import cast_id, stored, text_or_empty, unwrap_rows, wrap_rows
from oddsguard.llm.suffix_segments import ANCHOR_BYTES, MAX_LENGTH
from oddsguard.llm.suffix_shuffle import (
    DEFAULT_SHUFFLE_CONFIG,
    ShuffleConfig,
    compute_dedup_decisions,
)
from oddsguard.llm.suffix_verdicts import SPANS_TYPE, compute_covered_spans

_MAX_DOC_ID = 2**63 - 1


def find_repeated_spans(
    docs: DataFrame, length: int = 50, sizing: ShuffleConfig = DEFAULT_SHUFFLE_CONFIG
) -> DataFrame:
    """Add `spans`: the byte ranges of `text` covered by `length`-byte substrings also found under a smaller doc_id.

    Spans are maximal, sorted, half-open [`start`, `stop`) ranges of UTF-8 bytes. Substrings never cross document
    boundaries and are always matched against the original input. Repetition within one document is not flagged.

    All rows are returned, and empty input gives empty output. Null texts and texts shorter than `length` have no
    spans, and long texts are searched in full. Rows with the same doc_id, including duplicates, never match each other.
    Null doc_ids sort last. An existing `spans` column is replaced, and all other columns are preserved.
    """
    if not ANCHOR_BYTES <= length <= MAX_LENGTH:
        raise ValueError(f"length must be between {ANCHOR_BYTES} and {MAX_LENGTH}")
    keyed = _add_document_key(docs)
    texts = keyed.select(
        "doc_id", "variant", text_or_empty("row.text").cast("binary").alias("text")
    )
    decisions = compute_dedup_decisions(texts, length, sizing)
    doc_decisions = decisions.groupBy("doc_id", "variant").agg(
        F.collect_set(F.struct("start", "stop", "fate")).alias("verdicts")
    )
    spans = stored(
        doc_decisions.select(
            "doc_id",
            "variant",
            compute_covered_spans(F.col("verdicts"), length).alias("spans"),
        )
    )
    joined = keyed.join(spans, ["doc_id", "variant"], "left")
    return unwrap_rows(
        joined.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))),
        "spans",
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes outside the spans. A span boundary may split a multibyte character."""
    return F.array_join(_slices_outside_spans(text, spans), "").cast("binary")


def remove_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Run `find_repeated_spans` and remove the spans from `text`, along with any partial characters they leave.

    Fully removed text becomes an empty string, and null text stays null.
    """
    spans = F.col("spans")

    def trim_partial_chars(fragment: Column, index: Column) -> Column:
        pattern = F.when(index == 0, r"�{1,3}\z").when(
            index == F.size(spans), r"\A�{1,3}"
        )
        trimmed = F.regexp_replace(
            F.make_valid_utf8(fragment), pattern.otherwise(r"\A�{1,3}|�{1,3}\z"), ""
        )
        return F.when(F.is_valid_utf8(fragment), fragment).otherwise(trimmed)

    text = F.col("text").cast("string")
    remainder = F.array_join(
        F.transform(_slices_outside_spans(text, spans), trim_partial_chars), ""
    )
    return find_repeated_spans(docs, length).withColumn(
        "text", F.when(F.size(spans) > 0, remainder).otherwise(text)
    )


def _slices_outside_spans(text: Column, spans: Column) -> Column:
    def extract_slices(data: Column) -> Column:
        def extract_slice(index: Column) -> Column:
            start = F.coalesce(F.get(spans, index - 1)["stop"], F.lit(0))
            stop = F.coalesce(F.get(spans, index)["start"], F.length(data))
            return F.substring(data, start + 1, stop - start).cast("string")

        return F.transform(F.sequence(F.lit(0), F.size(spans)), extract_slice)

    return bind_once(text.cast("binary"), extract_slices)


def _add_document_key(docs: DataFrame) -> DataFrame:
    """Wrap rows and key them by (`doc_id`, `variant`), where `variant` distinguishes texts that share a doc_id."""
    wrapped = wrap_rows(docs, doc_id=F.coalesce(cast_id(), F.lit(_MAX_DOC_ID)))
    duplicate_ids = stored(wrapped.groupBy("doc_id").count().filter(F.col("count") > 1))
    variant = F.when(F.col("count").isNull(), F.lit(0)).otherwise(
        F.xxhash64(text_or_empty("row.text"))
    )
    return wrapped.join(duplicate_ids, "doc_id", "left").select(
        "row", "doc_id", variant.alias("variant")
    )
