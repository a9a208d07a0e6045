"""Predefined corpus queries. Each takes a directory containing `documents`, `labels` or `pages` as NAME.parquet."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsguard.llm import (
    bpe,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    suffix_dedup,
    warc,
)
from oddsguard.llm.corpus import cast_id, read_table, stored, text_or_empty
from oddsguard.sources.workspace import new_temp_path

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_50k.tiktoken"


def is_held_out() -> Column:
    """Flag the third of document IDs held out from quality model training for evaluation."""
    return F.coalesce(F.crc32(cast_id().cast("string")) % 3 == 1, F.lit(False))


def train_quality_model(
    docs: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality_classifier.fit_quality_model(docs, labels.filter(~is_held_out()))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE rank file from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def token_digests() -> list[Column]:
    """Return the token count, token ID digest and decoded text digest columns for `bpe.round_trip` output."""
    return [
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier.score_quality(
        docs.select("doc_id", "text"), train_quality_model(docs, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes duplicated from earlier documents, and hash the remaining bytes."""
    docs = suffix_dedup.find_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(
            suffix_dedup.remove_byte_spans(text_or_empty(), F.col("spans")), 256
        ).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the WARC records back and report whether each is a response or a revisit."""
    archive_path = new_temp_path(spark, "archive")
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive_path)
    record = F.col("record")
    return warc.read_archive(spark, archive_path).select(
        warc.get_header_field(record, warc.PAGE_ID).cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        warc.get_header_field(record, "WARC-Type").alias("record_type"),
        warc.get_header_field(record, warc.REFERS_TO_PAGE_ID)
        .cast("long")
        .alias("refers_to"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard assignment with 40 shards and after adding one more.

    `law` is `key`: assignment depends only on doc_id and the shard count, and adding a shard only moves rows into it.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = sharding.compute_shard_id(
        F.col("doc_id"), sharding.uniform_layout(N_SHARDS + 1)
    )
    sharded = sharding.assign_shards(stored(docs), sharding.uniform_layout(N_SHARDS))
    return sharded.select(
        *docs.columns,
        "shard",
        "slot",
        grown_shard.alias("grown_shard"),
        "region",
        "rack"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 5, 2 and 1."""
    docs = mixing.add_sampling_columns(read_table(spark, data_dir, "documents"))
    sizes = stored(
        docs.select(
            cast_id().alias("doc_id"), F.col("source").cast("string"), "size", "draw"
        )
    )
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mixing.apply_mix(sizes, plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests."""
    encoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    )
    return encoded.select("doc_id", *token_digests())


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the base quality rules and cutoffs certified to reject at most 5% of good documents per language."""
    docs = quality_rules.add_quality_metrics(
        read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    )
    metrics = stored(docs.drop("text"))
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics, read_table(spark, data_dir, "labels")
    )
    return quality_rules.apply_cutoffs(metrics, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using SimHash with three-word shingles and a maximum Hamming distance of 3."""
    return simhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
