"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication, source mixing, tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and `labels`
tables. All stages except the last preserve the input columns, including extra columns with any name. Every stage
processes text without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsguard.llm import (
    bpe,
    mixing,
    quality_classifier,
    queries,
    simhash,
    suffix_dedup,
)
from oddsguard.llm.corpus import read_table, stored, unwrap_rows, wrap_rows


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Keep all rows if there are no usable labels.

    Predictions depend only on the text, so duplicate rows get the same result. Null text is scored as empty text.
    """
    model = queries.train_quality_model(docs, sf_dir)
    scored_df = quality_classifier.score_quality(
        wrap_rows(docs, text=F.col("text")), model
    )
    return unwrap_rows(scored_df.filter(F.col("predicted") == 1))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each SimHash cluster.

    Duplicate rows share a cluster. All texts that are null or contain no words form a single cluster.
    """
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that also occurs in a document with a smaller doc_id, and recompute `n_chars`.

    All rows are kept, even if their text becomes empty. Null text stays null, and null doc_ids sort last.
    """
    deduped_df = suffix_dedup.remove_repeated_spans(
        wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text")), length=50
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return unwrap_rows(deduped_df.select(row.alias("row")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to cyclically assigned weights of 5, 2 and 1, targeting the same word count.

    A row appears at most three times, with the same doc_id. A null source sorts last; null text counts as zero words.
    """
    return mixing.mix_corpus(
        docs,
        mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        budget=1.0,
        max_repeats=3.0,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id and packed token ids, with digests of the ids and the decoded text.

    Null or empty text produces no tokens.
    """
    return bpe.round_trip(docs, queries.load_default_vocabulary()).select(
        "doc_id", *queries.token_digests(), "packed_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
