import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from oddsguard.llm import queries
from oddsguard.llm.corpus import read_table, stored
from oddsguard.llm.quality_rules import (
    QualityRule,
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    add_quality_metrics,
)
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    assert_native_plan,
    collect_multiset,
    documents,
    junk,
    edge_case_rows,
    prose,
    table,
    with_clashing_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LABELS_SCHEMA = "doc_id long, quality int"


def brute_force_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def exact_binomial_cdf(k, n, p):
    return float(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_metrics_match_brute_force_with_edge_cases(spark):
    rng = random.Random(5)
    numbers = [str(number) for number in range(40)]
    texts = [
        *(" ".join(["a b c d e", *numbers[:n], "a b c d e"]) for n in (39, 40)),
        *(" ".join(numbers[:n]) for n in (9, 10)),
        "a a a a a",
        "a a a a a a",
        "x\n \n \nx\r\nx\n\n#*$%&|<>",
        "la " * 100_000,
        *(
            "".join(rng.choices(["a ", "b\n", "a\t"], k=rng.randint(0, 40)))
            for _ in range(100)
        ),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    metrics_df = add_quality_metrics(
        with_clashing_columns(
            documents(spark, rows), "n_words", "base_failed", "measured"
        )
    )
    assert collect_multiset(metrics_df, *BASE_COLUMNS) == Counter(
        brute_force_metrics(*row) for row in rows
    )
    assert_clashing_columns_kept(metrics_df)
    assert_native_plan(metrics_df)


def test_binomial_bounds_are_exact(spark):
    cases = [(0, 1), (0, 59), (1, 21), (3, 100), (21, 900), (130, 3000), (149, 3000)]
    cases_df = table(spark, [*cases, (0, 0), (5, 100), (7, 7)], "k long, n long")
    actual = {
        (k, n): p
        for k, n, p in collect_multiset(
            cases_df, "k", "n", binomial_cdf(F.col("k"), F.col("n"), 0.05)
        )
    }
    expected = {
        case: exact_binomial_cdf(*case, Fraction(1, 20)) if case in cases else 1
        for case in actual
    }
    assert actual == pytest.approx(expected, rel=1e-9)


def test_calibration_selects_best_step_within_risk_bound_per_stratum(spark):
    rng = random.Random(6)
    rule = QualityRule("max_share", "part", "whole", lenient=1.0, strict=0.0)
    # Good and bad documents overlap, so only the false rejection bound keeps the cutoffs from tightening further.
    stratum_sizes = {"big": 3000, "middling": 300, None: 150, "tiny": 60}
    cases = [
        (lang, label, rng.randrange(1, 1000, 2))
        for lang, n in stratum_sizes.items()
        for label in [1] * n + [0] * 3 * n
    ]
    rows = [
        (doc_id, lang, numerator, 1000)
        for doc_id, (lang, _, numerator) in enumerate(cases)
    ]
    metrics_df = table(
        spark, rows + rows[:50], "doc_id long, lang string, part long, whole long"
    )
    labels_df = table(
        spark,
        [(doc_id, label) for doc_id, (_, label, _) in enumerate(cases)],
        LABELS_SCHEMA,
    )
    cutoffs_df = calibrate_cutoffs(
        metrics_df.withColumn("base_failed", F.lit(False)), labels_df, rules=[rule]
    )

    expected = {}
    for lang, n in stratum_sizes.items():
        valid_steps = []
        for step in range(1, 6):
            rejected = Counter(
                label
                for case_lang, label, numerator in cases
                if case_lang == lang and numerator > 1000 - 20 * step
            )
            if exact_binomial_cdf(rejected[1], n, Fraction(1, 20)) <= 0.05 / len(
                stratum_sizes
            ):
                valid_steps.append((rejected[1] - rejected[0], step))
        if valid_steps:
            expected[lang] = min(valid_steps)[1]
    assert dict(collect_multiset(cutoffs_df, "stratum", "step").keys()) == expected
    assert "tiny" not in expected and expected["big"] == 2
    assert all(
        1 - cutoff <= 0.05 for (cutoff,) in collect_multiset(cutoffs_df, "max_share")
    )


def test_calibrated_strata_reject_junk_and_uncalibrated_strata_use_only_base_rules(
    spark,
):
    rng = random.Random(7)
    rows = [
        (doc_id, (prose if doc_id % 3 else junk)(rng, 80)) for doc_id in range(600)
    ] + edge_case_rows()
    docs_df = documents(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id").between(500, 599), "unlabelled")
    )
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (4, 1),
    ]
    metrics_df = with_clashing_columns(
        stored(add_quality_metrics(docs_df)), "kept", "quality"
    )
    verdicts_df = apply_cutoffs(
        metrics_df, calibrate_cutoffs(metrics_df, table(spark, labels, LABELS_SCHEMA))
    )
    results = verdicts_df.select("doc_id", "base_failed", "kept").collect()
    assert len(results) == len(rows) and not any(
        base_failed and is_kept for _, base_failed, is_kept in results
    )
    assert all(
        is_kept == (doc_id % 3 > 0)
        for doc_id, _, is_kept in results
        if doc_id in range(500)
    )
    assert all(
        is_kept != base_failed
        for doc_id, base_failed, is_kept in results
        if doc_id in range(500, 600)
    )
    assert_clashing_columns_kept(verdicts_df)
    assert_native_plan(verdicts_df)


def test_empty_input_returns_no_cutoffs_or_verdicts(spark):
    metrics_df = add_quality_metrics(
        documents(spark, []).withColumn("lang", F.lit(None))
    )
    cutoffs_df = calibrate_cutoffs(metrics_df, table(spark, [], LABELS_SCHEMA))
    assert cutoffs_df.isEmpty() and apply_cutoffs(metrics_df, cutoffs_df).isEmpty()


def test_query_keeps_high_quality_documents_in_sample_data(spark, large_sample_dir):
    verdicts_df = queries.rule_verdicts(spark, large_sample_dir)
    rows = (
        read_table(spark, large_sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_multiset(verdicts_df, *BASE_COLUMNS) == Counter(
        brute_force_metrics(*row) for row in rows
    )
    base_passed_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    retention_by_label = dict(
        base_passed_df.groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert retention_by_label[1] >= 0.99 and retention_by_label[0] <= 0.1
