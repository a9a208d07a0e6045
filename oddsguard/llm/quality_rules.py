"""Quality rules with cutoffs calibrated on labelled documents, using only built-in functions.

Two base rules are fixed. The others are tightened together, in steps from a lenient to a strict cutoff. For each
stratum, such as a language, an exact binomial test finds the steps at which the false rejection rate of good
documents is statistically bounded. This is the Learn then Test procedure of Angelopoulos et al. (2021).
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsguard.functions.binding import bind_once, once
from oddsguard.llm.corpus import (
    WORD_PATTERN,
    get_consistent_labels,
    cast_id,
    stored,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
CALIBRATION_STEPS = 50
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_marks",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


class QualityRule(NamedTuple):
    """A rule that rejects a document whose ratio `part / whole` is past the cutoff in the direction of `lenient`."""

    name: str
    part: str
    whole: str
    lenient: float
    strict: float

    def cutoff(self, step: Column) -> Column:
        return self.lenient + (self.strict - self.lenient) * step / CALIBRATION_STEPS

    def first_rejecting_step(self) -> Column:
        ratio = F.try_divide(self.part, self.whole)
        return (
            F.floor(
                (ratio - self.lenient)
                / (self.strict - self.lenient)
                * CALIBRATION_STEPS
            )
            + 1
        )


RULES = (
    QualityRule(
        "max_symbol_share", "n_symbols", "word_chars", lenient=0.25, strict=0.01
    ),
    QualityRule("max_mark_share", "n_marks", "word_chars", lenient=0.6, strict=0.1),
    QualityRule(
        "max_capital_share", "n_capitals", "word_chars", lenient=0.9, strict=0.1
    ),
    QualityRule(
        "max_duplicate_line_share", "n_dup_lines", "n_lines", lenient=1.0, strict=0.3
    ),
    QualityRule(
        "max_mean_word_length", "word_chars", "n_words", lenient=30.0, strict=10.0
    ),
    QualityRule(
        "min_mean_word_length", "word_chars", "n_words", lenient=1.0, strict=3.0
    ),
)


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the METRIC_COLUMNS, computed over the full `text`, and `base_failed`, without a shuffle.

    - `n_words`, `word_chars`: tokens delimited by ASCII whitespace, and their total length in code points
    - `n_symbols`, `n_capitals`, `n_marks`: characters in `#*$%&|<>`, uppercase letters, and non-alphanumerics
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line
    - `n_repeat_words`: words covered by 5-grams that occur more than once, including the first occurrence
    - `base_failed`: fewer than 10 words, or more than 20% of words in repeated 5-grams

    Every row is returned and measured independently, at any length, and empty input produces empty output. Null or
    empty text has all-zero metrics and fails. Columns with these names are replaced, and all others are preserved.
    """

    def compute_metrics(words: Column, characters: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(characters),
            *(
                F.regexp_count(characters, F.lit(pattern))
                for pattern in ("[#*$%&|<>]", r"\p{Lu}", r"[^\p{L}\p{M}\p{N}]")
            ),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(METRIC_COLUMNS, counts, strict=True)
            )
        )

    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    lines = F.filter(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    metrics = bind_once(
        words,
        lambda w: bind_once(
            F.array_join(w, ""),
            lambda c: bind_once(lines, lambda ln: compute_metrics(w, c, ln)),
        ),
    )
    with_metrics = (
        wrap_rows(docs, text=text_or_empty())
        .select("row", once(measured=metrics))
        .select("row", "measured.*")
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    return unwrap_rows(
        with_metrics.withColumn("base_failed", base_failed),
        *METRIC_COLUMNS,
        "base_failed"
    )


def calibrate_cutoffs(
    doc_metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    label_column: str = "quality",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Select a calibration `step`, and the corresponding rule cutoffs, for each `stratum` in `doc_metrics`.

    The holdout set is every labelled document that passes the base rules. With probability `1 - error_probability`,
    simultaneously across all strata, the cutoffs reject at most `max_false_rejection` of the good documents that
    pass those rules. The error probability is split equally across strata (Bonferroni correction). Within a stratum,
    steps use fixed-sequence testing, which needs no further correction. Among the certified steps with the fewest
    misclassifications, the middle one is selected to leave a margin on both sides.

    A stratum with too few good labels to certify any step is omitted. Null is treated as a separate stratum. Null and
    conflicting labels are ignored. Rows with the same doc_id count as one trial, which fails if any is rejected.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 0.5):
        raise ValueError(
            "max_false_rejection must be in (0, 1) and error_probability in (0, 0.5)"
        )
    passing_docs = doc_metrics.filter(~F.col("base_failed")).select(
        cast_id().alias("doc_id"),
        F.col(stratum).cast("string").alias("stratum"),
        _first_rejecting_step(rules).alias("step"),
    )
    trials = passing_docs.groupBy("doc_id", "stratum").agg(F.min("step").alias("step"))
    holdout = trials.join(get_consistent_labels(labels, label_column), "doc_id")
    label_counts = F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")
    histogram = stored(holdout.groupBy("stratum", "step").agg(*label_counts))
    n_strata = max(histogram.select("stratum").distinct().count(), 1)

    is_rejected = (F.col("step") <= F.col("tried")).cast("int")
    step_results = (
        histogram.withColumn(
            "tried", F.explode(F.sequence(F.lit(1), F.lit(CALIBRATION_STEPS)))
        )
        .groupBy("stratum", "tried")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(F.col("good") * is_rejected).alias("good_rejected"),
            F.sum(F.col("bad") * (1 - is_rejected)).alias("bad_kept"),
        )
        .withColumnRenamed("tried", "step")
        .select(
            "*",
            once(
                p_value=binomial_cdf(
                    F.col("good_rejected"), F.col("n_good"), max_false_rejection
                )
            ),
        )
    )
    # Rejections increase monotonically with the step, so the passing steps are exactly those before the first failure.
    certified = step_results.filter(F.col("p_value") <= error_probability / n_strata)
    n_errors = F.col("good_rejected") + F.col("bad_kept")
    distance_from_mean = F.abs(
        F.col("step") - F.avg("step").over(Window.partitionBy("stratum", n_errors))
    )
    rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy(n_errors, "off_centre", "step")
    )
    ranked = certified.withColumn("off_centre", distance_from_mean).withColumn(
        "place", rank
    )
    best_steps = ranked.filter(F.col("place") == 1).drop("off_centre", "place")
    return stored(
        best_steps.withColumns(
            {rule.name: rule.cutoff(F.col("step")) for rule in rules}
        )
    )


def apply_cutoffs(
    doc_metrics: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add or replace `kept`, which is true if the document passes the base rules and any cutoffs for its stratum."""
    wrapped = wrap_rows(
        doc_metrics,
        own=F.col(stratum).cast("string"),
        first_step=_first_rejecting_step(rules),
        failed=F.col("base_failed"),
    )
    joined = wrapped.join(
        cutoffs.select("stratum", "step"),
        F.col("own").eqNullSafe(F.col("stratum")),
        "left",
    )
    passes_rules = ~F.col("failed") & (
        F.col("first_step") > F.coalesce("step", F.lit(0))
    )
    return unwrap_rows(joined.withColumn("kept", passes_rules), "kept")


def binomial_cdf(k: Column, n: Column, probability: float) -> Column:
    """Return P(X <= k) for X ~ Binomial(n, probability), or 1 if k is at or above the mean, where no test can pass.

    Terms more than ten standard deviations below k are negligible at double precision, so they are skipped.
    """

    def pmf(i: Column) -> Column:
        log_coefficient = _log_factorial(n) - _log_factorial(i) - _log_factorial(n - i)
        return F.exp(
            log_coefficient
            + i * math.log(probability)
            + (n - i) * math.log1p(-probability)
        )

    lower_bound = F.greatest(k - F.ceil(10 * F.sqrt(k)) - 10, F.lit(0))
    total = F.aggregate(
        F.sequence(lower_bound, k), F.lit(0.0), lambda acc, i: acc + pmf(i)
    )
    return F.when(k < n * probability, total).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Compute log(n!). For n > 20, where n! overflows a long, use Stirling's series, accurate to twelve places."""
    x = n.cast("double")
    series = (
        x * F.log(x)
        - x
        + F.log(2 * math.pi * x) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
        + 1 / (1260 * x**5)
    )
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(series)


def _first_rejecting_step(rules: Sequence[QualityRule]) -> Column:
    """Return the first step at which any rule rejects the document, or CALIBRATION_STEPS + 1 if none does."""
    return F.greatest(
        F.least(
            F.lit(CALIBRATION_STEPS + 1),
            *(rule.first_rejecting_step() for rule in rules)
        ),
        F.lit(1),
    )


def _count_repeated_words(words: Column) -> Column:
    n_ngrams = F.size(words) - WINDOW_WORDS + 1
    starts = F.sequence(F.lit(1), n_ngrams)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                F.get(sorted_entries, i - 1)["words"],
                F.get(sorted_entries, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda start, i: F.least(
                F.lit(WINDOW_WORDS), start - F.get(dup_starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n: acc + n)

    # Fast path: if all hashes are distinct then no n-gram repeats, so most texts skip the sort.
    all_distinct = (
        F.size(
            F.array_distinct(
                F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
            )
        )
        == n_ngrams
    )
    entries = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    exact_count = bind_once(
        bind_once(F.sort_array(entries), find_duplicate_starts), count_covered_words
    )
    return F.when(n_ngrams < 2, 0).when(all_distinct, 0).otherwise(exact_count)
