"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on document features.

Each class is modelled as a Gaussian over twelve language-independent features. Spark aggregates the per-class
moments. The covariances are shrunk and factored once, and the log-odds are the difference of the two log-densities.
"""

import math
import operator
import unicodedata
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.binding import once
from oddsguard.llm.corpus import (
    get_consistent_labels,
    cast_id,
    limit_arrow_batch_size,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)

# To stabilise variance, size features get a log transform and ratio features an arcsine square root transform.
SIZE_FEATURES = ("words", "characters_per_word", "words_per_line")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "short_words",
    "repeated_words",
    "stuttered_words",
    "repeated_triples",
    "repeated_lines",
)
N_FEATURES = len(SIZE_FEATURES) + len(RATIO_FEATURES)
# This floor prevents a feature that is constant in the training data from dominating the score.
MIN_VARIANCE = 0.01

_SPACE, _LETTER, _CAPITAL, _DIGIT, _SENTENCE_MARK, _SYMBOL = range(6)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _SPACE
    if character in ".,;:。、，":
        return _SENTENCE_MARK
    if category == "Lu":
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)


def _build_character_class_table() -> np.ndarray:
    """Map each UTF-16 code unit to its character class. Non-BMP characters, mostly emoji, count as symbols."""
    return np.array(
        [_classify_character(chr(code_unit)) for code_unit in range(2**16)], np.uint8
    )


def _extract_raw_features(text: str, char_classes: np.ndarray) -> list[float]:
    words = text.lower().split()
    if not words:
        return [0.0] * N_FEATURES
    lines = [line for line in text.splitlines() if line.strip()]
    counts = np.bincount(
        char_classes[np.frombuffer(text.encode("utf-16-le"), "<u2")],
        minlength=_SYMBOL + 1,
    ).tolist()
    n_words = len(words)
    n_characters = sum(counts) - counts[_SPACE]
    n_trigrams = max(len(words) - 2, 0)
    return [
        n_words,
        n_characters / n_words,
        n_words / len(lines),
        *(
            counts[char_class] / n_characters
            for char_class in (_CAPITAL, _DIGIT, _SENTENCE_MARK, _SYMBOL)
        ),
        np.count_nonzero(np.fromiter(map(len, words), np.int64, n_words) <= 3)
        / n_words,
        1 - len(set(words)) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (n_trigrams - len(set(zip(words, words[1:], words[2:], strict=False))))
        / n_words,
        1 - len(set(lines)) / len(lines),
    ]


def _build_feature_matrix(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    raw = np.array(
        [_extract_raw_features(text.as_py(), char_classes) for text in texts]
    ).reshape(-1, N_FEATURES)
    return np.hstack(
        [
            np.log1p(raw[:, : len(SIZE_FEATURES)]),
            np.arcsin(np.sqrt(raw[:, len(SIZE_FEATURES) :])),
        ]
    )


def extract_document_features(text: Column) -> Column:
    """Return the transformed features of the full text as an array: SIZE_FEATURES, then RATIO_FEATURES."""
    char_classes = _build_character_class_table()

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_build_feature_matrix(texts, char_classes)), pa.list_(pa.float64())
        )

    return extract_features(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class QualityModel:
    """The prior, mean and lower Cholesky factor of the covariance for each class (0 = bad, 1 = good).

    The fields are plain Python values, so `models.store` can persist them for later scoring jobs.
    """

    priors: list[float]
    means: list[list[float]]
    factors: list[list[list[float]]]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each row belongs to the good class."""
        log_odds = self._log_density(1, features) - self._log_density(0, features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def _log_density(self, label: int, features: np.ndarray) -> np.ndarray:
        """Return each row's log-density plus the log prior, up to a constant shared by both classes."""
        factor = np.array(self.factors[label])
        whitened = features - self.means[label]
        for axis, row in enumerate(factor):
            whitened[:, axis] = (
                whitened[:, axis] - (whitened[:, :axis] * row[:axis]).sum(axis=1)
            ) / row[axis]
        squared_mahalanobis = np.square(whitened).sum(axis=1)
        return (
            math.log(self.priors[label])
            - np.log(factor.diagonal()).sum()
            - squared_mahalanobis / 2
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    pooling: float = 0.05,
    shrinkage: float = 0.05,
    max_labels: int = 100_000,
) -> QualityModel:
    """Fit the model on the `text` of documents labelled 1 (good) or 0 (bad) in `labels`, joined on doc_id.

    Each class covariance is shrunk towards the overall covariance by the fraction `pooling`, and then towards the
    overall covariance's diagonal by `shrinkage`. Only the `max_labels` ids with the smallest hashes are used.
    This bounds the size of the broadcast join, so the texts are never shuffled.

    Null ids and null or conflicting labels are ignored. Documents are not deduplicated. Unless both classes are
    present, every score is the smoothed fraction of good labels, which is 0.5 if there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    sampled_labels = (
        get_consistent_labels(labels, label_column)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    examples = docs.select(
        cast_id().alias("doc_id"), text_or_empty().alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    moments = _compute_class_moments(
        limit_arrow_batch_size(examples).select(
            "label", extract_document_features(F.col("text")).alias("x")
        )
    )
    total_moments = moments.sum(axis=0)
    _, overall_covariance = _mean_and_covariance(total_moments)
    diagonal = np.diag(np.maximum(overall_covariance.diagonal(), MIN_VARIANCE))

    def fit_gaussian(class_moments: np.ndarray) -> tuple[float, list, list]:
        mean, covariance = _mean_and_covariance(
            class_moments if moments[:, 0, 0].all() else total_moments
        )
        covariance = (1 - shrinkage) * (
            (1 - pooling) * covariance + pooling * overall_covariance
        ) + shrinkage * diagonal
        return (
            float((class_moments[0, 0] + 1) / (total_moments[0, 0] + 2)),
            mean.tolist(),
            np.linalg.cholesky(covariance).tolist(),
        )

    return QualityModel(*map(list, zip(*map(fit_gaussian, moments), strict=True)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is good, and `predicted`, which is 1 if `score` >= 0.5.

    Scores depend only on the text, which may be any length, and need no shuffle. Every row is scored, duplicates get
    equal scores, and empty input produces empty output. Null is scored as an empty string, whose features are all
    zero. Existing `score` and `predicted` columns are replaced, and all others are preserved.
    """
    char_classes = _build_character_class_table()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(_build_feature_matrix(texts, char_classes)))

    scored = wrap_rows(limit_arrow_batch_size(docs), text=text_or_empty()).select(
        "row", once(score=score("text"))
    )
    return unwrap_rows(
        scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")),
        "score",
        "predicted",
    )


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, x) for each label, giving its count, feature sums and sums of products."""
    terms = [F.lit(1.0), *(F.col("x")[axis] for axis in range(N_FEATURES))]
    products = F.array(
        *(
            F.sum(left * right)
            for left, right in combinations_with_replacement(terms, 2)
        )
    )
    moments, (rows, columns) = np.zeros((2, len(terms), len(terms))), np.triu_indices(
        len(terms)
    )
    for label, sums in examples.groupBy("label").agg(products).collect():
        moments[label, rows, columns] = moments[label, columns, rows] = sums
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
