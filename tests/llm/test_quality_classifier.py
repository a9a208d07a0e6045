import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddsguard.llm import queries
from oddsguard.llm.corpus import read_table
from oddsguard.llm.quality_classifier import (
    MIN_VARIANCE,
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from oddsguard.models.store import load_model, save_model
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    collect_multiset,
    documents,
    junk,
    edge_case_rows,
    prose,
    table,
    with_clashing_columns,
)

RNG = random.Random(4)
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
ROWS = [
    (doc_id, (prose if is_good else junk)(RNG, RNG.randint(20, 400)))
    for doc_id, is_good in LABELS
]


def make_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        documents(spark, ROWS),
        make_labels_df(spark, LABELS[:200]),
        pooling=0.2,
        shrinkage=0.1,
    )


def test_scores_match_reference_formula_and_classify_held_out_documents(spark, model):
    scored_df = score_quality(documents(spark, ROWS), model).orderBy("doc_id")
    rows = scored_df.select(
        extract_document_features(F.col("text")).alias("x"), "score", "predicted"
    ).collect()
    x = np.array([row.x for row in rows])
    y = np.array([is_good for _, is_good in LABELS])
    overall_covariance = np.cov(x[:200].T, bias=True)
    log_densities = []
    for label in (0, 1):
        class_features = x[:200][y[:200] == label]
        covariance = 0.9 * (
            0.8 * np.cov(class_features.T, bias=True) + 0.2 * overall_covariance
        )
        covariance += 0.1 * np.diag(
            np.maximum(overall_covariance.diagonal(), MIN_VARIANCE)
        )
        centred = x - class_features.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        log_densities.append(
            np.log(len(class_features) + 1)
            - np.linalg.slogdet(covariance)[1] / 2
            - distances / 2
        )
    assert [row.score for row in rows] == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities)), rel=1e-6
    )
    assert np.mean([row.predicted for row in rows[200:]] == y[200:]) >= 0.98


def test_model_round_trips_through_save_and_load(spark, model, tmp_path):
    save_model(spark, str(tmp_path), model)
    assert load_model(spark, str(tmp_path), type(model)) == model


def test_scores_every_edge_case_row(spark, model):
    rows = edge_case_rows()
    scored_df = score_quality(
        with_clashing_columns(documents(spark, rows), "Score", "predicted"), model
    )
    results = scored_df.select("text", "score", "predicted").collect()
    assert len(results) == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in results
    )
    assert len({score for text, score, _ in results if not text}) == 1
    assert_clashing_columns_kept(scored_df)


def test_fit_ignores_null_duplicate_and_conflicting_labels(spark, model):
    noisy_labels = [
        *LABELS[:200],
        *LABELS[:9],
        (0, None),
        (None, 1),
        (300, 0),
        (300, 1),
        (301, 7),
        (99_999, 0),
    ]
    docs_df = with_clashing_columns(
        documents(spark, ROWS + edge_case_rows()), "quality"
    )
    refit_model = fit_quality_model(
        docs_df,
        with_clashing_columns(make_labels_df(spark, noisy_labels), "text"),
        pooling=0.2,
        shrinkage=0.1,
    )
    assert np.allclose(refit_model.factors, model.factors) and np.allclose(
        refit_model.means, model.means
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs_df = documents(spark, ROWS[:20])
    scores = score_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, labels))
    ).collect()
    assert [row.score for row in scores] == pytest.approx([score] * 20)
    assert {row.predicted for row in scores} == {score >= 0.5}


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    assert score_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, LABELS))
    ).isEmpty()


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, large_sample_dir, tmp_path
):
    labels_df = read_table(spark, large_sample_dir, "labels")
    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    scores, flipped_label_scores = (
        sorted(collect_multiset(queries.quality_scores(spark, data_dir)))
        for data_dir in (large_sample_dir, tmp_path)
    )
    assert [row[2] for row in flipped_label_scores] == pytest.approx(
        [row[2] for row in scores]
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _, _ in scores
    )
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    held_out_results = [
        (true_labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in scores
        if held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in held_out_results
                    if true_label == label
                ]
            )
            >= 0.95
        )
