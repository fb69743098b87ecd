"""Tests that the co-trained classifier is accurate on held-out documents and handles missing labels."""

import numpy as np
import pytest

from tests.llm.corpus import make_edge_case_rows
from tests.support.compare import assert_same_rows
from wellspark.llm.logistic import fit_calibration, fit_logistic, sigmoid
from wellspark.llm.quality_classifier import (
    CoTrainingConfig,
    train_quality_model,
    with_quality_scores,
)
from wellspark.llm.sampling import bounded_sample
from wellspark.sources.tables import read_table


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return read_table(spark, medium_dir, "documents"), read_table(
        spark, medium_dir, "labels"
    )


@pytest.fixture(scope="module")
def model(corpus):
    docs, labels = corpus
    return train_quality_model(
        docs, labels.where("doc_id % 2 = 0"), CoTrainingConfig(labels_per_round=100)
    )


def test_held_out_scores_are_accurate_and_calibrated(corpus, model):
    docs, labels = corpus
    scored_pdf = with_quality_scores(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model
    ).toPandas()
    assert (scored_pdf.kept == (scored_pdf.quality == 1)).mean() >= 0.98
    assert ((scored_pdf.quality_score - scored_pdf.quality) ** 2).mean() < 0.02
    for view_scores in (scored_pdf.content_score, scored_pdf.metadata_score):
        assert view_scores.mean() == pytest.approx(scored_pdf.quality.mean(), abs=0.06)
        assert (
            (view_scores - scored_pdf.quality) ** 2
        ).mean() < scored_pdf.quality.var()


def test_pseudo_label_counts_grow_across_rounds_for_both_views(model):
    assert len(model.pseudo_labels) == 3
    for label_counts in zip(*model.pseudo_labels):
        assert 0 < label_counts[0] < label_counts[-1] <= 301


def test_edge_case_scores_are_finite_and_blank_documents_are_rejected(
    odd_documents, model
):
    scored_rows = with_quality_scores(odd_documents, model).collect()
    assert_same_rows(
        [(r.doc_id, r.text, r.features) for r in scored_rows],
        [(*row[:2], "mine") for row in make_edge_case_rows()],
    )
    assert all(0 <= row.quality_score <= 1 for row in scored_rows)
    assert not any(row.kept for row in scored_rows if not (row.text or "").strip())


@pytest.mark.parametrize(
    "labels",
    [[], [(50, 1), (51, 1), (54, 1), (3, None), (None, 0), (999, 0), (998, 0)]],
)
def test_rejects_only_blank_documents_when_a_class_has_no_examples(
    spark, odd_documents, labels
):
    model = train_quality_model(
        odd_documents, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    expected = [(0.5, bool((row[1] or "").strip())) for row in make_edge_case_rows()]
    assert_same_rows(
        with_quality_scores(odd_documents, model).select("quality_score", "kept"),
        expected,
    )


def test_trains_with_minimal_labels_on_edge_case_documents(spark, odd_documents):
    labels = spark.createDataFrame(
        [(50, 1), (50, 0), (51, 1), (0, 0), (1, 0), (1, 0)], "doc_id long, quality int"
    )
    model = train_quality_model(odd_documents, labels, CoTrainingConfig(rounds=1))
    assert (
        np.isfinite(model.combination.weights).all() and len(model.pseudo_labels) == 1
    )


def test_empty_input_returns_no_rows(corpus, no_documents):
    assert (
        with_quality_scores(
            no_documents, train_quality_model(no_documents, corpus[1])
        ).collect()
        == []
    )


def test_logistic_regression_recovers_weights_and_calibration_stays_finite():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(5000, 2))
    fitted_model = fit_logistic(
        features, sigmoid(features @ [2, -1] + 0.5), penalty=1e-6
    )
    assert [*fitted_model.weights, fitted_model.intercept] == pytest.approx(
        [2, -1, 0.5], abs=1e-3
    )
    scores = np.array([[-3.0]] * 8 + [[3.0]] * 8)
    assert sigmoid(
        fit_calibration(scores, scores[:, 0] > 0)(scores[[0, -1]])
    ) == pytest.approx([0.1, 0.9], abs=1e-3)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).toDF("doc_id")
    sample = bounded_sample(df, 100).collect()
    assert 70 <= len(sample) <= 100
    assert_same_rows(bounded_sample(df.repartition(3), 100), sample)
