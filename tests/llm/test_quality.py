"""Tests for document quality scoring. The spam samples are synthetic."""

import numpy as np
import pytest

from skyledger.llm.quality import Gaussian, fit_quality, quality_score, text_statistics
from skyledger.llm.queries import quality_scores
from tests.llm.samples import LABELS_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, collect_sorted_tuples


def with_text_statistics(docs_df):
    return docs_df.withColumn("statistics", text_statistics())


def score_documents(docs_df, model):
    return docs_df.select("doc_id", quality_score(model, text_statistics()))


def test_predicts_held_out_labels(spark, data_dir, corpus):
    scores_pdf = quality_scores(spark, data_dir).toPandas().join(corpus, "doc_id")
    eval_pdf = scores_pdf[scores_pdf.held_out & scores_pdf.quality.notna()]
    assert len(scores_pdf) == len(corpus) and scores_pdf.score.between(0, 1).all()
    assert (
        (eval_pdf.predicted == eval_pdf.quality).groupby(eval_pdf.quality).mean() > 0.9
    ).all()


def test_log_density_from_cached_factor_matches_gaussian_formula():
    covariance = np.array([[2.0, 0.6], [0.6, 1.0]])
    point = np.array([0.3, -1.2])
    exponent = point @ np.linalg.inv(covariance) @ point + np.log(
        np.linalg.det(covariance)
    )
    actual = Gaussian.of(np.zeros(2), covariance, 0.25).log_density(point[None])
    assert actual == pytest.approx([np.log(0.25) - exponent / 2])


def test_fits_with_one_example_per_class_and_scores_edge_cases(
    frame, documents, odd_docs
):
    train_df = documents(
        [(1, generate_text(200, 21)), (2, "BUY!! " * 99), (3, None), (4, "zz " * 99)]
    )
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 0),
        (3, 1, 0),
        (4, 0, 0),
        (4, 1, 0),
        (None, None, None),
    ]
    model = fit_quality(with_text_statistics(train_df), frame(labels, LABELS_SCHEMA))
    unseen_df = documents([(1, generate_text(220, 22)), (2, "WIN!! " * 90)])
    assert_rows(score_documents(unseen_df, model), [(1, 1.0), (2, 0.0)])
    scored_rows = collect_sorted_tuples(score_documents(odd_docs, model))
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(4, 1, 0)], 2 / 3)])
def test_falls_back_to_smoothed_prior_when_class_is_missing(
    frame, odd_docs, labels, share
):
    model = fit_quality(with_text_statistics(odd_docs), frame(labels, LABELS_SCHEMA))
    expected = [
        (doc_id, share if (text or "").strip() else 0.0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(score_documents(odd_docs, model), expected)


def test_empty_input_returns_no_rows(frame, documents):
    model = fit_quality(
        with_text_statistics(documents([])), frame([(1, 1, 1)], LABELS_SCHEMA)
    )
    assert score_documents(documents([]), model).collect() == []
