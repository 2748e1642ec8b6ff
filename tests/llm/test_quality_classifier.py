import numpy as np
import pytest

from homereach.llm.descent import sigmoid
from homereach.llm.quality_classifier import (
    estimate_prior,
    fit_quality,
    risk_gradient,
    score_quality,
)
from homereach.llm.queries import quality_scores
from homereach.llm.sampling import SampleBound, sample_texts
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
)


def generate_web_text(i):
    low_quality_texts = [
        generate_text(i, 80).replace(" ", "## "),
        f"{generate_text(i, 4)} " * 20,
        generate_text(i, 80).upper(),
    ]
    return low_quality_texts[i % 10] if i % 10 < 3 else generate_text(i, 80)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark, [(i, generate_web_text(i)) for i in range(1000)]
    )
    positive_labels = [(i, 1) for i in range(400) if i % 10 >= 3] + [(None, 1), (3, 1)]
    return fit_quality(docs_df, create_labels_df(spark, "quality", positive_labels))


def test_detects_low_quality_text_without_negative_labels(spark, model):
    unseen_df = create_documents_df(
        spark, [(i, generate_web_text(i)) for i in range(2000, 2300)]
    )
    scored_by_id = collect_by_id(score_quality(unseen_df, model))
    assert (
        np.mean(
            [(row.score >= 0.7) == (i % 10 >= 3) for i, row in scored_by_id.items()]
        )
        > 0.97
    )
    assert model.prior == pytest.approx(0.7, abs=0.06)


def test_prior_and_risk_include_unsampled_texts(spark):
    bound = SampleBound(texts=300, megabytes=1)
    rows = [(i, generate_web_text(i)) for i in range(2000)]
    sampled_texts = {
        row.text
        for row in sample_texts(create_documents_df(spark, rows), bound).collect()
    }
    # The sample stays 70% positive, while the full corpus has a much lower positive rate.
    rows = [(i, text) for i, text in rows if text in sampled_texts or i % 10 < 5]
    positive_labels = [(i, 1) for i, _ in rows if i % 10 >= 3]
    docs_df = create_documents_df(spark, rows)
    positive_rate = len(positive_labels) / len(rows)
    model = fit_quality(
        docs_df, create_labels_df(spark, "quality", positive_labels), bound
    )
    assert positive_rate < 0.5 and model.prior == pytest.approx(positive_rate, abs=0.06)
    scored_by_id = collect_by_id(score_quality(docs_df, model))
    assert (
        np.mean(
            [(row.score >= 0.7) == (i % 10 >= 3) for i, row in scored_by_id.items()]
        )
        > 0.97
    )


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_estimates_class_prior(prior):
    rng = np.random.default_rng(0)
    positive = np.column_stack([rng.normal(size=(4000, 2)), np.ones(4000)])
    unlabelled = np.column_stack([rng.normal(size=(8000, 2)), np.ones(8000)])
    unlabelled[rng.random(8000) > prior, 0] += 5
    assert estimate_prior(positive, unlabelled) == pytest.approx(prior, abs=0.04)


@pytest.mark.parametrize("prior, is_negative", [(0.1, False), (0.99, True)])
def test_risk_gradient_matches_finite_differences_with_non_negative_correction(
    prior, is_negative
):
    rng = np.random.default_rng(0)
    positive = rng.normal(1, 1, (50, 2))
    unlabelled = rng.normal(0, 1, (90, 2))

    def objective(weights):
        mean_positive_score = sigmoid(positive @ weights).mean()
        negative_risk = (
            sigmoid(unlabelled @ weights).mean() - prior * mean_positive_score
        )
        assert (negative_risk < 0) == is_negative
        return (
            -negative_risk
            if negative_risk < 0
            else prior * (1 - mean_positive_score) + negative_risk
        )

    base_weights = np.array([0.5, 0.2])
    numerical_grad = [
        (objective(base_weights + step) - objective(base_weights - step)) / 2e-6
        for step in np.eye(2) * 1e-6
    ]
    assert risk_gradient(base_weights, positive, unlabelled, prior) == pytest.approx(
        numerical_grad, rel=1e-5
    )


def test_scores_edge_case_rows(spark, model):
    scores = [
        row.score
        for row in score_quality(
            create_documents_df(spark, make_edge_case_rows()), model
        ).collect()
    ]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] and scores[6] == scores[7]


def test_empty_training_data_gives_neutral_scores(spark):
    model = fit_quality(
        empty_df := create_documents_df(spark, []),
        create_labels_df(spark, "quality", []),
    )
    assert score_quality(empty_df, model).isEmpty()
    assert (
        score_quality(create_documents_df(spark, [(0, "text")]), model).first().score
        == 0.5
    )


def test_held_out_accuracy(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    rows = (
        quality_scores(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95
