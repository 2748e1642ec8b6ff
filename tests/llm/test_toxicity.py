import random

import numpy as np
import pytest

from homereach.llm import convolution
from homereach.llm.convolution import TextCNN, NetworkConfig
from homereach.llm.queries import toxicity_scores
from homereach.llm.sampling import SampleBound, sample_texts
from homereach.llm.toxicity import (
    ToxicityModel,
    calibrate_thresholds,
    fit_toxicity,
    keep_non_toxic,
    score_toxicity,
)
from homereach.llm.words import Ragged
from tests.building import create_df
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
)

# Nonsense words used as placeholders for toxic terms.
TOXIC_WORDS = ["blarg", "zonk", "quux"]
SMALL_SHAPE = NetworkConfig(row_bits=10)


@pytest.fixture(scope="module")
def model(spark):
    injected_words = [
        f"{TOXIC_WORDS[i % 3]}," if i % 4 == 0 else "" for i in range(400)
    ]
    rows = [
        (i, f"{generate_text(i, 40)} {word} {generate_text(i + 999, 9)}")
        for i, word in enumerate(injected_words)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [(1, None), (None, 1), (0, 1)]
    return fit_toxicity(
        create_documents_df(spark, rows),
        create_labels_df(spark, "toxic", labels),
        steps=100,
    )


def test_detects_toxic_word_at_either_end_of_long_text(spark, model):
    long_text = generate_text(5000, 150_000)
    texts = [
        long_text,
        f"{long_text} “Zonk!”",
        f"BLARG {long_text}",
        generate_text(5001, 30),
    ]
    scored_by_id = collect_by_id(
        score_toxicity(create_documents_df(spark, list(enumerate(texts))), model)
    )
    assert [scored_by_id[i].flagged for i in range(4)] == [False, True, True, False]


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs_df = create_documents_df(spark, [*make_edge_case_rows(), (50, "you quux")])
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert len(scores) == docs_df.count() and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] < 0.5
    assert keep_non_toxic(docs_df, model).collect() == docs_df.collect()[:-1]


def test_empty_training_data_gives_zero_scores(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_toxicity(empty_df, create_labels_df(spark, "toxic", []))
    assert score_toxicity(empty_df, model).isEmpty()
    assert (
        score_toxicity(create_documents_df(spark, [(1, "zonk")]), model).first().score
        == 0
    )


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "en": (0.1, 0.3),
        "de": (0.7, 0.9),
        "fr": (0.1, 0.9),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, score, bool(i))
        for lang, pair in scores_by_lang.items()
        for i, score in enumerate(pair)
    ]
    rare_lang_rows = [("es", 0.1, False), ("es", 0.2, True)]
    scored_df = create_df(
        spark, "lang string, score double, toxic boolean", rows * 20 + rare_lang_rows
    )
    thresholds = calibrate_thresholds(scored_df)
    assert thresholds == {"en": 0.3, "de": 0.71, "fr": 0.5}

    docs_df = create_documents_df(
        spark, [(1, "a", "en"), (2, "a", "de"), (3, "a", None), (4, "a", "xx")]
    )
    assert list(
        collect_by_id(keep_non_toxic(docs_df, ToxicityModel(0.6, thresholds)))
    ) == [2]


def test_threshold_calibration_includes_unsampled_labelled_rows(spark):
    # "en" and "de" have exactly the required 20 rows per label; "es" is one toxic row short.
    langs = ["en"] * 40 + ["de"] * 40 + ["es"] * 39
    rows = [
        (i, f"{generate_text(i, 30)} {TOXIC_WORDS[0] * (i % 2)}", lang)
        for i, lang in enumerate(langs)
    ]
    labels_df = create_labels_df(spark, "toxic", [(i, i % 2) for i in range(len(rows))])
    bound = SampleBound(texts=30, megabytes=1)
    model = fit_toxicity(
        create_documents_df(spark, rows), labels_df, bound, bound, SMALL_SHAPE, steps=20
    )
    assert set(model.thresholds) == {"en", "de"}


def test_gradients_match_finite_differences():
    network = TextCNN(SMALL_SHAPE)
    # With zero bias, padding falls on the activation's non-differentiable point.
    network.filter_bias += 0.1
    texts = Ragged.of_rows(
        [np.arange(1, 9, dtype=np.uint32), np.array([7, 3], np.uint32)]
    )
    targets = np.array([1.0, 0.0])
    dense_grads, row_indices, sparse_grads = network.gradients(texts, targets)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, sparse_grads)

    params = [network.filters, network.filter_bias, network.weights, network.bias]
    for param, gradient in zip(
        [*params, network.embeddings], [*dense_grads, embedding_grads]
    ):
        losses = []
        max_grad_index = np.abs(gradient).argmax()
        for delta in (1e-4, -2e-4, 1e-4):
            param.flat[max_grad_index] += delta
            losses.append(-np.log(np.abs(1 - targets - network.predict(texts))).mean())
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(
            gradient.flat[max_grad_index], rel=0.02
        )


def test_scores_are_independent_of_batching_and_block_boundaries(monkeypatch):
    network = TextCNN(SMALL_SHAPE)
    rng = np.random.default_rng(0)
    texts = [
        rng.integers(1, 99, size).astype(np.uint32) for size in (0, 1, 40, 0, 9, 23)
    ]
    unbatched_scores = [network.predict(Ragged.of_rows([text]))[0] for text in texts]
    monkeypatch.setattr(convolution, "_BLOCK_WORDS", 7)
    assert network.predict(Ragged.of_rows(texts)) == pytest.approx(
        unbatched_scores, abs=1e-7
    )


def test_wide_filters_learn_toxic_bigram_of_non_toxic_words():
    rng = np.random.default_rng(0)
    labels = np.arange(600) % 2 == 0
    texts = [
        np.insert(
            rng.integers(3, 30, 10), rng.integers(10), [1, 2] if label else [2, 1]
        )
        for label in labels
    ]
    texts = [text.astype(np.uint32) for text in texts]
    network = TextCNN(SMALL_SHAPE)
    network.fit(texts[:500], labels[:500], 400)
    assert (
        (network.predict(Ragged.of_rows(texts[500:])) >= 0.5) == labels[500:]
    ).mean() > 0.95


def test_sampling_respects_count_and_size_limits_and_ignores_ids_and_duplicates(spark):
    texts = [f"{i:0100d}" for i in range(50)] + ["hot" * 33] * 200 + ["x" * 5000]

    def shuffle_and_sample(bound):
        random.shuffle(texts)
        return sorted(
            sample_texts(
                create_documents_df(spark, list(enumerate(texts))), bound
            ).collect()
        )

    sample = shuffle_and_sample(SampleBound(texts=20, megabytes=0.004))
    assert len(set(sample)) == len(sample) == 20 and sample == shuffle_and_sample(
        SampleBound(20, 0.004)
    )
    assert len(shuffle_and_sample(SampleBound(texts=20, megabytes=0.00055))) == 5


def test_held_out_accuracy(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    rows = (
        toxicity_scores(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    errors = sum(row.predicted != row.toxic for row in rows)
    assert errors < sum(row.toxic for row in rows) and errors / len(rows) < 0.07
