import numpy as np
import pytest

from homereach.llm.language import fit_languages, identify_languages
from homereach.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

LANGUAGES = list(SYLLABLES)
LATIN_TO_GREEK = str.maketrans("thingerawsdlyou", "τηινγεραωσδλυοψ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 5 + i % 50, LANGUAGES[i % 3]), LANGUAGES[i % 3])
        for i in range(900)
    ]
    greek_script_rows = [
        (i, generate_text(i, 30).translate(LATIN_TO_GREEK), "en")
        for i in range(900, 1000)
    ]
    invalid_rows = [
        (1000, None, "xx"),
        (1001, "42", "xx"),
        (1002, "какой-то текст", None),
    ]
    return fit_languages(
        create_documents_df(spark, rows + greek_script_rows + invalid_rows),
        sample_per_language=100,
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [(i, generate_text(i, 25, LANGUAGES[i % 3])) for i in range(3000, 3150)]
    predictions = collect_by_id(
        identify_languages(create_documents_df(spark, rows), model)
    )
    assert all(row.nearest == LANGUAGES[i % 3] for i, row in predictions.items())
    assert np.mean([row.rejected for row in predictions.values()]) < 0.05


def test_multi_script_language_has_centroids_for_each_script(spark, model):
    assert sorted(set(model.languages)) == sorted(LANGUAGES)
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)
    en_centroids = model.centroids[:, np.array(model.languages) == "en"]
    assert (en_centroids.T @ en_centroids).min() < 0.2
    docs_df = create_documents_df(
        spark, [(0, generate_text(5000, 30).translate(LATIN_TO_GREEK))]
    )
    assert identify_languages(docs_df, model).first().language == "en"


def test_unknown_language_is_rejected_by_distance(spark, model):
    docs_df = create_documents_df(
        spark, [(0, "это совсем другой язык " * 5), (1, "kuku bobo zizi mama " * 5)]
    )
    for row in identify_languages(docs_df, model).collect():
        assert row.rejected and row.language == "und" and row.nearest in LANGUAGES


def test_only_texts_without_letters_have_no_nearest_language(spark, model):
    predictions = identify_languages(
        create_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert [row.doc_id for row in predictions if row.nearest == "und"] == [0, 1, 2, 4]
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.similarity <= 1 for row in predictions
    )
    assert predictions[8].nearest == "en" and predictions[0].similarity == 0


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = create_documents_df(spark, [(0, "alike", "b"), (1, "alike", "a")])
    assert {
        row.nearest
        for row in identify_languages(docs_df, fit_languages(docs_df)).collect()
    } == {"a"}


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = fit_languages(empty_df := create_documents_df(spark, []))
    assert identify_languages(empty_df, model).isEmpty()
    assert (
        identify_languages(create_documents_df(spark, [(0, "text")]), model)
        .first()
        .language
        == "und"
    )


def test_held_out_accuracy(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    rows = (
        document_languages(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
