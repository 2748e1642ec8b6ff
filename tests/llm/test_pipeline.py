import pytest

import corpus_pipeline
from homereach.workspace import materialize
from tests.llm.corpus import (
    create_documents_df,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
)

STAGES = dict(corpus_pipeline.STAGES)


def generate_pipeline_text(doc_id):
    """Generate a document whose category depends on ``doc_id % 8``.

    0 is low quality, 1 is toxic, 2 contains a secret and 3 is a near-duplicate of the next
    document. The rest are clean.
    """
    # The insult and the password are fake test data.
    special_cases = {
        0: generate_text(doc_id, 80).replace(" ", "%% "),
        1: f"{generate_text(doc_id, 80)} you blarg",
        2: f"{generate_text(doc_id, 80)} password=hunter2hunter2",
        3: f"{generate_text(doc_id + 1, 80)} again",
    }
    return special_cases.get(doc_id % 8, generate_text(doc_id, 80))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    doc_ids = range(800, 1200)
    quality_df = create_labels_df(
        spark, "quality", [(i, int(i % 8 != 0)) for i in doc_ids]
    )
    toxic_df = create_labels_df(spark, "toxic", [(i, int(i % 8 == 1)) for i in doc_ids])
    quality_df.join(toxic_df, "doc_id").write.parquet(f"{corpus_dir}/labels.parquet")
    rows = [
        (i, generate_pipeline_text(i), "en") for i in [*doc_ids, 807]
    ] + make_edge_case_rows()
    create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, data_dir):
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = {8, *range(800, 1200)}
    dropped_by_stage = {
        "quality_rules": 0,
        "toxicity": 1,
        "near_duplicates": 4,
        "secret_scan": None,
    }
    for name, dropped_category in dropped_by_stage.items():
        docs_df = materialize(STAGES[name](spark, docs_df, data_dir))
        expected_ids = {i for i in expected_ids if i == 8 or i % 8 != dropped_category}
        assert {row.doc_id for row in docs_df.collect()} == expected_ids, name
        assert docs_df.dtypes == input_df.dtypes

    for row in docs_df.filter("doc_id > 8").collect():
        assert row.text == generate_pipeline_text(row.doc_id).replace(
            "password=hunter2hunter2", "[SECRET]"
        )
        assert row.n_chars == len(row.text)
    packed_df = STAGES["packing"](spark, docs_df, data_dir).filter("piece = 0")
    assert sorted(row.doc_id for row in packed_df.collect()) == sorted(expected_ids)


@pytest.mark.parametrize(
    "name, rows", [("toxicity", 11), ("secret_scan", 11), ("quality_rules", 1)]
)
def test_stage_handles_unlabelled_edge_case_rows(spark, data_dir, name, rows):
    assert (
        len(
            STAGES[name](
                spark, create_documents_df(spark, make_edge_case_rows()), data_dir
            ).collect()
        )
        == rows
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path, data_dir):
    for table in ("documents", "labels"):
        empty_df = spark.read.parquet(f"{data_dir}/{table}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
