"""All credentials in this file are fake test data."""

import base64
import hashlib
import random
import re

import pytest

from homereach.llm.queries import secret_spans
from homereach.llm.secret_scan import (
    find_secrets,
    fit_markov_models,
    generate_labelled_tokens,
    redact_secrets,
)
from tests.building import create_df
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    has_native_plan,
    make_edge_case_rows,
    generate_text,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
HIGH_ENTROPY_KEY = "x9Qf3LzT0aVb7KpW2mYc8RdN"


def find_pattern_spans(text):
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def models(spark):
    corpus_df = create_documents_df(
        spark, [(i, generate_text(i, 200)) for i in range(20)] + make_edge_case_rows()
    )
    return fit_markov_models(generate_labelled_tokens(corpus_df))


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(0)
    parts = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "😀",
        "\n",
        "\ufeff",
    ]
    parts += [
        "AKIA",
        "ABCDEF123456",
        "0123456789abcdef",
        "abc",
        "token=",
        f" {HIGH_ENTROPY_KEY} ",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]


def test_pattern_spans_match_python_regex(spark, models, jumbles):
    results_by_id = collect_by_id(
        find_secrets(create_documents_df(spark, list(enumerate(jumbles))), models)
    )
    for i, text in enumerate(jumbles):
        assert [
            tuple(s) for s in results_by_id[i].spans if s.kind != "random"
        ] == find_pattern_spans(text)
    kinds = {span.kind for row in results_by_id.values() for span in row.spans}
    assert kinds == {"assign", "access", "hex", "random"}


def test_redaction_masks_exactly_the_detected_spans(spark, models, jumbles):
    docs_df = create_documents_df(spark, list(enumerate(jumbles)))
    results_by_id, redacted_by_id = collect_by_id(
        find_secrets(docs_df, models)
    ), collect_by_id(redact_secrets(docs_df, models, "#"))
    for i, text in enumerate(jumbles):
        secret_offsets = {
            offset
            for span in results_by_id[i].spans
            for offset in range(span.start, span.end)
        }
        masked = "".join(
            "#" if offset in secret_offsets else c for offset, c in enumerate(text)
        )
        assert redacted_by_id[i].text == re.sub("#+", "#", masked)


def test_models_distinguish_unseen_keys_from_identifiers(spark, models):
    rng = random.Random(1)
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(100)]
    keys += [rng.randbytes(12).hex() for _ in range(100)]
    non_secrets = [
        "getUserAccountBalance",
        "MAXIMUM_RETRY_COUNT",
        "internationalization",
        "my-holiday-photos-2019",
        "src/main/resources/config",
        "AbstractSingletonProxyFactory",
        "4041894974608795",
        "--------------------",
    ]
    results_by_id = collect_by_id(
        find_secrets(
            create_documents_df(spark, list(enumerate(non_secrets + keys))), models
        )
    )
    assert [
        token for i, token in enumerate(non_secrets) if results_by_id[i].spans
    ] == []
    assert sum(bool(row.spans) for row in results_by_id.values()) >= 0.95 * len(keys)


def test_training_labels_determine_random_token_detection(spark):
    samples = [("ab" * 500, True), ("a" * 500 + "b" * 500, False)]
    samples += [(None, True), ("é", None), ("", True)]
    fitted_models = fit_markov_models(
        create_df(spark, "token string, is_random boolean", samples)
    )
    results_by_id = collect_by_id(
        find_secrets(
            create_documents_df(spark, [(0, "ab" * 10), (1, "a" * 20)]), fitted_models
        )
    )
    assert [tuple(span) for span in results_by_id[0].spans] == [
        ("random", 0, 20)
    ] and not results_by_id[1].spans


def test_edge_case_rows_have_no_spans_and_are_unchanged(spark, models):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    assert [row.spans for row in find_secrets(docs_df, models).collect()] == [
        []
    ] * docs_df.count()
    assert redact_secrets(docs_df, models).collect() == docs_df.collect()


def test_redacts_all_secrets_in_long_text(spark, models):
    docs_df = create_documents_df(spark, [(0, "é token=abcdefgh " * 30_000)])
    assert redact_secrets(docs_df, models).first().text == "é [SECRET] " * 30_000


def test_empty_training_data_detects_only_pattern_matches(spark):
    empty_df = create_documents_df(spark, [])
    fitted_models = fit_markov_models(generate_labelled_tokens(empty_df))
    assert find_secrets(empty_df, fitted_models).isEmpty()
    (row,) = find_secrets(
        create_documents_df(spark, [(0, f"{HIGH_ENTROPY_KEY} token=12345678")]),
        fitted_models,
    ).collect()
    assert [span.kind for span in row.spans] == ["assign"]


def test_secret_spans_reports_pattern_matches_with_native_plan(spark, medium_data):
    result_df = secret_spans(spark, medium_data)
    assert has_native_plan(result_df)
    results_by_id = collect_by_id(result_df)
    for doc in spark.read.parquet(f"{medium_data}/documents.parquet").collect():
        row, spans = results_by_id[doc.doc_id], find_pattern_spans(doc.text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind, *_ in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert sum("random" in row.spans for row in results_by_id.values()) <= 5
