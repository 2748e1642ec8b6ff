import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from homereach.llm.quality_rules import (
    binomial_tail,
    certify_cutoffs,
    fit_cutoffs,
    apply_cutoffs,
    drop_rejected,
    compute_text_stats,
)
from homereach.llm.queries import quality_verdicts
from homereach.llm.sql import TEXT_COUNTS
from tests.building import create_df
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    has_native_plan,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def create_severities_df(spark, rows):
    return create_df(spark, "stratum string, severity double", rows)


def test_text_stats_match_expected_counts(spark):
    expected = {
        None: [0, 0, 0, 0, 0],
        "a a a": [3, 3, 0, 0, 0],
        "a a a a": [4, 4, 0, 0, 4],
        "a b c x a b c a": [8, 8, 0, 0, 6],
        "😀\u00a0<#>\x0bz": [2, 6, 3, 0, 0],
        "x\n \nx\n \nx\r\nX\nx": [5, 5, 0, 2, 0],
    }
    stats_by_id = collect_by_id(
        compute_text_stats(create_documents_df(spark, list(enumerate(expected))))
    )
    assert [[stats_by_id[i][c] for c in COUNT_COLUMNS] for i in range(6)] == list(
        expected.values()
    )


def test_text_stats_match_sql_for_edge_cases_and_long_texts(spark, tmp_path):
    docs_df = create_documents_df(
        spark,
        list(
            enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000), "go on " * 50_000])
        ),
    )
    docs_df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    stats_df = compute_text_stats(docs_df).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_matches_sql(stats_df, str(tmp_path), TEXT_COUNTS)


def test_binomial_tail_matches_exact_cdf(spark):
    cases = [(0, 0), (0, 59), (1, 93), (7, 300), (20, 20), (900, 20_000)]
    cases_df = create_df(spark, "k long, n long", cases)
    actual = [
        row[0]
        for row in cases_df.select(
            binomial_tail(F.col("k"), F.col("n"), 0.05)
        ).collect()
    ]
    expected = [
        sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
        for k, n in cases
    ]
    assert actual == pytest.approx(expected, rel=1e-9)


def test_selects_smallest_certified_slack_per_stratum(spark):
    rows = [("easy", 1.0)] * 200 + [("hard", 0.5)] * 180 + [("hard", 1.8)] * 20
    rows += [(None, 99.0)] * 200 + [("few", 0.1)] * 50 + [("fewer", 0.1)] * 45
    cutoffs = certify_cutoffs(create_severities_df(spark, rows), 0.05, 0.05).collect()
    assert {row.stratum: (row.slack, row.pooled) for row in cutoffs} == {
        "easy": (1.0, False),
        "hard": (2.0, False),
        None: (None, False),
        "few": (1.0, True),
        "fewer": (1.0, True),
    }


def test_applies_multiple_testing_correction_across_strata(spark):
    def get_slacks(num_strata):
        rows = [
            (str(s), 1.05 if i < 7 else 0.0)
            for s in range(num_strata)
            for i in range(300)
        ]
        return {
            row.slack
            for row in certify_cutoffs(
                create_severities_df(spark, rows), 0.05, 0.05
            ).collect()
        }

    assert get_slacks(1) == {1.0} and get_slacks(10) == {1.1}


def test_true_risk_is_within_bound_for_every_stratum(spark):
    rng = np.random.default_rng(0)
    scales = np.linspace(0.2, 1.5, 60)
    rows = [
        (str(i), x)
        for i, scale in enumerate(scales)
        for x in rng.exponential(scale, 400)
    ]
    cutoffs = certify_cutoffs(create_severities_df(spark, rows), 0.05, 0.05).collect()
    assert len(cutoffs) == 60
    assert (
        max(math.exp(-row.slack / scales[int(row.stratum)]) for row in cutoffs) <= 0.05
    )


def test_drops_low_quality_rows_in_certified_strata_and_preserves_valid_rows(spark):
    def make_text(i):
        return (
            generate_text(i, 60).replace(" ", "$$ ")
            if i % 5 == 0
            else generate_text(i, 60)
        )

    labelled = [(i, make_text(i), None) for i in range(100, 400)]
    unlabelled = [
        (500, make_text(500), "xx"),
        (None, make_text(501), None),
        (None, make_text(505), None),
    ]
    docs_df = create_documents_df(
        spark, [*labelled, labelled[1], *unlabelled, *make_edge_case_rows()]
    )
    labels_df = create_labels_df(
        spark, "quality", [(i, int(i % 5 > 0)) for i in range(100, 400)] + [(500, None)]
    )
    verdicts_df = apply_cutoffs(
        stats_df := compute_text_stats(docs_df), fit_cutoffs(stats_df, labels_df)
    )
    assert collect_by_id(verdicts_df)[100].failed_rule == "symbols"

    filtered_df = drop_rejected(docs_df, verdicts_df)
    expected = [row for row in labelled if row[0] % 5] + [labelled[1], *unlabelled[:2]]
    expected.append((*make_edge_case_rows()[8], None))
    assert filtered_df.columns == docs_df.columns
    assert sorted((row[:3] for row in filtered_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_tables(spark):
    stats_df = compute_text_stats(empty_df := create_documents_df(spark, []))
    cutoffs_df = fit_cutoffs(stats_df, create_labels_df(spark, "quality", []))
    assert drop_rejected(empty_df, apply_cutoffs(stats_df, cutoffs_df)).isEmpty()


def test_quality_verdicts_match_sql_and_labels(spark, medium_data):
    result_df = quality_verdicts(spark, medium_data)
    assert has_native_plan(result_df)
    assert_matches_sql(result_df.drop("kept", "failed_rule"), medium_data, TEXT_COUNTS)
    assert result_df.filter("base_failed AND kept").isEmpty()
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    passed_by_quality = (
        result_df.filter("NOT base_failed").join(labels_df, "doc_id").groupBy("quality")
    )
    retention_rates = dict(
        passed_by_quality.agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.4
