"""Test that sketches stay within error bounds and models beat their baselines on held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from homereach.analysis.demand import approx_distinct_zips
from homereach.analysis.quick_tiers import approx_tier_cutoffs, approx_zip_tiers
from homereach.functions.sql import tier_from_percentile
from homereach.history.series import MonthlySeries
from homereach.history.spread import approx_value_quantiles
from homereach.history.sql import MONTHLY_TIERS, VALUE_HISTORY, ZIP_STATES
from homereach.learning.forecast import backtest_errors, forecast
from homereach.learning.segments import FEATURES, segment, zip_segments
from homereach.learning.tiers import predict_missing_tiers, predict_tiers, tier_accuracy
from homereach.learning.values import (
    estimate_errors,
    estimate_home_values,
    estimate_values,
)
from homereach.model.sql import ZIP_SCORES
from homereach.sources.inputs import read_input
from homereach.sources.sql import REQUESTS
from tests.building import create_df, collect_sorted
from tests.comparing import run_sql


def assert_sql_checks_pass(data_dir, query, actual_df):
    check_results = run_sql(data_dir, query, ours=actual_df).column(0).to_pylist()
    assert set(check_results) == {True}


def build_quantile_check_sql(value_col, estimate_col, quantile, tolerance):
    return f"""count(*) FILTER ({value_col} < {estimate_col}) <= ({quantile} + {tolerance}) * count(*) + 1
        AND count(*) FILTER ({value_col} <= {estimate_col}) >= ({quantile} - {tolerance}) * count(*) - 1"""


def test_approx_distinct_zips_are_within_three_percent(spark, medium_data):
    query = f"""
    WITH seen AS (SELECT requested_at::DATE AS day, zip FROM ({REQUESTS}) WHERE zip IS NOT NULL),
    exact AS (
        SELECT days.day, count(DISTINCT zip) FILTER (seen.day = days.day) AS own,
               count(DISTINCT zip) AS recent
        FROM (SELECT DISTINCT day FROM seen) AS days
        JOIN seen ON seen.day BETWEEN days.day - 29 AND days.day GROUP BY days.day
    )
    SELECT abs(day_zips - own) <= own * 0.03 AND abs(trailing_zips - recent) <= recent * 0.03
    FROM ours FULL JOIN exact USING (day)
    """
    assert_sql_checks_pass(medium_data, query, approx_distinct_zips(spark, medium_data))


def test_approx_value_quantiles_are_within_rank_tolerance(spark, medium_data):
    rank_checks = (
        build_quantile_check_sql("home_value", f"p{pct}", pct / 100, 0.002)
        for pct in (10, 50, 90)
    )
    query = f"""
    SELECT count(home_value) = any_value(zips) AND {" AND ".join(rank_checks)}
    FROM (FROM ({VALUE_HISTORY}) JOIN ({ZIP_STATES}) USING (zip)) AS exact
    FULL JOIN ours
      ON ours.state IS NOT DISTINCT FROM exact.state AND ours.month_end = exact.month_end
    GROUP BY exact.state, exact.month_end
    """
    assert_sql_checks_pass(
        medium_data, query, approx_value_quantiles(spark, medium_data)
    )


def test_approx_tier_cutoffs_are_within_rank_tolerance(spark, medium_data):
    query = f"""
    SELECT count(zip) = any_value(zips)
       AND {build_quantile_check_sql("affordability_index", "cutoff", "percent / 100", 0.0005)}
    FROM ({MONTHLY_TIERS}) FULL JOIN ours USING (month_end) GROUP BY month_end, percent
    """
    assert_sql_checks_pass(medium_data, query, approx_tier_cutoffs(spark, medium_data))


def test_approx_tiers_differ_from_exact_only_near_boundaries(spark, medium_data):
    query = f"""
    SELECT ours.affordability_index = exact.affordability_index
       AND ours.affordability_tier
           BETWEEN {tier_from_percentile("percentile - 2e-3")} AND {tier_from_percentile("percentile + 2e-3")}
    FROM ({ZIP_SCORES}) AS exact FULL JOIN ours USING (zip)
    """
    assert_sql_checks_pass(medium_data, query, approx_zip_tiers(spark, medium_data))


def test_segments_form_compact_clusters(spark, medium_data):
    segments_pdf = zip_segments(spark, medium_data).toPandas()
    points = segments_pdf[list(FEATURES)].to_numpy()
    labels = segments_pdf.segment.to_numpy()
    assert points.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert points.std(axis=0) == pytest.approx(1, abs=1e-9)
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_identical_zips_form_one_segment(spark):
    schema = "zip string, " + ", ".join(
        f"{source_col} double" for source_col in FEATURES.values()
    )
    zips = [(code, 0.1, 0.7, 0.3) for code in "abc"] + [("no value", 0, 1, 1)]
    assert collect_sorted(segment(create_df(spark, schema, zips))) == [
        (code, 0, 0, 0, 0) for code in "abc"
    ]


def test_value_estimates_beat_training_mean_baseline(spark, medium_data):
    estimates_df = estimate_home_values(spark, medium_data)
    assert all(0 < row.estimated_value < math.inf for row in estimates_df.collect())
    model_error, baseline_error = estimate_errors(estimates_df)
    assert model_error < 0.65 * baseline_error


def test_value_model_fits_on_training_zips_only(spark):
    schema = (
        "zip string, role string, actual_value double, log_income double, log_rent double, "
        "log_size_rank double, size_unknown double, state_name string, metro string, fips string"
    )
    holdout_rows = [
        ("5", "test", 9e9, 11, 7, 0, 1),
        ("6", "missing", None, 700, -700, 3, 0),
    ]
    untrained_df = estimate_values(create_df(spark, schema, holdout_rows))
    assert collect_sorted(untrained_df, "estimated_value") == [(None,), (None,)]
    trained_df = estimate_values(
        create_df(spark, schema, [("1", "train", 100, 11, 7, 0, 1), *holdout_rows])
    )
    assert [row.estimated_value for row in trained_df.collect()] == pytest.approx(
        [100] * 3
    )


def test_predicted_tiers_beat_majority_class_baseline(spark, medium_data):
    predictions_df = predict_missing_tiers(spark, medium_data)
    assert {row.predicted_tier for row in predictions_df.collect()} == {1, 2, 3, 4, 5}
    model_accuracy, baseline_accuracy = tier_accuracy(predictions_df)
    assert model_accuracy > baseline_accuracy + 0.4


def test_tier_model_fits_on_training_zips_only_and_handles_unseen_locations(spark):
    homes_df = create_df(
        spark,
        "zip string, median_home_value double, state string, metro string, county string",
        [
            ("1", 10, "a", "m", "c"),
            ("5", 10, "a", "m", "c"),
            ("6", 99, None, "new"),
            ("7", 0),
        ],
    )
    scores_df = create_df(
        spark, "zip string, affordability_tier int", [("1", 2), ("5", 5)]
    )
    assert collect_sorted(predict_tiers(homes_df, scores_df)) == [
        ("1", "train", 2, 2),
        ("5", "test", 5, 2),
        ("6", "unscored", None, 2),
    ]
    untrained_df = predict_tiers(homes_df, scores_df.where("zip = '5'"))
    assert collect_sorted(untrained_df, "predicted_tier") == [(None,)] * 3


def test_forecasts_beat_naive_baseline(spark, medium_data):
    forecasts_df = forecast(MonthlySeries.current(spark, medium_data))
    assert all(0 < row.forecast_value < math.inf for row in forecasts_df.collect())
    model_error, baseline_error = backtest_errors(forecasts_df)
    assert model_error < 0.7 * baseline_error


def test_backtest_has_no_leakage_from_holdout_months(spark, small_data):
    raw_df = read_input(spark, small_data, "home_values")
    altered_holdout_df = raw_df.withColumns(
        {name: F.lit("1") for name in raw_df.columns[-3:]}
    )
    backtests = []
    for source_df in (raw_df, altered_holdout_df):
        rows = (
            forecast(MonthlySeries.from_wide(source_df))
            .where("run = 'backtest'")
            .collect()
        )
        backtests.append({(row.zip, row.horizon): row.forecast_value for row in rows})
    assert backtests[0] == pytest.approx(backtests[1], rel=1e-9)


def test_forecast_training_includes_first_month(spark):
    month_fields = [
        f"m_{year}_{month:02}_28 double"
        for year in (2020, 2021)
        for month in range(1, 13)
    ]
    schema = f"regionname string, state string, {', '.join(month_fields)}"
    wide_df = create_df(
        spark, schema, [("old", "a", 100, 101), ("new", "a", *[None] * 23, 200)]
    )
    (row,) = forecast(MonthlySeries.from_wide(wide_df)).where("horizon = 1").collect()
    assert row.forecast_value == pytest.approx(202)


def test_single_month_history_gives_flat_forecast(spark):
    wide_df = create_df(
        spark, "regionname string, state string, m_2024_01_31 string", [("1", "a", "5")]
    )
    forecasts_df = forecast(MonthlySeries.from_wide(wide_df))
    assert [
        (row.run, str(row.month_end), row.forecast_value)
        for row in forecasts_df.collect()
    ] == [
        ("live", "2024-02-29", 5),
        ("live", "2024-03-31", 5),
        ("live", "2024-04-30", 5),
    ]
