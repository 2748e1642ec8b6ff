"""Check every job that can be expressed in SQL against its reference query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from homereach.analysis import (
    alternatives,
    attribution,
    demand,
    markets,
    places,
    scenarios,
    years,
)
from homereach.analysis import sql as analysis_sql
from homereach.history import price_index, series, spread, tiers, trends
from homereach.history import sql as history_sql
from homereach.model import scoring
from homereach.model import sql as model_sql
from homereach.plans import ingest, publish, refresh
from homereach.plans import sql as plans_sql
from homereach.quality import (
    coverage,
    integrity,
    matching,
    outliers,
    parsing,
    previews,
    reconciliation,
)
from homereach.quality import sql as quality_sql
from homereach.serving import lookups, texts, top_lists
from homereach.serving import sql as serving_sql
from homereach.sources import cleaning, deliveries
from homereach.sources import sql as sources_sql
from homereach.streaming import sql as streaming_sql
from homereach.streaming.deliveries import stream_file_ingest
from homereach.streaming.outdated import stream_outdated_answers
from homereach.streaming.requests import stream_daily_demand, stream_zip_lookups
from homereach.streaming.values import stream_latest_values, stream_tier_alerts
from homereach.updates import rents, values
from homereach.updates import sql as updates_sql
from tests.building import get_physical_plan
from tests.comparing import assert_matches_sql

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoopJoin|Python|Pandas|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)

CASES_WITH_KEY_VALIDATION = {
    refresh.full_refresh: plans_sql.VIEW_ROWS,
    refresh.load_source_tables: plans_sql.SOURCE_TABLE_ROWS,
    refresh.refresh_restart: plans_sql.STORED_ZIPS,
}

CASES_WITHOUT_KEY_VALIDATION = {
    cleaning.clean_rents: sources_sql.CLEAN_RENTS,
    cleaning.clean_income: sources_sql.CLEAN_INCOME,
    cleaning.clean_home_values: sources_sql.CLEAN_HOME_VALUES,
    deliveries.check_file_headers: sources_sql.FILE_HEADERS,
    ingest.parse_home_value_files: sources_sql.HOME_VALUE_RECORDS,
    ingest.parse_rent_files: sources_sql.RENT_RECORDS,
    ingest.decode_income_responses: sources_sql.INCOME_RESPONSE_ROWS,
    ingest.income_snapshots: sources_sql.INCOME_BY_YEAR,
    ingest.refresh_from_files: plans_sql.DELIVERED_METRICS,
    scoring.score_zip_areas: model_sql.AREA_SCORES,
    scoring.zip_scores: model_sql.ZIP_SCORES,
    refresh.load_metrics: plans_sql.LABELLED_METRICS,
    refresh.publish_serving_view: plans_sql.VIEW_ROWS,
    refresh.reset_store: plans_sql.COLUMNS_AFTER_RESET,
    publish.zip_lookup: plans_sql.ONE_ZIP,
    publish.top_zips_export: plans_sql.TOP_OF_ONE_STATE,
    publish.json_records_export: plans_sql.JSON_RECORDS,
    publish.csv_snapshot_restore: plans_sql.RESTORED_ROWS,
    publish.load_audit: plans_sql.STORE_AUDIT,
    lookups.zip_lookup_batch: serving_sql.ZIP_ANSWERS,
    lookups.missed_lookups: serving_sql.MISSED_LOOKUPS,
    lookups.lookup_value_as_of: serving_sql.VALUES_AS_OF,
    top_lists.top_requests_batch: serving_sql.TOP_LIST_ANSWERS,
    top_lists.top_zips_per_state: serving_sql.TOP_OF_EVERY_STATE,
    top_lists.top_areas_national: serving_sql.TOP_AREAS,
    top_lists.national_area_ranking: serving_sql.AREA_RANKING,
    texts.zip_report_text: serving_sql.REPORT_TEXTS,
    texts.top_list_text: serving_sql.TOP_LIST_LINES,
    previews.preview_cleaned_sources: quality_sql.CLEANED_PREVIEWS,
    reconciliation.reconcile_deliveries: quality_sql.DELIVERY_RECONCILIATION,
    attribution.explain_index_changes: analysis_sql.INDEX_FACTORS,
    matching.fips_match_stats: quality_sql.MATCH_TOTALS,
    matching.unmatched_counties: quality_sql.UNMATCHED_COUNTIES,
    matching.county_name_suggestions: quality_sql.COUNTY_SUGGESTIONS,
    integrity.orphan_keys: quality_sql.ORPHANS,
    coverage.scoring_audit: quality_sql.SCORING_STAGES,
    coverage.unscored_zip_reasons: quality_sql.UNSCORED_ZIPS,
    parsing.number_parse_profile: quality_sql.AMOUNT_PROFILE,
    outliers.home_value_outliers: quality_sql.VALUE_OUTLIERS,
    places.geography_rollup: analysis_sql.GEOGRAPHY_ROLLUP,
    places.metro_ranking: analysis_sql.METRO_RANKING,
    places.state_relative_tiers: analysis_sql.STATE_TIERS,
    alternatives.better_zips_in_metro: analysis_sql.BETTER_ZIPS,
    scenarios.weight_sensitivity: analysis_sql.WEIGHT_VARIANTS,
    scenarios.bedroom_tiers: analysis_sql.BEDROOM_VARIANTS,
    scenarios.rent_area_spread: analysis_sql.AREA_SPREAD,
    years.county_rent_burden: analysis_sql.RENT_BURDEN,
    years.yearly_affordability: analysis_sql.YEARLY_SCORES,
    years.release_diff: analysis_sql.RELEASE_CHANGES,
    markets.market_regions: analysis_sql.MARKET_REGIONS,
    demand.frequent_zips: analysis_sql.FREQUENT_ZIPS,
    series.home_value_history: history_sql.VALUE_HISTORY,
    trends.home_value_growth: history_sql.GROWTH,
    trends.fill_value_gaps: history_sql.FILLED_GAPS,
    trends.fall_from_peak: history_sql.DRAWDOWNS,
    spread.county_monthly_medians: history_sql.COUNTY_QUARTILES,
    tiers.monthly_tier_backfill: history_sql.MONTHLY_TIERS,
    tiers.tier_transitions: history_sql.TIER_TRANSITIONS,
    price_index.state_price_index: history_sql.PRICE_INDEX,
    rents.upsert_rents: updates_sql.MERGED_RENTS,
    rents.rent_versions: updates_sql.RENT_VERSIONS,
    values.upsert_value_history: updates_sql.MERGED_HISTORY,
    values.incremental_rescore: updates_sql.RESCORED,
    stream_latest_values: streaming_sql.LATEST_VALUES,
    stream_zip_lookups: streaming_sql.TIMED_ANSWERS,
    stream_daily_demand: streaming_sql.DAILY_DEMAND,
    stream_file_ingest: streaming_sql.YEARLY_RENTS,
    stream_tier_alerts: streaming_sql.TIER_ALERTS,
    stream_outdated_answers: streaming_sql.STALE_RESPONSES,
}


@pytest.fixture(scope="module", autouse=True)
def every_write_scales():
    """Assert that each Parquet write has a scalable plan, as intermediate writes do most of the work."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        yield


@pytest.fixture(scope="module")
def started_jobs(request, spark, rough_data):
    """Run the selected jobs concurrently; a single job leaves most cores idle on small input."""
    tests = (
        test for test in request.session.items if "started_jobs" in test.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=4)
    jobs = (test.callspec.params["job"] for test in tests)
    yield {job: pool.submit(job, spark, rough_data) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES_WITH_KEY_VALIDATION)
def test_job_matches_sql_with_valid_keys(spark, small_data, job):
    assert_matches_sql(
        job(spark, small_data), small_data, CASES_WITH_KEY_VALIDATION[job]
    )


@pytest.mark.parametrize("job", CASES_WITH_KEY_VALIDATION)
def test_job_rejects_duplicate_keys(spark, rough_data, job):
    with pytest.raises(integrity.KeyConflictError, match="zip_info"):
        job(spark, rough_data)


@pytest.mark.parametrize("job", CASES_WITHOUT_KEY_VALIDATION)
def test_job_matches_sql_on_dirty_data(rough_data, started_jobs, job):
    result_df = started_jobs[job].result()
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(result_df))
    assert_matches_sql(result_df, rough_data, CASES_WITHOUT_KEY_VALIDATION[job])
