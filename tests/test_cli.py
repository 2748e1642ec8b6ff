"""Tests for the CLI commands that operate on a directory of input tables."""

import shutil

import pytest

from homereach import cli
from homereach.history.series import VALUE_HISTORY
from homereach.history.sql import MONTHLY_TIERS
from homereach.history.tiers import METRICS_HISTORY
from homereach.model.tables import METRICS
from homereach.plans.sql import DELIVERED_METRICS, JSON_RECORDS
from homereach.quality.sql import MATCH_TOTALS
from homereach.serving.exports import read_records
from homereach.store.catalog import Store
from homereach.streaming import sql as streaming_sql
from homereach.streaming.deliveries import YEARLY_RENTS, get_yearly_rents_table
from homereach.streaming.outdated import OUTDATED_ANSWERS
from homereach.streaming.requests import ANSWERED_REQUESTS, DAILY_DEMAND
from homereach.streaming.values import (
    LATEST_VALUES,
    TIER_ALERTS,
    get_latest_values_table,
)
from homereach.updates import sql as updates_sql
from tests.comparing import assert_matches_sql

STREAM_RESULTS = {
    "latest-values": (LATEST_VALUES, streaming_sql.LATEST_VALUES),
    "tier-alerts": (TIER_ALERTS, streaming_sql.TIER_ALERTS),
    "lookups": (ANSWERED_REQUESTS, streaming_sql.TIMED_ANSWERS),
    "demand": (DAILY_DEMAND, streaming_sql.DAILY_DEMAND),
    "outdated-answers": (OUTDATED_ANSWERS, streaming_sql.STALE_RESPONSES),
    "rent-files": (YEARLY_RENTS, streaming_sql.YEARLY_RENTS),
}


def run(*args):
    assert cli.main([str(arg) for arg in args]) == 0


def assert_columns_match_sql(df, columns, data_dir, query):
    projected_query = f"SELECT {', '.join(columns)} FROM ({query})"
    assert_matches_sql(df.select(*columns), data_dir, projected_query)


@pytest.fixture(scope="module")
def refreshed(spark, small_data, tmp_path_factory):
    root = tmp_path_factory.mktemp("store")
    run("refresh", "--store", root, "--data", small_data)
    return Store(spark, str(root))


@pytest.mark.parametrize("name", STREAM_RESULTS)
def test_stream_processes_all_files_in_landing_directory(
    refreshed, small_data, tmp_path, name
):
    for feed in ("home_value_updates", "zip_requests", "source_files"):
        (tmp_path / feed).mkdir()
        shutil.copy(f"{small_data}/{feed}.parquet", tmp_path / feed)
    run("stream", name, tmp_path, "--store", refreshed.root)
    table, query = STREAM_RESULTS[name]
    layered_tables = {
        LATEST_VALUES: get_latest_values_table(refreshed),
        YEARLY_RENTS: get_yearly_rents_table(refreshed),
    }
    output_table = layered_tables.get(table, refreshed.partitioned(table))
    assert_columns_match_sql(output_table.read(), table.key, small_data, query)


def test_audit_and_export(spark, refreshed, small_data, tmp_path, capsys):
    run("audit", "--store", refreshed.root, "--database", "audited_later")
    audit_output = capsys.readouterr().out
    assert (audit_output.count("true"), audit_output.count("false")) == (8, 0)
    run("export", tmp_path, "--store", refreshed.root)
    export_path = capsys.readouterr().out.strip()
    assert_matches_sql(read_records(spark, export_path), small_data, JSON_RECORDS)


def test_rescore_then_refresh_year_updates_metrics(store, small_data):
    path_args = ("--store", store.root, "--data", small_data)
    run("refresh", *path_args)
    run("rescore", "2022-12-31", *path_args)
    tier_columns = ["zip", "affordability_tier"]
    for metrics_df in (store.read(METRICS), store.read_snapshot(METRICS)):
        assert_columns_match_sql(
            metrics_df, tier_columns, small_data, updates_sql.RESCORED
        )
    run("refresh-year", 2023, *path_args)
    assert_matches_sql(store.read(METRICS), small_data, DELIVERED_METRICS)
    assert not store.read_quarantine("source_files").isEmpty()


def test_backfill_tiers_and_merge_history(store, small_data):
    path_args = ("--store", store.root, "--data", small_data)
    run("backfill-tiers", *path_args)
    run("load-history", *path_args)
    run("merge-history", 1, *path_args)
    assert_matches_sql(
        store.partitioned(METRICS_HISTORY).read(), small_data, MONTHLY_TIERS
    )
    history_df = store.partitioned(VALUE_HISTORY).read()
    columns = ["zip", "month_end", "home_value"]
    assert_columns_match_sql(
        history_df, columns, small_data, updates_sql.MERGED_HISTORY
    )


def test_reports_are_written_without_overwriting_existing_output(
    spark, rough_data, tmp_path
):
    report_path = tmp_path / "report"
    conflicts_path = tmp_path / "conflicts"
    run("report", "fips_match_stats", report_path, "--data", rough_data)
    assert_matches_sql(spark.read.parquet(str(report_path)), rough_data, MATCH_TOTALS)
    run("conflicts", conflicts_path, "--data", rough_data)
    assert (
        not spark.read.parquet(str(conflicts_path))
        .filter("table_name = 'zip_info'")
        .isEmpty()
    )
    with pytest.raises(Exception, match="already exists"):
        run("conflicts", report_path, "--data", rough_data)
