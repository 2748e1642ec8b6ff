"""End-to-end refresh tests from source files, with hand-calculated expected results. Ten ZIPs are
scored, so their percentiles fall on the tier boundaries. All places and figures are synthetic.
"""

import csv
import json
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from homereach import cli
from homereach.model.scoring import score_zip_areas
from homereach.model.tables import (
    ALL_TABLES,
    COUNTIES,
    INCOMES,
    METRICS,
    RENTS,
    STATES,
    ZIPS,
)
from homereach.plans import stages
from homereach.plans.refresh import RefreshStopped, refresh, stop_before
from homereach.quality.integrity import KeyConflictError, build_orphan_report
from homereach.serving.lookups import look_up_zip
from homereach.serving.view import VIEW_NAME
from homereach.sources.cleaning import Sources, typed_homes, typed_rents
from homereach.sources.inputs import read_release_csv, read_saved_responses
from homereach.sources.responses import ResponseRows
from homereach.store.catalog import Store
from tests.building import get_physical_plan, collect_sorted

FILES = {
    "homes.csv": """\
RegionID, RegionName ,City,State,Metro,CountyName,2024-02-29,2024-01-31
1,30001, Aton ,NM,Metro A,Alpha County,60000,1
1,30001, Aton ,NM,Metro A,Alpha County,60000,2
2,30002,Aton, nm ,Metro A,  ALPHA   County ,120000,1
3,30003,Bton,NM,,Alpha County,180000,1
4,30004,,NM,Metro A,Alpha County,180000,1
5,30005,Cton,NM,Metro A,Alpha County,300000,1
6,30006,Cton,NM,Metro A,Alpha County,600000,1
7,1201,Dton,EM,"Metro B, EM",Beta County,240000,1
8,01202,Dton,EM,"Metro B, EM",Beta County,480000,1
9,36003,Eton,SM,Metro C,Gamma County,40000,1
10,36006,Eton,SM,Metro C,Gamma County,80000,1
11,30007,Fton,NM,Metro A,Alpha County,,90000
12,30008,Gton,NM,Metro A,Nowhere County,90000,1
13,30009,Hton,NM,Metro A,Eta County,90000,1
14,06001,Iton,WM,Metro D,Epsilon County,90000,1
""",
    "rents.csv": """\
stusps,countyname,hud_area_name,fips,fmr_1,fmr_2,fmr_3
NM,Alpha County,Area A,1300199999,800.5,1000,
EM,Beta County,Area B1,2500300555,800,1000,1300
EM,Beta County,Area B1,2500300975,800,1000,1300
EM,Beta County,Area B2,2500304545,1600,2000,2600
SM,Gamma County,Area C,100199999,700,1000,1200
WM,Epsilon County,Area D,900199999,900,1100,1400
NM,Eta County,Area E,1300599999,800,"1,200",1500
NM,Theta County,Area F,bad,800,1000,1300
""",
    "income.json": """\
[["NAME","B19013_001E","state","county"],
 ["Alpha County, Northmark","60000","13","001"],
 ["Eta County, Northmark","50000","13","005"],
 ["Beta County, Eastmark","60000","25","003"],
 ["Gamma County, Southmark","40000","01","001"],
 ["Iota Region, Westmark",null,"09","110"]]
""",
}

ROW_COUNTS = {
    "state_info": 4,
    "county_info": 5,
    "acs_income_info": 5,
    "zip_info": 14,
    "hud_rent_info": 7,
    "affordability_tiers": 5,
    "affordability_metrics": 10,
}

EXPECTED_METRICS = {
    "30006": (10, 0.02, 0.2, 16.447368, 1),
    "01202": (8, 0.0375, 0.3, 20.326547, 2),
    "30005": (5, 0.04, 0.2, 32.467532, 2),
    "01201": (4, 0.075, 0.3, 39.692540, 2),
    "30003": (3, 1 / 15, 0.2, 53.191489, 3),
    "30004": (3, 1 / 15, 0.2, 53.191489, 3),
    "36006": (2, 0.15, 0.3, 75.757576, 4),
    "30002": (2, 0.1, 0.2, 78.125, 4),
    "36003": (1, 0.3, 0.3, 138.888889, 4),
    "30001": (1, 0.2, 0.2, 147.058824, 5),
}


@pytest.fixture(scope="module")
def paths(tmp_path_factory):
    release_dir = tmp_path_factory.mktemp("release")
    for name, content in FILES.items():
        (release_dir / name).write_text(content)
    return [str(release_dir / name) for name in FILES]


@pytest.fixture(scope="module")
def sources(spark, paths):
    homes_path, rents_path, income_path = paths
    return Sources(
        typed_homes(read_release_csv(spark, homes_path)),
        typed_rents(read_release_csv(spark, rents_path)),
        ResponseRows.decode(read_saved_responses(spark, income_path, 2022)).income(),
    )


@pytest.fixture(scope="module")
def refreshed(spark, sources, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    return store, refresh(store, sources)


@pytest.fixture
def command(spark, refreshed, capsys):
    """Run a CLI command on the refreshed store; return its exit code and stdout lines."""

    def run(name, *args):
        exit_code = cli.main([name, "--store", refreshed[0].root, *args])
        return exit_code, capsys.readouterr().out.splitlines()

    return run


def assert_snapshots_match_tables(store):
    assert stages.count_table_rows(store) == ROW_COUNTS
    assert store.read(VIEW_NAME).count() == 12
    metrics = {row.zip: row[1:] for row in store.read(METRICS).collect()}
    assert metrics == {
        zip_code: pytest.approx(row) for zip_code, row in EXPECTED_METRICS.items()
    }
    for table in ALL_TABLES:
        assert collect_sorted(store.read_snapshot(table)) == collect_sorted(
            store.read(table)
        )


def test_refresh_persists_scores_and_returns_report(refreshed):
    store, report = refreshed
    assert_snapshots_match_tables(store)
    assert report.match == stages.MatchReport(14, 1, [("nm", "nowhere county")])
    assert {name: table.rows for name, table in report.tables.items()} == ROW_COUNTS
    preview_zips = [row.zip for row in report.tables["zip_info"].preview]
    assert preview_zips == ["01201", "01202", "06001", "30001", "30002"]
    assert [row.zip for row in report.cleaned_previews["home_values"]] == preview_zips
    areas = [row.hud_area_name for row in report.cleaned_previews["rents"]]
    assert areas == ["Area B1", "Area B2", "Area A", "Area E", "Area F"]


def test_previous_release_is_served_until_scoring_succeeds(
    refreshed, sources, monkeypatch
):
    store, _ = refreshed
    monkeypatch.setattr(stages, "score_stored_zips", Mock(side_effect=OSError("lost")))
    with pytest.raises(OSError, match="lost"):
        refresh(store, replace(sources, homes=sources.homes.limit(3)))
    assert_snapshots_match_tables(store)


def test_lookup_pushes_down_key_filters(refreshed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 999})
    plan_lines = get_physical_plan(look_up_zip(refreshed[0], "1201")).splitlines()
    fips_filters = dict.fromkeys([COUNTIES, INCOMES, RENTS], "fips,25003")
    for table, key_filter in (
        fips_filters | dict.fromkeys([ZIPS, METRICS], "zip,01201")
    ).items():
        (scan,) = (line for line in plan_lines if f".{table.name}[" in line)
        assert f"EqualTo({key_filter})" in scan


def test_county_table_joins_reuse_shuffles(spark, small_data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert (
        get_physical_plan(score_zip_areas(spark, small_data)).count(
            "Exchange hashpartitioning"
        )
        <= 13
    )


def test_orphan_rows_are_stored_and_reported(refreshed):
    store, _ = refreshed
    assert collect_sorted(
        build_orphan_report({table: store.read(table) for table in ALL_TABLES})
    ) == [
        ("hud_rent_info", "fips", "09001", 1),
        ("zip_info", "fips", "09001", 1),
    ]


def test_refresh_ignores_duplicates_and_row_order(refreshed, sources):
    store, _ = refreshed
    before = collect_sorted(store.read(VIEW_NAME))
    duplicated_dfs = (df.union(df).repartition(3) for df in vars(sources).values())
    refresh(store, Sources(*duplicated_dfs))
    assert collect_sorted(store.read(VIEW_NAME)) == before


def test_key_conflicts_raise_before_tables_are_dropped(refreshed, sources):
    store, _ = refreshed
    repriced_df = sources.rents.filter("county = 'beta county'").withColumn(
        "fmr_1br", F.lit(1.0)
    )
    recoded_df = sources.rents.filter("county = 'gamma county'").withColumn(
        "fips", F.lit("01002")
    )
    with pytest.raises(KeyConflictError, match="36003.*Area B1") as exc_info:
        refresh(
            store,
            replace(sources, rents=sources.rents.union(repriced_df).union(recoded_df)),
        )
    counts = {
        name: conflict.keys for name, conflict in exc_info.value.conflicts.items()
    }
    assert counts == {"zip_info": 2, "hud_rent_info": 2}
    assert_snapshots_match_tables(store)


def test_empty_source_does_not_overwrite_store(refreshed, sources):
    store, _ = refreshed
    with pytest.raises(ValueError, match="no rows for zip_info"):
        refresh(store, replace(sources, homes=sources.homes.limit(0)))
    assert_snapshots_match_tables(store)


def test_stopped_refresh_skips_remaining_stages_and_can_be_rerun(
    spark, refreshed, sources
):
    store, _ = refreshed
    with pytest.raises(RefreshStopped):
        refresh(store, sources, stop_before({RENTS.name, INCOMES.name}))
    populated_tables = {
        name for name, count in stages.count_table_rows(store).items() if count
    }
    assert populated_tables == {STATES.name, COUNTIES.name, ZIPS.name}
    assert not store.has(VIEW_NAME)
    assert not Store(spark, store.root, database="opened_meanwhile").has(VIEW_NAME)
    refresh(Store(spark, store.root), sources)
    assert_snapshots_match_tables(store)


def test_stages_run_as_separate_commands(store, paths):
    store_args = ["--store", store.root]
    assert cli.main(["lookup", "1201", *store_args]) == 1
    load_sources = ["load-sources", "--files", *paths]
    for stage in (["reset"], load_sources, ["load-metrics"], ["publish-view"]):
        assert cli.main([*stage, *store_args]) == 0
    assert_snapshots_match_tables(store)


def test_store_is_restored_from_snapshots_after_reset(refreshed, command):
    store, _ = refreshed
    assert stages.reset(store) == stages.ResetReport(left_over=[], missing=[])
    assert set(stages.count_table_rows(store).values()) == {0}
    assert command("restore")[0] == 0
    assert_snapshots_match_tables(store)


def test_lookup_prints_report(command):
    assert command("lookup", " 30004") == (
        0,
        [
            "Affordability metrics for zip code 30004:",
            "City: None",
            "State: northmark",
            "Median Home Value: $180000.00",
            "FMR 1BR: $800.5",
            "FMR 2BR: $1000",
            "FMR 3BR: $None",
            "Median Household Income: $60000",
            "Affordability Index: 53.19",
            "Affordability Description: Between 40th and 60th percentile affordability",
        ],
    )


def test_lookup_returns_lowest_rent_area_in_new_catalog(command):
    _, (line,) = command("lookup", "1201", "--json", "--database", "opened_later")
    record = json.loads(line)
    assert (record["zip"], record["fmr_2br"], len(record)) == ("01201", 1000, 10)
    assert command("lookup", "30007") == (1, [])


def test_top_list_repeats_zip_per_rent_area_by_default(command):
    first_line = "Zip Code: 01201, City: Dton, Affordability Index: 39.69"
    second_line = "Zip Code: 01202, City: Dton, Affordability Index: 20.33"
    top2_header, all_header = (
        f"Top {count} affordable zip codes in Eastmark:" for count in (2, 10**12)
    )
    assert command("top", "Eastmark", "2") == (0, [top2_header, first_line, first_line])
    assert command("top", " Eastmark", "02", "--one-row-per-zip") == (
        0,
        [top2_header, first_line, second_line],
    )
    all_lines = [all_header, first_line, first_line, second_line, second_line]
    assert command("top", "Eastmark", str(10**12)) == (0, all_lines)


def test_top_list_exports_single_file_unless_empty(command, tmp_path):
    for state, count in (("Northmark", "0"), ("Nowhere", "3"), ("Northmark", "-1")):
        assert command("top", state, count, "--export", str(tmp_path)) == (1, [])
    assert not list(tmp_path.iterdir())

    for _ in range(2):
        _, lines = command("top", " NORTHMARK\t", "3", "--export", str(tmp_path))
    (export_path,) = tmp_path.glob("[!.]*")
    assert (
        lines[-1]
        == str(export_path)
        == str(tmp_path / "top_3_affordable_zips_northmark.csv")
    )
    records = list(csv.DictReader(export_path.read_text().splitlines()))
    assert [record["zip"] for record in records] == ["30001", "30002", "30003"]
    assert len(records[0]) == 10
