"""Check reports against hand-computed values for a synthetic dataset of eleven ZIP codes.

At an income of 60,000 the index is 10,000,000 / (home value + 8 * rent). That gives

    ZIP      5    3    2    4    1     6
    index   10   40   50   80  100   140 (the mean of 200 and 80)
    tier     2    2    3    4    4     5
"""

import math
import random
from datetime import date, datetime
from statistics import fmean

import pytest

from homereach.analysis import attribution, places, scenarios, years
from homereach.history.price_index import compute_price_index
from homereach.history.series import MonthlySeries
from homereach.history.tiers import tier_transitions
from homereach.quality import (
    coverage,
    crosswalk,
    outliers,
    parsing,
    previews,
    reconciliation,
)
from homereach.serving import lookups, texts, view
from homereach.streaming.requests import stream_zip_lookups
from homereach.streaming.values import stream_tier_alerts
from tests.building import create_df, collect_sorted

MAY = datetime(2023, 5, 1)
JUNE = datetime(2023, 6, 1)
YEAR_END = date(2022, 12, 31)

RENT_CSV_TEMPLATE = "stusps,countyname,hud_area_name,fips,fmr_1,fmr_2,fmr_3\nAA,Lorne,L,100199999,1,{},1\n"
HOME_VALUES_CSV = """regionname,city,state,metro,countyname,2023-12-31
1,,AA,,Lorne,184000
2,,AA,,Lorne,84000

00002,, aa,,LORNE,8.4e4
12,,AA,,Lorne,384000
end of file
"""
INCOME_RESPONSE_TEMPLATE = '[["NAME","B19013_001E","state","county"],["Lorne, North","{}","01","001"],["short"]]'

SOURCES = {
    "home_values": (
        "regionname, state, countyname, metro, m_2022_12_31, m_2021_12_31, city",
        [
            ("1", "AA", "Lorne", "M", "92000", "196000", "Aton"),
            ("2", "AA", "Lorne", "M", "192000", "96000"),
            ("3", "AA", "Lorne", "N", "242000"),
            ("4", "AA", "Lorne", "N", "117000"),
            ("5", "AA", "Lorne", None, "992000"),
            ("6", "BB", "Ashby", "M", "40000"),
            ("7", "AA", "Nowhere", None, "1"),
            ("8", "AA", "Lorne", None, "NA", "46000"),
            ("9", "AA", "Poor", None, "1"),
            ("10", "AA", "Lost", None, "492000"),
            ("11", "AA", "Bare", None, "1"),
        ],
    ),
    "county_rents": (
        "stusps, countyname, hud_area_name, fips, fmr_1, fmr_2, fmr_3",
        [
            ("AA", "Lorne", "L", "100199999", "500", "1000"),
            ("BB", "Ashby", "A1", "200100100", None, "1250", "1250"),
            ("BB", "Ashby", "A1", "200100200", None, "1250", "1250"),
            ("BB", "Ashby", "A2", "200100300", None, "10625"),
            ("AA", "Poor", "P", "100399999", None, "1000"),
            ("AA", "Lost", "O", "100599999", None, "1000"),
            ("AA", "Bare", "B", "100799999", " ", "1,200"),
        ],
    ),
    "county_income": (
        "name, b19013_001e, state, county",
        [
            ("Lorne, North", "60000", "01", "001"),
            ("Ashby, South", "60000", "02", "001"),
            ("Poor, North", "0", "01", "003"),
            ("Successor, North", "60000", "01", "006"),
            ("Bare, North", "60000", "01", "007"),
        ],
    ),
}
FEEDS = {
    "source_files": [
        (1, "rents", 2021, "f", MAY, RENT_CSV_TEMPLATE.format(500)),
        (2, "rents", 2023, "f", JUNE, RENT_CSV_TEMPLATE.format(2000)),
        (3, "rents", 2023, "f", MAY, RENT_CSV_TEMPLATE.format(2000)),
        (4, "home_values", 2023, "f", MAY, HOME_VALUES_CSV),
        (5, "rents", 2023, "f", MAY, HOME_VALUES_CSV),
        (6, "rents", 2023, "f", MAY, RENT_CSV_TEMPLATE.splitlines()[0]),
    ],
    "income_responses": [
        (1, 2021, MAY, 200, INCOME_RESPONSE_TEMPLATE.format(30000)),
        (2, 2023, MAY, 200, INCOME_RESPONSE_TEMPLATE.format(120000)),
        (3, 2023, MAY, 200, INCOME_RESPONSE_TEMPLATE.format("1.2e5")),
        (4, 2023, MAY, 503, INCOME_RESPONSE_TEMPLATE.format(1)),
    ],
    "home_value_updates": [
        (update_id, zip_code, YEAR_END, value, MAY, MAY)
        for update_id, zip_code, value in [
            (1, "5", "92000"),
            (2, "2", "200000"),
            (3, "6", "990000"),
        ]
        * 2
    ],
    "zip_requests": [
        (1, MAY, "7"),
        (2, JUNE, "007"),
        (3, MAY, "1"),
        (4, MAY, " "),
        (5, MAY, "99"),
    ]
    + [(6, MAY, "1-2")] * 2,
    "top_requests": [
        (1, MAY, " NORTH ", "02"),
        (2, MAY, "South", "9"),
        (3, MAY, None, "1"),
    ]
    * 2,
    "rent_revisions": [],
}


@pytest.fixture(scope="module")
def country(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("country")
    for name, (columns, rows) in SOURCES.items():
        schema = ", ".join(f"{column} string" for column in columns.split(", "))
        create_df(spark, schema, rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    for name, rows in FEEDS.items():
        create_df(spark, name, rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return lambda job: job(spark, str(data_dir))


def assert_rows(result_df, columns, *expected):
    def approx_if_numeric(value):
        return pytest.approx(value, rel=1e-12) if type(value) in (int, float) else value

    assert collect_sorted(result_df, *columns.split()) == [
        tuple(map(approx_if_numeric, row)) for row in expected
    ]


def test_geography_rollup(country):
    north = (5, 56, 50, 0, 2, 1, 2, 0)
    south = (1, 140, 140, 0, 0, 0, 0, 1)
    assert_rows(
        country(places.geography_rollup),
        "*",
        ("county", "north", "01001", *north),
        ("county", "south", "02001", *south),
        ("nation", None, None, 6, 70, 65, 0, 2, 1, 2, 1),
        ("state", "north", None, *north),
        ("state", "south", None, *south),
    )


def test_metro_ranking(country):
    first = ("M", 3, 2, 100, 92_000, 2 / 3, 1)
    second = ("N", 2, 1, 60, 179_500, 0.5, 2)
    assert_rows(country(places.metro_ranking), "*", first, second)


def test_state_relative_tiers(country):
    assert_rows(
        country(places.state_relative_tiers),
        "zip state_percentile state_tier tier_shift",
        *[("00001", 1, 5, 1), ("00002", 0.6, 3, 0), ("00003", 0.4, 2, 0)],
        *[("00004", 0.8, 4, 0), ("00005", 0.2, 2, 0), ("00006", 1, 5, 0)],
    )


def test_zips_in_same_county_tie_when_price_weight_is_zero(country):
    assert_rows(
        country(scenarios.weight_sensitivity).filter("price_weight_pct = 0"),
        "zip affordability_index affordability_tier tier_shift",
        *(
            (f"0000{n}", 500, 4, shift)
            for n, shift in enumerate([0, 1, 2, 0, 2], start=1)
        ),
        ("00006", (400 + 500_000 / 10_625) / 2, 2, -3),
    )


def test_bedroom_tiers(country):
    assert_rows(
        country(scenarios.bedroom_tiers).filter("zip IN ('00001', '00006')"),
        "bedrooms zip annual_rent_to_income_ratio affordability_index percentile",
        (1, "00001", 0.1, 1e7 / 96_000, 1),
        (2, "00001", 0.2, 100, 5 / 6),
        (2, "00006", 1.1875, 140, 1),
        (3, "00006", 0.25, 200, 1),
    )


def test_rent_area_spread(country):
    columns = "areas least_rent greatest_rent least_index greatest_index least_tier greatest_tier"
    expected = (2, 1250, 10_625, 80, 200, 4, 5)
    assert_rows(country(scenarios.rent_area_spread), columns, expected)


def test_county_rent_burden(country):
    assert_rows(
        country(years.county_rent_burden),
        "*",
        (2021, "01001", 500, 30_000, 0.2, None, None),
        (2022, "01001", 1000, 60_000, 0.2, 2, 2),
        (2022, "02001", 5937.5, 60_000, 1.1875, None, None),
        (2023, "01001", 2000, 120_000, 0.2, 2, 2),
    )


def test_yearly_affordability_uses_same_year_rents_and_incomes(country):
    assert_rows(
        country(years.yearly_affordability).filter("data_year < 2022"),
        "*",
        (2021, "00001", 25, 1 / 3, 2),
        (2021, "00002", 50, 2 / 3, 4),
        (2021, "00008", 100, 1, 5),
    )


def test_release_diff(country):
    assert_rows(
        country(years.release_diff).filter("zip NOT BETWEEN '00004' AND '00006'"),
        "*",
        ("00001", 100, 100, 1, 4, 4, "same"),
        ("00002", 50, 200, 4, 3, 5, "up"),
        ("00003", 40, None, None, 2, None, "removed"),
        ("00012", None, 50, None, None, 2, "added"),
    )


def test_index_changes_decompose_into_three_factors(country):
    assert_rows(
        country(attribution.explain_index_changes),
        "*",
        ("00001", 100, 100, 100 / 192, 0.96, 2),
        ("00002", 50, 200, 200 / 92, 0.92, 2),
    )


def test_tier_transitions(country):
    transitions = [
        (0, 2, 2, 0.5),
        (0, 4, 1, 0.25),
        (0, 5, 1, 0.25),
        (2, 4, 1, 1),
        (4, 3, 1, 1),
    ]
    transitions.append((5, 0, 1, 1))
    assert_rows(
        country(tier_transitions),
        "*",
        *((YEAR_END, *transition) for transition in transitions),
    )


def test_home_value_outliers(country):
    columns = "zip median_home_value county_median county_deviation robust_score"
    expected = ("00005", 992_000, 192_000, 75_000, 0.6745 * 800 / 75)
    assert_rows(country(outliers.home_value_outliers), columns, expected)


def test_number_parse_profile(country):
    assert_rows(
        country(parsing.number_parse_profile),
        "column_name blank unreadable numbers not_positive least_value greatest_value",
        ("b19013_001e", 0, 0, 5, 1, 0, 60_000),
        ("fmr_1", 6, 0, 1, 0, 500, 500),
        ("fmr_2", 0, 1, 6, 0, 1000, 10_625),
        ("fmr_3", 5, 0, 2, 0, 1250, 1250),
        ("m_2021_12_31", 8, 0, 3, 0, 46_000, 196_000),
        ("m_2022_12_31", 0, 1, 10, 0, 1, 992_000),
    )


def test_scoring_audit(country):
    stages = [
        ("averaged", 6, 0, 0, 6, 0),
        ("indexed", 7, 0, 0, 6, 1),
        ("joined", 10, 3, 0, 9, 1),
    ]
    assert_rows(country(coverage.scoring_audit), "*", *stages)


def test_unscored_zip_reasons(country):
    assert_rows(
        country(coverage.unscored_zip_reasons),
        "*",
        ("00007", None, "no_county_code"),
        ("00008", "01001", "no_home_value"),
        ("00009", "01003", "no_income"),
        ("00010", "01005", "county_not_in_income"),
        ("00011", "01007", "no_rent"),
    )


def test_recoded_county_is_ranked_and_its_mapping_flagged_as_inferred(country):
    assert_rows(
        country(crosswalk.recoded_zip_scores).filter("zip IN ('00003', '00010')"),
        "*",
        ("00003", "01001", 40, 3, False, None),
        ("00010", "01006", 20, 2, True, "next_code"),
    )


def test_missed_lookups(country):
    assert_rows(
        country(lookups.missed_lookups),
        "*",
        ("00007", "unscored", 2, MAY, JUNE),
        ("00099", "unknown", 1, MAY, MAY),
        ("001-2", "malformed", 1, MAY, MAY),
        (None, "blank", 1, MAY, MAY),
    )


def test_tier_alerts(country):
    assert_rows(
        country(stream_tier_alerts),
        "update_id zip new_index stored_tier new_tier",
        (1, "00005", 100, 2, 4),
        (3, "00006", (10 + 1e7 / 1_075_000) / 2, 5, 2),
    )


def test_streaming_lookups_read_from_stored_view(country, monkeypatch):
    monkeypatch.setattr(
        view, "VIEW_QUERY", view.VIEW_QUERY.replace("zips.city", "'Stored' city")
    )
    responses_df = country(stream_zip_lookups).filter("found")
    assert_rows(responses_df, "request_id city affordability_index", (3, "Stored", 100))


def test_reconciliation_accounts_for_all_delivered_records(country):
    assert_rows(
        country(reconciliation.reconcile_deliveries),
        "kind delivery_id accepted records set_aside repeated fresh",
        ("file", 1, True, 1, 0, 0, 1),
        ("file", 2, True, 1, 0, 1, 0),
        ("file", 3, True, 1, 0, 0, 1),
        ("file", 4, True, 5, 1, 1, 3),
        ("file", 5, False, 0, 0, 0, 0),
        ("file", 6, True, 0, 0, 0, 0),
        ("response", 1, True, 2, 1, 0, 1),
        ("response", 2, True, 2, 1, 0, 1),
        ("response", 3, True, 2, 1, 1, 0),
        ("response", 4, False, 0, 0, 0, 0),
    )


def test_top_list_text_renders_header_before_entries(country):
    assert_rows(
        country(texts.top_list_text),
        "*",
        (1, 0, "Top 2 affordable zip codes in NORTH:"),
        (1, 1, "Zip Code: 00001, City: Aton, Affordability Index: 100.00"),
        (1, 2, "Zip Code: 00004, City: None, Affordability Index: 80.00"),
        (2, 0, "Top 9 affordable zip codes in South:"),
        (2, 1, "Zip Code: 00006, City: None, Affordability Index: 140.00"),
        (2, 2, "Zip Code: 00006, City: None, Affordability Index: 140.00"),
        (3, 0, "Failed to retrieve top affordable zip codes for state None."),
    )


def test_preview_cleaned_sources(country):
    counties = ["bare", "lorne", "lost", "poor", "ashby"]
    assert_rows(
        country(previews.preview_cleaned_sources),
        "source_name position cleaned_rows zip county",
        *(("home_values", n, 11, f"0000{n}", "lorne") for n in range(1, 6)),
        *(("rents", n, 6, None, county) for n, county in enumerate(counties, start=1)),
    )


def test_price_index_matches_ten_iterations_of_alternating_least_squares(spark):
    rng, months = random.Random(0), range(1, 7)
    zip_months = [(z, m) for z in range(12) for m in months if rng.random() < 0.45]
    values = {key: rng.randint(100, 900) for key in zip_months}
    log_values = {key: math.log(value) for key, value in values.items()}
    month_effects = dict.fromkeys(months, 0.0)
    for _ in range(10):
        zip_effects = {
            z: fmean(
                log_values[z, m] - month_effects[m]
                for zip_code, m in zip_months
                if zip_code == z
            )
            for z, _ in zip_months
        }
        month_effects = {
            m: fmean(
                log_values[z, m] - zip_effects[z]
                for z, month in zip_months
                if month == m
            )
            for m in months
        }

    columns = ", ".join(f"m_2022_0{m}_28 double" for m in months)
    rows = [(str(z), "a", *(values.get((z, m)) for m in months)) for z in range(12)]
    wide_df = create_df(spark, f"regionname string, state string, {columns}", rows)
    assert_rows(
        compute_price_index(MonthlySeries.from_wide(wide_df)),
        "month_end price_index",
        *(
            (date(2022, m, 28), 100 * math.exp(month_effects[m] - month_effects[1]))
            for m in months
        ),
    )
