import pytest

from homereach.quality.recovery import recovered_zip_scores
from tests.building import create_df, collect_sorted

INPUTS = {
    "home_values": (
        "regionname, state, countyname, m_2022_12_31, m_2022_11_30, m_2022_10_31, city, metro",
        [
            ("1", "AA", "Lorne County", "60000"),
            ("2", "AA", "Lorne County", "600000"),
            ("3", "AA", "Lorn County", "60000", "1"),
            ("4", "AA", "Ashby County", "60000"),
            ("5", "AA", "Lorne County", "NA", "600000", "1"),
            ("6", "AA", "Ashby", None, "60000"),
            ("7", "AA", "Lorne County", None, None, "60000"),
            ("8", "AA", "Far Away County", "60000"),
            (None, "AA", "Lorn County", "60000"),
        ],
    ),
    "county_rents": (
        "stusps, countyname, fips, fmr_2, hud_area_name, fmr_1, fmr_3",
        [
            ("AA", "Lorne County", "100199999", "1000"),
            ("AA", "Ashby County", "100399999", "1000"),
        ],
    ),
    "county_income": (
        "name, b19013_001e, state, county",
        [
            ("Lorne County, A", "60000", "01", "001"),
            ("Ashby Region, A", "60000", "01", "120"),
        ],
    ),
}


def test_individual_and_combined_repairs_produce_provisional_scores(spark, tmp_path):
    for table_name, (columns, rows) in INPUTS.items():
        schema = ", ".join(f"{column} string" for column in columns.split(", "))
        create_df(spark, schema, rows).write.parquet(f"{tmp_path}/{table_name}.parquet")
    create_df(spark, "rent_revisions", []).write.parquet(
        f"{tmp_path}/rent_revisions.parquet"
    )

    low_price_score = (pytest.approx(100 / 0.68), 5)
    high_price_score = (pytest.approx(100 / 6.08), 3)
    assert collect_sorted(
        recovered_zip_scores(spark, str(tmp_path), carry_months=1)
    ) == [
        ("00003", "01001", *low_price_score, True, False, False, None),
        ("00004", "01120", *low_price_score, False, True, False, "same_name"),
        ("00005", "01001", *high_price_score, False, False, True, None),
        ("00006", "01120", *low_price_score, True, True, True, "same_name"),
    ]
