"""DuckDB SQL definitions of the normalized tables and affordability scores."""

from homereach.functions.sql import (
    finite_or_null,
    index,
    ordered_mean,
    percentile,
    tier_from_percentile,
)
from homereach.sources.sql import (
    CLEAN_INCOME,
    CLEAN_RENTS,
    TYPED_HOMES,
    with_county_codes,
)


def build_source_ctes(
    homes: str = TYPED_HOMES, rents: str = CLEAN_RENTS, income: str = CLEAN_INCOME
) -> str:
    """Return the CTEs that define the five source tables."""
    return f"""
    rent_rows AS ({rents}),
    income_rows AS ({income}),
    state_info AS (SELECT DISTINCT state_fips, state_name FROM income_rows),
    county_info AS (SELECT DISTINCT fips, county_name, state_fips FROM income_rows),
    acs_income_info AS (SELECT DISTINCT fips, median_household_income FROM income_rows),
    hud_rent_info AS (
        SELECT DISTINCT hud_area_name, fips, fmr_1br, fmr_2br, fmr_3br FROM rent_rows
    ),
    zip_info AS (
        SELECT DISTINCT zip, city, metro, median_home_value, fips
        FROM ({with_county_codes(homes, "FROM rent_rows")})
    )
    """


def build_ranking_sql(index_query: str, partition_by: str = "NULL") -> str:
    """Return a query that adds a percentile and tier to each ZIP's affordability index."""
    return f"""
    SELECT *, {tier_from_percentile("percentile")} AS affordability_tier
    FROM (SELECT *, {percentile("affordability_index", partition_by)} AS percentile FROM ({index_query}))
    """


def build_scoring_ctes(
    zip_table: str = "zip_info", rent_table: str = "hud_rent_info"
) -> str:
    """Return the CTEs for ``areas`` and ``scores``, which must follow the source CTEs."""
    income = "(CASE WHEN median_household_income > 0 THEN median_household_income END)"
    return f"""
    areas AS (
        SELECT zip, hud_area_name, city, metro, fips, county_name, state_name, median_home_value,
               fmr_1br, fmr_2br, fmr_3br, median_household_income,
               {finite_or_null(f"median_home_value / {income}")} AS price_to_income_ratio,
               {finite_or_null(f"fmr_2br * 12 / {income}")} AS annual_rent_to_income_ratio,
               {finite_or_null("fmr_2br * 12 / nullif(median_home_value, 0)")} AS rent_to_home_value_ratio,
               {index("median_home_value", "fmr_2br")} AS affordability_index
        FROM {zip_table} JOIN {rent_table} USING (fips) JOIN acs_income_info USING (fips)
        JOIN county_info USING (fips) JOIN state_info USING (state_fips)
    ),
    means AS (
        SELECT zip, min(state_name) AS state_name, min(fips) AS fips, min(metro) AS metro,
               min(median_home_value) AS median_home_value,
               {ordered_mean("price_to_income_ratio")} AS price_to_income_ratio,
               {ordered_mean("annual_rent_to_income_ratio")} AS annual_rent_to_income_ratio,
               {ordered_mean("rent_to_home_value_ratio")} AS rent_to_home_value_ratio,
               {ordered_mean("affordability_index")} AS affordability_index
        FROM areas WHERE zip IS NOT NULL AND affordability_index IS NOT NULL GROUP BY zip
    ),
    scores AS ({build_ranking_sql("FROM means")})
    """


# WITH clause defining the source tables, areas and scores for the current release.
WITH_SCORES = f"WITH {build_source_ctes()}, {build_scoring_ctes()}"

TIER_TABLE = """
SELECT * FROM (VALUES
    (1, 'Very Unaffordable', 'Less affordable than 90% of zipcodes'),
    (2, 'Below Average Affordability', 'Between 10th and 40th percentile affordability'),
    (3, 'Average Affordability', 'Between 40th and 60th percentile affordability'),
    (4, 'Above Average Affordability', 'Between 60th and 90th percentile affordability'),
    (5, 'Very Affordable', 'More affordable than 90% of zipcodes')
) AS tiers(affordability_tier, tier_name, description)
"""

AREA_SCORES = f"{WITH_SCORES} SELECT * FROM areas"

ZIP_SCORES = f"{WITH_SCORES} SELECT * FROM scores"
