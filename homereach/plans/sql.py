"""DuckDB reference queries for the expected contents of a loaded store."""

from homereach.model.sql import (
    TIER_TABLE,
    WITH_SCORES,
    build_scoring_ctes,
    build_source_ctes,
)
from homereach.serving.sql import WITH_VIEW
from homereach.sources.sql import HOME_VALUE_RECORDS, INCOME_BY_YEAR, RENT_RECORDS

_METRICS = """zip, price_to_income_ratio, rent_to_home_value_ratio, annual_rent_to_income_ratio,
    affordability_index, affordability_tier"""

VIEW_ROWS = f"{WITH_VIEW} SELECT * FROM view_rows"

ONE_ZIP = f"{WITH_VIEW} SELECT * FROM first_answers WHERE zip = '00417'"

TOP_OF_ONE_STATE = f"""
{WITH_VIEW} SELECT * FROM state_lists WHERE state_name = 'veldoria' AND position <= 10
"""

JSON_RECORDS = f"{WITH_VIEW} SELECT *, 10 AS member_count FROM answers"

SOURCE_TABLE_ROWS = f"""
{WITH_SCORES}
SELECT 'state_info' AS table_name, * FROM state_info
UNION ALL BY NAME SELECT 'county_info' AS table_name, * FROM county_info
UNION ALL BY NAME SELECT 'acs_income_info' AS table_name, * FROM acs_income_info
UNION ALL BY NAME SELECT 'zip_info' AS table_name, * FROM zip_info
UNION ALL BY NAME SELECT 'hud_rent_info' AS table_name, * FROM hud_rent_info
"""

RESTORED_ROWS = f"""
{WITH_SCORES}
SELECT 'zip_info' AS table_name, * FROM zip_info
UNION ALL BY NAME SELECT 'hud_rent_info' AS table_name, * FROM hud_rent_info
"""

LABELLED_METRICS = f"""
{WITH_SCORES}
SELECT {_METRICS}, tier_name, description FROM scores JOIN ({TIER_TABLE}) USING (affordability_tier)
"""

_DELIVERED_SOURCE_QUERIES = [
    f"SELECT * FROM ({query}) WHERE data_year = 2023"
    for query in (HOME_VALUE_RECORDS, RENT_RECORDS, INCOME_BY_YEAR)
]

WITH_DELIVERED_SCORES = (
    f"WITH {build_source_ctes(*_DELIVERED_SOURCE_QUERIES)}, {build_scoring_ctes()}"
)

DELIVERED_METRICS = f"{WITH_DELIVERED_SCORES} SELECT {_METRICS} FROM scores"

# Must follow WITH_SCORES, which defines the CTEs used here.
TABLE_SIZES = """
SELECT 'state_info' AS table_name, count(*) AS row_count FROM state_info
UNION ALL SELECT 'county_info', count(*) FROM county_info
UNION ALL SELECT 'acs_income_info', count(*) FROM acs_income_info
UNION ALL SELECT 'zip_info', count(*) FROM zip_info
UNION ALL SELECT 'hud_rent_info', count(*) FROM hud_rent_info
UNION ALL SELECT 'affordability_tiers', 5
UNION ALL SELECT 'affordability_metrics', count(*) FROM scores
"""

COLUMNS_AFTER_RESET = f"""
{WITH_SCORES},
layouts(table_name, titles) AS (VALUES
    ('state_info', ['state_fips', 'state_name']),
    ('county_info', ['fips', 'county_name', 'state_fips']),
    ('acs_income_info', ['fips', 'median_household_income']),
    ('zip_info', ['zip', 'city', 'metro', 'median_home_value', 'fips']),
    ('hud_rent_info', ['hud_area_name', 'fips', 'fmr_1br', 'fmr_2br', 'fmr_3br']),
    ('affordability_tiers', ['tier_id', 'tier_name', 'description']),
    ('affordability_metrics', ['zip', 'price_to_income_ratio', 'rent_to_home_value_ratio',
        'annual_rent_to_income_ratio', 'affordability_index', 'affordability_tier'])
)
SELECT table_name, column_name, list_position(titles, column_name) AS position,
       CASE WHEN column_name IN ('tier_id', 'affordability_tier') THEN 'int'
            WHEN regexp_matches(column_name, '^median_|^fmr_|_ratio$|_index$') THEN 'double'
            ELSE 'string' END AS data_type,
       row_count AS rows_dropped, 0::BIGINT AS rows_now
FROM (SELECT *, unnest(titles) AS column_name FROM layouts) JOIN ({TABLE_SIZES}) USING (table_name)
"""

STORED_ZIPS = f"""
{WITH_VIEW}
SELECT zip, zip_info.fips, zip_info.median_home_value, affordability_index, affordability_tier,
       coalesce(served, 0) AS view_rows
FROM zip_info LEFT JOIN scores USING (zip)
LEFT JOIN (SELECT zip, count(*) AS served FROM view_rows GROUP BY zip) USING (zip)
"""


def _build_audit_sql(
    name: str, relation: str, first_key: str, *other_keys: str, kind: str = "table"
) -> str:
    has_null_key = " OR ".join(
        f"{column} IS NULL" for column in (first_key, *other_keys)
    )
    preview_keys = f"(list({first_key} ORDER BY {first_key}) FILTER ({first_key} IS NOT NULL))[1:5]"
    return f"""
    SELECT '{name}' AS object_name, '{kind}' AS kind, true AS present, count(*) AS row_count,
           count(*) FILTER ({has_null_key}) AS null_key_rows,
           coalesce(array_to_string({preview_keys}, '|'), '') AS preview
    FROM {relation}
    """


STORE_AUDIT = f"""
{WITH_VIEW}
{_build_audit_sql("state_info", "state_info", "state_fips")}
UNION ALL {_build_audit_sql("county_info", "county_info", "fips")}
UNION ALL {_build_audit_sql("acs_income_info", "acs_income_info", "fips")}
UNION ALL {_build_audit_sql("zip_info", "zip_info", "zip")}
UNION ALL {_build_audit_sql("hud_rent_info", "hud_rent_info", "hud_area_name", "fips")}
UNION ALL {_build_audit_sql("affordability_tiers", f"({TIER_TABLE})", "affordability_tier")}
UNION ALL {_build_audit_sql("affordability_metrics", "scores", "zip")}
UNION ALL {_build_audit_sql("zip_affordability_view", "view_rows", "zip", kind="view")}
"""
