"""DuckDB reference queries for the data quality reports."""

from homereach.functions.sql import parse_number, strip_whitespace
from homereach.model.sql import TIER_TABLE, WITH_SCORES
from homereach.sources.sql import (
    CLEAN_HOME_VALUES,
    CLEAN_RENTS,
    HOME_VALUE_CELLS,
    HOME_VALUE_RECORDS,
    INCOME_COLUMNS,
    INCOME_RESPONSE_ROWS,
    RENT_RECORDS,
    SPLIT_FILES,
    TYPED_HOMES,
    with_county_codes,
)

MATCH_TOTALS = f"""
SELECT (SELECT count(*) FROM home_values) AS source_rows,
       count(fips) AS matched, count(*) - count(fips) AS unmatched
FROM ({with_county_codes(TYPED_HOMES, CLEAN_RENTS)})
"""

UNMATCHED_COUNTIES = f"""
SELECT state, county, count(DISTINCT zip) AS zips,
       row_number() OVER (ORDER BY state, county) <= 10 AS in_preview
FROM ({CLEAN_HOME_VALUES}) WHERE fips IS NULL GROUP BY state, county
"""


def _edit_distance_sql(left: str, right: str) -> str:
    """Build SQL for character-level Levenshtein distance.

    DuckDB counts bytes, so each character is first mapped to a single byte.
    """
    alphabet = f"list_sort(list_distinct(string_split({left} || {right}, '')))"

    def encode_single_byte(text: str) -> str:
        encoded_chars = f"[chr(list_position({alphabet}, letter)) FOR letter IN string_split({text}, '')]"
        return f"array_to_string({encoded_chars}, '')"

    return f"""CASE WHEN levenshtein({left}, {right}) > 8 THEN 3
        ELSE levenshtein({encode_single_byte(left)}, {encode_single_byte(right)}) END"""


COUNTY_SUGGESTIONS = f"""
WITH typed AS (
    SELECT state, county FROM ({UNMATCHED_COUNTIES}) WHERE state IS NOT NULL AND county IS NOT NULL
), known AS (
    SELECT DISTINCT state, county AS suggested_county, fips AS suggested_fips,
           regexp_replace(county, ' [^ ]*$', '') AS stem
    FROM ({CLEAN_RENTS}) WHERE county IS NOT NULL AND fips IS NOT NULL
), pairs AS (
    SELECT *, least({_edit_distance_sql("county", "suggested_county")}, {_edit_distance_sql("county", "stem")}) AS distance
    FROM typed JOIN known USING (state)
)
SELECT state, county, suggested_county, suggested_fips, distance::INT AS distance
FROM typed LEFT JOIN (SELECT * FROM pairs WHERE distance <= 2) USING (state, county)
QUALIFY row_number() OVER (
    PARTITION BY state, county ORDER BY distance, suggested_county, suggested_fips) = 1
"""


def _orphan_keys_sql(child_table: str, foreign_key: str, parent_table: str) -> str:
    return f"""
    SELECT '{child_table}' AS child_table, '{foreign_key}' AS child_column,
           {foreign_key}::VARCHAR AS missing_value, count(*) AS child_rows
    FROM {child_table} ANTI JOIN {parent_table} USING ({foreign_key}) WHERE {foreign_key} IS NOT NULL GROUP BY ALL
    """


ORPHANS = f"""
{WITH_SCORES}, affordability_metrics AS (FROM scores)
{_orphan_keys_sql("county_info", "state_fips", "state_info")}
UNION ALL {_orphan_keys_sql("zip_info", "fips", "county_info")}
UNION ALL {_orphan_keys_sql("hud_rent_info", "fips", "county_info")}
UNION ALL {_orphan_keys_sql("acs_income_info", "fips", "county_info")}
UNION ALL {_orphan_keys_sql("affordability_metrics", "zip", "zip_info")}
UNION ALL {_orphan_keys_sql("affordability_metrics", "affordability_tier", f"({TIER_TABLE})")}
"""


def _stage_counts_sql(stage: str, from_clause: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, count(*) AS row_count,
           count(*) - count(affordability_index) AS null_indexes,
           count(*) - count(zip) AS null_zips, count(DISTINCT zip) AS zips,
           count(zip) - count(DISTINCT zip) AS surplus_rows
    FROM {from_clause}
    """


SCORING_STAGES = f"""
{WITH_SCORES}
{_stage_counts_sql("joined", "areas")}
UNION ALL {_stage_counts_sql("indexed", "areas WHERE affordability_index IS NOT NULL")}
UNION ALL {_stage_counts_sql("averaged", "scores")}
"""

UNSCORED_ZIPS = f"""
{WITH_SCORES}
SELECT zip, min(zip_info.fips) AS fips,
       CASE WHEN count(zip_info.fips) = 0 THEN 'no_county_code'
            WHEN count(acs_income_info.fips) = 0 THEN 'county_not_in_income'
            WHEN coalesce(max(median_household_income), 0) <= 0 THEN 'no_income'
            WHEN count(fmr_2br) = 0 THEN 'no_rent'
            WHEN count(median_home_value) = 0 THEN 'no_home_value' ELSE 'other' END AS reason
FROM zip_info
LEFT JOIN acs_income_info ON acs_income_info.fips = zip_info.fips
LEFT JOIN hud_rent_info ON hud_rent_info.fips = zip_info.fips
WHERE zip IS NOT NULL AND zip NOT IN (SELECT zip FROM scores) GROUP BY zip
"""

AMOUNT_PROFILE = f"""
WITH cells(table_name, column_name, cell) AS (
    SELECT 'home_values', period, cell FROM ({HOME_VALUE_CELLS})
    UNION ALL SELECT 'county_rents', 'fmr_1', fmr_1 FROM county_rents
    UNION ALL SELECT 'county_rents', 'fmr_2', fmr_2 FROM county_rents
    UNION ALL SELECT 'county_rents', 'fmr_3', fmr_3 FROM county_rents
    UNION ALL SELECT 'county_income', 'b19013_001e', b19013_001e FROM county_income
)
SELECT table_name, column_name, count(*) - count(filled) AS blank,
       count(filled) - count(amount) AS unreadable, count(amount) AS numbers,
       count(*) FILTER (amount <= 0) AS not_positive,
       min(amount) AS least_value, max(amount) AS greatest_value
FROM (SELECT *, {strip_whitespace("cell")} AS filled, {parse_number("cell")} AS amount FROM cells) GROUP BY ALL
"""

VALUE_OUTLIERS = f"""
WITH amounts AS (
    SELECT DISTINCT zip, fips, median_home_value FROM ({CLEAN_HOME_VALUES})
    WHERE zip IS NOT NULL AND fips IS NOT NULL AND median_home_value IS NOT NULL
), centred AS (
    SELECT *, median(median_home_value) OVER (PARTITION BY fips) AS county_median
    FROM amounts QUALIFY count(*) OVER (PARTITION BY fips) >= 5
), spread AS (
    SELECT *, median(abs(median_home_value - county_median)) OVER (PARTITION BY fips)
        AS county_deviation
    FROM centred
)
SELECT *, 6745e-4 * (median_home_value - county_median) / county_deviation AS robust_score
FROM spread WHERE county_deviation <> 0 AND abs(robust_score) > 3.5
"""


def _preview_sql(source_name: str, query: str) -> str:
    return f"""(
    SELECT '{source_name}' AS source_name, row_number() OVER (ORDER BY cleaned)::INT AS position,
           count(*) OVER () AS cleaned_rows, *
    FROM ({query}) AS cleaned QUALIFY position <= 5
    )"""


CLEANED_PREVIEWS = f"""
{_preview_sql("home_values", CLEAN_HOME_VALUES)} UNION ALL BY NAME {_preview_sql("rents", CLEAN_RENTS)}
"""

DELIVERY_RECONCILIATION = f"""
WITH deliveries AS (
    SELECT 'file' AS kind, file_id AS delivery_id, source_name, data_year, received_at AS arrived,
           status = 'ok' AS accepted, len([line FOR line IN lines[2:] IF line <> '']) AS listed
    FROM ({SPLIT_FILES})
    UNION ALL
    SELECT 'response', response_id, 'income', data_year, fetched_at,
           coalesce(http_status < 400
                    AND list_has_all(arrays[1], ['NAME', 'B19013_001E', 'state', 'county']), false),
           len(arrays) - 1
    FROM (SELECT *, try_cast(try_cast(body AS JSON) AS VARCHAR[][]) AS arrays FROM income_responses)
), cleaned AS (
    SELECT 'file' AS kind, file_id AS delivery_id, line_no AS place,
           json_array(zip, city, state, metro, county, median_home_value) AS content
    FROM ({HOME_VALUE_RECORDS})
    UNION ALL
    SELECT 'file', file_id, line_no,
           json_array(state, county, hud_area_name, fips, fmr_1br, fmr_2br, fmr_3br)
    FROM ({RENT_RECORDS})
    UNION ALL
    SELECT 'response', response_id, row_no,
           json_array(state_fips, county_fips, county_full_name, median_household_income)
    FROM (SELECT response_id, row_no, {INCOME_COLUMNS} FROM ({INCOME_RESPONSE_ROWS}))
), numbered AS (
    SELECT kind, delivery_id, row_number() OVER (
        PARTITION BY source_name, data_year, content ORDER BY arrived, delivery_id, place) AS nth
    FROM cleaned JOIN deliveries USING (kind, delivery_id)
)
SELECT kind, delivery_id, source_name, data_year, accepted, if(accepted, listed, 0) AS records,
       if(accepted, listed, 0) - count(nth) AS set_aside,
       count(*) FILTER (nth > 1) AS repeated, count(*) FILTER (nth = 1) AS fresh
FROM deliveries LEFT JOIN numbered USING (kind, delivery_id)
GROUP BY kind, delivery_id, source_name, data_year, accepted, listed
"""
