"""DuckDB reference queries for the serving view and the results derived from it."""

from homereach.functions.sql import normalize_text, percentile, strip_whitespace
from homereach.model.sql import TIER_TABLE, WITH_SCORES
from homereach.sources.sql import LATEST_MONTH, REQUESTS, TYPED_HOMES, VALID_UPDATES

_ORDER = """affordability_index DESC, zip, fmr_2br, fmr_1br, fmr_3br, city, state_name,
    median_home_value, median_household_income"""

WITH_VIEW = f"""
{WITH_SCORES},
view_rows AS (
    SELECT zip, city, areas.state_name, areas.median_home_value, fmr_1br, fmr_2br, fmr_3br,
           median_household_income, scores.affordability_index, description
    FROM areas JOIN scores USING (zip) JOIN ({TIER_TABLE}) USING (affordability_tier)
),
answers AS (SELECT * RENAME (description AS tier_description) FROM view_rows),
first_answers AS (
    SELECT * FROM answers QUALIFY row_number() OVER (PARTITION BY zip ORDER BY {_ORDER}) = 1
),
state_lists AS (
    SELECT row_number() OVER (PARTITION BY state_name ORDER BY {_ORDER})::INT AS position, *
    FROM answers
)
"""

ZIP_ANSWERS = f"""
{WITH_VIEW}
SELECT request_id, requests.zip, first_answers.zip IS NOT NULL AS found,
       first_answers.* EXCLUDE (zip)
FROM ({REQUESTS}) AS requests LEFT JOIN first_answers ON requests.zip = first_answers.zip
"""

TOP_LIST_ANSWERS = f"""
{WITH_VIEW},
asked AS (
    SELECT DISTINCT request_id, {normalize_text("state_name")} AS state,
           CASE WHEN regexp_full_match(top_n, '[0-9]+') THEN top_n::DOUBLE END AS wanted
    FROM top_requests
)
SELECT request_id, coalesce(position, 0) AS position,
       CASE WHEN wanted IS NULL THEN 'invalid' WHEN position IS NULL THEN 'empty' ELSE 'ok' END
           AS status,
       state_lists.* EXCLUDE (position)
FROM asked LEFT JOIN state_lists ON state = state_name AND position <= wanted
"""

TOP_OF_EVERY_STATE = f"""
{WITH_VIEW}
SELECT row_number() OVER (PARTITION BY state_name ORDER BY {_ORDER})::INT AS position, *
FROM first_answers WHERE state_name IS NOT NULL QUALIFY position <= 10
"""

_OUTPUT_COLUMNS = """zip, city, state_name, county_name, fips, price_to_income_ratio,
    annual_rent_to_income_ratio, rent_to_home_value_ratio"""

TOP_AREAS = f"""
{WITH_SCORES}
SELECT row_number() OVER (ORDER BY affordability_index DESC, {_OUTPUT_COLUMNS})::INT AS position,
       {_OUTPUT_COLUMNS}, affordability_index
FROM areas QUALIFY position <= 20
"""

AREA_RANKING = f"""
{WITH_SCORES}
SELECT row_number() OVER (ORDER BY affordability_index DESC, zip, hud_area_name, fips) AS position,
       zip, hud_area_name, fips, affordability_index,
       CASE WHEN affordability_index IS NOT NULL
            THEN {percentile("affordability_index", "affordability_index IS NULL")}
       END AS affordability_percentile
FROM areas
"""

_MISSING = "'None'"


def _normalize_zero_sql(column: str) -> str:
    """Build SQL to normalize negative zero, which DuckDB preserves but the stored tables do not."""
    return f"if({column} = 0, 0, {column})"


def _format_amount_sql(column: str) -> str:
    return rf"coalesce(regexp_replace({_normalize_zero_sql(column)}::VARCHAR, '\.0$', ''), {_MISSING})"


REPORT_TEXTS = f"""
{WITH_VIEW}
SELECT zip,
    concat_ws(chr(10),
        'Affordability metrics for zip code ' || zip || ':',
        'City: ' || coalesce(city, {_MISSING}),
        'State: ' || coalesce(state_name, {_MISSING}),
        'Median Home Value: $' || coalesce(
            printf('%.2f', {_normalize_zero_sql("median_home_value")}), {_MISSING}),
        'FMR 1BR: $' || {_format_amount_sql("fmr_1br")},
        'FMR 2BR: $' || {_format_amount_sql("fmr_2br")},
        'FMR 3BR: $' || {_format_amount_sql("fmr_3br")},
        'Median Household Income: $' || {_format_amount_sql("median_household_income")},
        'Affordability Index: ' || printf('%.2f', affordability_index),
        'Affordability Description: ' || tier_description) AS report,
    printf('Zip Code: %s, City: %s, Affordability Index: %.2f',
           zip, coalesce(city, {_MISSING}), affordability_index) AS list_line
FROM first_answers
"""

TOP_LIST_LINES = f"""
WITH listed AS ({TOP_LIST_ANSWERS}),
typed AS (
    SELECT DISTINCT request_id, ltrim(top_n, '0') AS n,
           coalesce({strip_whitespace("state_name")}, {_MISSING}) AS state
    FROM top_requests
)
SELECT request_id, 0 AS position,
       if(status = 'ok', printf('Top %s affordable zip codes in %s:', n, state),
          printf('Failed to retrieve top affordable zip codes for state %s.', state)) AS line
FROM listed JOIN typed USING (request_id) WHERE position <= 1
UNION ALL
SELECT request_id, position, printf('Zip Code: %s, City: %s, Affordability Index: %.2f',
                                    zip, coalesce(city, {_MISSING}), affordability_index)
FROM listed WHERE position > 0
"""

MISSED_LOOKUPS = f"""
{WITH_SCORES}
SELECT zip,
       CASE WHEN zip IS NULL THEN 'blank'
            WHEN zip IN (SELECT zip FROM zip_info) THEN 'unscored'
            WHEN regexp_full_match(zip, '[0-9]+') THEN 'unknown' ELSE 'malformed' END AS reason,
       count(*) AS requests,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM ({REQUESTS}) ANTI JOIN scores USING (zip) GROUP BY zip
"""

VALUES_AS_OF = f"""
WITH released AS (
    SELECT zip, {LATEST_MONTH} AS month_end, max(median_home_value) AS home_value
    FROM ({TYPED_HOMES}) WHERE median_home_value IS NOT NULL GROUP BY zip
), updates AS (SELECT * FROM ({VALID_UPDATES}) WHERE month_end >= {LATEST_MONTH})
SELECT request_id, requests.zip, update_id,
       coalesce(updates.month_end, released.month_end) AS month_end,
       coalesce(updates.home_value, released.home_value) AS home_value
FROM ({REQUESTS}) AS requests
LEFT JOIN released ON released.zip = requests.zip
LEFT JOIN updates ON updates.zip = requests.zip AND received_at <= requested_at
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY updates.month_end DESC, published_at DESC, update_id DESC) = 1
"""
