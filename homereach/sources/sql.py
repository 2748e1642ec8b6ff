"""DuckDB SQL definitions of the cleaned and parsed sources."""

from homereach.functions.sql import (
    normalize_zip,
    county_key,
    normalize_text,
    parse_number,
    strip_whitespace,
    zero_pad,
)

_COUNTY_DIGITS = f"floor({parse_number('fips')} / 1e5)::BIGINT::VARCHAR"

RENT_COLUMNS = f"""
    {normalize_text("stusps")} AS state, {county_key("countyname")} AS county, hud_area_name,
    CASE WHEN {parse_number("fips")} >= 0 AND {parse_number("fips")} < 1e15
         THEN {zero_pad(_COUNTY_DIGITS, 5)} END AS fips,
    {parse_number("fmr_1")} AS fmr_1br, {parse_number("fmr_2")} AS fmr_2br, {parse_number("fmr_3")} AS fmr_3br
"""

PLACE_COLUMNS = f"""
    {normalize_zip("regionname")} AS zip, {strip_whitespace("city")} AS city, {normalize_text("state")} AS state,
    {strip_whitespace("metro")} AS metro, {county_key("countyname")} AS county
"""

INCOME_COLUMNS = f"""
    {zero_pad("state", 2)} || {zero_pad("county", 3)} AS fips,
    state AS state_fips, county AS county_fips, name AS county_full_name,
    {normalize_text("regexp_extract(name, '^[^,]*')")} AS county_name,
    {normalize_text("regexp_extract(name, '(?s),(.*)', 1)")} AS state_name,
    {parse_number("b19013_001e")} AS median_household_income
"""

HOME_VALUE_CELLS = r"""
SELECT *, strptime(period, 'm_%Y_%m_%d')::DATE AS month_end
FROM home_values UNPIVOT INCLUDE NULLS (cell FOR period IN (COLUMNS('^m_\d{4}_\d{2}_\d{2}$')))
"""

LATEST_MONTH = f"(SELECT max(month_end) FROM ({HOME_VALUE_CELLS}))"

TYPED_HOMES = f"""
SELECT {PLACE_COLUMNS}, {parse_number("cell")} AS median_home_value
FROM ({HOME_VALUE_CELLS}) WHERE month_end = {LATEST_MONTH}
"""

CLEAN_RENTS = f"SELECT DISTINCT {RENT_COLUMNS} FROM county_rents"

CLEAN_INCOME = f"SELECT DISTINCT {INCOME_COLUMNS} FROM county_income"


def with_county_codes(homes_sql: str, rents_sql: str) -> str:
    return f"""
    SELECT homes.*, fips
    FROM ({homes_sql}) AS homes
    LEFT JOIN (SELECT DISTINCT state, county, fips FROM ({rents_sql}) WHERE fips IS NOT NULL) AS codes
      USING (state, county)
    """


CLEAN_HOME_VALUES = (
    f"SELECT DISTINCT * FROM ({with_county_codes(TYPED_HOMES, CLEAN_RENTS)})"
)

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _split_fields_sql(line: str) -> str:
    unquoted = """if(field[1] = '"', replace(field[2:-2], '""', '"'), field)"""
    parsed_fields = f"regexp_extract_all({line} || ',', '{_FIELD_PATTERN},', 1)"
    return f"[nullif({unquoted}, '') FOR field IN {parsed_fields}]"


SPLIT_FILES = rf"""
WITH split AS (
    SELECT *, regexp_split_to_array(
        regexp_replace(coalesce(content, ''), '^\x{{FEFF}}', ''), '\r?\n') AS lines,
        CASE source_name
            WHEN 'home_values' THEN ['regionname', 'city', 'state', 'metro', 'countyname']
            WHEN 'rents'
            THEN ['stusps', 'countyname', 'hud_area_name', 'fips', 'fmr_1', 'fmr_2', 'fmr_3']
            ELSE [] END AS required
    FROM source_files
), named AS (
    SELECT *, [{normalize_text("title")} FOR title IN {_split_fields_sql("lines[1]")}] AS titles FROM split
)
SELECT *,
    coalesce(array_to_string(
        [title FOR title IN required IF NOT list_contains(titles, title)], ','), ''
    ) AS missing_columns,
    CASE WHEN source_name = 'home_values' THEN
        list_max([title FOR title IN titles IF regexp_matches(title, '^[0-9]{{4}}.*-')])
    END AS newest_period,
    CASE WHEN required = [] THEN 'unknown_source'
         WHEN missing_columns <> '' THEN 'missing_columns'
         WHEN source_name = 'home_values' AND newest_period IS NULL THEN 'no_period'
         ELSE 'ok' END AS status
FROM named
"""

FILE_HEADERS = f"""
SELECT file_id, source_name, status, missing_columns, newest_period FROM ({SPLIT_FILES})
"""


def _records(source_name: str, *columns: str) -> str:
    select_list = ", ".join(
        f"fields[list_position(titles, '{column}')] AS {column}" for column in columns
    )
    return f"""
    SELECT file_id, line_no::INT AS line_no, data_year, newest_period AS period, {select_list},
           fields[list_position(titles, newest_period)] AS cell
    FROM (
        SELECT *, {_split_fields_sql("line")} AS fields
        FROM (
            SELECT file_id, data_year, newest_period, titles,
                   unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM ({SPLIT_FILES}) WHERE status = 'ok' AND source_name = '{source_name}'
        )
        WHERE line_no > 1 AND regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
    )
    WHERE len(fields) = len(titles)
    """


HOME_VALUE_RECORDS = f"""
SELECT file_id, line_no, data_year, period, {PLACE_COLUMNS}, {parse_number("cell")} AS median_home_value
FROM ({_records("home_values", "regionname", "city", "state", "metro", "countyname")})
"""

_RENT_HEADER_NAMES = (
    "stusps",
    "countyname",
    "hud_area_name",
    "fips",
    "fmr_1",
    "fmr_2",
    "fmr_3",
)

RENT_RECORDS = f"""
SELECT file_id, line_no, data_year, {RENT_COLUMNS} FROM ({_records("rents", *_RENT_HEADER_NAMES)})
"""

INCOME_RESPONSE_ROWS = """
WITH parsed AS (
    SELECT *, try_cast(try_cast(body AS JSON) AS VARCHAR[][]) AS arrays
    FROM income_responses WHERE http_status < 400
), listed AS (
    SELECT response_id, data_year, arrays[1] AS titles,
           unnest(arrays) AS cells, generate_subscripts(arrays, 1) - 1 AS row_no
    FROM parsed WHERE list_has_all(arrays[1], ['NAME', 'B19013_001E', 'state', 'county'])
)
SELECT response_id, row_no::INT AS row_no, data_year,
       cells[list_position(titles, 'NAME')] AS name,
       cells[list_position(titles, 'B19013_001E')] AS b19013_001e,
       cells[list_position(titles, 'state')] AS state,
       cells[list_position(titles, 'county')] AS county
FROM listed WHERE row_no > 0 AND len(cells) = len(titles)
"""

INCOME_BY_YEAR = (
    f"SELECT DISTINCT data_year, {INCOME_COLUMNS} FROM ({INCOME_RESPONSE_ROWS})"
)

VALID_UPDATES = f"""
SELECT DISTINCT * FROM (
    SELECT update_id, {normalize_zip("regionname")} AS zip, month_end,
           {parse_number("home_value")} AS home_value, published_at, received_at
    FROM home_value_updates
) WHERE zip IS NOT NULL AND month_end IS NOT NULL AND home_value IS NOT NULL
"""

RENT_NOTICES = (
    f"SELECT DISTINCT revision_id, published_at, {RENT_COLUMNS} FROM rent_revisions"
)

REQUESTS = f"""
SELECT DISTINCT request_id, requested_at, {normalize_zip("zip_code")} AS zip FROM zip_requests
"""
