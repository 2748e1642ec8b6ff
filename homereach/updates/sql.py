"""DuckDB reference queries for the tables after all changes are applied."""

from homereach.history.sql import VALUE_HISTORY
from homereach.model.sql import ZIP_SCORES, build_scoring_ctes, build_source_ctes
from homereach.sources.sql import CLEAN_RENTS, LATEST_MONTH, RENT_NOTICES, VALID_UPDATES
from homereach.streaming.sql import LATEST_VALUES

_RENT_COLUMNS = "hud_area_name, fips, fmr_1br, fmr_2br, fmr_3br"
_HAS_KEY = "hud_area_name IS NOT NULL AND fips IS NOT NULL"

RENT_TABLE = f"SELECT DISTINCT {_RENT_COLUMNS} FROM ({CLEAN_RENTS})"

MERGED_RENTS = f"""
WITH stored AS ({RENT_TABLE}), winners AS (
    SELECT * FROM ({RENT_NOTICES}) WHERE {_HAS_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY hud_area_name, fips ORDER BY published_at DESC, revision_id DESC) = 1
)
SELECT *, 'kept' AS change, NULL::BIGINT AS revision_id
FROM stored ANTI JOIN winners USING (hud_area_name, fips)
UNION ALL
SELECT {_RENT_COLUMNS}, 'replaced', revision_id
FROM winners SEMI JOIN stored USING (hud_area_name, fips)
UNION ALL
SELECT {_RENT_COLUMNS}, 'inserted', revision_id
FROM winners ANTI JOIN stored USING (hud_area_name, fips)
"""

RENT_VERSIONS = f"""
WITH entries AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM ({RENT_TABLE}) WHERE {_HAS_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY hud_area_name, fips ORDER BY fmr_2br, fmr_1br, fmr_3br) = 1
    UNION ALL
    SELECT {_RENT_COLUMNS}, published_at FROM ({RENT_NOTICES}) WHERE {_HAS_KEY}
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY hud_area_name, fips, published_at)
), changes AS (
    SELECT * FROM entries
    QUALIFY [fmr_1br, fmr_2br, fmr_3br] IS DISTINCT FROM lag([fmr_1br, fmr_2br, fmr_3br]) OVER (
        PARTITION BY hud_area_name, fips ORDER BY valid_from NULLS FIRST)
)
SELECT hud_area_name, fips, (row_number() OVER in_time)::INT AS version, fmr_1br, fmr_2br, fmr_3br,
       valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_time AS (PARTITION BY hud_area_name, fips ORDER BY valid_from NULLS FIRST)
"""

MERGED_HISTORY = f"""
WITH winners AS (
    SELECT * FROM ({VALID_UPDATES})
    QUALIFY row_number() OVER (
        PARTITION BY zip, month_end ORDER BY published_at DESC, update_id DESC) = 1
)
SELECT zip, month_end, coalesce(winners.home_value, stored.home_value) AS home_value, update_id,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN stored.home_value IS NULL THEN 'inserted' ELSE 'replaced' END AS change
FROM ({VALUE_HISTORY}) AS stored FULL JOIN winners USING (zip, month_end)
"""

RESCORED = f"""
WITH {build_source_ctes()},
new_rents AS ({MERGED_RENTS}),
new_zips AS (
    SELECT zip_info.* REPLACE (coalesce(home_value, median_home_value) AS median_home_value)
    FROM zip_info
    LEFT JOIN (FROM ({LATEST_VALUES}) WHERE month_end >= {LATEST_MONTH}) USING (zip)
),
{build_scoring_ctes("new_zips", "new_rents")}
SELECT zip, scores.median_home_value, scores.affordability_index, scores.affordability_tier,
       old.affordability_tier AS old_tier
FROM scores LEFT JOIN ({ZIP_SCORES}) AS old USING (zip)
"""
