"""DuckDB reference queries for the output of the streaming jobs once all input is processed."""

from homereach.functions.sql import index, ordered_mean, tier_from_scores
from homereach.model.sql import WITH_SCORES
from homereach.serving.sql import ZIP_ANSWERS
from homereach.sources.sql import RENT_RECORDS, REQUESTS, VALID_UPDATES

LATEST_VALUES = f"""
SELECT zip, month_end, home_value, published_at, update_id FROM ({VALID_UPDATES})
QUALIFY row_number() OVER (
    PARTITION BY zip ORDER BY month_end DESC, published_at DESC, update_id DESC) = 1
"""

TIMED_ANSWERS = f"""
SELECT request_id, requested_at, answers.* EXCLUDE (request_id)
FROM ({ZIP_ANSWERS}) AS answers JOIN ({REQUESTS}) AS requests USING (request_id)
"""

DAILY_DEMAND = f"""
{WITH_SCORES}
SELECT requested_at::DATE AS day, affordability_index IS NOT NULL AS found, state_name,
       count(*) AS requests, count(*) FILTER (affordability_tier >= 4) AS affordable_requests,
       avg(affordability_index) AS mean_index
FROM ({REQUESTS}) LEFT JOIN scores USING (zip) GROUP BY ALL
"""

YEARLY_RENTS = f"""
SELECT records.data_year, hud_area_name, fips, fmr_1br, fmr_2br, fmr_3br, file_id,
       count(DISTINCT file_id) OVER same_key AS deliveries
FROM ({RENT_RECORDS}) AS records JOIN source_files USING (file_id)
WHERE hud_area_name IS NOT NULL AND fips IS NOT NULL
WINDOW same_key AS (PARTITION BY records.data_year, hud_area_name, fips)
QUALIFY row_number() OVER (same_key ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
"""

TIER_ALERTS = f"""
{WITH_SCORES},
judged AS (
    SELECT update_id, zip, month_end, {ordered_mean("area_index")} AS new_index
    FROM (
        SELECT *, {index("home_value", "fmr_2br")} AS area_index
        FROM ({VALID_UPDATES}) JOIN areas USING (zip)
    ) WHERE area_index IS NOT NULL GROUP BY update_id, zip, month_end
)
SELECT * FROM (
    SELECT judged.*, affordability_tier AS stored_tier,
           {tier_from_scores("new_index", "scores")} AS new_tier
    FROM judged JOIN scores USING (zip)
) WHERE new_tier <> stored_tier
"""

STALE_RESPONSES = f"""
SELECT request_id, update_id, zip, requested_at, received_at, month_end, home_value
FROM ({REQUESTS}) JOIN ({VALID_UPDATES}) USING (zip)
WHERE received_at > requested_at AND received_at <= requested_at + INTERVAL 24 HOURS
"""
