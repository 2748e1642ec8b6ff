"""DuckDB reference queries for the analyses."""

from homereach.functions.sql import (
    finite_or_null,
    index,
    ordered_mean,
    percentile,
    tier_from_percentile,
    tier_from_scores,
)
from homereach.history.sql import VALUE_HISTORY
from homereach.model.sql import (
    WITH_SCORES,
    ZIP_SCORES,
    build_ranking_sql,
    build_scoring_ctes,
    build_source_ctes,
)
from homereach.plans.sql import DELIVERED_METRICS, WITH_DELIVERED_SCORES
from homereach.sources.sql import (
    CLEAN_HOME_VALUES,
    CLEAN_INCOME,
    CLEAN_RENTS,
    INCOME_BY_YEAR,
    PLACE_COLUMNS,
    RENT_RECORDS,
    REQUESTS,
)

_TIER_COUNTS = ", ".join(
    f"count(*) FILTER (affordability_tier = {tier_id}) AS tier_{tier_id}"
    for tier_id in range(1, 6)
)

GEOGRAPHY_ROLLUP = f"""
{WITH_SCORES}
SELECT CASE grouping(state_name, fips) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'nation' END
           AS level,
       state_name, fips, count(*) AS zips, avg(affordability_index) AS mean_index,
       median(affordability_index) AS median_index, {_TIER_COUNTS}
FROM scores GROUP BY ROLLUP (state_name, fips) HAVING count(*) > 0
"""

METRO_RANKING = f"""
{WITH_SCORES}
SELECT *, rank() OVER (ORDER BY median_index DESC) AS metro_rank
FROM (
    SELECT metro, count(*) AS zips, count(DISTINCT fips) AS counties,
           (quantile_disc(affordability_index, 0.5) - quantile_disc(-affordability_index, 0.5)) / 2
               AS median_index,
           median(median_home_value) AS median_home_value,
           avg((affordability_tier >= 4)::INT) AS affordable_share
    FROM scores WHERE metro IS NOT NULL GROUP BY metro
)
"""

STATE_TIERS = f"""
{WITH_SCORES}
SELECT *, {tier_from_percentile("state_percentile")} AS state_tier, state_tier - national_tier AS tier_shift
FROM (
    SELECT zip, state_name, affordability_index, affordability_tier AS national_tier,
           {percentile("affordability_index", "state_name")} AS state_percentile
    FROM scores
)
"""

BETTER_ZIPS = f"""
{WITH_SCORES}
SELECT own.zip, own.metro, own.affordability_index, other.zip AS better_zip,
       other.affordability_index AS better_index, other.median_home_value AS better_home_value
FROM scores AS own LEFT JOIN scores AS other
  ON other.metro = own.metro AND other.affordability_index > own.affordability_index
 AND other.median_home_value BETWEEN 9e-1 * own.median_home_value AND 11e-1 * own.median_home_value
WHERE own.metro IS NOT NULL AND own.median_home_value > 0
QUALIFY row_number() OVER (PARTITION BY own.zip ORDER BY better_index DESC, better_zip) = 1
"""

WEIGHT_VARIANTS = f"""
{WITH_SCORES},
variants AS (
    SELECT *, unnest([0, 20, 40, 60, 80, 100]) AS price_weight_pct,
           unnest([0e0, 2e-1, 4e-1, 6e-1, 8e-1, 1e0]) AS price_weight,
           unnest([1e0, 8e-1, 6e-1, 4e-1, 2e-1, 0e0]) AS rent_weight
    FROM areas
), averaged AS (
    SELECT price_weight_pct, zip, {ordered_mean("area_index")} AS affordability_index
    FROM (
        SELECT *,
               {index("median_home_value", "fmr_2br", "price_weight", "rent_weight")} AS area_index
        FROM variants
    ) WHERE zip IS NOT NULL AND area_index IS NOT NULL GROUP BY price_weight_pct, zip
)
SELECT price_weight_pct, zip, affordability_index, affordability_tier,
       affordability_tier
           - max(affordability_tier) FILTER (price_weight_pct = 60) OVER (PARTITION BY zip)
           AS tier_shift
FROM ({build_ranking_sql("FROM averaged", "price_weight_pct")})
"""

BEDROOM_VARIANTS = f"""
{WITH_SCORES},
variants AS (
    SELECT *, unnest([1, 2, 3]) AS bedrooms, unnest([fmr_1br, fmr_2br, fmr_3br]) AS rent FROM areas
), averaged AS (
    SELECT bedrooms, zip,
           {ordered_mean("(rent * 12 / median_household_income)")} AS annual_rent_to_income_ratio,
           {ordered_mean("area_index")} AS affordability_index
    FROM (SELECT *, {index("median_home_value", "rent")} AS area_index FROM variants)
    WHERE zip IS NOT NULL AND area_index IS NOT NULL GROUP BY bedrooms, zip
)
{build_ranking_sql("FROM averaged", "bedrooms")}
"""

AREA_SPREAD = f"""
{WITH_SCORES},
spread AS (
    SELECT zip, count(*) AS areas, min(fmr_2br) AS least_rent, max(fmr_2br) AS greatest_rent,
           min(affordability_index) AS least_index, max(affordability_index) AS greatest_index
    FROM areas WHERE affordability_index IS NOT NULL GROUP BY zip HAVING count(*) > 1
)
SELECT spread.*, affordability_tier, {tier_from_scores("least_index", "scores")} AS least_tier,
       {tier_from_scores("greatest_index", "scores")} AS greatest_tier
FROM spread JOIN scores USING (zip)
"""

_YEARLY_RENTS = f"""
SELECT * FROM ({RENT_RECORDS}) WHERE data_year <> 2022
UNION ALL BY NAME SELECT 2022 AS data_year, * FROM ({CLEAN_RENTS})
"""

_YEARLY_INCOME = f"""
SELECT * FROM ({INCOME_BY_YEAR}) WHERE data_year <> 2022
UNION ALL BY NAME SELECT 2022 AS data_year, * FROM ({CLEAN_INCOME})
"""

RENT_BURDEN = f"""
WITH rents AS (
    SELECT data_year, fips, avg(fmr_2br) AS rent
    FROM (SELECT DISTINCT data_year, fips, hud_area_name, fmr_2br FROM ({_YEARLY_RENTS}))
    WHERE fmr_2br IS NOT NULL GROUP BY ALL
), incomes AS (
    SELECT data_year, fips, max(median_household_income) AS income
    FROM ({_YEARLY_INCOME}) WHERE median_household_income > 0 GROUP BY ALL
), figures AS (SELECT * FROM rents JOIN incomes USING (data_year, fips))
SELECT now.*, now.rent * 12 / now.income AS rent_share,
       now.rent / nullif(past.rent, 0) AS rent_ratio, now.income / past.income AS income_ratio
FROM figures AS now LEFT JOIN figures AS past
  ON past.fips = now.fips AND past.data_year = now.data_year - 1
"""


def _year_scores(year: int) -> str:
    source_ctes = build_source_ctes(
        homes=f"""
        SELECT places.*, home_value AS median_home_value FROM places
        LEFT JOIN history ON history.zip = places.zip AND month_end = DATE '{year}-12-31'
        """,
        rents=f"FROM yearly_rents WHERE data_year = {year}",
        income=f"FROM yearly_income WHERE data_year = {year}",
    )
    return f"""(
    WITH {source_ctes}, {build_scoring_ctes()}
    SELECT {year} AS data_year, zip, affordability_index, percentile, affordability_tier FROM scores
    )"""


YEARLY_SCORES = f"""
WITH places AS MATERIALIZED (SELECT {PLACE_COLUMNS} FROM home_values),
history AS MATERIALIZED ({VALUE_HISTORY}),
yearly_rents AS MATERIALIZED ({_YEARLY_RENTS}),
yearly_income AS MATERIALIZED ({_YEARLY_INCOME})
{" UNION ALL ".join(_year_scores(year) for year in (2020, 2021, 2022))}
"""

RELEASE_CHANGES = f"""
SELECT zip, old.affordability_index AS old_index, new.affordability_index AS new_index,
       new_index / nullif(old_index, 0) AS index_ratio,
       old.affordability_tier AS old_tier, new.affordability_tier AS new_tier,
       CASE WHEN old_tier IS NULL THEN 'added' WHEN new_tier IS NULL THEN 'removed'
            WHEN new_tier > old_tier THEN 'up' WHEN new_tier < old_tier THEN 'down'
            ELSE 'same' END AS change
FROM ({ZIP_SCORES}) AS old FULL JOIN ({DELIVERED_METRICS}) AS new USING (zip)
"""

MARKET_REGIONS = f"""
WITH RECURSIVE members AS MATERIALIZED (
    SELECT fips, 'area ' || hud_area_name AS shared FROM ({CLEAN_RENTS}) WHERE fips IS NOT NULL
    UNION SELECT fips, 'metro ' || metro FROM ({CLEAN_HOME_VALUES}) WHERE fips IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT one.fips, other.fips AS linked
    FROM members AS one JOIN members AS other USING (shared)
), reach(fips, reached) AS (
    SELECT DISTINCT fips, fips FROM members
    UNION SELECT reach.fips, linked FROM reach JOIN links ON links.fips = reached
)
SELECT fips, min(reached) AS region_fips, count(*) AS region_counties FROM reach GROUP BY fips
"""

FREQUENT_ZIPS = f"""
SELECT zip, count(*) AS estimated_requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM ({REQUESTS}) WHERE zip IS NOT NULL GROUP BY zip
QUALIFY estimated_requests >= total_requests * 15e-4
"""


def _index_with_rents_of(areas_table: str) -> str:
    return f"""(
    SELECT zip, {ordered_mean("area_index")} AS mixed_index FROM (
        SELECT zip, {index("median_home_value", "fmr_2br")} AS area_index
        FROM (SELECT zip, fmr_2br FROM {areas_table}) JOIN mixed_inputs USING (zip)
    ) GROUP BY zip
    )"""


def _factor(numerator: str, denominator: str) -> str:
    return finite_or_null(f"{numerator} / nullif({denominator}, 0)")


INDEX_FACTORS = f"""
WITH old_areas AS ({WITH_SCORES} FROM areas WHERE affordability_index IS NOT NULL),
new_areas AS ({WITH_DELIVERED_SCORES} FROM areas WHERE affordability_index IS NOT NULL),
mixed_inputs AS (
    FROM (
        SELECT zip, {ordered_mean("affordability_index")} AS old_index,
               min(median_household_income) AS median_household_income
        FROM old_areas GROUP BY zip
    ) JOIN (
        SELECT zip, {ordered_mean("affordability_index")} AS new_index,
               min(median_home_value) AS median_home_value
        FROM new_areas GROUP BY zip
    ) USING (zip)
)
SELECT zip, old_index, new_index, {_factor("a.mixed_index", "old_index")} AS value_factor,
       {_factor("b.mixed_index", "a.mixed_index")} AS rent_factor,
       {_factor("new_index", "b.mixed_index")} AS income_factor
FROM mixed_inputs JOIN {_index_with_rents_of("old_areas")} AS a USING (zip)
JOIN {_index_with_rents_of("new_areas")} AS b USING (zip)
"""
