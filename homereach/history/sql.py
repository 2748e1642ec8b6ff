"""DuckDB reference queries for the monthly history jobs."""

from homereach.functions.sql import normalize_zip, index, parse_number, ordered_mean
from homereach.model.sql import WITH_SCORES, build_ranking_sql
from homereach.sources.sql import CLEAN_HOME_VALUES, HOME_VALUE_CELLS, PLACE_COLUMNS

VALUE_HISTORY = f"""
SELECT zip, month_end, max(amount) AS home_value
FROM (
    SELECT {normalize_zip("regionname")} AS zip, month_end, {parse_number("cell")} AS amount
    FROM ({HOME_VALUE_CELLS})
) WHERE zip IS NOT NULL AND amount IS NOT NULL GROUP BY zip, month_end
"""

ZIP_STATES = f"""
SELECT zip, min(state) AS state FROM (SELECT {PLACE_COLUMNS} FROM home_values) GROUP BY zip
"""

_MONTH = "year(month_end) * 12 + month(month_end)"
_WITH_HISTORY = (
    f"WITH history AS (SELECT *, {_MONTH} AS month_no FROM ({VALUE_HISTORY}))"
)

GROWTH = f"""
{_WITH_HISTORY}
SELECT now.zip, now.month_end, now.home_value,
       now.home_value / max(past.home_value)
           FILTER (past.month_no = now.month_no - 1 AND past.home_value > 0) - 1 AS month_growth,
       now.home_value / max(past.home_value)
           FILTER (past.month_no = now.month_no - 12 AND past.home_value > 0) - 1 AS year_growth,
       avg(past.home_value) FILTER (past.month_no > now.month_no - 12) AS trailing_mean,
       (count(*) FILTER (past.month_no > now.month_no - 12))::INT AS trailing_months
FROM history AS now JOIN history AS past
  ON past.zip = now.zip AND past.month_no BETWEEN now.month_no - 12 AND now.month_no
GROUP BY now.zip, now.month_end, now.home_value
"""

FILLED_GAPS = f"""
{_WITH_HISTORY},
gaps AS (
    SELECT DISTINCT {normalize_zip("regionname")} AS zip, month_end, {_MONTH} AS month_no
    FROM ({HOME_VALUE_CELLS})
    EXCEPT SELECT zip, month_end, month_no FROM history
)
SELECT gaps.zip, gaps.month_end,
       earlier.home_value + coalesce((later.home_value - earlier.home_value)
           * (gaps.month_no - earlier.month_no) / (later.month_no - earlier.month_no), 0)
           AS home_value,
       if(later.zip IS NULL, 'carried', 'interpolated') AS method,
       (gaps.month_no - earlier.month_no)::INT AS months_since_known
FROM gaps
ASOF JOIN history AS earlier ON earlier.zip = gaps.zip AND earlier.month_no < gaps.month_no
ASOF LEFT JOIN history AS later ON later.zip = gaps.zip AND later.month_no > gaps.month_no
"""

DRAWDOWNS = f"""
SELECT zip, first(month_end ORDER BY home_value DESC, month_end) AS peak_month,
       max(home_value) AS peak_value, max(month_end) AS last_month,
       arg_max(home_value, month_end) AS last_value,
       1 - arg_max(home_value, month_end) / max(home_value) AS current_fall,
       max(1 - home_value / peak) AS worst_fall
FROM (
    SELECT *, max(home_value) OVER (PARTITION BY zip ORDER BY month_end) AS peak
    FROM ({VALUE_HISTORY}) WHERE home_value > 0
) GROUP BY zip
"""

COUNTY_QUARTILES = f"""
SELECT fips, month_end, count(*) AS zips, quantile_cont(home_value, 0.25) AS lower_quartile,
       quantile_cont(home_value, 0.5) AS median_value,
       quantile_cont(home_value, 0.75) AS upper_quartile
FROM ({VALUE_HISTORY})
JOIN (SELECT DISTINCT zip, fips FROM ({CLEAN_HOME_VALUES}) WHERE fips IS NOT NULL) USING (zip)
GROUP BY ALL
"""

MONTHLY_TIERS = f"""
{WITH_SCORES},
monthly AS (
    SELECT month_end, zip, {ordered_mean("area_index")} AS affordability_index
    FROM (
        SELECT month_end, zip, {index("home_value", "fmr_2br")} AS area_index
        FROM areas JOIN ({VALUE_HISTORY}) USING (zip)
    ) WHERE area_index IS NOT NULL GROUP BY month_end, zip
)
{build_ranking_sql("FROM monthly", "month_end")}
"""

TIER_TRANSITIONS = f"""
WITH tiers AS (SELECT *, {_MONTH} AS month_no FROM ({MONTHLY_TIERS})),
months AS (
    SELECT DISTINCT month_end, month_no FROM tiers
    WHERE month_no - 12 IN (SELECT month_no FROM tiers)
), moves AS (
    SELECT month_no, coalesce(from_tier, 0) AS from_tier, coalesce(to_tier, 0) AS to_tier
    FROM (SELECT zip, month_no + 12 AS month_no, affordability_tier AS from_tier FROM tiers)
    FULL JOIN (SELECT zip, month_no, affordability_tier AS to_tier FROM tiers) USING (zip, month_no)
)
SELECT month_end, from_tier, to_tier, count(*) AS zips,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_tier) AS share
FROM moves JOIN months USING (month_no) GROUP BY month_end, from_tier, to_tier
"""


def _iteration_ctes(iteration: int) -> str:
    return f"""
    levels_{iteration} AS MATERIALIZED (
        SELECT zip, avg(y - effect) AS zip_level
        FROM observed JOIN effects_{iteration - 1} USING (state, month_end) GROUP BY zip
    ), effects_{iteration} AS MATERIALIZED (
        SELECT state, month_end, count(*) AS zips, avg(y - zip_level) AS effect
        FROM observed JOIN levels_{iteration} USING (zip) GROUP BY state, month_end
    )"""


PRICE_INDEX = f"""
WITH observed AS MATERIALIZED (
    SELECT state, zip, month_end, ln(home_value) AS y
    FROM ({VALUE_HISTORY}) JOIN ({ZIP_STATES}) USING (zip)
    WHERE home_value > 0 AND state IS NOT NULL
), effects_0 AS (SELECT DISTINCT state, month_end, 0e0 AS effect FROM observed),
{", ".join(_iteration_ctes(iteration) for iteration in range(1, 11))}
SELECT state, month_end, zips,
       100 * exp(effect - first(effect) OVER (PARTITION BY state ORDER BY month_end)) AS price_index
FROM effects_10
"""
