"""DuckDB SQL equivalents of the column expressions, used by each package's ``sql`` module.

Those modules are reference implementations that favor clarity over scalability. The tests run
them against views named after the input tables and compare the results with the Spark output.
"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def strip_whitespace(text: str) -> str:
    return f"nullif(regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'), '')"


def normalize_text(text: str) -> str:
    return f"lower({strip_whitespace(text)})"


def county_key(text: str) -> str:
    return f"regexp_replace({normalize_text(text)}, '{WHITESPACE_PATTERN}+', ' ', 'g')"


def zero_pad(code: str, width: int) -> str:
    return f"(repeat('0', {width} - length({code})) || {code})"


def normalize_zip(text: str) -> str:
    return zero_pad(strip_whitespace(text), 5)


def finite_or_null(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def parse_number(text: str) -> str:
    pattern = rf"'^{WHITESPACE_PATTERN}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){WHITESPACE_PATTERN}*$'"
    return finite_or_null(f"try_cast(regexp_extract({text}, {pattern}, 1) AS DOUBLE)")


def index(
    home_value: str,
    monthly_rent: str,
    price_weight: str = "6e-1",
    rent_weight: str = "4e-1",
) -> str:
    income = "(CASE WHEN median_household_income > 0 THEN median_household_income END)"
    weighted_burden = f"({price_weight} * ({home_value} / {income}) + {rent_weight} * ({monthly_rent} * 12 / {income}))"
    return finite_or_null(f"1e2 / {finite_or_null(weighted_burden)}")


def ordered_mean(value: str) -> str:
    sorted_values = f"list({value} ORDER BY {value}) FILTER ({value} IS NOT NULL)"
    return f"(list_reduce({sorted_values}, lambda total, more: total + more) / count({value}))"


def percentile(value: str, partition_by: str = "NULL") -> str:
    rank = f"rank() OVER (PARTITION BY {partition_by} ORDER BY {value})"
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {value})"
    return f"(({rank} + ({tie_count} - 1) / 2e0) / count(*) OVER (PARTITION BY {partition_by}))"


def tier_from_percentile(percentile_rank: str) -> str:
    return (
        f"(CASE WHEN {percentile_rank} <= 1e-1 THEN 1 WHEN {percentile_rank} <= 4e-1 THEN 2 "
        f"WHEN {percentile_rank} <= 6e-1 THEN 3 WHEN {percentile_rank} <= 9e-1 THEN 4 ELSE 5 END)"
    )


def tier_from_scores(value: str, scores_table: str) -> str:
    """Build SQL for the lowest tier in ``scores_table`` whose max index is at least ``value``."""
    return f"""coalesce((
        SELECT min(tier_id) FROM (
            SELECT affordability_tier AS tier_id, max(affordability_index) AS ceiling
            FROM {scores_table} GROUP BY ALL
        ) WHERE ceiling >= {value}), 5)"""
