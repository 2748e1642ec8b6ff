"""Affordability index formula and tier thresholds."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from homereach.functions.numbers import finite_or_null, positive_or_null, safe_divide

# Weights of the price and rent components of the index.
PRICE_WEIGHT = 0.6
RENT_WEIGHT = 0.4

# Inclusive upper percentile bound of each tier.
TIER_EDGES = {1: 0.1, 2: 0.4, 3: 0.6, 4: 0.9}
TOP_TIER = 5
# Reports count this tier and those above it as affordable.
MIN_AFFORDABLE_TIER = 4


def price_to_income(home_value: Column, income: Column) -> Column:
    """Return home value over annual income. Non-positive incomes are sentinels and yield null."""
    return safe_divide(home_value, positive_or_null(income))


def rent_to_income(monthly_rent: Column, income: Column) -> Column:
    """Return annual rent as a fraction of annual income."""
    return safe_divide(monthly_rent * 12, positive_or_null(income))


def rent_to_home_value(monthly_rent: Column, home_value: Column) -> Column:
    """Return annual rent as a fraction of home value."""
    return safe_divide(monthly_rent * 12, home_value)


def affordability_index(
    home_value: Column,
    monthly_rent: Column,
    income: Column,
    price_weight: Column | float = PRICE_WEIGHT,
    rent_weight: Column | float = RENT_WEIGHT,
) -> Column:
    """Return 100 divided by the weighted price and rent burden; higher is more affordable.

    The result is null if an input is missing, the burden is zero or any step overflows.
    """
    price_burden = F.try_divide(home_value, income)
    rent_burden = F.try_divide(monthly_rent * 12, income)
    weighted_burden = F.when(
        income > 0, price_burden * price_weight + rent_burden * rent_weight
    )
    return safe_divide(F.lit(100.0), finite_or_null(weighted_burden))


def tier_from_cutoffs(value: Column, upper_bounds: Mapping[int, float]) -> Column:
    """Return the lowest tier whose upper bound is at least ``value``, or else the top tier."""
    tier = F.when(value.isNull(), F.lit(None).cast("int"))
    for tier_id, upper_bound in sorted(upper_bounds.items()):
        tier = tier.when(value <= upper_bound, tier_id)
    return tier.otherwise(TOP_TIER)


def tier_from_percentile(percentile: Column) -> Column:
    """Map a percentile to a tier from 1 to 5. Upper bounds are inclusive."""
    return tier_from_cutoffs(percentile, TIER_EDGES)
