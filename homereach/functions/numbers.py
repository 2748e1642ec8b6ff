"""Lenient numeric parsing, safe arithmetic and number formatting.

This library represents missing values only as null. Spark sorts NaN above every number, so a ZIP
with a NaN index would rank as the most affordable in the country.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NUMBER_PATTERN = r"\A[0-9.]+\z"
_LENIENT_NUMBER_PATTERN = r"(?U)\A\s*([0-9.eE+-]+)\s*\z"

# Enough decimal places for any double.
_OPTIONAL_DECIMALS = "0." + "#" * 340
# Enough digit groups for the integer part of any double (up to 309 digits).
_GROUPS, _GROUP_DIGITS = 18, 18
_GROUP_BASE = 10**_GROUP_DIGITS


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and turns the rest into NaN. A comparison would
    # repeat the input expression, multiplying the plan size for nested formulas.
    return F.nanvl(value % math.inf, F.lit(None))


def positive_or_null(value: Column) -> Column:
    """Replace zero and negative values with null."""
    return F.when(value > 0, value)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning null on division by zero or overflow."""
    return finite_or_null(F.try_divide(dividend, divisor))


def number(text: Column | str) -> Column:
    """Parse a decimal string as a finite double, or return null if invalid ('1,200', '$9', 'nan').

    A plain cast would also accept '12d', '0x1p3' and 'Infinity', so the characters are validated
    first. Nearly all values are plain digits, and checking for that fast path is several times
    cheaper than regex extraction.
    """
    text = F.col(text) if isinstance(text, str) else text
    extracted = F.nullif(F.regexp_extract(text, _LENIENT_NUMBER_PATTERN, 1), F.lit(""))
    return finite_or_null(
        F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .otherwise(extracted)
        .try_cast("double")
    )


def with_two_decimals(value: Column) -> Column:
    """Format to two decimal places, rounding the exact double half to even (0.125 -> '0.12')."""
    # Spark prints a double's shortest round-trip representation, which drops the cents from large
    # values. For those, handle the integer and fractional parts separately.
    cents = _format_number(value % 1, "0.00").cast("decimal(3, 2)")
    return (
        F.when(F.abs(value) < 1e12, _format_number(value, "0.00"))
        .when(F.abs(value) < 2.0**62, (value.cast("long") + cents).cast("string"))
        .when(value.isNotNull(), F.concat(_format_large_double(value), F.lit(".00")))
    )


def with_fewest_decimals(value: Column) -> Column:
    """Format without scientific notation, omitting the decimal places for whole numbers."""
    return _format_number(value + 0.0, _OPTIONAL_DECIMALS)


def _format_number(value: Column, pattern: str) -> Column:
    return F.call_function("format_number", value, F.lit(pattern))


def _format_large_double(value: Column) -> Column:
    """Format a double too large for a long by repeatedly doubling its mantissa in digit groups."""

    def double_groups(groups: Column, _: Column) -> Column:
        def double_with_carry(group: Column, index: Column) -> Column:
            carry = F.when(2 * F.get(groups, index + 1) >= _GROUP_BASE, 1).otherwise(0)
            return 2 * group % _GROUP_BASE + carry

        return F.transform(groups, double_with_carry)

    exponent = F.floor(F.log2(F.abs(value))) - 55
    mantissa = (F.abs(value) / F.pow(F.lit(2), exponent)).cast("long")
    initial_groups = F.array_append(
        F.array_repeat(F.lit(0).cast("long"), _GROUPS - 1), mantissa
    )
    groups = F.aggregate(F.sequence(F.lit(1), exponent), initial_groups, double_groups)
    padded_groups = F.transform(
        groups, lambda group: F.lpad(group.cast("string"), _GROUP_DIGITS, "0")
    )
    sign = F.when(value < 0, "-").otherwise("")
    return F.concat(sign, F.ltrim(F.array_join(padded_groups, ""), F.lit("0")))
