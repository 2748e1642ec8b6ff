"""ZIP and county (FIPS) codes, handled as strings that are zero-padded but never truncated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from homereach.functions.numbers import number
from homereach.functions.text import stripped, zero_pad

# A rent code is the county code followed by a five-digit town suffix.
_TOWN_SUFFIX = 100_000
# Codes above this limit can lose precision when parsed as doubles.
_CODE_LIMIT = 1e15


def normalize_zip(text: Column | str) -> Column:
    """Trim a ZIP and zero-pad it to at least five characters for storage and lookups."""
    return zero_pad(stripped(text), 5)


def fips_from_rent_code(rent_code: Column | str) -> Column:
    """Extract a rent code's county FIPS ('100199999.0' -> '01001'), or null if it is invalid."""
    parsed_code = number(rent_code)
    county_code = F.when(
        (parsed_code >= 0) & (parsed_code < _CODE_LIMIT),
        F.floor(parsed_code / _TOWN_SUFFIX),
    )
    return zero_pad(county_code.cast("string"), 5)


def fips_from_parts(state_code: Column, county_code: Column) -> Column:
    """Build a county FIPS code from its state and county components."""
    return F.concat(zero_pad(state_code, 2), zero_pad(county_code, 3))
