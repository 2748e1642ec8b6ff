"""Normalization of names and other free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's trim() removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def stripped(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparing states and header names."""
    return F.lower(stripped(text))


def county_key(county_name: Column | str) -> Column:
    """Build the county join key by trimming, lowercasing and collapsing whitespace."""
    return F.regexp_replace(normalize_text(county_name), r"(?U)\s+", " ")


def drop_last_word(key: Column | str) -> Column:
    """Drop the last word (e.g. 'county' or 'parish') of a `county_key`, unless it has only one."""
    return F.regexp_replace(key, r" [^ ]*\z", "")


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad a code with zeros. Unlike lpad(), this never truncates longer codes."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(width)), "0")


def split_place(place_name: Column | str) -> tuple[Column, Column]:
    """Split "County, State" into a normalized county and state; state is null without a comma."""
    parts = F.split(place_name, ",", 2)
    return normalize_text(F.get(parts, 0)), normalize_text(F.get(parts, 1))
