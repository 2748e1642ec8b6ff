"""What columns the sources must have, and which of them are months. Nothing here runs a job."""

import calendar
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from homereach.functions.text import WHITE_SPACE

# The publishers' column names, stripped and lower-cased.
HOME_VALUE_COLUMNS = ("regionname", "city", "state", "metro", "countyname")
RENT_COLUMNS = (
    "stusps",
    "countyname",
    "hud_area_name",
    "fips",
    "fmr_1",
    "fmr_2",
    "fmr_3",
)
INCOME_COLUMNS = ("name", "b19013_001e", "state", "county")

_PERIOD_NAME_PATTERNS = (
    re.compile(r"m_([0-9]{4})_([0-9]{2})_([0-9]{2})"),
    re.compile(r"([0-9]{4})-([0-9]{2})(?:-([0-9]{2}))?"),
)


class SourceLayoutError(ValueError):
    """A source lacks columns that the jobs need."""


def require_columns(raw: DataFrame, names: Sequence[str], source: str) -> None:
    """Raise `SourceLayoutError` naming all of the columns that ``raw`` lacks."""
    header = _normalize_header(raw)
    missing = [name for name in names if name not in header]
    if missing:
        raise SourceLayoutError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def select_string_columns(
    raw: DataFrame, names: Sequence[str], source: str
) -> DataFrame:
    """The required columns as text, found whatever their case and outer white space.

    Of repeated names the first is used.
    """
    require_columns(raw, names, source)
    header = _normalize_header(raw)
    by_position = raw.toDF(*(f"_{position}" for position in range(len(header))))
    return by_position.selectExpr(
        *(f"CAST(_{header.index(name)} AS string) AS `{name}`" for name in names)
    )


def get_period_columns(raw: DataFrame) -> dict[date, str]:
    """The month columns of a wide home value source by their dates, oldest first.

    They are named ``m_YYYY_MM_DD``, ``YYYY-MM-DD`` or ``YYYY-MM``. Having none is an error.
    """
    periods = {
        day: name
        for name in _normalize_header(raw)
        if (day := _parse_period_date(name))
    }
    if not periods:
        raise SourceLayoutError("home_values has no period column such as m_2022_12_31")
    return dict(sorted(periods.items()))


def newest_period(raw: DataFrame) -> tuple[date, str]:
    """The date and name of the newest month column."""
    return max(get_period_columns(raw).items())


def _normalize_header(raw: DataFrame) -> list[str]:
    return [name.strip(WHITE_SPACE).lower() for name in raw.columns]


def _parse_period_date(name: str) -> date | None:
    match = next(
        filter(None, (pattern.fullmatch(name) for pattern in _PERIOD_NAME_PATTERNS)),
        None,
    )
    if match is None:
        return None
    year, month = int(match[1]), int(match[2])
    try:
        return date(year, month, int(match[3] or calendar.monthrange(year, month)[1]))
    except ValueError:
        return None
