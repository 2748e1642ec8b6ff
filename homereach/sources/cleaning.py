"""Row-level cleaning of the three sources, and the join of ZIPs to counties by name.

The ``typed_*`` functions only convert columns. Deduplication happens once, downstream, on the
columns that each table needs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.codes import (
    normalize_zip,
    fips_from_parts,
    fips_from_rent_code,
)
from homereach.functions.numbers import number
from homereach.functions.text import county_key, normalize_text, split_place, stripped
from homereach.operators.joins import skew_join
from homereach.sources.inputs import read_input
from homereach.sources.layout import (
    HOME_VALUE_COLUMNS,
    INCOME_COLUMNS,
    RENT_COLUMNS,
    SourceLayoutError,
    newest_period,
    require_columns,
    select_string_columns,
)
from homereach.workspace import run_concurrently


@dataclass(frozen=True)
class Sources:
    """The three sources with typed columns, before deduplication."""

    homes: DataFrame
    rents: DataFrame
    income: DataFrame

    @classmethod
    def from_raw(
        cls, homes: DataFrame, rents: DataFrame, income: DataFrame
    ) -> "Sources":
        """Clean the raw sources, reporting all missing columns in one `SourceLayoutError`."""
        typed_dfs, errors = [], []
        for clean, raw in (
            (typed_homes, homes),
            (typed_rents, rents),
            (typed_income, income),
        ):
            try:
                typed_dfs.append(clean(raw))
            except SourceLayoutError as error:
                errors.append(str(error))
        if errors:
            raise SourceLayoutError("; ".join(errors))
        return cls(*typed_dfs)

    @classmethod
    def current(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Load the current release from the tables in ``data_dir``."""
        names = ("home_values", "county_rents", "county_income")
        readers = (partial(read_input, spark, data_dir, name) for name in names)
        return cls.from_raw(*run_concurrently(spark, readers))


def clean_home_columns(value_column: str) -> list[Column]:
    """Return expressions that clean a home value row, reading the amount from ``value_column``."""
    return [
        normalize_zip("regionname").alias("zip"),
        stripped("city").alias("city"),
        normalize_text("state").alias("state"),
        stripped("metro").alias("metro"),
        county_key("countyname").alias("county"),
        number(value_column).alias("median_home_value"),
    ]


def clean_rent_columns() -> list[Column]:
    """Return expressions that clean a rent row. The area name is a key, so it is left unchanged."""
    return [
        normalize_text("stusps").alias("state"),
        county_key("countyname").alias("county"),
        F.col("hud_area_name"),
        fips_from_rent_code("fips").alias("fips"),
        *(
            number(f"fmr_{bedrooms}").alias(f"fmr_{bedrooms}br")
            for bedrooms in (1, 2, 3)
        ),
    ]


def clean_income_columns() -> list[Column]:
    """Return expressions that clean an income row. Sentinel values remain; scoring skips them."""
    county_name, state_name = split_place("name")
    return [
        fips_from_parts(F.col("state"), F.col("county")).alias("fips"),
        F.col("state").alias("state_fips"),
        F.col("county").alias("county_fips"),
        F.col("name").alias("county_full_name"),
        county_name.alias("county_name"),
        state_name.alias("state_name"),
        number("b19013_001e").alias("median_household_income"),
    ]


def typed_homes(raw: DataFrame) -> DataFrame:
    """Clean the latest month of the wide home value source; older month columns are pruned."""
    require_columns(raw, HOME_VALUE_COLUMNS, "home_values")
    _, latest_column = newest_period(raw)
    selected = select_string_columns(
        raw, [*HOME_VALUE_COLUMNS, latest_column], "home_values"
    )
    return selected.select(*clean_home_columns(latest_column))


def typed_rents(raw: DataFrame) -> DataFrame:
    """Return the rent source with county FIPS codes and numeric rents."""
    return select_string_columns(raw, RENT_COLUMNS, "county_rents").select(
        *clean_rent_columns()
    )


def typed_income(raw: DataFrame) -> DataFrame:
    """Return the income source with county FIPS codes, split place names and numeric incomes."""
    return select_string_columns(raw, INCOME_COLUMNS, "county_income").select(
        *clean_income_columns()
    )


def build_county_code_lookup(
    rents: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null FIPS codes for each state and county name in the rent source."""
    return (
        rents.select(*extra_keys, "state", "county", "fips")
        .dropna(subset=["fips"])
        .distinct()
    )


def match_counties(
    homes: DataFrame, rents: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Left join ``fips`` on exact state and county name: one row per code, or null if unmatched."""
    return skew_join(
        homes,
        build_county_code_lookup(rents, extra_keys),
        [*extra_keys, "state", "county"],
        "left",
    )


def load_homes_and_rents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the current typed home values and rents, for jobs that do not need income data."""
    homes = typed_homes(read_input(spark, data_dir, "home_values"))
    return homes, typed_rents(read_input(spark, data_dir, "county_rents"))


def clean_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate rent rows, including town rows that repeat their area's rents."""
    return typed_rents(read_input(spark, data_dir, "county_rents")).distinct()


def clean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate income rows."""
    return typed_income(read_input(spark, data_dir, "county_income")).distinct()


def clean_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the latest month's home values, and add county FIPS codes."""
    homes, rents = load_homes_and_rents(spark, data_dir)
    return match_counties(homes.distinct(), rents)
