"""Table schemas, primary and foreign keys, and normalization of the source data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from homereach.functions.literals import constant_rows
from homereach.sources.cleaning import Sources, match_counties
from homereach.workspace import materialize_all


@dataclass(frozen=True)
class Table:
    """A stored table's schema (``name type`` pairs), primary key and optional partition columns.

    Partition columns must be dates or integers.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    partitions: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast this table's columns by name. A missing column raises an error."""
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in self.types.items()
            )
        )


Tables = Mapping[Table, DataFrame]

STATES = Table("state_info", "state_fips string, state_name string", ("state_fips",))
COUNTIES = Table(
    "county_info", "fips string, county_name string, state_fips string", ("fips",)
)
ZIPS = Table(
    "zip_info",
    "zip string, city string, metro string, median_home_value double, fips string",
    ("zip",),
)
RENTS = Table(
    "hud_rent_info",
    "hud_area_name string, fips string, fmr_1br double, fmr_2br double, fmr_3br double",
    ("hud_area_name", "fips"),
)
INCOMES = Table(
    "acs_income_info", "fips string, median_household_income double", ("fips",)
)
TIERS = Table(
    "affordability_tiers",
    "tier_id int, tier_name string, description string",
    ("tier_id",),
)
METRICS = Table(
    "affordability_metrics",
    "zip string, price_to_income_ratio double, rent_to_home_value_ratio double, "
    "annual_rent_to_income_ratio double, affordability_index double, affordability_tier int",
    ("zip",),
)

SOURCE_TABLES = (STATES, COUNTIES, INCOMES, ZIPS, RENTS)
ALL_TABLES = (*SOURCE_TABLES, TIERS, METRICS)

# Latest applied change per key, used to detect stale changes that arrive out of order.
APPLIED_NOTICES = Table(
    "applied_rent_notices",
    f"{RENTS.schema}, published_at timestamp_ntz, revision_id bigint, change string",
    RENTS.key,
)
APPLIED_UPDATES = Table(
    "applied_value_updates",
    "zip string, month_end date, home_value double, published_at timestamp_ntz, update_id bigint",
    ZIPS.key,
)
CHANGES_SINCE_RELEASE = (APPLIED_NOTICES, APPLIED_UPDATES)

RENT_AMOUNTS = ("fmr_1br", "fmr_2br", "fmr_3br")

# (child table, foreign key column, referenced parent table)
FOREIGN_KEYS = (
    (COUNTIES, "state_fips", STATES),
    (ZIPS, "fips", COUNTIES),
    (RENTS, "fips", COUNTIES),
    (INCOMES, "fips", COUNTIES),
    (METRICS, "zip", ZIPS),
    (METRICS, "affordability_tier", TIERS),
)

# Published ID, name and description of each tier.
TIER_LABELS = (
    (1, "Very Unaffordable", "Less affordable than 90% of zipcodes"),
    (
        2,
        "Below Average Affordability",
        "Between 10th and 40th percentile affordability",
    ),
    (3, "Average Affordability", "Between 40th and 60th percentile affordability"),
    (
        4,
        "Above Average Affordability",
        "Between 60th and 90th percentile affordability",
    ),
    (5, "Very Affordable", "More affordable than 90% of zipcodes"),
)


def build_tier_table(spark: SparkSession) -> DataFrame:
    """The five rows of ``affordability_tiers``."""
    return constant_rows(spark, TIER_LABELS, TIERS.schema)


def build_zip_table(
    homes: DataFrame, rents: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build ``zip_info``, keeping ZIPs with no county code or home value."""
    return match_counties(homes, rents, by).select(*by, *ZIPS.columns).distinct()


def build_rent_table(rents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build ``hud_rent_info``, deduplicating towns with the same area, county and rents."""
    return rents.select(*by, *RENTS.columns).distinct()


def normalize(sources: Sources, by: Sequence[str] = ()) -> dict[Table, DataFrame]:
    """Normalize the sources into the five deduplicated source tables.

    Only exact duplicates are dropped. Conflicting rows with the same key are left for key
    validation. ``by`` columns, such as a year, distinguish releases within one set of tables.
    """
    # The survey has one row per county, so the distinct and its join can reuse one shuffle.
    income_by_county = sources.income.repartition(*by, "fips")
    return {
        STATES: sources.income.select(*by, *STATES.columns).distinct(),
        COUNTIES: income_by_county.select(*by, *COUNTIES.columns).distinct(),
        INCOMES: income_by_county.select(*by, *INCOMES.columns).distinct(),
        ZIPS: build_zip_table(sources.homes, sources.rents, by),
        RENTS: build_rent_table(sources.rents, by),
    }


def materialize_tables(tables: Tables) -> dict[Table, DataFrame]:
    """Materialize each table so that repeated reads don't recompute it."""
    return dict(zip(tables, materialize_all(list(tables.values()))))


def load_current_tables(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    """Load the five source tables for the current release without validating their keys."""
    return normalize(Sources.current(spark, data_dir))
