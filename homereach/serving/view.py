"""The serving view: one row per scored ZIP and rent area in its county, with that area's rents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homereach.model.scoring import (
    INDEX,
    TIER,
    join_areas,
    score_areas,
    tier_zips,
    with_tiers,
)
from homereach.model.tables import (
    ALL_TABLES,
    COUNTIES,
    INCOMES,
    RENTS,
    TIER_LABELS,
    ZIPS,
    Tables,
)
from homereach.operators.joins import skew_join
from homereach.operators.means import compute_ordered_means
from homereach.operators.ordering import first_row_per_group
from homereach.store.catalog import Store
from homereach.workspace import materialize

VIEW_NAME = "zip_affordability_view"

# Join the county tables first, so that ZIP rows pass through as few joins as possible.
# Null county codes never reach <=>; it gives that join a shuffle that can be split to handle skew.
VIEW_QUERY = """
SELECT zips.zip, zips.city, states.state_name, zips.median_home_value,
       rents.fmr_1br, rents.fmr_2br, rents.fmr_3br, incomes.median_household_income,
       metrics.affordability_index, tiers.description
FROM {county_info} AS counties
JOIN {state_info} AS states USING (state_fips)
JOIN {acs_income_info} AS incomes USING (fips)
JOIN {hud_rent_info} AS rents USING (fips)
JOIN {zip_info} AS zips ON zips.fips <=> counties.fips
JOIN {affordability_metrics} AS metrics USING (zip)
JOIN {affordability_tiers} AS tiers ON tiers.tier_id = metrics.affordability_tier
"""

_AREA_COLUMNS = (
    "zip",
    "city",
    "state_name",
    "median_home_value",
    "fmr_1br",
    "fmr_2br",
    "fmr_3br",
    "median_household_income",
)
ANSWER_COLUMNS = (*_AREA_COLUMNS, INDEX, "tier_description")

# Sort keys for rows with the same ZIP.
_TIE_BREAKERS = (
    "fmr_2br",
    "fmr_1br",
    "fmr_3br",
    "city",
    "state_name",
    "median_home_value",
    "median_household_income",
)


def publish_view(store: Store) -> None:
    """Create or replace the serving view over the store's seven tables."""
    qualified_names = {table.name: f"{{database}}.{table.name}" for table in ALL_TABLES}
    store.define_view(VIEW_NAME, VIEW_QUERY.format(**qualified_names))
    if not store.has(VIEW_NAME):
        raise RuntimeError(f"{VIEW_NAME} is missing right after it was created")


def read_view(store: Store) -> DataFrame:
    """Read the serving view. It is absent before the first refresh and while one is incomplete."""
    _require_view(store)
    return store.read(VIEW_NAME)


def read_view_for_zip(store: Store, zip_code: Column) -> DataFrame:
    """Read the view rows for one ZIP without scanning or shuffling entire county tables.

    Spark cannot infer a county code predicate from a ZIP filter, so the county code is looked up
    first and pushed down to the county table scans.
    """
    _require_view(store)
    tables, zip_filter = {table.name: store.read(table) for table in ALL_TABLES}, F.col(
        "zip"
    ) == zip_code
    min_fips, max_fips = (
        tables[ZIPS.name].filter(zip_filter).agg(F.min("fips"), F.max("fips")).first()
    )
    fips = F.col("fips")
    # A ZIP can map to multiple counties only if the store does not enforce key constraints.
    county_filter = (
        fips == min_fips if min_fips == max_fips else fips.between(min_fips, max_fips)
    )
    tables |= {
        t.name: tables[t.name].filter(county_filter) for t in (COUNTIES, INCOMES, RENTS)
    }
    return store.spark.sql(VIEW_QUERY, **tables).filter(zip_filter)


def view_rows(tables: Tables) -> DataFrame:
    """Compute the rows the view would contain if these source tables were loaded and scored."""
    areas = materialize(join_areas(tables).select(*_AREA_COLUMNS))
    scores = tier_zips(score_areas(areas)).select(
        "zip", INDEX, _tier_description().alias("description")
    )
    return skew_join(areas, scores, ["zip"])


def build_zip_answers(tables: Tables) -> DataFrame:
    """Compute `first_answer_per_zip` of `view_rows` in the same pass that averages the index."""
    nulls_last_keys = (
        key for name in _TIE_BREAKERS for key in (F.isnull(name), F.col(name))
    )
    areas = score_areas(join_areas(tables)).dropna(subset=["zip"])
    zips = compute_ordered_means(
        areas, ["zip"], [INDEX], [F.min(F.struct(*nulls_last_keys)).alias("first")]
    )
    scored = (
        zips.select("*", "first.*").select(*_AREA_COLUMNS, INDEX).dropna(subset=[INDEX])
    )
    return (
        with_tiers(scored)
        .withColumn("tier_description", _tier_description())
        .drop(TIER)
    )


def select_answer_columns(view: DataFrame) -> DataFrame:
    """Rename view columns to match the public output schema."""
    return view.withColumnRenamed("description", "tier_description")


def serving_order() -> list[Column]:
    """Return a deterministic sort order: most affordable first, with other columns breaking ties."""
    return [F.desc_nulls_last(INDEX), *map(F.asc_nulls_last, ("zip", *_TIE_BREAKERS))]


def first_answer_per_zip(view: DataFrame) -> DataFrame:
    """Deduplicate by ZIP, keeping the first row in serving order (the cheapest rent area)."""
    return first_row_per_group(select_answer_columns(view), ["zip"], serving_order())


def _require_view(store: Store) -> None:
    if not store.has(VIEW_NAME):
        raise LookupError(
            f"{store.root} has no {VIEW_NAME}; it needs a complete refresh"
        )


def _tier_description() -> Column:
    return F.element_at(
        F.lit([description for _, _, description in TIER_LABELS]), F.col(TIER)
    )
