"""Compute an affordability index, percentile and tier for each ZIP from the source tables.

A county can have several rent areas. Each ZIP is scored once per rent area, its index is the mean
of those scores, and its tier is based on the national rank of that mean.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions import affordability
from homereach.model.tables import (
    COUNTIES,
    INCOMES,
    RENTS,
    STATES,
    ZIPS,
    Tables,
    load_current_tables,
)
from homereach.operators.joins import skew_join
from homereach.operators.means import compute_ordered_means
from homereach.operators.ranking import (
    materialize_with_cut_points,
    compute_percentile_boundaries,
    with_percentile,
)
from homereach.workspace import materialize

INDEX = "affordability_index"
TIER = "affordability_tier"
RATIOS = (
    "price_to_income_ratio",
    "annual_rent_to_income_ratio",
    "rent_to_home_value_ratio",
)
ZIP_ATTRIBUTES = ("state_name", "fips", "metro", "median_home_value")

AREA_COLUMNS = (
    "zip",
    "hud_area_name",
    "city",
    "metro",
    "fips",
    "county_name",
    "state_name",
    "median_home_value",
    "fmr_1br",
    "fmr_2br",
    "fmr_3br",
    "median_household_income",
)


def build_county_areas(tables: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per county and rent area, with the income and the county and state names."""
    join_keys = [*by, "fips"]
    areas = (
        tables[COUNTIES].join(tables[INCOMES], join_keys).join(tables[RENTS], join_keys)
    )
    return skew_join(areas, tables[STATES], [*by, "state_fips"])


def join_areas(tables: Tables, by: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """Return one row per ZIP and rent area in its county, joining the ZIP table only once."""
    joined = skew_join(tables[ZIPS], build_county_areas(tables, by), [*by, "fips"], how)
    return joined.select(*by, *AREA_COLUMNS)


def score_areas(
    areas: DataFrame,
    rent_column: str = "fmr_2br",
    price_weight: Column | float = affordability.PRICE_WEIGHT,
    rent_weight: Column | float = affordability.RENT_WEIGHT,
) -> DataFrame:
    """Add the three ratios and the affordability index to the output of `join_areas`."""
    home_value = F.col("median_home_value")
    income = F.col("median_household_income")
    rent = F.col(rent_column)
    index = affordability.affordability_index(
        home_value, rent, income, price_weight, rent_weight
    )
    return areas.withColumns(
        {
            "price_to_income_ratio": affordability.price_to_income(home_value, income),
            "annual_rent_to_income_ratio": affordability.rent_to_income(rent, income),
            "rent_to_home_value_ratio": affordability.rent_to_home_value(
                rent, home_value
            ),
            INDEX: index,
        }
    )


def average_by_zip(
    scored_areas: DataFrame,
    columns: Sequence[str] = (),
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate scored areas to one row per ZIP with the mean index.

    Ratios in ``columns`` are also averaged. The remaining ``columns`` take their minimum, which
    matters only when a ZIP's rows have conflicting values. ``also`` lists additional aggregates.
    """
    mean_columns = [name for name in (*columns, INDEX) if name in (*RATIOS, INDEX)]
    min_aggs = [F.min(name).alias(name) for name in columns if name not in mean_columns]
    valid_areas = scored_areas.dropna(subset=["zip", INDEX])
    zips = compute_ordered_means(
        valid_areas, [*by, "zip"], mean_columns, [*min_aggs, *also]
    )
    leading_columns = [*by, "zip", *columns, INDEX]
    return zips.select(
        *leading_columns,
        *(name for name in zips.columns if name not in leading_columns)
    )


def with_ranks(
    zip_indexes: DataFrame, by: Sequence[str] = (), cut_points: Sequence[float] = ()
) -> DataFrame:
    """Add the exact ``percentile`` and the tier to stored or materialized per-ZIP indexes."""
    ranked = with_percentile(zip_indexes, INDEX, by, cuts=cut_points)
    return ranked.withColumn(
        TIER, affordability.tier_from_percentile(F.col("percentile"))
    )


def rank_zips(
    scored_areas: DataFrame, columns: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Apply `average_by_zip` and add the percentile and tier, per ``by`` group or nationally."""
    zip_indexes, cut_points = materialize_with_cut_points(
        average_by_zip(scored_areas, columns, by), INDEX
    )
    return with_ranks(zip_indexes, by, cut_points)


def with_tiers(zip_indexes: DataFrame) -> DataFrame:
    """Add the same national tier as `with_ranks`, without the percentile.

    Only the four tier boundaries are computed, which avoids sorting the ZIPs. Re-reading the
    result costs only a scan.
    """
    zip_indexes, cut_points = materialize_with_cut_points(zip_indexes, INDEX)
    edges = affordability.TIER_EDGES
    boundaries = compute_percentile_boundaries(
        zip_indexes, INDEX, list(edges.values()), cuts=cut_points
    ).get((), [])
    tier = affordability.tier_from_cutoffs(F.col(INDEX), dict(zip(edges, boundaries)))
    return zip_indexes.withColumn(TIER, tier)


def tier_zips(scored_areas: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Apply `average_by_zip` and add the national tier."""
    return with_tiers(average_by_zip(scored_areas, columns))


def score_zips(tables: Tables, columns: Sequence[str] = ()) -> DataFrame:
    """Return the index, national tier and ``columns`` of each scorable ZIP in the source tables."""
    return tier_zips(score_areas(join_areas(tables)), columns)


def score_stored_zips(tables: Tables, columns: Sequence[str] = ()) -> DataFrame:
    """Score ZIPs like `score_zips`, optimized for stored or materialized tables.

    Spark has size statistics for these tables, but overestimates the county join so much that it
    would broadcast the ZIP table instead. Materializing that join gives it accurate statistics too.
    """
    areas = skew_join(tables[ZIPS], materialize(build_county_areas(tables)), ["fips"])
    return tier_zips(score_areas(areas), columns)


def compute_tier_upper_bounds(scores: DataFrame) -> dict[int, float]:
    """Return the maximum index in each tier, for use as cutoffs when classifying other indexes."""
    return dict(scores.groupBy(TIER).agg(F.max(INDEX)).collect())


def score_zip_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratios and index for each ZIP and rent area, before averaging."""
    return score_areas(join_areas(load_current_tables(spark, data_dir)))


def zip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP's mean ratios and index, exact national percentile and tier."""
    return rank_zips(score_zip_areas(spark, data_dir), [*ZIP_ATTRIBUTES, *RATIOS])
