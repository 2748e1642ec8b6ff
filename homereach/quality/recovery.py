"""Provisional scores for unscored ZIPs, using repairs suggested by the other quality reports.

Published scores are not modified. Repaired ZIPs are assigned tiers using the existing cutoffs, so
the result shows what accepting a repair would add without affecting any other ZIP.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.affordability import tier_from_cutoffs
from homereach.history.series import MonthlySeries
from homereach.model.scoring import (
    INDEX,
    average_by_zip,
    build_county_areas,
    score_areas,
    score_zips,
    compute_tier_upper_bounds,
)
from homereach.model.tables import normalize
from homereach.operators.joins import skew_join
from homereach.quality.crosswalk import (
    apply_crosswalk,
    county_code_crosswalk,
    lowest_confidence_method,
)
from homereach.quality.matching import suggest_counties
from homereach.sources.cleaning import Sources, match_counties
from homereach.sources.inputs import read_input
from homereach.sources.layout import get_period_columns
from homereach.workspace import run_concurrently, materialize

# Maps each repair type to the column holding its replacement value.
REPAIRS = {
    "respelt": "suggested_fips",
    "recoded": "income_fips",
    "carried": "recent_value",
}


def get_recent_values(raw_homes: DataFrame, lookback_months: int) -> DataFrame:
    """Return each ZIP's last non-null value in the ``lookback_months`` month columns before the latest."""
    lookback_periods = list(get_period_columns(raw_homes))[-1 - lookback_months : -1]
    last_non_null = F.try_element_at(F.array_compact("values"), F.lit(-1))
    series = MonthlySeries.from_wide(raw_homes, only=lookback_periods)
    return series.rows.select("zip", last_non_null.alias("recent_value"))


def score_repaired(
    sources: Sources,
    scores: DataFrame,
    suggestions: DataFrame,
    crosswalk: DataFrame,
    recent_values: DataFrame,
) -> DataFrame:
    """Score the repairable ZIPs missing from ``scores`` and flag the repairs applied to each."""
    unscored = skew_join(
        sources.homes, scores.select("zip"), ["zip"], "left_anti"
    ).distinct()
    homes = match_counties(unscored, sources.rents)

    homes = skew_join(homes, suggestions, ["state", "county"], "left")
    homes = homes.withColumn("rent_fips", F.coalesce("fips", "suggested_fips"))
    fips_mapping = crosswalk.select("rent_fips", "income_fips", "method").dropna()
    homes = skew_join(homes, fips_mapping, ["rent_fips"], "left")
    homes = skew_join(homes, recent_values, ["zip"], "left").withColumns(
        {
            "fips": F.coalesce("income_fips", "rent_fips"),
            "recent_value": F.when(
                F.col("median_home_value").isNull(), F.col("recent_value")
            ),
            "median_home_value": F.coalesce("median_home_value", "recent_value"),
        }
    )

    areas = skew_join(
        homes,
        build_county_areas(normalize(apply_crosswalk(sources, crosswalk))),
        ["fips"],
    )
    repair_flags = [
        (F.count(column) > 0).alias(repair) for repair, column in REPAIRS.items()
    ]
    repaired = average_by_zip(
        score_areas(areas), ["fips"], also=[*repair_flags, lowest_confidence_method()]
    )
    tier = tier_from_cutoffs(F.col(INDEX), compute_tier_upper_bounds(scores)).alias(
        "provisional_tier"
    )
    return repaired.select("zip", "fips", INDEX, tier, *REPAIRS, "recode_method")


def recovered_zip_scores(
    spark: SparkSession, data_dir: str, carry_months: int = 3
) -> DataFrame:
    """Score unscored ZIPs recoverable by county name correction, FIPS remapping or forward fill."""
    sources = Sources.current(spark, data_dir)
    scores, suggestions, crosswalk = run_concurrently(
        spark,
        [
            partial(score_zips, normalize(sources)),
            lambda: materialize(suggest_counties(sources.homes, sources.rents)),
            lambda: materialize(county_code_crosswalk(spark, data_dir)),
        ],
    )
    recent_values = get_recent_values(
        read_input(spark, data_dir, "home_values"), carry_months
    )
    return score_repaired(sources, scores, suggestions, crosswalk, recent_values)
