"""Sensitivity of the scores to the model's assumptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homereach.functions.affordability import PRICE_WEIGHT, tier_from_cutoffs
from homereach.model.scoring import (
    INDEX,
    TIER,
    average_by_zip,
    join_areas,
    rank_zips,
    score_areas,
    compute_tier_upper_bounds,
    with_tiers,
)
from homereach.model.tables import RENT_AMOUNTS, load_current_tables

PRICE_WEIGHTS_PCT = (0, 20, 40, 60, 80, 100)


def score_weight_scenarios(
    areas: DataFrame, weights_pct: Sequence[int] = PRICE_WEIGHTS_PCT
) -> DataFrame:
    """Compute scores and tiers for several price/rent weightings in a single pass.

    ``tier_shift`` is relative to the default weighting, or null if ``weights_pct`` omits it.
    """
    pct = F.col("price_weight_pct")
    scenarios = areas.withColumn(
        "price_weight_pct", F.explode(F.lit(list(weights_pct)))
    )
    scored = score_areas(
        scenarios, price_weight=pct / 100, rent_weight=(100 - pct) / 100
    )
    baseline_tier = F.max(F.when(pct / 100 == PRICE_WEIGHT, F.col(TIER)))
    tier_shift = F.col(TIER) - baseline_tier.over(Window.partitionBy("zip"))
    return rank_zips(scored, by=["price_weight_pct"]).select(
        pct, "zip", INDEX, TIER, tier_shift.alias("tier_shift")
    )


def score_bedroom_scenarios(areas: DataFrame) -> DataFrame:
    """Compute scores and tiers for each bedroom count in a single pass."""
    scenarios = areas.select(
        "*", F.posexplode(F.array(*RENT_AMOUNTS)).alias("slot", "rent")
    )
    scored = score_areas(
        scenarios.withColumn("bedrooms", F.col("slot") + 1), rent_column="rent"
    )
    return rank_zips(scored, ["annual_rent_to_income_ratio"], by=["bedrooms"])


def compute_area_tier_range(areas: DataFrame) -> DataFrame:
    """Return the lowest and highest area-level tiers for each ZIP with multiple rent areas."""
    aggs = {
        "areas": F.count("*"),
        "least_rent": F.min("fmr_2br"),
        "greatest_rent": F.max("fmr_2br"),
        "least_index": F.min(INDEX),
        "greatest_index": F.max(INDEX),
    }
    aliased_aggs = [expr.alias(name) for name, expr in aggs.items()]
    scores = with_tiers(average_by_zip(score_areas(areas), also=aliased_aggs))
    cutoffs = compute_tier_upper_bounds(scores)
    return scores.filter(F.col("areas") > 1).select(
        "zip",
        *aggs,
        TIER,
        tier_from_cutoffs(F.col("least_index"), cutoffs).alias("least_tier"),
        tier_from_cutoffs(F.col("greatest_index"), cutoffs).alias("greatest_tier"),
    )


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP's index and tier for weightings from rent-only to price-only."""
    return score_weight_scenarios(join_areas(load_current_tables(spark, data_dir)))


def bedroom_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP's index and tier for one-, two- and three-bedroom rentals."""
    return score_bedroom_scenarios(join_areas(load_current_tables(spark, data_dir)))


def rent_area_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spread across each ZIP's rent areas to show how representative their mean is."""
    return compute_area_tier_range(join_areas(load_current_tables(spark, data_dir)))
