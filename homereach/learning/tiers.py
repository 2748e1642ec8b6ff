"""Tier prediction for ZIPs that have a home value but no usable county, rent or income."""

import logging
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.affordability import TIER_EDGES, tier_from_cutoffs
from homereach.learning import fitting
from homereach.model.scoring import TIER, score_zips
from homereach.model.tables import normalize
from homereach.sources.cleaning import Sources
from homereach.workspace import materialize

log = logging.getLogger(__name__)

_GEO_LEVELS = (["state"], ["state", "metro"], ["state", "county"])

# Model tiers as standard normal intervals: convert their percentile edges and midpoints to z-scores.
_TIER_EDGE_Z_SCORES = {
    tier: NormalDist().inv_cdf(edge) for tier, edge in TIER_EDGES.items()
}
_TIER_MIDPOINT_Z_SCORES = [
    NormalDist().inv_cdf((lower + upper) / 2)
    for lower, upper in zip([0, *TIER_EDGES.values()], [*TIER_EDGES.values(), 1])
]


def predict_tiers(homes: DataFrame, scores: DataFrame) -> DataFrame:
    """Fit on the training ZIPs and predict a tier for every ZIP that has a home value.

    Income and rents are shared within a county, so the tier decreases as home value increases. The
    slope is fitted within counties, and geographic effects act as a proxy for the unknown income.
    """
    zips = (
        homes.filter(F.col("zip").isNotNull() & (F.col("median_home_value") > 0))
        .groupBy("zip")
        .agg(
            F.log(F.max("median_home_value")).alias("log_value"),
            *(F.min(name).alias(name) for name in ("state", "metro", "county")),
        )
        .join(scores.select("zip", F.col(TIER).alias("actual_tier")), "zip", "left")
        .withColumn("role", fitting.assign_split(F.col("actual_tier"), "unscored"))
    )
    midpoint_z = F.element_at(F.lit(_TIER_MIDPOINT_Z_SCORES), F.col("actual_tier"))
    zips = materialize(
        zips.withColumn("label", F.when(F.col("role") == fitting.TRAIN, midpoint_z))
    )

    predicted_tier = F.lit(None).cast("int")
    if coefficients := _fit_within_counties(zips):
        trend = fitting.predict_linear(coefficients, ["log_value"])
        zips = fitting.with_place_effect(
            zips, F.col("label") - trend, _GEO_LEVELS, prior_rows=0.5
        )
        predicted_tier = tier_from_cutoffs(
            trend + F.col("place_effect"), _TIER_EDGE_Z_SCORES
        )
    return zips.select(
        "zip", "role", "actual_tier", predicted_tier.alias("predicted_tier")
    )


def _fit_within_counties(zips: DataFrame) -> list[float]:
    """Return the intercept and within-county slope on log value, or [] without training data."""
    county_stats = (
        zips.dropna(subset=["label"])
        .groupBy("state", "county")
        .agg(
            F.regr_sxy("label", "log_value").alias("sxy"),
            F.regr_sxx("label", "log_value").alias("sxx"),
            F.sum("log_value").alias("x"),
            F.sum("label").alias("y"),
            F.count("*").alias("rows"),
        )
    )
    slope = F.zeroifnull(F.try_divide(F.sum("sxy"), F.sum("sxx")))
    coefficients = county_stats.agg(
        (F.sum("y") - slope * F.sum("x")) / F.sum("rows"), slope
    ).first()
    return [] if coefficients[0] is None else list(coefficients)


def tier_accuracy(predictions: DataFrame) -> tuple[float | None, float | None]:
    """Return the test accuracy of the model and of a majority-class baseline."""
    tier_counts = (
        predictions.filter(F.col("role") == fitting.TEST)
        .groupBy("actual_tier")
        .agg(
            F.count("*").alias("zips"),
            F.count_if(F.col("predicted_tier") == F.col("actual_tier")).alias("hits"),
        )
    )
    return tuple(
        tier_counts.agg(
            F.sum("hits") / F.sum("zips"), F.max("zips") / F.sum("zips")
        ).first()
    )


def predict_missing_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a tier for every ZIP with a home value, whether or not it is already scored."""
    sources = Sources.current(spark, data_dir)
    predictions = materialize(
        predict_tiers(sources.homes, score_zips(normalize(sources)))
    )
    log.info(
        "Test accuracy: %s; of the most common tier: %s", *tier_accuracy(predictions)
    )
    return predictions
