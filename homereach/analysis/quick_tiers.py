"""Approximate tiers from a quantile sketch, for when a global sort of ZIPs is too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.affordability import TIER_EDGES, tier_from_cutoffs
from homereach.history.tiers import current_monthly_indexes
from homereach.model.scoring import INDEX, TIER, average_by_zip, score_zip_areas
from homereach.workspace import materialize

# The relative rank error of each cutoff is at most 1 / _ACCURACY.
_ACCURACY = 5_000


def estimate_tier_cutoffs(indexes: DataFrame, *group_keys: str) -> DataFrame:
    """Return the ZIP count and approximate index cutoff for each group and tier boundary."""
    percentiles = list(TIER_EDGES.values())
    group_cutoffs = indexes.groupBy(*group_keys).agg(
        F.count("*").alias("zips"),
        F.percentile_approx(INDEX, percentiles, _ACCURACY).alias("cutoffs"),
    )
    percent = F.get(
        F.lit([round(percentile * 100) for percentile in percentiles]), "edge"
    )
    return group_cutoffs.select(
        "*", F.posexplode("cutoffs").alias("edge", "cutoff")
    ).select(*group_keys, percent.alias("percent"), "zips", "cutoff")


def with_approx_tiers(indexes: DataFrame) -> DataFrame:
    """Add an approximate tier, which can differ from the exact tier only near a boundary."""
    indexes = materialize(indexes)
    cutoffs = sorted(row.cutoff for row in estimate_tier_cutoffs(indexes).collect())
    return indexes.withColumn(
        TIER, tier_from_cutoffs(F.col(INDEX), dict(zip(TIER_EDGES, cutoffs)))
    )


def approx_zip_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP's exact index and a tier based on approximate cutoffs."""
    return with_approx_tiers(average_by_zip(score_zip_areas(spark, data_dir)))


def approx_tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the four index cutoffs between tiers for each month."""
    indexes = current_monthly_indexes(spark, data_dir)
    return estimate_tier_cutoffs(indexes.exploded(name=INDEX), "month_end")
