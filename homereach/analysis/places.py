"""Affordability by county, metro and state. Each analysis scans its input scores several times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.affordability import (
    MIN_AFFORDABLE_TIER,
    TOP_TIER,
    tier_from_percentile,
)
from homereach.model.scoring import INDEX, TIER, score_zips
from homereach.model.tables import load_current_tables
from homereach.operators.joins import skew_join
from homereach.operators.quantiles import exact_median, exact_quantiles
from homereach.operators.ranking import with_percentile, with_rank_counts
from homereach.workspace import materialize


def roll_up_by_geography(scores: DataFrame) -> DataFrame:
    """Aggregate ZIP scores into index statistics and tier counts by county, state and nation."""
    group_keys = ["level", "state_name", "fips"]
    level = F.col("level")
    scores_by_level = scores.withColumn(
        "level", F.explode(F.lit(["county", "state", "nation"]))
    )
    scores_by_level = scores_by_level.withColumns(
        {
            "state_name": F.when(level != "nation", F.col("state_name")),
            "fips": F.when(level == "county", F.col("fips")),
        }
    )
    tier_counts = {
        f"tier_{tier}": F.count_if(F.col(TIER) == tier)
        for tier in range(1, TOP_TIER + 1)
    }
    aggs = {"mean_index": F.avg(INDEX), **tier_counts}
    totals = scores_by_level.groupBy(*group_keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    medians = exact_median(scores_by_level, F.col(INDEX), group_keys, "median_index")
    return skew_join(totals, medians, group_keys, match_nulls=True).select(
        *group_keys,
        F.col("count").alias("zips"),
        "mean_index",
        "median_index",
        *tier_counts,
    )


def rank_metros(scores: DataFrame) -> DataFrame:
    """Rank metros by median ZIP index, highest first. Ties share a rank."""
    zips = scores.dropna(subset=["metro"])
    medians = (
        exact_quantiles(
            zips, F.array(INDEX, "median_home_value"), ["metro"], {"median": 0.5}
        )
        .groupBy("metro")
        .pivot("slot", [0, 1])
        .max("median")
        .toDF("metro", "median_index", "median_home_value")
    )
    ranked = with_rank_counts(materialize(medians), "median_index")
    counts = zips.groupBy("metro").agg(
        F.count("*").alias("zips"),
        F.count_distinct("fips").alias("counties"),
        (F.count_if(F.col(TIER) >= MIN_AFFORDABLE_TIER) / F.count("*")).alias(
            "affordable_share"
        ),
    )
    metros_above = F.col("rows_ranked") - F.col("rows_below") - F.col("rows_tied")
    return counts.join(ranked, "metro").select(
        "metro",
        "zips",
        "counties",
        "median_index",
        "median_home_value",
        "affordable_share",
        (metros_above + 1).alias("metro_rank"),
    )


def tier_within_states(scores: DataFrame) -> DataFrame:
    """Compute each ZIP's within-state percentile and tier, and the shift from its national tier."""
    national_scores = scores.select(
        "zip", "state_name", INDEX, F.col(TIER).alias("national_tier")
    )
    return (
        with_percentile(national_scores, INDEX, ["state_name"], "state_percentile")
        .withColumn("state_tier", tier_from_percentile(F.col("state_percentile")))
        .withColumn("tier_shift", F.col("state_tier") - F.col("national_tier"))
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current scores at the county, state and national levels."""
    return roll_up_by_geography(
        score_zips(load_current_tables(spark, data_dir), ["state_name", "fips"])
    )


def metro_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all metros by the median of their current ZIP affordability indexes."""
    tables = load_current_tables(spark, data_dir)
    return rank_metros(score_zips(tables, ["metro", "fips", "median_home_value"]))


def state_relative_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and national tiers of every scored ZIP."""
    return tier_within_states(
        score_zips(load_current_tables(spark, data_dir), ["state_name"])
    )
