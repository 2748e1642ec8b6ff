"""Scoring coverage reports: which rows and ZIPs are excluded, and why."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.model.scoring import (
    INDEX,
    average_by_zip,
    join_areas,
    score_areas,
    score_zip_areas,
)
from homereach.model.tables import INCOMES, RENTS, ZIPS, Tables, load_current_tables
from homereach.operators.joins import skew_join, union_all
from homereach.workspace import materialize


def audit_stages(scored: DataFrame) -> DataFrame:
    """Count null indexes and duplicate ZIP rows before and after the steps that remove them."""
    joined = materialize(scored.select("zip", INDEX))
    stages = {
        "joined": joined,
        "indexed": joined.dropna(subset=[INDEX]),
        "averaged": average_by_zip(joined),
    }
    return union_all(_count_stage_rows(name, df) for name, df in stages.items())


def _count_stage_rows(stage: str, df: DataFrame) -> DataFrame:
    per_zip = df.groupBy("zip").agg(
        F.count("*").alias("rows"), F.count(INDEX).alias("indexes")
    )
    row_count = F.col("rows")
    has_zip = F.col("zip").isNotNull()
    metrics = {
        "row_count": row_count,
        "null_indexes": row_count - F.col("indexes"),
        "null_zips": F.when(~has_zip, row_count),
        "zips": F.when(has_zip, 1),
        "surplus_rows": F.when(has_zip, row_count - 1),
    }
    sums = (F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    return per_zip.agg(F.lit(stage).alias("stage"), *sums)


def explain_unscored(tables: Tables) -> DataFrame:
    """Return each unscored ZIP with a ``reason``: the first input missing from all of its rows."""
    scored = (
        score_areas(join_areas(tables)).dropna(subset=[INDEX]).select("zip").distinct()
    )
    unscored = skew_join(tables[ZIPS], scored, ["zip"], "left_anti")
    county_inputs = (
        union_all([tables[INCOMES].withColumn("listed", F.lit(True)), tables[RENTS]])
        .groupBy("fips")
        .agg(
            F.max("listed").alias("listed"),
            F.max("median_household_income").alias("income"),
            F.max("fmr_2br").alias("rent"),
        )
    )
    reason = (
        F.when(F.count("fips") == 0, "no_county_code")
        .when(F.count("listed") == 0, "county_not_in_income")
        .when(F.count_if(F.col("income") > 0) == 0, "no_income")
        .when(F.count("rent") == 0, "no_rent")
        .when(F.count("median_home_value") == 0, "no_home_value")
        .otherwise("other")
    )
    return (
        skew_join(unscored, county_inputs, ["fips"], "left")
        .groupBy("zip")
        .agg(F.min("fips").alias("fips"), reason.alias("reason"))
        .dropna(subset=["zip"])
    )


def scoring_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current release's row counts at each of the three scoring stages."""
    return audit_stages(score_zip_areas(spark, data_dir))


def unscored_zip_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unscored ZIP in the current release with the reason it was excluded."""
    return explain_unscored(load_current_tables(spark, data_dir))
