"""Year-over-year comparisons, using input tables for the current year and deliveries for others."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homereach.functions.numbers import safe_divide
from homereach.history.series import MonthlySeries
from homereach.model.scoring import (
    INDEX,
    TIER,
    join_areas,
    rank_zips,
    score_areas,
    score_zips,
)
from homereach.model.tables import Tables, load_current_tables, normalize
from homereach.operators.joins import skew_join, union_all
from homereach.sources.cleaning import Sources, typed_homes, typed_income, typed_rents
from homereach.sources.deliveries import RENTS, DeliveredLines
from homereach.sources.inputs import read_input
from homereach.sources.responses import ResponseRows
from homereach.workspace import run_concurrently, materialize_all

CURRENT_YEAR = 2022


def load_yearly_rents_and_income(
    spark: SparkSession,
    data_dir: str,
    current_year: int,
    years: Sequence[int] | None = None,
) -> list[DataFrame]:
    """Load typed rents and incomes with ``data_year`` for the given years (all by default)."""
    year_filter = F.lit(True) if years is None else F.col("data_year").isin(*years)
    other_year_filter = year_filter & (F.col("data_year") != current_year)
    files = read_input(spark, data_dir, "source_files").filter(
        F.col("source_name") == RENTS
    )
    responses = read_input(spark, data_dir, "income_responses")

    def union_with_current_year(
        delivered_df: DataFrame, current_df: DataFrame
    ) -> DataFrame:
        current_df = current_df.withColumn("data_year", F.lit(current_year)).filter(
            year_filter
        )
        return current_df.unionByName(delivered_df.select(*current_df.columns))

    return [
        union_with_current_year(
            DeliveredLines.split(files.filter(other_year_filter)).rents(),
            typed_rents(read_input(spark, data_dir, "county_rents")),
        ),
        union_with_current_year(
            ResponseRows.decode(responses.filter(other_year_filter)).income(),
            typed_income(read_input(spark, data_dir, "county_income")),
        ),
    ]


def load_source_tables_for_year(
    spark: SparkSession, data_dir: str, year: int
) -> Tables:
    """Build the five source tables from one year's deliveries, without validating their keys."""
    year_filter = F.col("data_year") == year
    files = read_input(spark, data_dir, "source_files").filter(year_filter)
    responses = read_input(spark, data_dir, "income_responses").filter(year_filter)
    lines, response_rows = run_concurrently(
        spark,
        [
            DeliveredLines.split(files).materialized,
            ResponseRows.decode(responses).materialized,
        ],
    )
    return normalize(
        Sources(lines.home_values(), lines.rents(), response_rows.income())
    )


def compute_rent_burden(rents: DataFrame, income: DataFrame) -> DataFrame:
    """Compute two-bedroom rent as a share of income, and the growth of both, per county and year."""
    group_keys = ["data_year", "fips"]
    areas = rents.select(*group_keys, "hud_area_name", "fmr_2br").distinct()
    county_metrics = (
        union_all([areas, income.select(*group_keys, "median_household_income")])
        .groupBy(*group_keys)
        .agg(
            F.avg("fmr_2br").alias("rent"),
            F.max("median_household_income").alias("income"),
        )
        .filter(
            F.col("fips").isNotNull()
            & F.col("rent").isNotNull()
            & (F.col("income") > 0)
        )
    )
    prior_year_window = (
        Window.partitionBy("fips").orderBy("data_year").rangeBetween(-1, -1)
    )
    return county_metrics.withColumns(
        {
            "rent_share": safe_divide(F.col("rent") * 12, F.col("income")),
            "rent_ratio": safe_divide(
                F.col("rent"), F.max("rent").over(prior_year_window)
            ),
            "income_ratio": safe_divide(
                F.col("income"), F.max("income").over(prior_year_window)
            ),
        }
    )


def get_year_end_home_values(raw_homes: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return typed home value rows for each year, using each ZIP's value on 31 December."""
    series = MonthlySeries.from_wide(
        raw_homes, only=[date(year, 12, 31) for year in years]
    )
    locations = typed_homes(raw_homes).drop("median_home_value")
    values = series.exploded(skew_join(locations, series.rows.drop("state"), ["zip"]))
    return values.select(
        *locations.columns,
        F.year("month_end").alias("data_year"),
        F.col("home_value").alias("median_home_value"),
    )


def compare_releases(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Compare each ZIP's index and tier between two releases and classify the change."""
    old_scores = old_scores.select(
        "zip", F.col(INDEX).alias("old_index"), F.col(TIER).alias("old_tier")
    )
    new_scores = new_scores.select(
        "zip", F.col(INDEX).alias("new_index"), F.col(TIER).alias("new_tier")
    )
    change_type = (
        F.when(F.col("old_tier").isNull(), "added")
        .when(F.col("new_tier").isNull(), "removed")
        .when(F.col("new_tier") > F.col("old_tier"), "up")
        .when(F.col("new_tier") < F.col("old_tier"), "down")
        .otherwise("same")
    )
    return old_scores.join(new_scores, "zip", "full").select(
        "zip",
        "old_index",
        "new_index",
        safe_divide(F.col("new_index"), F.col("old_index")).alias("index_ratio"),
        "old_tier",
        "new_tier",
        change_type.alias("change"),
    )


def county_rent_burden(
    spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Return two-bedroom rent as a share of income for each county and year."""
    return compute_rent_burden(
        *load_yearly_rents_and_income(spark, data_dir, current_year)
    )


def yearly_affordability(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2020, 2021, 2022),
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Compute scores and tiers for each year from that year's home values, rents and incomes."""
    rents, income = materialize_all(
        load_yearly_rents_and_income(spark, data_dir, current_year, years)
    )
    homes = get_year_end_home_values(read_input(spark, data_dir, "home_values"), years)
    group_keys = ["data_year"]
    tables = normalize(Sources(homes, rents, income), group_keys)
    return rank_zips(score_areas(join_areas(tables, group_keys)), by=group_keys)


def release_diff(
    spark: SparkSession, data_dir: str, next_year: int = CURRENT_YEAR + 1
) -> DataFrame:
    """Compare the current scores with those computed from next year's deliveries."""
    old_scores, new_scores = run_concurrently(
        spark,
        [
            lambda: score_zips(load_current_tables(spark, data_dir)),
            lambda: score_zips(load_source_tables_for_year(spark, data_dir, next_year)),
        ],
    )
    return compare_releases(old_scores, new_scores)
