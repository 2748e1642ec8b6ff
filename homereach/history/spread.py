"""Monthly home value distributions by county and state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.history.series import MonthlySeries
from homereach.operators.quantiles import exact_quantiles
from homereach.sources.cleaning import load_homes_and_rents, match_counties
from homereach.workspace import materialize

QUARTILES = {"lower_quartile": 0.25, "median_value": 0.5, "upper_quartile": 0.75}
SKETCHED_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The relative rank error of an approximate quantile is at most 1 / _ACCURACY.
_ACCURACY = 1_000


def compute_county_quartiles(series: MonthlySeries, matched_df: DataFrame) -> DataFrame:
    """Compute exact quartiles of ZIP home values per county and month."""
    zip_county_df = matched_df.select("zip", "fips").dropna(subset=["fips"]).distinct()
    county_values_df = materialize(
        series.rows.join(zip_county_df, "zip").select("fips", "values")
    )
    return exact_quantiles(
        county_values_df, F.col("values"), ["fips"], QUARTILES
    ).select(
        "fips",
        series.month_at("slot").alias("month_end"),
        F.col("count").alias("zips"),
        *QUARTILES,
    )


def estimate_state_quantiles(series: MonthlySeries) -> DataFrame:
    """Compute approximate quantiles of ZIP home values per state and month.

    Each state is one group with a sketch per month. Also grouping by month would exceed Spark's
    low limit on in-memory sketch groups and trigger a fallback to sort-based aggregation.
    """
    quantiles_sql = ", ".join(map(str, SKETCHED_QUANTILES.values()))
    monthly_stats = series.per_slot(
        "struct(count(values[{slot}]) AS zips, "
        f"percentile_approx(values[{{slot}}], array({quantiles_sql}), {_ACCURACY}) AS estimates)"
    )
    state_stats_df = series.rows.groupBy("state").agg(monthly_stats.alias("months"))
    estimates = F.col("month.estimates")
    return (
        state_stats_df.select("state", F.posexplode("months").alias("slot", "month"))
        .filter(F.col("month.zips") > 0)
        .select(
            "state",
            series.month_at("slot").alias("month_end"),
            "month.zips",
            *(
                estimates[index].alias(name)
                for index, name in enumerate(SKETCHED_QUANTILES)
            ),
        )
    )


def county_monthly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and quartiles of home values for every county and month."""
    matched_df = match_counties(*load_homes_and_rents(spark, data_dir))
    return compute_county_quartiles(MonthlySeries.current(spark, data_dir), matched_df)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate home value quantiles for every state and month."""
    return estimate_state_quantiles(MonthlySeries.current(spark, data_dir))
