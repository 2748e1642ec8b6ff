"""County-level outlier detection for home values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.operators.joins import skew_join
from homereach.operators.quantiles import exact_median
from homereach.sources.cleaning import load_homes_and_rents, match_counties
from homereach.workspace import materialize

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_SCALE_FACTOR = 0.6745


def find_outliers(
    matched: DataFrame, threshold: float = 3.5, min_samples: int = 5
) -> DataFrame:
    """Return home values whose absolute modified z-score within their county exceeds ``threshold``.

    The score uses the median and MAD because outliers would inflate the mean and standard
    deviation. Counties with fewer than ``min_samples`` values or a MAD of zero are skipped.
    """
    values = materialize(
        matched.select("zip", "fips", "median_home_value").distinct()
    ).dropna()
    medians = exact_median(
        values, F.col("median_home_value"), ["fips"], "county_median"
    )
    medians = materialize(medians.filter(F.col("count") >= min_samples).drop("count"))
    deviation = F.col("median_home_value") - F.col("county_median")
    with_medians = skew_join(values, medians, ["fips"])
    stats = exact_median(
        with_medians, F.abs(deviation), medians.columns, "county_deviation"
    )
    z_score = F.try_divide(deviation * _MAD_SCALE_FACTOR, F.col("county_deviation"))
    scored = skew_join(values, stats.drop("count"), ["fips"]).withColumn(
        "robust_score", z_score
    )
    return scored.filter(F.abs("robust_score") > threshold)


def home_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers in the current home values that would distort the rankings."""
    return find_outliers(match_counties(*load_homes_and_rents(spark, data_dir)))
