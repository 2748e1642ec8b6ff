"""Home value estimation from a ZIP's county income and rents, size rank and location."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.codes import normalize_zip
from homereach.functions.numbers import number, positive_or_null
from homereach.learning import fitting
from homereach.model.scoring import join_areas
from homereach.model.tables import load_current_tables
from homereach.sources.inputs import read_input
from homereach.sources.layout import select_string_columns
from homereach.workspace import materialize

log = logging.getLogger(__name__)

_FEATURES = ("log_income", "log_rent", "log_size_rank", "size_unknown")
_GEO_LEVELS = (["state_name"], ["state_name", "metro"], ["fips"])


def build_zip_features(areas: DataFrame, raw_homes: DataFrame) -> DataFrame:
    """Return the features, actual value and split of each ZIP with county income and rent data."""
    income = F.col("median_household_income")
    rent = F.col("fmr_2br")
    zips = (
        areas.filter(F.col("zip").isNotNull() & (income > 0) & (rent > 0))
        .groupBy("zip")
        .agg(
            F.max(positive_or_null(F.col("median_home_value"))).alias("actual_value"),
            F.avg(F.log(income)).alias("log_income"),
            F.avg(F.log(rent)).alias("log_rent"),
            *(F.min(name).alias(name) for name in ("state_name", "metro", "fips")),
        )
    )
    size_ranks = (
        select_string_columns(raw_homes, ["regionname", "sizerank"], "home_values")
        .groupBy(normalize_zip("regionname").alias("zip"))
        .agg(F.min(F.log1p(number("sizerank"))).alias("log_size_rank"))
    )
    return zips.join(size_ranks, "zip", "left").withColumns(
        {
            "size_unknown": F.isnull("log_size_rank").cast("double"),
            "log_size_rank": F.zeroifnull("log_size_rank"),
            "role": fitting.assign_split(F.col("actual_value"), "missing"),
        }
    )


def estimate_values(zips: DataFrame) -> DataFrame:
    """Fit log home values on the training ZIPs and estimate a value for every ZIP.

    A regression gives a base estimate from income and rent, which is then adjusted by state, metro
    and county effects. Estimates are clamped to the range of the training labels.
    """
    train_label = F.when(F.col("role") == fitting.TRAIN, F.log("actual_value"))
    zips = materialize(zips.withColumn("label", train_label))
    estimate = F.lit(None).cast("double")
    if models := fitting.fit_least_squares(zips, _FEATURES, "label"):
        trend = fitting.predict_linear(models[()], _FEATURES)
        min_label, max_label = zips.agg(F.min("label"), F.max("label")).first()
        zips = fitting.with_place_effect(
            zips, F.col("label") - trend, _GEO_LEVELS, prior_rows=4
        )
        estimate = F.exp(
            fitting.clamp(trend + F.col("place_effect"), min_label, max_label)
        )
    return zips.select("zip", "role", "actual_value", estimate.alias("estimated_value"))


def estimate_errors(estimates: DataFrame) -> tuple[float | None, float | None]:
    """Return the log-scale test RMSE of the model and of a training-mean baseline."""
    log_actual = F.log("actual_value")
    test_label = F.when(F.col("role") == fitting.TEST, log_actual)
    bias = F.avg(test_label) - F.avg(F.when(F.col("role") == fitting.TRAIN, log_actual))
    model_rmse = F.sqrt(F.avg((test_label - F.log("estimated_value")) ** 2))
    return tuple(
        estimates.agg(model_rmse, F.sqrt(F.var_pop(test_label) + bias**2)).first()
    )


def estimate_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a home value for every ZIP with income and rent data, even if it already has one."""
    areas = join_areas(load_current_tables(spark, data_dir))
    zips = build_zip_features(areas, read_input(spark, data_dir, "home_values"))
    estimates = materialize(estimate_values(zips))
    log.info(
        "Test error in logarithms: %s; of the training mean: %s",
        *estimate_errors(estimates),
    )
    return estimates
