"""Growth rates, gap filling and drawdowns for each ZIP's time series, with no additional shuffle."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.numbers import positive_or_null
from homereach.history.series import MonthlySeries

_MONTHS_PER_YEAR = 12


def compute_growth(series: MonthlySeries) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and the trailing 12-month mean."""

    def get_lagged_value(lag: int) -> Column:
        return F.get("values", F.col("slot") - lag)

    def compute_growth_rate(lag: int) -> Column:
        return F.col("home_value") / positive_or_null(get_lagged_value(lag)) - 1

    trailing_values = [
        get_lagged_value(lag) for lag in reversed(range(_MONTHS_PER_YEAR))
    ]
    total = reduce(operator.add, map(F.zeroifnull, trailing_values))
    non_null_count = reduce(
        operator.add, (F.isnotnull(value).cast("int") for value in trailing_values)
    )
    return series.exploded().select(
        "zip",
        "month_end",
        "home_value",
        compute_growth_rate(1).alias("month_growth"),
        compute_growth_rate(_MONTHS_PER_YEAR).alias("year_growth"),
        (total / non_null_count).alias("trailing_mean"),
        non_null_count.alias("trailing_months"),
    )


def fill_gaps(series: MonthlySeries) -> DataFrame:
    """Impute missing months after a ZIP's first value: interpolate if possible, else forward fill."""
    slot = F.col("slot")
    prev_slot = F.col("before")
    next_slot = F.col("after")
    slots = F.sequence(F.lit(0), F.lit(len(series.months) - 1))
    non_null_slots = F.filter(slots, lambda i: F.get("values", i).isNotNull())
    unpublished_months = sorted(set(series.months) - series.published)
    gaps = (
        series.rows.filter(F.exists("values", lambda value: value.isNull()))
        .withColumn("known", non_null_slots)
        .withColumn("slot", F.explode(F.array_except(slots, "known")))
        .withColumns(
            {
                "month_end": series.month_at(slot),
                "before": F.array_max(F.filter("known", lambda i: i < slot)),
                "after": F.array_min(F.filter("known", lambda i: i > slot)),
            }
        )
        .filter(prev_slot.isNotNull() & ~F.col("month_end").isin(unpublished_months))
    )
    prev_value = F.get("values", prev_slot)
    next_value = F.get("values", next_slot)
    interpolated = prev_value + (next_value - prev_value) * (slot - prev_slot) / (
        next_slot - prev_slot
    )
    return gaps.select(
        "zip",
        "month_end",
        F.coalesce(interpolated, prev_value).alias("home_value"),
        F.when(next_slot.isNull(), "carried").otherwise("interpolated").alias("method"),
        (slot - prev_slot).alias("months_since_known"),
    )


def compute_drawdowns(series: MonthlySeries) -> DataFrame:
    """Compute each ZIP's peak value, current drawdown and maximum drawdown."""

    def update_drawdown(acc: Column, value: Column) -> Column:
        running_peak = F.greatest(acc.peak, value)
        max_drawdown = F.greatest(acc.worst, 1 - value / running_peak)
        return F.struct(running_peak.alias("peak"), max_drawdown.alias("worst"))

    initial = F.struct(
        F.lit(None).cast("double").alias("peak"), F.lit(0.0).alias("worst")
    )
    valid_slots = F.transform("values", lambda value, slot: F.when(value > 0, slot))
    peak = F.array_max("values")
    last_value = F.get("values", "last_slot")
    return (
        series.rows.filter(peak > 0)
        .withColumn("last_slot", F.array_max(valid_slots))
        .select(
            "zip",
            series.month_at(F.array_position("values", peak).cast("int") - 1).alias(
                "peak_month"
            ),
            peak.alias("peak_value"),
            series.month_at("last_slot").alias("last_month"),
            last_value.alias("last_value"),
            (1 - last_value / peak).alias("current_fall"),
            F.aggregate(
                F.filter("values", lambda v: v > 0), initial, update_drawdown
            ).worst.alias("worst_fall"),
        )
    )


def home_value_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly growth, yearly growth and the trailing mean of each ZIP's home value."""
    return compute_growth(MonthlySeries.current(spark, data_dir))


def fill_value_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed values for the interior and trailing gaps in each ZIP's series."""
    return fill_gaps(MonthlySeries.current(spark, data_dir))


def fall_from_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP's peak home value and drawdowns."""
    return compute_drawdowns(MonthlySeries.current(spark, data_dir))
