"""Home value forecasts based on each ZIP's recent growth.

One regression per horizon, pooled across ZIPs, predicts future growth from recent growth. It is
trained on every start month whose outcome was known at the forecast origin, which prevents data
leakage in backtests.
"""

import logging
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.numbers import positive_or_null
from homereach.history.series import MonthlySeries
from homereach.learning import fitting
from homereach.workspace import materialize

log = logging.getLogger(__name__)

HORIZONS = (1, 2, 3)
# Forecast origin of each run, in months before the latest month.
RUNS = {"live": 0, "backtest": 3}

_LOOKBACKS = {f"growth_{months}": months for months in (1, 2, 3, 6, 12)}
_FEATURES = (*_LOOKBACKS, "growth_a_year_ago")
# Monthly log growth beyond this magnitude is treated as a data error and clamped.
_MAX_GROWTH = 0.05


def forecast(series: MonthlySeries, half_life_months: float = 2) -> DataFrame:
    """Forecast each run and horizon for every ZIP that has a value at the forecast origin.

    Market trends change, so sample weights decay with age, halving every ``half_life_months``.
    """
    series_df = materialize(series.rows.select("zip", "values"))
    latest_slot = len(series.months) - 1
    specs = [
        (run, horizon, latest_slot - offset)
        for run, offset in RUNS.items()
        for horizon in HORIZONS
    ]
    spec_array = F.array(*(F.struct(*map(F.lit, spec)) for spec in specs))
    inputs_df = series_df.select(
        "*", F.inline(spec_array).alias("run", "horizon", "start")
    )
    start, horizon = F.col("start"), F.col("horizon")

    train_starts = F.when(start >= horizon, F.sequence(F.lit(0), start - horizon))
    train_df = inputs_df.withColumn("now", start).withColumn(
        "start", F.explode(train_starts)
    )
    train_df = _with_features(train_df).withColumns(
        {
            "label": _monthly_log_growth(start, start + horizon),
            "weight": F.pow(F.lit(0.5), (F.col("now") - start) / half_life_months),
        }
    )
    models = fitting.fit_least_squares(
        train_df, _FEATURES, "label", ["run", "horizon"], "weight"
    )

    # Fall back to zero growth when there is no training data.
    monthly_growth = F.lit(0.0)
    for (run, months), coefficients in models.items():
        matches_model = (F.col("run") == run) & (horizon == months)
        monthly_growth = F.when(
            matches_model, fitting.predict_linear(coefficients, _FEATURES)
        ).otherwise(monthly_growth)
    growth_factor = F.exp(
        fitting.clamp(F.col("monthly"), -_MAX_GROWTH, _MAX_GROWTH) * horizon
    )
    predictions = _with_features(
        inputs_df.filter(F.get("values", start) > 0)
    ).withColumn("monthly", monthly_growth)
    return predictions.select(
        "run",
        "zip",
        "horizon",
        F.last_day(F.add_months(series.month_at(start), horizon)).alias("month_end"),
        positive_or_null(F.get("values", start + horizon)).alias("actual_value"),
        F.least(
            F.get("values", start) * growth_factor, F.lit(sys.float_info.max)
        ).alias("forecast_value"),
        F.get("values", start).alias("start_value"),
    )


def _monthly_log_growth(start: Column, end: Column) -> Column:
    """Return monthly log growth between two slots, or null unless both values are positive."""
    rate = (F.log(F.get("values", end)) - F.log(F.get("values", start))) / (end - start)
    return fitting.clamp(rate, -_MAX_GROWTH, _MAX_GROWTH)


def _with_features(df: DataFrame) -> DataFrame:
    start = F.col("start")
    raw_features = {
        name: _monthly_log_growth(start - months, start)
        for name, months in _LOOKBACKS.items()
    }
    raw_features["growth_a_year_ago"] = _monthly_log_growth(
        start - 12, start - 12 + F.col("horizon")
    )
    # For short series or series with gaps, impute from the longest available lookback.
    fallbacks = [*reversed(_LOOKBACKS), F.lit(0.0)]
    imputed_features = {name: F.coalesce(name, *fallbacks) for name in _FEATURES}
    return df.withColumns(raw_features).withColumns(imputed_features)


def backtest_errors(forecasts: DataFrame) -> tuple[float | None, float | None]:
    """Return the backtest's median absolute log error for the model and a no-change baseline."""
    errors = (
        F.percentile_approx(F.abs(F.log(prediction_col) - F.log("actual_value")), 0.5)
        for prediction_col in ("forecast_value", "start_value")
    )
    return tuple(forecasts.filter(F.col("run") == "backtest").agg(*errors).first())


def forecast_home_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ZIP's home value one to three months ahead, including a backtest."""
    forecasts = forecast(MonthlySeries.current(spark, data_dir))
    log.info(
        "Backtest error in logarithms: %s; of no change: %s",
        *backtest_errors(forecasts),
    )
    return forecasts.drop("start_value")
