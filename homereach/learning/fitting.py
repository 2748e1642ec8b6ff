"""Shared modeling utilities: train/test split, least squares and geographic effects."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homereach.operators.joins import skew_join
from homereach.workspace import materialize

TRAIN, TEST = "train", "test"

# Singular values of the Gram matrix below this fraction of the largest are treated as zero.
_TOLERANCE = 1e-10


def assign_split(label: Column, unlabeled_split: str) -> Column:
    """Assign labeled ZIPs ending in 0 or 5 to the test set and other labeled ZIPs to training."""
    is_holdout = F.col("zip").rlike(r"[05]\z")
    return (
        F.when(label.isNull(), unlabeled_split).when(is_holdout, TEST).otherwise(TRAIN)
    )


def fit_least_squares(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    by: Sequence[str] = (),
    weight: str = "1D",
) -> dict[tuple, list[float]]:
    """Fit a linear regression per ``by`` group and return each one's intercept and coefficients.

    A single aggregation computes every group's Gram matrix, and only those are collected to the
    driver, so the number of groups should be small. Features must be non-null; rows with a null
    label are dropped. ``weight`` optionally names a sample weight column.
    """
    terms = ["1D", *feature_cols, label_col]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums_sql = ", ".join(f"sum({weight} * {terms[i]} * {terms[j]})" for i, j in pairs)
    sums = df.dropna(subset=[label_col]).groupBy(*by).agg(F.expr(f"array({sums_sql})"))

    models = {}
    for *group_key, totals in sums.collect():
        if totals[0] is None:
            continue
        gram = np.zeros((len(terms), len(terms)))
        for (i, j), total in zip(pairs, totals):
            gram[i, j] = gram[j, i] = total
        coefficients, *_ = np.linalg.lstsq(
            gram[:-1, :-1], gram[:-1, -1], rcond=_TOLERANCE
        )
        models[tuple(group_key)] = coefficients.tolist()
    return models


def predict_linear(
    coefficients: Sequence[float], feature_cols: Sequence[str]
) -> Column:
    """Build the prediction column for a model returned by `fit_least_squares`."""
    intercept, *slopes = coefficients
    return sum(
        (F.col(name) * slope for name, slope in zip(feature_cols, slopes)),
        F.lit(intercept),
    )


def with_place_effect(
    df: DataFrame, residual: Column, levels: Sequence[Sequence[str]], prior_rows: float
) -> DataFrame:
    """Add ``place_effect``, a hierarchical geographic effect fitted to the non-null residuals.

    ``levels`` are ordered from coarse to fine, and each adds the mean residual left by the coarser
    levels. The mean is shrunk toward zero with a pseudo-count of ``prior_rows``, so a location with
    little or no data falls back to its parent region's effect.
    """
    geo_cols = list(dict.fromkeys(name for level in levels for name in level))
    geo_stats = df.groupBy(*geo_cols).agg(
        F.zeroifnull(F.sum(residual)).alias("total"),
        F.count(residual).alias("rows"),
        F.lit(0.0).alias("place_effect"),
    )
    remaining_residual = F.col("total") - F.col("rows") * F.col("place_effect")
    for level in levels:
        geo_stats = materialize(geo_stats)
        level_effects = geo_stats.groupBy(*level).agg(
            (F.sum(remaining_residual) / (F.sum("rows") + prior_rows)).alias("step")
        )
        geo_stats = (
            skew_join(geo_stats, level_effects, level, match_nulls=True)
            .withColumn("place_effect", F.col("place_effect") + F.col("step"))
            .drop("step")
        )
    return skew_join(df, geo_stats.drop("total", "rows"), geo_cols, match_nulls=True)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the given bounds. Unlike least() and greatest(), this preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
