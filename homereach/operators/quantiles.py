"""Exact quantiles per group, for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homereach.operators.groups import split_by_group_size
from homereach.operators.ranking import is_at_position, with_rank_counts

# Maximum group size to sort in memory.
SMALL_GROUP_ROWS = 10_000


def exact_quantiles(
    df: DataFrame,
    values: Column,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Compute named, linearly interpolated quantiles for several measures at once.

    ``values`` is an array with one element per measure. The result has one row per group and
    array index (``slot``) with the ``count`` of non-null values. All-null slots are omitted.

    Small groups are sorted as arrays. Large groups are ranked across tasks and their quantiles
    selected by rank. ``df`` is scanned multiple times, so it should be stored or materialized.
    """
    measures = df.select(*by, values.alias("_values"))
    small_groups, large_groups = split_by_group_size(measures, by, small_group_rows)
    result = _quantiles_from_arrays(small_groups, by, quantiles)
    return (
        result
        if large_groups is None
        else result.unionByName(_quantiles_by_rank(large_groups, by, quantiles))
    )


def exact_median(
    df: DataFrame, value: Column, by: Sequence[str], name: str
) -> DataFrame:
    """Compute each group's exact median and ``count`` of non-null values."""
    return exact_quantiles(df, F.array(value), by, {name: 0.5}).drop("slot")


def _quantiles_from_arrays(
    df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    def sort_measure(slot: Column) -> Column:
        return F.sort_array(
            F.array_compact(F.transform("_rows", lambda row: F.get(row, slot)))
        )

    groups = df.groupBy(*by).agg(F.collect_list("_values").alias("_rows"))
    measures = F.transform(
        F.sequence(F.lit(0), F.size(F.get("_rows", 0)) - 1), sort_measure
    )
    quantile_cols = _interpolate_quantiles(
        quantiles, F.col("count"), lambda pos: F.get("_sorted", pos.cast("int"))
    )
    return (
        groups.select(*by, F.posexplode(measures).alias("slot", "_sorted"))
        .withColumn("count", F.size("_sorted").cast("long"))
        .filter(F.col("count") > 0)
        .select(*by, "slot", "count", *quantile_cols)
    )


def _quantiles_by_rank(
    df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    exploded = df.select(*by, F.posexplode("_values").alias("slot", "_value"))
    ranked = with_rank_counts(
        exploded.dropna(subset=["_value"]),
        "_value",
        [*by, "slot"],
        near=list(quantiles.values()),
    )
    count = F.col("rows_ranked")
    quantile_cols = _interpolate_quantiles(
        quantiles,
        count,
        lambda pos: F.max(F.when(is_at_position(pos), F.col("_value"))),
    )
    return (
        ranked.groupBy(*by, "slot", count)
        .agg(*quantile_cols)
        .withColumnRenamed("rows_ranked", "count")
    )


def _interpolate_quantiles(
    quantiles: Mapping[str, float], count: Column, value_at: Callable[[Column], Column]
) -> list[Column]:
    """Build one column per quantile, interpolating linearly at position ``q * (count - 1)``."""
    quantile_cols = []
    for name, quantile in quantiles.items():
        position = (count - 1) * quantile
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        quantile_cols.append(
            (lower * (1 - position % 1) + upper * (position % 1)).alias(name)
        )
    return quantile_cols
