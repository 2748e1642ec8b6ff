"""Deterministic means that don't depend on row order.

Ranking compares doubles exactly, and floating-point rounding in ``avg`` depends on row order, so
identical groups could be assigned different tiers. These functions sum in ascending order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_ordered_means(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the mean of each column's non-null values per group, plus any ``extra_aggs``.

    Values are summed in sorted order within each group after a single shuffle. Sorts can spill
    to disk, so groups of any size are summed the same way and never have to fit in memory.
    """
    unbounded_frame = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window = unbounded_frame.partitionBy(*by)
    totals = {
        f"_total_{name}": F.sum(name).over(window.orderBy(name)) for name in columns
    }
    means = (
        F.try_divide(F.max(f"_total_{name}"), F.count(name)).alias(name)
        for name in columns
    )
    return df.withColumns(totals).groupBy(*by).agg(*means, *extra_aggs)


def ordered_array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null elements, summed in ascending order."""

    def compute_mean(sorted_values: Column) -> Column:
        total = F.aggregate(sorted_values, F.lit(0.0), lambda acc, x: acc + x)
        return F.try_divide(total, F.size(sorted_values))

    # Binding the array to a lambda argument evaluates it once, even though it is used twice.
    return F.get(
        F.transform(F.array(F.sort_array(F.array_compact(values))), compute_mean), 0
    )
