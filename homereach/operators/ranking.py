"""Exact ranks and percentiles without sorting a whole group in one task.

Values are bucketed into ranges with roughly equal row counts. Each range is sorted independently,
and a small table of range sizes converts ranks within a range to ranks within the group. The cut
points come from a quantile sketch and affect only load balancing, never the result.

Values must be non-null, non-NaN doubles. A null ``by`` key forms its own group. The input is
scanned multiple times, so pass a stored DataFrame, or one from `materialize_with_cut_points`
along with its ``cuts``.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from homereach.functions.literals import constant_array
from homereach.operators.joins import skew_join
from homereach.workspace import materialize, get_shuffle_partitions

_RANGES_PER_TASK = 16
_MAX_RANGES = 20_000
_SKETCH_POINTS_PER_RANGE = 4


def materialize_with_cut_points(
    df: DataFrame, value_col: str
) -> tuple[DataFrame, list[float]]:
    """Materialize ``df`` and return it with ranking cut points computed during the write."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, _approx_quantiles(df, value_col).alias("quantiles"))
    )
    return materialized, _cut_points(observation.get["quantiles"])


def with_rank_counts(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    near: Sequence[float] = (),
    cuts: Sequence[float] = (),
) -> DataFrame:
    """Add the counts that determine each row's rank by ``value_col`` within its ``by`` group.

    ``rows_below`` counts smaller values, ``rows_tied`` counts equal values including the row
    itself, and ``rows_ranked`` is the group size. To find specific quantiles, pass them in
    ``near``: only the ranges containing them are then sorted and returned.
    """
    cuts = cuts or _cut_points(df.agg(_approx_quantiles(df, value_col)).first()[0])
    bucketed = _with_range_id(df, value_col, cuts)
    range_sizes = (
        _GroupedRangeSizes(bucketed, by) if by else _GlobalRangeSizes(bucketed)
    )
    if near:
        bucketed = range_sizes.keep_near(bucketed, near)

    # Each cut point has its own range. Its rows all tie and need no sorting, so they can be
    # salted across tasks. Any value frequent enough to overload a task becomes a cut point.
    is_cut_point = F.col("_range") % 2 == 1
    salt = F.when(is_cut_point, F.spark_partition_id()).otherwise(0)
    range_window = Window.partitionBy(*by, "_range", "_lane").orderBy(value_col)
    sorted_ranges = bucketed.withColumn("_lane", salt).withColumns(
        {
            "_below": F.rank().over(range_window) - 1,
            "_through": F.count("*").over(range_window),
        }
    )
    below_in_range = F.when(is_cut_point, 0).otherwise(F.col("_below"))
    tie_count = F.when(is_cut_point, F.col("_size")).otherwise(
        F.col("_through") - F.col("_below")
    )
    return range_sizes.place(sorted_ranges).select(
        *df.columns,
        (F.col("_offset") + below_in_range).alias("rows_below"),
        tie_count.alias("rows_tied"),
        F.col("_total").alias("rows_ranked"),
    )


def with_percentile(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    name: str = "percentile",
    cuts: Sequence[float] = (),
) -> DataFrame:
    """Add the ascending rank of ``value_col`` divided by group size; ties get their average rank.

    For example, 10, 20, 20, 30, 40 gives 0.2, 0.5, 0.5, 0.8, 1. This differs from both
    ``percent_rank`` and ``cume_dist``.
    """
    ranked = with_rank_counts(df, value_col, by, cuts=cuts)
    return ranked.select(*df.columns, _percentile().alias(name))


def compute_percentile_boundaries(
    df: DataFrame,
    value_col: str,
    quantiles: Sequence[float],
    by: Sequence[str] = (),
    cuts: Sequence[float] = (),
) -> dict[tuple, list[float]]:
    """Return each group's exact boundary value for each of the ascending ``quantiles``.

    A value's `with_percentile` result is at most the quantile if and only if the value is at most
    the boundary, so rows can be assigned to percentile bands without a shuffle or sort. Results
    are collected to the driver, so the number of groups should be small.
    """
    quantile = F.col("_share")
    value = F.col(value_col)
    ranked = with_rank_counts(
        df.select(*by, value_col), value_col, by, near=quantiles, cuts=cuts
    )
    boundary_df = ranked.withColumn("_share", F.explode(F.lit(list(quantiles)))).filter(
        is_at_position(F.floor(quantile * F.col("rows_ranked")))
    )
    boundaries = {}
    rows = (
        boundary_df.select(*by, quantile, value, _percentile() <= quantile)
        .distinct()
        .collect()
    )
    for *group_key, _, boundary, is_inclusive in sorted(
        rows, key=lambda row: row["_share"]
    ):
        boundary = boundary if is_inclusive else math.nextafter(boundary, -math.inf)
        boundaries.setdefault(tuple(group_key), []).append(boundary)
    return boundaries


def is_at_position(position: Column) -> Column:
    """Check whether the row's value is at the 0-based ``position``. Requires `with_rank_counts`."""
    tie_offset = position - F.col("rows_below")
    return (tie_offset >= 0) & (tie_offset < F.col("rows_tied"))


def _percentile() -> Column:
    return F.expr("(rows_below + (rows_tied + 1) / 2) / rows_ranked")


def _with_range_id(df: DataFrame, value_col: str, cuts: Sequence[float]) -> DataFrame:
    """Add an ascending ``_range`` ID: even between cut points, odd on a cut point."""
    boundaries = [
        boundary for cut in cuts for boundary in (cut, math.nextafter(cut, math.inf))
    ]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="_place", outputCol="_range"
    )
    # Adding zero normalizes -0.0 to 0.0; Bucketizer would treat them as different values.
    bucketed = bucketizer.transform(df.withColumn("_place", F.col(value_col) + 0.0))
    return bucketed.select(*df.columns, F.col("_range").cast("int"))


class _GlobalRangeSizes:
    """Range sizes for ungrouped data, inlined as literals because the range count is bounded."""

    def __init__(self, bucketed: DataFrame):
        counts = dict(bucketed.groupBy("_range").count().collect())
        self._sizes = [
            counts.get(range_id, 0) for range_id in range(max(counts, default=0) + 1)
        ]
        *self._offsets, self._total = accumulate(self._sizes, initial=0)

    def place(self, bucketed: DataFrame) -> DataFrame:
        """Add the range's ``_size``, its ``_offset`` (rows in earlier ranges) and ``_total``."""
        return bucketed.withColumns(
            {
                "_size": F.get(constant_array(self._sizes, "long"), "_range"),
                "_offset": F.get(constant_array(self._offsets, "long"), "_range"),
                "_total": F.lit(self._total).cast("long"),
            }
        )

    def keep_near(self, bucketed: DataFrame, quantiles: Sequence[float]) -> DataFrame:
        """Filter to ranges that contain or are adjacent to one of the quantile positions."""
        target_ranges = [
            range_id
            for range_id, (offset, size) in enumerate(zip(self._offsets, self._sizes))
            if any(-1 <= self._total * q - offset <= size + 1 for q in quantiles)
        ]
        return bucketed.filter(F.col("_range").isin(target_ranges))


class _GroupedRangeSizes:
    """Like `_GlobalRangeSizes`, but keeps sizes in a DataFrame to support any number of groups."""

    def __init__(self, bucketed: DataFrame, by: Sequence[str]):
        self._key = [*by, "_range"]
        group_window = Window.partitionBy(*by)
        sizes = bucketed.groupBy(*self._key).agg(F.count("*").alias("_size"))
        offset = F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size")
        self._table = materialize(
            sizes.withColumns(
                {"_offset": offset, "_total": F.sum("_size").over(group_window)}
            )
        )

    def place(self, bucketed: DataFrame) -> DataFrame:
        return skew_join(bucketed, self._table, self._key, "left", match_nulls=True)

    def keep_near(self, bucketed: DataFrame, quantiles: Sequence[float]) -> DataFrame:
        predicates = (
            f"_total * {q}D - _offset BETWEEN -1 AND _size + 1" for q in quantiles
        )
        target_ranges = self._table.filter(" OR ".join(predicates)).select(*self._key)
        return skew_join(
            bucketed, target_ranges, self._key, "left_semi", match_nulls=True
        )


def _approx_quantiles(df: DataFrame, value_col: str) -> Column:
    num_ranges = min(
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_RANGES
    )
    quantiles = constant_array((i / num_ranges for i in range(num_ranges)), "double")
    return F.percentile_approx(
        F.col(value_col) + 0.0, quantiles, num_ranges * _SKETCH_POINTS_PER_RANGE
    )


def _cut_points(quantile_values: list[float] | None) -> list[float]:
    """Return the distinct quantile values that yield strictly increasing Bucketizer splits."""
    cuts, last_split = [], -math.inf
    for cut in quantile_values or []:
        upper_bound = math.nextafter(cut, math.inf)
        if cut > last_split and upper_bound < math.inf:
            cuts.append(cut)
            last_split = upper_bound
    return cuts or [0.0]
