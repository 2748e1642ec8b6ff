"""Separate groups that fit in a single task's memory from oversized groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homereach.operators.joins import skew_join
from homereach.workspace import materialize


def split_by_group_size(
    df: DataFrame, by: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and the rest (``None`` if empty).

    The small groups are safe to collect into arrays. ``df`` is scanned multiple times.
    """
    large_keys = df.groupBy(*by).count().filter(F.col("count") > max_rows).drop("count")
    if large_keys.isEmpty():
        return df, None
    large_keys = materialize(large_keys)
    small_groups = skew_join(df, large_keys, by, "left_anti", match_nulls=True)
    return small_groups, skew_join(df, large_keys, by, "left_semi", match_nulls=True)
