"""Joins that tolerate hot keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# greatest(key, key) equals key, but the optimizer doesn't simplify it.
_EQUALITY_CONDITION = "greatest({0}, {0}) = greatest({1}, {1})"
_NULL_SAFE_EQUALITY_CONDITION = "{0} <=> {1}"


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join ``df``, whose join keys may be skewed, to ``lookup``.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size allows, and otherwise
    splits skewed partitions of ``df``. However, AQE won't split them when an adjacent aggregate
    or window shares the join's partitioning, and a lookup has usually just been grouped by its
    key. This join partitions on derived expressions rather than the raw keys, so its shuffles
    are never shared and skewed partitions can always be split.

    Null keys never match unless ``match_nulls`` is set.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    template = _NULL_SAFE_EQUALITY_CONDITION if match_nulls else _EQUALITY_CONDITION
    join_condition = F.expr(
        " AND ".join(template.format(*pair) for pair in aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
