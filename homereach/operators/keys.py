"""Key validation. Parquet doesn't enforce key constraints, so jobs check them before writing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return F.array_contains(F.array(*map(F.isnull, columns)), True)


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    key_counts = df.groupBy(*key_columns).agg(F.count("*").alias("row_count"))
    return key_counts.filter((F.col("row_count") > 1) & ~any_null(key_columns))


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null ``missing_value`` not in ``parent``, with its ``child_rows`` count."""
    child_keys = child.groupBy(F.col(foreign_key).alias("missing_value")).agg(
        F.count("*").alias("child_rows")
    )
    parent_keys = parent.select(F.col(parent_column).alias("missing_value")).distinct()
    return child_keys.dropna().join(parent_keys, "missing_value", "left_anti")
