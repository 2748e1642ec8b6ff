"""Literals sent to the JVM in a single call, whereas ``lit`` makes several calls per element."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal of numbers or dates. ``values`` must not be empty."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def constant_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    row_array = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(row_array.cast(f"array<struct<{schema}>>"))
    )
