"""Row numbering and running aggregates for data too large to sort in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homereach.functions.literals import constant_array
from homereach.operators.joins import skew_join
from homereach.workspace import materialize

# monotonically_increasing_id() stores the row index within a partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

# Top-N queries above this limit use a distributed sort.
_MAX_SINGLE_TASK_ROWS = 10_000

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based ``position``."""
    if n < 0:
        raise ValueError(f"The length of a top list cannot be negative: {n}")
    if n > _MAX_SINGLE_TASK_ROWS:
        return with_position(df, order_by).filter(F.col("position") <= n)
    position = (
        F.row_number().over(Window.orderBy(*order_by)).cast("long").alias("position")
    )
    return df.orderBy(*order_by).limit(n).select(position, *df.columns)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    For small ``n``, Spark applies a map-side window group limit, so large groups are safe. Above
    that threshold it would sort a whole group in one task, so a distributed sort is used instead.
    """
    if n <= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        return df.withColumn("position", position).filter(F.col("position") <= n)

    numbered = with_position(df, [*map(F.asc, by), *order_by])
    group_starts = numbered.groupBy(*by).agg(F.min("position").alias("_start"))
    position = F.col("position") - F.col("_start") + 1
    top_rows = skew_join(numbered, group_starts, by, match_nulls=True).filter(
        position <= n
    )
    return top_rows.select(*df.columns, position.cast("int").alias("position"))


def first_row_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group when sorted by ``order_by``."""
    return top_n_per_group(df, by, order_by, 1).drop("position")


def with_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``position``, a global 1-based row number, using a distributed sort."""
    # Break ties by source partition ID so that rows with equal sort keys also spread across tasks.
    numbered = materialize(
        df.withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(*order_by, "_slice")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
            }
        )
    )
    sizes = dict(numbered.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    position = F.get(constant_array(offsets, "long"), "_slice") + F.col("_row")
    return numbered.select(position.alias("position"), *df.columns)


@dataclass(frozen=True)
class SlicedWindow:
    """An ordered per-group window that distributes large groups across tasks.

    `slice` range-partitions rows into balanced slices by group and sort key. The other methods
    aggregate within each slice, then merge in partial aggregates from the group's other slices.
    They take a sliced DataFrame, which may be filtered between calls. ``order`` must be unique
    within a group.
    """

    by: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice`` and materialize, so every read sees the same partition boundaries."""
        partitioned = df.repartitionByRange(*self.by, *self.order)
        return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))

    def max_before(self, sliced: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum non-null ``value`` over the group's preceding rows."""
        return self._running(sliced, name, value, F.max, F.greatest, F.asc)

    def min_before(self, sliced: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the minimum non-null ``value`` over the group's preceding rows."""
        return self._running(sliced, name, value, F.min, F.least, F.asc)

    def min_after(self, sliced: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the minimum non-null ``value`` over the group's following rows."""
        return self._running(sliced, name, value, F.min, F.least, F.desc)

    def row_number(self, sliced: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""

        def to_row_number(local_count: Column, offset: Column) -> Column:
            return F.coalesce(local_count, F.lit(0)) + F.coalesce(offset, F.lit(0)) + 1

        return self._running(sliced, name, F.lit(1), F.sum, to_row_number, F.asc)

    def _running(
        self,
        sliced: DataFrame,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        slice_window = Window.partitionBy(*self.by, "_slice").orderBy(
            *map(direction, self.order)
        )
        group_window = Window.partitionBy(*self.by).orderBy(direction("_slice"))
        prefix_agg = aggregate(F.col("_summary")).over(
            group_window.rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        # At most one group spans each slice boundary, so there are fewer prefix rows than slices.
        prefix_df = (
            sliced.groupBy(*self.by, "_slice")
            .agg(aggregate(value).alias("_summary"))
            .select(*self.by, "_slice", prefix_agg.alias("_carried"))
            .filter(F.col("_carried").isNotNull())
        )
        local_df = sliced.withColumn(
            name,
            aggregate(value).over(slice_window.rowsBetween(*_PRECEDING_ROWS_FRAME)),
        )
        joined = skew_join(
            local_df,
            F.broadcast(prefix_df),
            [*self.by, "_slice"],
            "left",
            match_nulls=True,
        )
        return joined.withColumn(name, combine(F.col(name), F.col("_carried"))).drop(
            "_carried"
        )
