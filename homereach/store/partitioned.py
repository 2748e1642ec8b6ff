"""Parquet tables that are updated by overwriting individual partitions."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from homereach import files
from homereach.functions.literals import constant_rows
from homereach.model.tables import Table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with Hive-style partition directories."""

    spark: SparkSession
    path: str
    table: Table

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        return self._read_folders([self.path])

    def read_partitions(self, values: Iterable[date | int | None]) -> DataFrame:
        """Read the rows whose first partition column matches one of ``values``.

        Other partitions are never listed, so the cost doesn't grow as partitions accumulate.
        """
        partition_col = self.table.partitions[0]
        path_values = (_NULL_PARTITION if value is None else value for value in values)
        return self._read_folders(
            [f"{self.path}/{partition_col}={value}" for value in path_values]
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

        Spark stages the new files and commits them once all tasks have succeeded. A write that
        fails before the commit changes nothing, and ``df`` may be derived from this same table.
        """
        writer = self.table.conform(df).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self.path, mode="overwrite", partitionBy=list(self.table.partitions)
        )

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        ``changes`` is evaluated twice, so pass a materialized DataFrame.
        """
        affected = [
            row[0]
            for row in changes.select(self.table.partitions[0]).distinct().collect()
        ]
        self.replace_partitions(merge_fn(self.read_partitions(affected), changes))

    def _read_folders(self, paths: list[str]) -> DataFrame:
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return constant_rows(self.spark, [], self.table.schema)
        reader = self.spark.read.schema(self.table.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*self.table.columns)
