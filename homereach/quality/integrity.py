"""Key uniqueness and referential integrity checks."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.model.scoring import score_stored_zips
from homereach.model.tables import (
    FOREIGN_KEYS,
    METRICS,
    TIERS,
    Table,
    Tables,
    load_current_tables,
    materialize_tables,
    build_tier_table,
)
from homereach.operators.joins import union_all
from homereach.operators.keys import find_orphan_keys, find_duplicate_keys
from homereach.workspace import run_concurrently

_MAX_ERROR_EXAMPLES = 5


@dataclass(frozen=True)
class KeyConflict:
    """The number of duplicate keys in a table, with the first few as examples."""

    keys: int
    examples: list[dict[str, object]]


class KeyConflictError(ValueError):
    """Raised when rows would violate a table's key uniqueness."""

    def __init__(self, conflicts: Mapping[str, KeyConflict]):
        self.conflicts = dict(conflicts)
        super().__init__(
            "; ".join(
                f"{name} has {conflict.keys} conflicting keys, such as {conflict.examples}"
                for name, conflict in conflicts.items()
            )
        )


def check_keys(tables: Tables) -> None:
    """Raise `KeyConflictError` if there are duplicate keys, listing every affected table."""
    keys = union_all(
        df.dropna(subset=table.key).select(_normalize_key(table))
        for table, df in tables.items()
    )
    if find_duplicate_keys(keys, ["key"]).isEmpty():
        return
    tasks = (partial(_find_key_conflict, table, df) for table, df in tables.items())
    results = zip(tables, run_concurrently(keys.sparkSession, tasks))
    raise KeyConflictError(
        {table.name: conflict for table, conflict in results if conflict}
    )


def _normalize_key(table: Table) -> Column:
    """Encode the table name and key as a string array, so one shuffle can check all tables."""
    key_parts = (F.col(name).cast("string") for name in table.key)
    return F.array(F.lit(table.name), *key_parts).alias("key")


def _find_key_conflict(table: Table, rows: DataFrame) -> KeyConflict | None:
    duplicates = find_duplicate_keys(rows, table.key).select(*table.key)
    duplicate_count = duplicates.count()
    if not duplicate_count:
        return None
    examples = duplicates.orderBy(*table.key).take(_MAX_ERROR_EXAMPLES)
    return KeyConflict(duplicate_count, [row.asDict() for row in examples])


def build_conflict_report(tables: Tables) -> DataFrame:
    """Return every duplicate key that would fail a load of these source tables."""
    reports = (
        find_duplicate_keys(df, table.key)
        .withColumnRenamed(table.key[-1], "code")
        .withColumn("table_name", F.lit(table.name))
        for table, df in tables.items()
    )
    return union_all(reports).select("table_name", "code", "hud_area_name", "row_count")


def build_orphan_report(tables: Tables) -> DataFrame:
    """Return every foreign key value in the seven tables that has no parent row."""
    return union_all(
        find_orphan_keys(tables[child], column, tables[parent], parent.key[0]).select(
            F.lit(child.name).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.col("missing_value").cast("string"),
            "child_rows",
        )
        for child, column, parent in FOREIGN_KEYS
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current release's orphaned foreign keys, which scoring would silently drop."""
    tables = materialize_tables(load_current_tables(spark, data_dir))
    return build_orphan_report(
        {**tables, METRICS: score_stored_zips(tables), TIERS: build_tier_table(spark)}
    )
