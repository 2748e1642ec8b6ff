"""Post-load audit of a store, based on its own catalog and data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homereach.model.tables import ALL_TABLES
from homereach.operators.joins import union_all
from homereach.operators.keys import any_null
from homereach.serving.view import VIEW_NAME
from homereach.store.catalog import Store

PREVIEW_ROWS = 5


def audit_store(store: Store) -> DataFrame:
    """Return the row count, null key count and a preview for each expected or existing object.

    Missing objects have ``present`` set to false and null statistics. Unexpected objects have no
    known key, so their ``null_key_rows`` is null.
    """
    keys = {table.name: table.key for table in ALL_TABLES} | {VIEW_NAME: ("zip",)}
    expected = {table.name: "table" for table in ALL_TABLES} | {VIEW_NAME: "view"}
    existing = store.contents()
    all_tables_exist = all(table.name in existing for table in ALL_TABLES)

    def audit_object(name: str, kind: str) -> DataFrame:
        readable = name in existing and (kind == "table" or all_tables_exist)
        stats = (
            _compute_stats(store.read(name), keys.get(name))
            if readable
            else _null_stats(store)
        )
        return stats.select(
            F.lit(name).alias("object_name"),
            F.lit(kind).alias("kind"),
            F.lit(name in existing).alias("present"),
            *stats.columns,
        )

    return union_all(
        audit_object(name, kind) for name, kind in (expected | existing).items()
    )


def _compute_stats(df: DataFrame, key_columns: tuple[str, ...] | None) -> DataFrame:
    first_column = df.columns[0]
    preview_rows = (
        df.select(first_column).dropna().orderBy(first_column).limit(PREVIEW_ROWS)
    )
    sorted_values = F.sort_array(F.collect_list(first_column)).cast("array<string>")
    preview = preview_rows.agg(F.array_join(sorted_values, "|"))
    null_key_count = (
        F.count_if(any_null(key_columns)) if key_columns else F.lit(None).cast("long")
    )
    counts = df.agg(
        F.count("*").alias("row_count"), null_key_count.alias("null_key_rows")
    )
    return counts.withColumn("preview", preview.scalar())


def _null_stats(store: Store) -> DataFrame:
    return store.spark.sql(
        "SELECT bigint(NULL) AS row_count, bigint(NULL) AS null_key_rows, string(NULL) AS preview"
    )
