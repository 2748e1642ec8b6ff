"""Lookup, export, backup and audit jobs that run against a populated store."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from homereach.model.tables import (
    RENTS,
    ZIPS,
    Table,
    load_current_tables,
    build_rent_table,
    build_zip_table,
)
from homereach.plans.refresh import (
    publish_serving_view,
    union_tables,
    create_scratch_store,
)
from homereach.quality.audit import audit_store
from homereach.serving.exports import export_records, export_top_list, read_records
from homereach.serving.lookups import look_up_zip
from homereach.serving.top_lists import top_in_state
from homereach.serving.view import view_rows
from homereach.sources.cleaning import load_homes_and_rents
from homereach.store.catalog import Store
from homereach.workspace import run_concurrently, materialize, new_scratch_path


def restore_tables(store: Store, tables: Sequence[Table]) -> dict[str, int]:
    """Restore tables using only their CSV snapshots, and return their row counts."""
    restore_tasks = (
        partial(store.replace, table, store.read_snapshot(table)) for table in tables
    )
    return dict(
        zip(
            (table.name for table in tables),
            run_concurrently(store.spark, restore_tasks),
        )
    )


def zip_lookup(spark: SparkSession, data_dir: str, zip_code: str = "417") -> DataFrame:
    """Store the current release, then look up one ZIP in its serving view."""
    return look_up_zip(
        create_scratch_store(load_current_tables(spark, data_dir)), zip_code
    )


def top_zips_export(
    spark: SparkSession,
    data_dir: str,
    state: str = "Veldoria",
    count: int = 10,
    export_folder: str | None = None,
) -> DataFrame:
    """Store the current release, then export a state's top-ranked ZIPs as CSV and return them."""
    top_zips = materialize(
        top_in_state(publish_serving_view(spark, data_dir), state, count)
    )
    export_top_list(
        top_zips, state, count, export_folder or new_scratch_path(spark, "export")
    )
    return top_zips


def json_records_export(
    spark: SparkSession, data_dir: str, export_folder: str | None = None
) -> DataFrame:
    """Export every serving view row as a JSON record, and read the records back."""
    folder = export_folder or new_scratch_path(spark, "export")
    return read_records(
        spark, export_records(view_rows(load_current_tables(spark, data_dir)), folder)
    )


def csv_snapshot_restore(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Snapshot the ZIP and rent tables as CSV, and return the rows restored from the files."""
    store = Store.at(spark, root)
    homes, rents = load_homes_and_rents(spark, data_dir)
    tables = {ZIPS: build_zip_table(homes, rents), RENTS: build_rent_table(rents)}
    run_concurrently(
        spark,
        (partial(store.write_snapshot, table.name, df) for table, df in tables.items()),
    )
    return union_tables({table: store.read_snapshot(table) for table in tables})


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current release, then audit the stored tables."""
    return audit_store(create_scratch_store(load_current_tables(spark, data_dir)))
