"""Ingestion jobs for delivered CSV files and saved income responses."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach import files
from homereach.model.tables import METRICS, Table
from homereach.plans.refresh import refresh
from homereach.plans.stages import LoadReport
from homereach.sources.cleaning import Sources, typed_homes, typed_rents
from homereach.sources.deliveries import HOME_VALUES, RENTS, DeliveredLines
from homereach.sources.inputs import read_input, read_release_csv, read_saved_responses
from homereach.sources.responses import ResponseRows
from homereach.store.catalog import Store
from homereach.store.csv import csv_writer
from homereach.workspace import run_concurrently

log = logging.getLogger(__name__)

YEARLY_INCOME = Table(
    "income_by_year",
    "data_year int, fips string, state_fips string, county_fips string, county_full_name string, "
    "county_name string, state_name string, median_household_income double",
    ("data_year", "fips"),
)


def accept_files(
    store: Store, deliveries: DataFrame, batch: int | str
) -> DeliveredLines:
    """Split delivered files into lines, and quarantine invalid files and lines."""
    lines = DeliveredLines.split(deliveries).materialized()
    rejected_count = store.quarantine("source_files", lines.rejects(), batch)
    log.info("Quarantined %d files and lines of batch %s", rejected_count, batch)
    return lines


def accept_responses(
    store: Store, responses: DataFrame, batch: int | str
) -> ResponseRows:
    """Decode saved responses, and quarantine invalid responses and rows."""
    rows = ResponseRows.decode(responses).materialized()
    rejected_count = store.quarantine("income_responses", rows.rejects(), batch)
    log.info("Quarantined %d responses and rows of batch %s", rejected_count, batch)
    return rows


def ingest_release(
    store: Store, home_values_path: str, rents_path: str, income_path: str
) -> Sources:
    """Load a release from the publishers' home value and rent CSVs and saved income JSON."""
    spark = store.spark
    return Sources(
        typed_homes(read_release_csv(spark, home_values_path)),
        typed_rents(read_release_csv(spark, rents_path)),
        accept_responses(
            store, read_saved_responses(spark, income_path, None), "release"
        ).income(),
    )


def refresh_year(
    store: Store, deliveries: DataFrame, responses: DataFrame, data_year: int
) -> LoadReport:
    """Refresh the store from one year's files and responses. Rejects don't fail the job."""
    year_filter = F.col("data_year") == data_year
    batch = f"refresh-{data_year}"
    lines, rows = run_concurrently(
        store.spark,
        [
            partial(accept_files, store, deliveries.filter(year_filter), batch),
            partial(accept_responses, store, responses.filter(year_filter), batch),
        ],
    )
    return refresh(store, Sources(lines.home_values(), lines.rents(), rows.income()))


def snapshot_income_by_year(store: Store, income: DataFrame) -> DataFrame:
    """Write cleaned income data as a CSV snapshot partitioned by year, and read all years back.

    Only the partitions for years present in ``income`` are overwritten.
    """
    folder = store.snapshot_folder(YEARLY_INCOME.name)
    files.make_folder(store.spark, folder)
    writer = csv_writer(YEARLY_INCOME.conform(income).distinct()).partitionBy(
        "data_year"
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(folder)
    return store.read_snapshot(YEARLY_INCOME).select(*YEARLY_INCOME.columns)


def _ingest_source(
    spark: SparkSession, data_dir: str, root: str | None, source_name: str
) -> DeliveredLines:
    deliveries = read_input(spark, data_dir, "source_files")
    source_deliveries = deliveries.filter(F.col("source_name") == source_name)
    return accept_files(Store.at(spark, root), source_deliveries, source_name)


def parse_home_value_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse all home value files into one typed table, quarantining rejects under ``root``."""
    return _ingest_source(spark, data_dir, root, HOME_VALUES).home_values()


def parse_rent_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse all rent files into one typed table, quarantining rejects under ``root``."""
    return _ingest_source(spark, data_dir, root, RENTS).rents()


def decode_income_responses(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Decode all valid income responses into raw rows, quarantining rejects under ``root``."""
    responses = read_input(spark, data_dir, "income_responses")
    return accept_responses(Store.at(spark, root), responses, "all").raw()


def income_snapshots(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Snapshot the cleaned income data for every year and read it back."""
    store = Store.at(spark, root)
    rows = accept_responses(
        store, read_input(spark, data_dir, "income_responses"), "all"
    )
    return snapshot_income_by_year(store, rows.income())


def refresh_from_files(
    spark: SparkSession, data_dir: str, data_year: int = 2023, root: str | None = None
) -> DataFrame:
    """Refresh the store at ``root`` from one year's deliveries and return its metrics."""
    store = Store.at(spark, root)
    deliveries = read_input(spark, data_dir, "source_files")
    refresh_year(
        store, deliveries, read_input(spark, data_dir, "income_responses"), data_year
    )
    return store.read(METRICS)
