"""Appends, upserts and version history (SCD Type 2) for the rent table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.model.tables import (
    APPLIED_NOTICES,
    RENT_AMOUNTS,
    RENTS,
    Table,
    build_rent_table,
)
from homereach.operators.joins import union_all
from homereach.operators.ordering import SlicedWindow, first_row_per_group
from homereach.quality.integrity import KeyConflictError, check_keys
from homereach.sources.cleaning import typed_rents
from homereach.sources.feeds import validate_revisions, filter_invalid, filter_valid
from homereach.sources.inputs import read_input
from homereach.store.catalog import Store
from homereach.workspace import materialize

log = logging.getLogger(__name__)

RENT_VERSIONS = Table(
    "rent_versions",
    "hud_area_name string, fips string, version int, fmr_1br double, fmr_2br double, "
    "fmr_3br double, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    (*RENTS.key, "version"),
)


def append_unique(store: Store, table: Table, batch: DataFrame) -> int:
    """Append a whole batch and return the table's new row count.

    Raises `KeyConflictError` without writing if a key is duplicated in the batch or already exists
    in the table. Existing duplicates of other keys in the table don't fail the batch.
    """
    batch = materialize(table.conform(batch))
    batch_keys = batch.select(*table.key)
    existing_keys = (
        store.read(table)
        .select(*table.key)
        .join(batch_keys, list(table.key), "left_semi")
    )
    try:
        check_keys({table: batch_keys.unionByName(existing_keys)})
    except KeyConflictError as error:
        log.warning("Refused a batch: %s", error)
        raise
    store.append(table, batch)
    row_count = store.read(table).count()
    log.info("Appended a batch; %s now has %d rows", table.name, row_count)
    return row_count


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest published revision per area and county, regardless of arrival order."""
    return first_row_per_group(
        revisions, RENTS.key, [F.desc("published_at"), F.desc("revision_id")]
    )


def merge_revisions(
    store: Store, raw_revisions: DataFrame, batch: int | str = "all"
) -> DataFrame:
    """Upsert the latest rent revision per area and county, and return the revisions in effect.

    Applied revisions are persisted until the store's next release, so batches can be retried or
    arrive out of order. Revisions with a missing key are quarantined. The result contains the key,
    the ``change`` relative to the table before this batch, and the ``revision_id``.
    """
    revisions = validate_revisions(raw_revisions)
    key = list(RENTS.key)
    rejected_count = store.quarantine(
        "rent_revisions", filter_invalid(revisions), batch
    )
    log.info("Quarantined %d rent notices of batch %s", rejected_count, batch)

    existing = store.read(RENTS)
    prior_revisions = store.read_or_empty(APPLIED_NOTICES).drop("change")
    latest = get_latest_revisions(union_all([filter_valid(revisions), prior_revisions]))
    existing_keys = (
        existing.select(*key).distinct().withColumn("change", F.lit("replaced"))
    )
    store.replace(
        APPLIED_NOTICES,
        latest.join(existing_keys, key, "left").fillna({"change": "inserted"}),
    )

    applied = store.read(APPLIED_NOTICES)
    store.replace(
        RENTS,
        existing.join(applied, key, "left_anti").unionByName(RENTS.conform(applied)),
    )
    return applied.select(*key, "change", "revision_id")


def build_rent_versions(rents: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version for each change in a key's rents.

    A key's row in ``rents``, if any, is its initial version and has a null ``valid_from``.
    """
    key = list(RENTS.key)
    amounts = F.struct(*RENT_AMOUNTS).alias("amounts")
    records = union_all(
        [
            rents.dropna(subset=key),
            revisions.withColumnRenamed("published_at", "valid_from"),
        ]
    )
    # Deduplicate by key and timestamp: keep the highest revision ID, or the lowest-rent base row.
    precedence = [
        F.desc("revision_id"),
        *map(F.asc_nulls_last, ("fmr_2br", "fmr_1br", "fmr_3br")),
    ]
    timeline = first_row_per_group(records, [*key, "valid_from"], precedence)

    window = SlicedWindow(by=key, order=["valid_from"])
    sliced = window.slice(timeline.select(*key, "valid_from", amounts))
    with_previous = window.max_before(
        sliced, "previous", F.struct("valid_from", "amounts")
    )
    has_changed = ~F.col("previous.amounts").eqNullSafe(F.col("amounts"))
    changes = materialize(with_previous.filter(has_changed).drop("previous"))

    versioned = window.row_number(changes, "version")
    with_valid_to = window.min_after(versioned, "valid_to", F.col("valid_from"))
    return RENT_VERSIONS.conform(
        with_valid_to.select(
            "*", "amounts.*", F.col("valid_to").isNull().alias("is_current")
        )
    )


def load_current_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current release's rent table without validating its keys."""
    return build_rent_table(typed_rents(read_input(spark, data_dir, "county_rents")))


def upsert_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current rents, upsert all revisions, and return each row with its ``change``."""
    store = Store.at(spark)
    store.replace(RENTS, load_current_rents(spark, data_dir))
    applied = merge_revisions(store, read_input(spark, data_dir, "rent_revisions"))
    return (
        store.read(RENTS)
        .join(applied, list(RENTS.key), "left")
        .fillna({"change": "kept"})
    )


def rent_versions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build, store and return the full version history of every area's rents."""
    store = Store.at(spark, root)
    revisions = filter_valid(
        validate_revisions(read_input(spark, data_dir, "rent_revisions"))
    )
    store.replace(
        RENT_VERSIONS,
        build_rent_versions(load_current_rents(spark, data_dir), revisions),
    )
    return store.read(RENT_VERSIONS)
