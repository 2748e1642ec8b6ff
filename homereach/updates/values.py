"""Upserts of new and corrected home values into the value history and the scores."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.history.series import VALUE_HISTORY, load_history
from homereach.model.scoring import INDEX, RATIOS, TIER
from homereach.model.tables import (
    APPLIED_UPDATES,
    METRICS,
    RENTS,
    ZIPS,
    load_current_tables,
)
from homereach.operators.ordering import first_row_per_group
from homereach.plans.refresh import create_scratch_store
from homereach.plans.stages import score_stored_tables
from homereach.sources.feeds import (
    validate_updates,
    newest_updates,
    filter_invalid,
    filter_valid,
)
from homereach.sources.inputs import read_input
from homereach.sources.layout import newest_period
from homereach.store.catalog import Store
from homereach.updates.rents import merge_revisions
from homereach.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)


def accept_updates(store: Store, raw_updates: DataFrame, batch: int | str) -> DataFrame:
    """Return the cleaned, valid updates and quarantine the rest with a rejection reason."""
    updates = materialize(validate_updates(raw_updates))
    rejected_count = store.quarantine(
        "home_value_updates", filter_invalid(updates), batch
    )
    log.info("Quarantined %d home value updates of batch %s", rejected_count, batch)
    return filter_valid(updates)


def merge_into_history(store: Store, raw_updates: DataFrame, batch: int | str) -> None:
    """Upsert a batch of updates into the history, rewriting only the affected partitions.

    Each stored value keeps its publication timestamp, so a late-arriving older update or a
    retried batch is a no-op.
    """
    updates = accept_updates(store, raw_updates, batch)
    store.partitioned(VALUE_HISTORY).merge(updates, _select_latest_values)


def _select_latest_values(stored: DataFrame, updates: DataFrame) -> DataFrame:
    key = list(VALUE_HISTORY.key)
    version = F.struct("published_at", "update_id", "home_value")
    latest = first_row_per_group(
        updates, key, [F.desc("published_at"), F.desc("update_id")]
    )
    joined = stored.select(*key, "in_release", version.alias("old")).join(
        latest.select(*key, version.alias("new")), key, "full"
    )
    merged = joined.withColumn("version", F.greatest("old", "new")).fillna(
        {"in_release": False}
    )
    return merged.select(*key, "in_release", "version.*")


def revalue_zips(
    store: Store, raw_updates: DataFrame, base_month: date, batch: int | str
) -> None:
    """Update each stored ZIP to its latest home value, ignoring months before ``base_month``.

    Applied updates are persisted until the next release, so batches can arrive out of order.
    """
    incoming = APPLIED_UPDATES.conform(
        accept_updates(store, raw_updates, f"revalue-{batch}")
    )
    combined = incoming.unionByName(store.read_or_empty(APPLIED_UPDATES))
    store.replace(
        APPLIED_UPDATES,
        newest_updates(combined.filter(F.col("month_end") >= base_month)),
    )
    zips = store.read(ZIPS).join(store.read(APPLIED_UPDATES), "zip", "left")
    latest_value = F.coalesce("home_value", "median_home_value")
    store.replace(ZIPS, zips.withColumn("median_home_value", latest_value))


def rescore(
    store: Store,
    raw_updates: DataFrame,
    raw_revisions: DataFrame,
    base_month: date,
    batch: int | str = "all",
) -> DataFrame:
    """Apply a batch of changes to the stored tables and recompute the scores.

    Tiers are national, so every ZIP is re-ranked, including unchanged ones. Returns the new
    scores, with each ZIP's previously stored tier as ``old_tier``.
    """
    run_concurrently(
        store.spark,
        [
            partial(revalue_zips, store, raw_updates, base_month, batch),
            partial(merge_revisions, store, raw_revisions, batch),
        ],
    )
    old_tiers = store.read(METRICS).select("zip", F.col(TIER).alias("old_tier"))
    scores = score_stored_tables(store, ["median_home_value", *RATIOS])
    scores = materialize(scores.join(old_tiers, "zip", "left"))
    store.replace(METRICS, scores)
    run_concurrently(
        store.spark, (partial(store.renew_snapshot, t) for t in (ZIPS, RENTS, METRICS))
    )
    return scores.select("zip", "median_home_value", INDEX, TIER, "old_tier")


def upsert_value_history(
    spark: SparkSession, data_dir: str, second_batch_from: date = date(2023, 5, 1)
) -> DataFrame:
    """Store the history, upsert the update feed in two batches, and return the merged history."""
    store = Store.at(spark)
    history = load_history(store, data_dir)
    feed = read_input(spark, data_dir, "home_value_updates")
    in_first_batch = F.to_date("received_at") < second_batch_from
    for batch, batch_filter in enumerate([in_first_batch, ~in_first_batch], start=1):
        merge_into_history(store, feed.filter(batch_filter), batch)
    change_type = (
        F.when(F.col("update_id").isNull(), "kept")
        .when(F.col("in_release"), "replaced")
        .otherwise("inserted")
    )
    return history.read().select(
        "zip", "month_end", "home_value", "update_id", change_type.alias("change")
    )


def incremental_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current release, apply both change feeds to it, and return the new scores."""
    base_month, _ = newest_period(read_input(spark, data_dir, "home_values"))
    return rescore(
        create_scratch_store(load_current_tables(spark, data_dir)),
        read_input(spark, data_dir, "home_value_updates"),
        read_input(spark, data_dir, "rent_revisions"),
        base_month,
    )
