"""Full refresh of a store from its sources."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.model.scoring import INDEX, TIER
from homereach.model.tables import (
    ALL_TABLES,
    INCOMES,
    METRICS,
    RENTS,
    SOURCE_TABLES,
    TIERS,
    ZIPS,
    Table,
    Tables,
    load_current_tables,
    build_tier_table,
)
from homereach.operators.joins import skew_join, union_all
from homereach.plans import stages
from homereach.serving.view import VIEW_NAME, publish_view
from homereach.sources.cleaning import Sources
from homereach.store.catalog import Store
from homereach.workspace import run_concurrently

log = logging.getLogger(__name__)


class RefreshStopped(RuntimeError):
    """Raised when a hook aborts a refresh. Rerun the refresh to complete the load."""


def refresh(
    store: Store, sources: Sources, before_step: stages.StepHook = stages.announce
) -> stages.LoadReport:
    """Replace the store's seven tables, their snapshots and the serving view.

    The old release is served while the new one is staged, validated and scored. Only then are the
    tables swapped, which moves no data. The view is dropped first and recreated last, so an
    interrupted refresh never serves a mix of releases and can be recovered by rerunning it.
    The old snapshots are retained until the new release is served.
    """
    try:
        validated = stages.validate_sources(store, sources)
        staged_metrics = stages.stage_metrics(store, validated.tables)
        store.drop_view(VIEW_NAME)
        for table in ALL_TABLES:
            store.withdraw(table)
        stages.publish_sources(store, validated, before_step)
        stages.publish_tables(store, staged_metrics, before_step)
        before_step(VIEW_NAME)
        publish_view(store)
        report = stages.snapshot_load(store, validated, staged_metrics)
    except Exception as error:
        log.error("The refresh of %s failed: %s", store.root, error)
        raise
    log.info("The refresh of %s succeeded", store.root)
    return report


def stop_before(names: Collection[str]) -> stages.StepHook:
    """Return a hook that aborts a refresh before it publishes any of the named tables or views."""

    def hook(name: str) -> None:
        if name in names:
            raise RefreshStopped(f"Stopped before {name}")
        stages.announce(name)

    return hook


def create_scratch_store(tables: Tables, scored: bool = True) -> Store:
    """Create a scratch store from the given tables, skipping key validation and snapshots.

    Use it to inspect a release that might fail a refresh. If ``scored`` is true, also publish the
    metrics, tiers and serving view.
    """
    store = Store.at(next(iter(tables.values())).sparkSession)
    contents = {**tables, TIERS: build_tier_table(store.spark)} if scored else tables
    run_concurrently(
        store.spark, (partial(store.replace, *item) for item in contents.items())
    )
    if scored:
        store.replace(METRICS, stages.score_stored_tables(store))
        publish_view(store)
    return store


def union_tables(tables: Tables) -> DataFrame:
    """Union the tables into one DataFrame, tagging each row with its ``table_name``."""
    return union_all(
        df.select(F.lit(table.name).alias("table_name"), "*")
        for table, df in tables.items()
    )


def full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh the store at ``root`` from the current sources and return its serving view."""
    store = Store.at(spark, root)
    refresh(store, Sources.current(spark, data_dir))
    return store.read(VIEW_NAME)


def load_source_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate and store the five source tables, and return the union of their rows."""
    store = Store.at(spark, root)
    stages.store_sources(store, Sources.current(spark, data_dir))
    return union_tables({table: store.read(table) for table in SOURCE_TABLES})


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a store's source tables, and return the stored metrics joined to their tier labels."""
    store = create_scratch_store(load_current_tables(spark, data_dir), scored=False)
    stages.store_metrics(store)
    tier_labels = store.read(TIERS).withColumnRenamed("tier_id", TIER)
    return skew_join(store.read(METRICS), tier_labels, [TIER])


def publish_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the serving view over a store's seven tables, and return it."""
    return create_scratch_store(load_current_tables(spark, data_dir)).read(VIEW_NAME)


def reset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated store, and return each table's new schema and before/after row counts."""
    store = create_scratch_store(load_current_tables(spark, data_dir))
    counts_before = stages.count_table_rows(store)
    stages.reset(store)
    return union_all(
        _describe_reset(store, t, counts_before[t.name]) for t in ALL_TABLES
    )


def _describe_reset(store: Store, table: Table, rows_dropped: int) -> DataFrame:
    df = store.read(table)
    names, types = map(list, zip(*df.dtypes))
    columns = df.agg(F.count("*").alias("rows_now")).select(
        "rows_now", F.posexplode(F.lit(names)).alias("slot", "column_name")
    )
    return columns.select(
        F.lit(table.name).alias("table_name"),
        "column_name",
        (F.col("slot") + 1).alias("position"),
        F.get(F.lit(types), "slot").alias("data_type"),
        F.lit(rows_dropped).cast("long").alias("rows_dropped"),
        "rows_now",
    )


def refresh_restart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate recovery: abort a refresh at two points, complete it, and return the stored ZIPs.

    The store's directory is the only state shared between the three runs.
    """
    root = Store.at(spark, root).root
    for stop_points in ({RENTS.name, INCOMES.name}, {VIEW_NAME}):
        try:
            refresh(
                Store(spark, root),
                Sources.current(spark, data_dir),
                stop_before(stop_points),
            )
        except RefreshStopped:
            log.info("Restarting the refresh")
    view = full_refresh(spark, data_dir, root)

    store = Store(spark, root)
    view_counts = view.groupBy("zip").agg(F.count("*").alias("view_rows"))
    scores = (
        store.read(METRICS).select("zip", INDEX, TIER).join(view_counts, "zip", "left")
    )
    zips = store.read(ZIPS).select("zip", "fips", "median_home_value")
    return skew_join(zips, scores, ["zip"], "left").fillna({"view_rows": 0})
