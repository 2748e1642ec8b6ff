"""Refresh stages. Each can be run independently and safely rerun on the same store.

Each table is written once, as a staged version. Validation and scoring read the staged data, and
publishing the version moves no data.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from homereach.model.scoring import RATIOS, score_stored_zips
from homereach.model.tables import (
    ALL_TABLES,
    CHANGES_SINCE_RELEASE,
    METRICS,
    RENTS,
    SOURCE_TABLES,
    TIERS,
    ZIPS,
    Table,
    Tables,
    normalize,
    build_tier_table,
)
from homereach.quality.audit import PREVIEW_ROWS
from homereach.quality.integrity import check_keys
from homereach.quality.matching import preview_counties
from homereach.quality.previews import preview
from homereach.serving.view import VIEW_NAME
from homereach.sources.cleaning import Sources, match_counties
from homereach.store.catalog import StagedVersion, Store
from homereach.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

INCOME_SNAPSHOT = "cleaned_income"

# Called with the name of each table or view before it is published. Raise to abort the job.
StepHook = Callable[[str], None]


def announce(name: str) -> None:
    """Log the table or view about to be published. This is the default `StepHook`."""
    log.info("Publishing %s", name)


@dataclass(frozen=True)
class MatchReport:
    """Counts of home value rows with and without a FIPS code, and sample unmatched counties."""

    matched: int
    unmatched: int
    unmatched_counties: list[Row]


@dataclass(frozen=True)
class TableReport:
    """A stored table's row count and a preview of its first rows, ordered by key."""

    rows: int
    preview: list[Row]


@dataclass(frozen=True)
class LoadReport:
    """A load's county match results, cleaned home value and rent previews, and table reports."""

    match: MatchReport
    cleaned_previews: dict[str, list[Row]]
    tables: dict[str, TableReport]


@dataclass(frozen=True)
class ResetReport:
    """Objects remaining after the drop step, and tables missing after the create step."""

    left_over: list[str]
    missing: list[str]


@dataclass(frozen=True)
class ValidatedSources:
    """Staged source tables with validated keys, and the diagnostics collected during cleaning."""

    editions: Mapping[Table, StagedVersion]
    cleaned_income: DataFrame
    match: MatchReport
    cleaned_previews: dict[str, list[Row]]

    @property
    def tables(self) -> Tables:
        """The staged DataFrame for each table."""
        return {table: version.rows for table, version in self.editions.items()}


def validate_sources(store: Store, sources: Sources) -> ValidatedSources:
    """Normalize and stage the five source tables and validate their keys, without publishing.

    Also reject sources that would overwrite a populated table with an empty one, which happens
    when all of a source's files were rejected.
    """
    other_tables = {
        table: df for table, df in normalize(sources).items() if table != ZIPS
    }
    rents = sources.rents.select("state", "county", *RENTS.columns)
    (staged_zips, match_report, homes_preview), rents_preview, *other_versions = (
        run_concurrently(
            store.spark,
            [
                partial(_stage_zips, store, sources),
                lambda: preview(rents.distinct()).collect(),
                *(
                    partial(store.stage, table, df)
                    for table, df in other_tables.items()
                ),
            ],
        )
    )
    previews = {"home_values": homes_preview, "rents": rents_preview}
    log.info("The cleaned sources start with %s", previews)
    versions = {version.table: version for version in (staged_zips, *other_versions)}
    validated = ValidatedSources(
        versions, sources.income.distinct(), match_report, previews
    )
    check_keys(validated.tables)
    _check_no_empty_overwrite(store, versions.values())
    return validated


def stage_metrics(store: Store, tables: Tables) -> list[StagedVersion]:
    """Score stored or staged source tables, and stage the tiers and the metrics."""
    return run_concurrently(
        store.spark,
        [
            lambda: store.stage(TIERS, build_tier_table(store.spark)),
            lambda: store.stage(METRICS, score_stored_zips(tables, RATIOS)),
        ],
    )


def publish_tables(
    store: Store, editions: Iterable[StagedVersion], before_step: StepHook = announce
) -> None:
    """Publish staged table versions concurrently."""

    def publish(version: StagedVersion) -> None:
        before_step(version.table.name)
        store.publish(version)

    run_concurrently(store.spark, (partial(publish, version) for version in editions))


def publish_sources(
    store: Store, validated: ValidatedSources, before_step: StepHook = announce
) -> None:
    """Publish a new release, discarding the changes applied to the previous one."""
    for table in CHANGES_SINCE_RELEASE:
        store.drop(table)
    publish_tables(store, validated.editions.values(), before_step)


def snapshot_tables(
    store: Store, editions: Iterable[StagedVersion]
) -> dict[str, TableReport]:
    """Write CSV snapshots of the table versions concurrently, and return a report per table."""

    def snapshot(version: StagedVersion) -> tuple[str, TableReport]:
        table = version.table
        store.write_snapshot(table.name, version.rows)
        first_rows = version.rows.orderBy(*map(F.asc_nulls_last, table.key)).take(
            PREVIEW_ROWS
        )
        log.info(
            "Stored %d rows for %s, starting with %s",
            version.count,
            table.name,
            first_rows,
        )
        return table.name, TableReport(version.count, first_rows)

    return dict(
        run_concurrently(
            store.spark, (partial(snapshot, version) for version in editions)
        )
    )


def snapshot_load(
    store: Store, validated: ValidatedSources, scored: Sequence[StagedVersion] = ()
) -> LoadReport:
    """Write snapshots of the loaded tables and cleaned income, and return the load report."""
    table_reports, _ = run_concurrently(
        store.spark,
        [
            partial(snapshot_tables, store, [*validated.editions.values(), *scored]),
            partial(store.write_snapshot, INCOME_SNAPSHOT, validated.cleaned_income),
        ],
    )
    return LoadReport(validated.match, validated.cleaned_previews, table_reports)


def reset(store: Store) -> ResetReport:
    """Drop the view and the seven tables with their data, recreate the tables empty, and verify."""
    store.drop_view(VIEW_NAME)
    tables_to_drop = (*ALL_TABLES, *CHANGES_SINCE_RELEASE)
    run_concurrently(
        store.spark, (partial(store.drop, table) for table in tables_to_drop)
    )
    remaining = sorted(store.contents())
    run_concurrently(
        store.spark, (partial(store.create, table) for table in ALL_TABLES)
    )
    created = store.contents()
    report = ResetReport(
        remaining, [t.name for t in ALL_TABLES if t.name not in created]
    )
    log.info(
        "Reset the store. Left over: %s. Missing: %s", report.left_over, report.missing
    )
    return report


def store_sources(store: Store, sources: Sources) -> LoadReport:
    """Validate, publish and snapshot the five source tables."""
    validated = validate_sources(store, sources)
    publish_sources(store, validated)
    return snapshot_load(store, validated)


def store_metrics(store: Store) -> dict[str, TableReport]:
    """Score the stored source tables, then publish and snapshot the metrics and tiers."""
    versions = stage_metrics(
        store, {table: store.read(table) for table in SOURCE_TABLES}
    )
    publish_tables(store, versions)
    return snapshot_tables(store, versions)


def score_stored_tables(store: Store, columns: Sequence[str] = RATIOS) -> DataFrame:
    """Compute ZIP scores from the store's current source tables."""
    return score_stored_zips(
        {table: store.read(table) for table in SOURCE_TABLES}, columns
    )


def count_table_rows(store: Store) -> dict[str, int]:
    """Return the row count of each of the seven tables, or 0 for a missing table."""

    def count_rows(table: Table) -> tuple[str, int]:
        return table.name, store.read(table).count() if store.has(table.name) else 0

    return dict(
        run_concurrently(
            store.spark, (partial(count_rows, table) for table in ALL_TABLES)
        )
    )


def _stage_zips(
    store: Store, sources: Sources
) -> tuple[StagedVersion, MatchReport, list[Row]]:
    """Stage the ZIP table and build the match report and preview in one scan of the wide source."""
    homes = sources.homes.select(
        "zip", "city", "state", "metro", "county", "median_home_value"
    )
    home_counts = match_counties(homes.groupBy(*homes.columns).count(), sources.rents)
    has_fips = F.col("fips").isNotNull()
    observation = Observation()
    totals = (
        F.zeroifnull(F.sum(F.when(condition, F.col("count")))).alias(name)
        for name, condition in (("matched", has_fips), ("unmatched", ~has_fips))
    )
    cleaned = materialize(home_counts.observe(observation, *totals)).drop("count")
    unmatched = cleaned.filter(~has_fips).select("state", "county")
    version, unmatched_sample, first_rows = run_concurrently(
        store.spark,
        [
            lambda: store.stage(ZIPS, cleaned.select(*ZIPS.columns).distinct()),
            lambda: preview_counties(unmatched.distinct()).collect(),
            lambda: preview(cleaned).collect(),
        ],
    )
    report = MatchReport(**observation.get, unmatched_counties=unmatched_sample)
    log.info(
        "%d home value rows got a county code, %d didn't",
        report.matched,
        report.unmatched,
    )
    if unmatched_sample:
        log.info(
            "Counties without a code include %s",
            [tuple(row) for row in unmatched_sample],
        )
    return version, report, first_rows


def _check_no_empty_overwrite(store: Store, editions: Iterable[StagedVersion]) -> None:
    empty_tables = (version.table for version in editions if not version.count)
    if names := [
        table.name for table in empty_tables if not store.read_or_empty(table).isEmpty()
    ]:
        raise ValueError(
            f"The sources have no rows for {', '.join(names)}; reset the store first to allow it"
        )
