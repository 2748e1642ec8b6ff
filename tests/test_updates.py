from datetime import date, datetime
from functools import partial

import pytest

from homereach.history.series import VALUE_HISTORY, MonthlySeries, store_history
from homereach.model.tables import (
    METRICS,
    RENTS,
    ZIPS,
    load_current_tables,
    materialize_tables,
)
from homereach.plans.refresh import create_scratch_store
from homereach.plans.stages import store_sources
from homereach.quality.integrity import KeyConflictError
from homereach.sources.cleaning import Sources
from homereach.sources.feeds import validate_revisions, filter_valid
from homereach.sources.inputs import read_input
from homereach.updates.rents import append_unique, build_rent_versions, merge_revisions
from homereach.updates.values import merge_into_history, rescore
from homereach.workspace import run_concurrently
from tests.building import create_df, collect_sorted

NOVEMBER = date(2022, 11, 30)
DECEMBER = date(2022, 12, 31)


def day(day_of_month):
    return datetime(2023, 1, day_of_month)


def rents(spark, *rows):
    return create_df(
        spark, RENTS.schema, [(area, fips, None, rent) for area, fips, rent in rows]
    )


def create_revisions_df(spark, *rows):
    columns = ("revision_id", "published_at", "hud_area_name", "fmr_2")
    return create_df(
        spark,
        "rent_revisions",
        [dict(zip(columns, row), fips="100199999") for row in rows],
    )


def test_append_unique_rejects_entire_batch_on_key_conflict(spark, store):
    store.replace(RENTS, rents(spark, ("a", "1", 5), ("a", "1", 6), (None, "1", 7)))
    for conflicting_rows in ([("a", "1", 5)], [("c", "1", 8), ("c", "1", 8)]):
        with pytest.raises(KeyConflictError):
            append_unique(
                store, RENTS, rents(spark, ("new", "2", 9), *conflicting_rows)
            )
    assert (
        append_unique(store, RENTS, rents(spark, ("new", "2", 9), (None, "1", 7))) == 5
    )


def test_merge_upserts_latest_revision_and_is_idempotent(spark, store):
    store.replace(
        RENTS, rents(spark, ("a", "01001", 5), ("a", "01001", 6), (None, "01001", 7))
    )
    revisions_df = create_revisions_df(
        spark,
        (1, day(2), "a", "10"),
        (2, day(2), "a", "n/a"),
        (3, day(1), "a", "30"),
        (4, day(1), "a ", "40"),
        (5, day(9), None, "50"),
    )
    applied_df = merge_revisions(store, revisions_df)
    assert collect_sorted(applied_df) == [
        ("a", "01001", "replaced", 2),
        ("a ", "01001", "inserted", 4),
    ]
    merge_revisions(store, revisions_df)
    stored_rows = collect_sorted(store.read(RENTS), "hud_area_name", "fmr_2br")
    assert stored_rows == [("a", None), ("a ", 40), (None, 7)]
    rejects_df = store.read_quarantine("rent_revisions")
    assert collect_sorted(rejects_df, "revision_id", "reason") == [(5, "no_area_name")]


def test_creates_version_for_reverted_rents_but_not_unchanged_rents(spark, many_tasks):
    amounts = ["5", "5", "6", "6", "6", "6", "6", "5", None, None]
    revisions_df = create_revisions_df(
        spark, *((n, day(n), "a", rent) for n, rent in enumerate(amounts, start=1))
    )
    versions_df = build_rent_versions(
        rents(spark, ("a", "01001", 5)), filter_valid(validate_revisions(revisions_df))
    )
    assert collect_sorted(
        versions_df, "version", "fmr_2br", "valid_from", "valid_to", "is_current"
    ) == [
        (1, 5, None, day(3), False),
        (2, 6, day(3), day(8), False),
        (3, 5, day(8), day(9), False),
        (4, None, day(9), None, True),
    ]


def test_out_of_order_update_does_not_overwrite_newer_value(spark, store):
    wide_schema = (
        "regionname string, state string, m_2022_11_30 string, m_2022_12_31 string"
    )
    store_history(
        store,
        MonthlySeries.from_wide(
            create_df(spark, wide_schema, [("1", "a", "11", "999")])
        ),
    )
    batches = {
        1: [
            (1, "1", DECEMBER, "20", day(5), day(5)),
            (2, "1", None, "0", day(5), day(5)),
        ],
        2: [
            (3, "1", DECEMBER, "30", day(4), day(9)),
            (4, "2", DECEMBER, "40", day(9), day(9)),
        ],
    }
    for batch_id in (1, 2, 1):
        merge_into_history(
            store, create_df(spark, "home_value_updates", batches[batch_id]), batch_id
        )
    assert collect_sorted(
        store.partitioned(VALUE_HISTORY).read().drop("published_at")
    ) == [
        ("00001", NOVEMBER, 11, True, None),
        ("00001", DECEMBER, 20, True, 1),
        ("00002", DECEMBER, 40, False, 4),
    ]
    rejects_df = store.read_quarantine("home_value_updates")
    assert collect_sorted(rejects_df, "update_id", "reason") == [(2, "no_month")]


def test_rescore_is_idempotent(spark, small_data):
    store = create_scratch_store(load_current_tables(spark, small_data))
    feed_names = ("home_value_updates", "rent_revisions")
    feeds = [read_input(spark, small_data, name) for name in feed_names]
    results = []
    for _ in range(2):
        tier_changes = (
            rescore(store, *feeds, DECEMBER)
            .filter("old_tier != affordability_tier")
            .count()
        )
        results.append(
            (
                tier_changes > 0,
                [collect_sorted(store.read(table)) for table in (ZIPS, RENTS, METRICS)],
            )
        )
    (first_changed, first_tables), (second_changed, second_tables) = results
    assert (first_changed, second_changed) == (True, False)
    assert first_tables == second_tables


def test_split_batches_match_single_batch_in_either_order(spark, small_data):
    tables = materialize_tables(load_current_tables(spark, small_data))
    feeds = [
        read_input(spark, small_data, name)
        for name in ("home_value_updates", "rent_revisions")
    ]

    def apply_batches(*predicates):
        store = create_scratch_store(tables)
        for batch_id, predicate in enumerate(predicates):
            rescore(
                store, *(feed.filter(predicate) for feed in feeds), DECEMBER, batch_id
            )
        return [collect_sorted(store.read(table)) for table in (ZIPS, RENTS, METRICS)]

    early_filter = "month(published_at) < 5"
    late_filter = "month(published_at) >= 5"
    batch_orders = [["true"], [early_filter, late_filter], [late_filter, early_filter]]
    single_batch, in_order, out_of_order = run_concurrently(
        spark, (partial(apply_batches, *order) for order in batch_orders)
    )
    assert single_batch == in_order == out_of_order


def test_new_release_resets_revision_history(spark, store, small_data):
    store.replace(RENTS, rents(spark, ("a", "01001", 5)))
    merge_revisions(store, create_revisions_df(spark, (1, day(9), "a", "10")))
    store_sources(store, Sources.current(spark, small_data))
    applied_df = merge_revisions(
        store, create_revisions_df(spark, (2, day(1), "a", "20"))
    )
    assert collect_sorted(applied_df, "revision_id") == [(2,)]
