"""Tests for late data, duplicates and crash recovery. Streams restart between input batches."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from homereach.model.tables import COUNTIES, INCOMES, RENTS, SOURCE_TABLES, STATES, ZIPS
from homereach.streaming.deliveries import ingest_rent_files, get_yearly_rents_table
from homereach.streaming.outdated import (
    OUTDATED_ANSWERS,
    ZIP_EVENTS,
    filter_events_in_window,
    flag_outdated_answers,
)
from homereach.streaming.requests import count_demand, read_daily_demand
from homereach.streaming.runner import StreamOptions, read_feed
from homereach.streaming.values import (
    TIER_ALERTS,
    TierChangeDetector,
    keep_latest_values,
    get_latest_values_table,
    raise_tier_alerts,
)
from tests.building import create_df, collect_sorted

JANUARY = date(2023, 1, 31)
FEBRUARY = date(2023, 2, 28)
NOON = datetime(2023, 3, 31, 12)
HOUR = timedelta(hours=1)
SCORES_SCHEMA = (
    "zip string, state_name string, affordability_index double, affordability_tier int"
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Append feed rows and run a job. ``crash`` simulates a failure between write and commit."""

    def run(start_job, crash=False, **feeds):
        streams = []
        for name, rows in feeds.items():
            feed_dir = str(tmp_path / name)
            create_df(spark, name, rows).write.parquet(feed_dir, mode="append")
            streams.append(read_feed(spark, feed_dir, name))
        start_job(*streams).awaitTermination()
        if crash:
            last_commit = max(
                Path(urlparse(store.root).path).glob("checkpoints/*/commits/[0-9]")
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink()

    return run


def test_late_correction_does_not_overwrite_newer_month(store, deliver):
    job = partial(keep_latest_values, store)
    initial_rows = [
        (1, "1", FEBRUARY, "10", NOON, NOON),
        (2, "2", JANUARY, "20", NOON, NOON),
    ]
    late_rows = [
        (3, "1", JANUARY, "30", NOON + HOUR, NOON),
        (4, "02", JANUARY, "40", NOON, NOON),
    ]
    deliver(job, crash=True, home_value_updates=initial_rows)
    deliver(
        job,
        home_value_updates=[
            *initial_rows,
            *late_rows,
            (5, "1", FEBRUARY, "$5", NOON + HOUR, NOON),
        ],
    )
    latest_df = get_latest_values_table(store).read()
    assert collect_sorted(latest_df, "zip", "update_id") == [("00001", 1), ("00002", 4)]


def test_small_batch_does_not_rewrite_existing_files(store, deliver):
    job = partial(keep_latest_values, store)
    deliver(
        job,
        home_value_updates=[(n, str(n), JANUARY, "1", NOON, NOON) for n in range(500)],
    )
    initial_files = set(get_latest_values_table(store).read().inputFiles())
    deliver(
        job,
        home_value_updates=[(n, str(n), FEBRUARY, "2", NOON, NOON) for n in range(50)],
    )
    latest_df = get_latest_values_table(store).read()
    assert initial_files < set(latest_df.inputFiles())
    assert collect_sorted(latest_df.groupBy("home_value").count()) == [
        (1, 450),
        (2, 50),
    ]


def test_zip_skewed_on_both_join_sides_is_scored_once_per_distinct_pair(spark):
    table_rows = {
        STATES: [("s", "state")],
        COUNTIES: [("c", "county", "s")],
        INCOMES: [("c", 60_000)],
        ZIPS: [("hot", None, None, 40_000, "c"), ("dear", None, None, 900_000, "c")],
        RENTS: [(str(n), "c", None, 1250 if n < 100 else 10_625) for n in range(400)],
    }
    detector = TierChangeDetector(
        {
            table: create_df(spark, table.schema, rows)
            for table, rows in table_rows.items()
        }
    )
    schema = "update_id long, zip string, home_value double, month_end date"
    updates_df = create_df(
        spark, schema, [(n, "hot", [40_000, 990_000][n % 2]) for n in range(600)]
    )
    assert detector.area_indexes(updates_df).count() == 4
    expected_index = pytest.approx(0.25 * 10 + 0.75 * 1e7 / 1_075_000)
    alerts = collect_sorted(
        detector.alerts(updates_df), "update_id", "new_index", "new_tier"
    )
    assert alerts == [(n, expected_index, 3) for n in range(1, 600, 2)]


def test_late_event_reads_only_same_and_adjacent_day_partitions(spark, store):
    def create_events_df(days):
        rows = [{"day": date(2023, 3, day), "batch_id": 0} for day in days]
        return create_df(spark, ZIP_EVENTS.schema, rows)

    events_table = store.partitioned(ZIP_EVENTS)
    events_table.replace_partitions(create_events_df(range(1, 31)))
    input_files = filter_events_in_window(
        events_table, create_events_df([3, 28])
    ).inputFiles()
    assert sorted(int(Path(path).parts[-3][-2:]) for path in input_files) == [
        2,
        3,
        4,
        27,
        28,
        29,
    ]


def test_stream_continues_when_no_zip_is_scored(spark, store, deliver):
    detector = TierChangeDetector(
        {table: create_df(spark, table.schema, []) for table in SOURCE_TABLES}
    )
    for update_id in (1, 2):
        update = (update_id, "1", JANUARY, "10", NOON, NOON)
        deliver(
            partial(raise_tier_alerts, store, detector), home_value_updates=[update]
        )
    assert store.partitioned(TIER_ALERTS).read().isEmpty()


def test_requests_are_deduplicated_and_counted_by_event_date(spark, store, deliver):
    scores_df = create_df(
        spark, SCORES_SCHEMA, [("00001", "a", 10, 1), ("00002", "a", 40, 4)]
    )
    job = partial(count_demand, store, scores_df)
    next_year = NOON + timedelta(days=366)
    deliver(job, zip_requests=[(1, NOON, "1"), (1, NOON, "1"), (2, next_year, None)])
    deliver(job, crash=True, zip_requests=[(3, NOON, "2")])
    deliver(job, zip_requests=[(1, NOON, "1"), (3, NOON, "2"), (4, NOON, "2")])
    assert collect_sorted(read_daily_demand(store)) == [
        (NOON.date(), True, "a", 3, 2, 30),
        (next_year.date(), False, None, 1, 0, None),
    ]


def test_drops_only_events_exceeding_max_lateness(spark, store, deliver):
    options = StreamOptions(max_lateness="2 days")
    job = partial(
        count_demand, store, create_df(spark, SCORES_SCHEMA, []), options=options
    )
    deliver(job, zip_requests=[(1, NOON, "1")])
    deliver(
        job,
        zip_requests=[
            (1, NOON, "1"),
            (2, NOON - HOUR, "1"),
            (3, NOON - 99 * HOUR, "1"),
        ],
    )
    assert collect_sorted(read_daily_demand(store), "day", "requests") == [
        (NOON.date(), 2)
    ]


def test_request_update_pair_is_emitted_once_regardless_of_arrival_order(
    store, deliver
):
    def create_update(update_id, delay):
        return (update_id, "1", JANUARY, "5", NOON, NOON + delay)

    job = partial(flag_outdated_answers, store)
    past_window = 24 * HOUR + timedelta(microseconds=1)
    deliver(
        job, zip_requests=[(1, NOON, "1")], home_value_updates=[create_update(1, HOUR)]
    )
    updates = [
        create_update(1, HOUR),
        create_update(2, 24 * HOUR),
        create_update(3, past_window),
        create_update(4, 0 * HOUR),
    ]
    deliver(job, crash=True, zip_requests=[(1, NOON, "1")], home_value_updates=updates)
    late_requests = [(2, NOON + 2 * HOUR, "00001"), (3, NOON, None), (4, None, "1")]
    deliver(job, zip_requests=late_requests, home_value_updates=[])
    pairs_df = store.partitioned(OUTDATED_ANSWERS).read()
    assert collect_sorted(pairs_df, "request_id", "update_id") == [
        (1, 1),
        (1, 2),
        (2, 2),
        (2, 3),
    ]


def test_latest_file_takes_precedence_and_invalid_file_deletes_no_rows(store, deliver):
    def create_file_row(file_id, received_at, *lines):
        header = "stusps,countyname,hud_area_name,fips,fmr_1,fmr_2,fmr_3"
        return (
            file_id,
            "rents",
            2023,
            "rents.csv",
            received_at,
            "\n".join([header, *lines]),
        )

    job = partial(ingest_rent_files, store)
    latest_file = create_file_row(
        1, NOON, "a,b,Area,100199999,1,10,1", "a,b,Area,100199999,1,11,1"
    )
    deliver(job, source_files=[latest_file])
    older_file = create_file_row(
        2, NOON - HOUR, "a,b,Area,100199999,1,20,1", "a,b,Area,pending,1,1,1", "end"
    )
    deliver(job, crash=True, source_files=[older_file])
    deliver(job, source_files=[(3, "rents", 2023, "rents.csv", NOON + HOUR, None)])
    stored_df = get_yearly_rents_table(store).read()
    assert collect_sorted(stored_df, "fmr_2br", "file_id", "deliveries") == [(11, 1, 2)]
    assert collect_sorted(
        store.read_quarantine("rent_deliveries"), "file_id", "line_no", "reason"
    ) == [
        (2, 3, "no_county_code"),
        (2, 4, "too_few_fields"),
        (3, None, "missing_columns"),
    ]
