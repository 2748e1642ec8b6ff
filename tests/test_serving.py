from datetime import date, datetime

from homereach.serving.exports import RECORD_SCHEMA, export_records, read_records
from homereach.serving.lookups import get_values_as_of
from homereach.serving.top_lists import answer_top_requests
from tests.building import create_df, collect_sorted

VIEW_SCHEMA = RECORD_SCHEMA.replace("tier_description", "description")


def test_top_n_is_strictly_validated_and_has_no_upper_limit(spark):
    num_zips = 25_000
    rows = [
        {"zip": f"{n:05}", "state_name": "big", "affordability_index": -n}
        for n in range(num_zips)
    ]
    rows += [
        {"zip": "x", "state_name": name, "affordability_index": 1}
        for name in (None, "a")
    ]
    raw_requests = [
        (" BIG", "9" * 400),
        ("big", "010"),
        ("a", "5"),
        ("big", "0"),
        ("other", "5"),
    ]
    raw_requests += [
        (None, "5"),
        *(("big", count) for count in (" 7", "-5", "2.5", "7\n", "７", "", None)),
    ]
    requests = [
        (request_id, *request) for request_id, request in enumerate(raw_requests)
    ]

    responses_df = answer_top_requests(
        create_df(spark, "request_id long, state_name string, top_n string", requests),
        create_df(spark, VIEW_SCHEMA, rows),
    )
    assert collect_sorted(responses_df, "request_id", "position", "status", "zip") == [
        *((0, n + 1, "ok", f"{n:05}") for n in range(num_zips)),
        *((1, n + 1, "ok", f"{n:05}") for n in range(10)),
        (2, 1, "ok", "x"),
        *((request_id, 0, "empty", None) for request_id in (3, 4, 5)),
        *((request_id, 0, "invalid", None) for request_id in range(6, 13)),
    ]


def test_as_of_lookup_uses_updates_received_by_request_time(spark, many_tasks):
    november = date(2022, 11, 30)
    december = date(2022, 12, 31)
    january = date(2023, 1, 31)

    def day(day_of_month):
        return datetime(2023, 3, day_of_month)

    updates_df = create_df(
        spark,
        "update_id long, zip string, month_end date, home_value double, "
        "published_at timestamp_ntz, received_at timestamp_ntz",
        [
            (1, "a", november, 1, day(1), day(1)),
            (2, "a", december, 2, day(1), day(2)),
            (3, "a", january, 3, day(2), day(3)),
            (4, "a", january, 4, day(1), day(4)),
            (5, "a", december, 5, day(5), day(5)),
            (6, "a", january, 6, day(2), day(6)),
        ],
    )
    request_rows = [(n, day(n), "a") for n in range(1, 7)] + [
        (7, day(9), None),
        (8, day(9), "b"),
    ]
    requests_df = create_df(
        spark, "request_id long, requested_at timestamp_ntz, zip string", request_rows
    )
    homes_df = create_df(
        spark, "zip string, median_home_value double", [("a", 90), ("a", 99), (None, 7)]
    )
    assert collect_sorted(
        get_values_as_of(requests_df, updates_df, homes_df, december)
    ) == [
        (1, "a", None, december, 99),
        (2, "a", 2, december, 2),
        *((n, "a", 3, january, 3) for n in (3, 4, 5)),
        (6, "a", 6, january, 6),
        (7, None, None, None, None),
        (8, "b", None, None, None),
    ]


def test_json_export_preserves_nulls_and_special_characters(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the export")
    row = {
        "zip": "00417",
        "city": ' "É"\\\r\n\u2028\0',
        "affordability_index": 0.1 + 0.2,
    }
    export_records(create_df(spark, VIEW_SCHEMA, [{"zip": "stale"}]), str(tmp_path))
    view_df = create_df(spark, VIEW_SCHEMA, [row, row])
    records_df = read_records(spark, export_records(view_df, str(tmp_path)))
    assert collect_sorted(records_df) == [
        (*view_row, 10) for view_row in collect_sorted(view_df)
    ]
    assert (tmp_path / "notes.txt").exists()
