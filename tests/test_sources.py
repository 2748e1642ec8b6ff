from datetime import date

import pytest
from pyspark.sql import functions as F

from homereach.sources.cleaning import Sources, match_counties, typed_homes, typed_rents
from homereach.sources.deliveries import DeliveredLines, check_headers
from homereach.sources.inputs import read_delivered_files, read_release_csv
from homereach.sources.layout import SourceLayoutError, get_period_columns
from homereach.sources.responses import ResponseRows
from tests.building import create_df, collect_sorted

LOCATION_COLUMNS = ["RegionName", " City ", "STATE", "Metro\t", "countyname"]
HOMES_HEADER = "regionname,city,state,metro,countyname,2023-11-30"


def raw(spark, column_names, *rows):
    schema = ", ".join(f"c{i} string" for i in range(len(column_names)))
    return create_df(spark, schema, rows).toDF(*column_names)


def create_source_files_df(spark, *contents, source_name="home_values"):
    rows = (
        {"file_id": file_id, "source_name": source_name, "content": content}
        for file_id, content in enumerate(contents)
    )
    return create_df(spark, "source_files", rows)


def test_all_rows_use_latest_month_regardless_of_column_order(spark):
    homes_df = raw(
        spark,
        [*LOCATION_COLUMNS, "2024-02-29", "2024-01-31", "odd.name"],
        ("417", " Aton ", "GA", "", "Alpha  County", "9", "1", "x"),
        ("418", None, None, None, None, None, "1", "x"),
    )
    assert collect_sorted(typed_homes(homes_df)) == [
        ("00417", "Aton", "ga", None, "alpha county", 9.0),
        ("00418", None, None, None, None, None),
    ]


def test_older_month_columns_are_pruned(spark, small_data, capsys):
    typed_homes(spark.read.parquet(f"{small_data}/home_values.parquet")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "m_2022_12_31" in plan
    assert "m_2022_11_30" not in plan


def test_layout_error_lists_all_missing_columns(spark):
    with pytest.raises(SourceLayoutError, match="home_values lacks .*: city, metro"):
        typed_homes(raw(spark, ["regionname", "state", "countyname"]))
    with pytest.raises(SourceLayoutError, match="hud_area_name, fips, fmr_1, fmr_3"):
        typed_rents(raw(spark, ["stusps", "countyname", "fmr_2"]))
    with pytest.raises(SourceLayoutError, match="no period column"):
        typed_homes(raw(spark, [*LOCATION_COLUMNS, "m_2022_13_01", "2022"]))


def test_layout_errors_are_aggregated_across_sources(spark):
    with pytest.raises(
        SourceLayoutError, match="no period column.*stusps.*b19013_001e"
    ):
        Sources.from_raw(*[raw(spark, LOCATION_COLUMNS)] * 3)


def test_period_columns_support_three_date_formats(spark):
    periods = get_period_columns(
        raw(spark, ["2024-02", "M_2023_12_31", "2024-01-31", "metro"])
    )
    assert list(periods) == [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]


def test_county_join_returns_distinct_fips_and_never_matches_null_keys(spark):
    homes_df = create_df(
        spark, "zip string, state string, county string", [("1", "a", "x"), ("2", "a")]
    )
    fips_rows = [
        ("a", "x", "01"),
        ("a", "x", "01"),
        ("a", "x", "02"),
        ("a", "x"),
        ("a", None, "03"),
    ]
    rents_df = create_df(spark, "state string, county string, fips string", fips_rows)
    matched_df = match_counties(homes_df, rents_df)
    assert collect_sorted(matched_df, "zip", "fips") == [
        ("1", "01"),
        ("1", "02"),
        ("2", None),
    ]


def test_headers_are_validated_per_file(spark):
    files_df = create_source_files_df(
        spark,
        '\ufeff"2023-12-31", CountyName ,"a,b",METRO,"State",city,regionname,2023-01-31\r\n',
        'regionname,city,state,metro,countyname,2023,"2023-12-31" margin',
        "state,regionname,2023-12",
        None,
    ).union(create_source_files_df(spark, HOMES_HEADER, source_name="weather"))
    assert collect_sorted(
        check_headers(files_df), "status", "missing_columns", "newest_period"
    ) == [
        ("missing_columns", "city,metro,countyname", "2023-12"),
        ("missing_columns", "regionname,city,state,metro,countyname", None),
        ("no_period", "", None),
        ("ok", "", "2023-12-31"),
        ("unknown_source", "", None),
    ]


def test_parses_valid_lines_and_rejects_malformed_lines(spark):
    # Synthetic test data with deliberately malformed lines.
    lines = [
        HOMES_HEADER + ",city",
        '1,"A ""big"", town",GA,"",NA,5,ignored',
        "",
        '2,back\\slash,GA,"ends\\",C,6,',
        '3,"open,GA,M,C,7,',
        '4,"closed"early,GA,M,C,7,',
        "5,short",
        "6,a,b,c,d,8,e,long",
        '7,a,b,c,d,9,e,"',
        '8,"' + '""' * 20_000 + '",GA,M,C,1,',
    ]
    parsed = DeliveredLines.split(
        create_source_files_df(spark, "\r\n".join(lines) + "\n", "")
    )
    assert collect_sorted(
        parsed.home_values(), "line_no", "city", "metro", "county"
    ) == [
        (2, 'A "big", town', None, "na"),
        (4, "back\\slash", "ends\\", "c"),
        (10, '"' * 20_000, "M", "c"),
    ]
    assert collect_sorted(parsed.rejects(), "file_id", "line_no", "reason") == [
        (0, 5, "broken_quoting"),
        (0, 6, "broken_quoting"),
        (0, 7, "too_few_fields"),
        (0, 8, "too_many_fields"),
        (0, 9, "broken_quoting"),
        (1, None, "missing_columns"),
    ]


def test_files_with_different_month_columns_are_not_misaligned(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HOMES_HEADER},2023-12-31\n1,a,b,c,d,10,11\n")
    (tmp_path / "b.csv").write_text(f"2023-10-31,{HOMES_HEADER}\n20,2,a,b,c,d,21\n")
    files_df = read_delivered_files(spark, str(tmp_path), "home_values", 2023)
    homes_df = DeliveredLines.split(files_df).home_values()
    assert collect_sorted(homes_df, "zip", "period", "median_home_value") == [
        ("00001", "2023-12-31", 11.0),
        ("00002", "2023-11-30", 21.0),
    ]
    with pytest.raises(Exception, match="header does not conform"):
        read_release_csv(spark, str(tmp_path)).collect()


def test_release_csv_allows_missing_fields_but_rejects_extra_fields(spark, tmp_path):
    release_path = tmp_path / "release.csv"
    release_path.write_text(f"{HOMES_HEADER},2023-10-31\n1,a,b,c,d,10,9\n2,short\n")
    homes_df = typed_homes(read_release_csv(spark, str(release_path)))
    assert collect_sorted(homes_df, "zip", "median_home_value") == [
        ("00001", 10),
        ("00002", None),
    ]
    release_path.write_text(
        f"{HOMES_HEADER},2023-10-31\n1,unquoted, comma,b,c,d,10,9\n"
    )
    with pytest.raises(Exception, match="MALFORMED_CSV_RECORD"):
        typed_homes(read_release_csv(spark, str(release_path))).collect()


def test_decodes_only_complete_responses_with_exact_column_names(spark):
    header = '["NAME","B19013_001E","state","county"]'
    row = '["A, B","1","01","003"]'
    valid_body = f"[{header},{row}]"
    # Synthetic failed and malformed responses.
    cases = [
        (
            200,
            r'[["county","x","NAME","state","B19013_001E"], ["1"], ["3","","É",null,7]] ',
        ),
        (503, valid_body),
        (None, valid_body),
        (200, valid_body[:-1]),
        (200, valid_body + " trailing"),
        (200, valid_body.replace('"', "'")),
        (200, f'[{header},"text"]'),
        (200, '{"error": "no"}'),
        (200, None),
        (200, valid_body.lower()),
        (200, "[]"),
        (200, f"[{header}]"),
    ]
    responses = [
        {"response_id": response_id, "http_status": status, "body": body}
        for response_id, (status, body) in enumerate(cases)
    ]
    decoded = ResponseRows.decode(create_df(spark, "income_responses", responses))
    assert collect_sorted(decoded.raw()) == [(0, 2, None, "É", "7", None, "3")]
    assert collect_sorted(decoded.rejects()) == [
        (0, 1, "wrong_length"),
        (1, None, "error_status"),
        (2, None, "no_answer"),
        *((response_id, None, "malformed_body") for response_id in range(3, 9)),
        (9, None, "missing_columns"),
        (10, None, "missing_columns"),
    ]


def test_rejects_trailing_content_after_response_array(spark):
    valid_body = '[["NAME","B19013_001E","state","county"],["A, B","1","01","003"]]'
    # Synthetic suffixes that deliberately make the JSON invalid.
    suffixes = [
        ',"error":"cut"',
        ',"complete":true} <html>',
        f",{valid_body}",
        "]",
        "]}",
        ',[["x"]]]}',
    ]
    responses = [
        {"http_status": 200, "body": valid_body + suffix} for suffix in suffixes
    ]
    decoded = ResponseRows.decode(create_df(spark, "income_responses", responses))
    assert collect_sorted(decoded.rows, "reason") == [("malformed_body",)] * len(
        suffixes
    )


def test_multiline_records_are_parsed_and_other_files_remain_splittable(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "a 100%.csv").write_text(
        f'{HOMES_HEADER}\n1,"Two\nLines, ""x""",b,c,d,10\n2,a,b\n'
    )
    single_line_records = "".join(f'{n},"a, b",b,c,d,1\n' for n in range(100, 400))
    (tmp_path / "b.csv").write_text(f"{HOMES_HEADER}\n{single_line_records}")
    homes_df = typed_homes(read_release_csv(spark, str(tmp_path)))
    rows = collect_sorted(
        homes_df.select("zip", "city", "median_home_value", F.spark_partition_id())
    )
    assert [row[:3] for row in rows] == [
        ("00001", 'Two\nLines, "x"', 10),
        ("00002", "a", None),
        *((f"00{n}", "a, b", 1) for n in range(100, 400)),
    ]
    assert len({row[3] for row in rows[2:]}) > 3
