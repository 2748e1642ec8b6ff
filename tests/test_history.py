import random
from datetime import date
from functools import reduce
from operator import add

import pytest
from pyspark.sql import functions as F

from homereach.history.series import MonthlySeries, store_history
from homereach.history.tiers import (
    compute_monthly_indexes,
    monthly_tier_backfill,
    store_monthly_tiers,
)
from homereach.history.trends import compute_drawdowns, fill_gaps, compute_growth
from homereach.model.scoring import INDEX, TIER, join_areas, rank_zips, score_areas
from homereach.model.tables import COUNTIES, INCOMES, RENTS, STATES, ZIPS
from tests.building import create_df, collect_sorted

JANUARY = date(2022, 1, 31)
FEBRUARY = date(2022, 2, 28)
APRIL, MAY = date(2022, 4, 30), date(2022, 5, 31)


@pytest.fixture
def series(spark):
    """Return a four-month series with March missing and one ZIP in padded and unpadded form."""
    wide_df = create_df(
        spark,
        "regionname string, state string, m_2022_05_31 string, m_2022_01_31 string, "
        "m_2022_02_28 string, m_2022_04_30 string",
        [
            ("1", "A", None, "100", "NA", "400"),
            ("00001", "A", None, "90", None, "400"),
            ("2", "A", "150", None, "200", "100"),
            ("3", "A", None, None, None, None),
            (None, "A", "1", "1", "1", "1"),
        ],
    )
    return MonthlySeries.from_wide(wide_df)


def test_selecting_months_missing_from_source_returns_no_rows(spark):
    wide_df = create_df(
        spark, "regionname string, state string, m_2022_01_31 string", [("1", "A", "5")]
    )
    assert MonthlySeries.from_wide(wide_df, only=[MAY]).exploded().isEmpty()


def test_growth_is_null_when_previous_month_is_missing(series):
    assert collect_sorted(
        compute_growth(series), "zip", "month_end", "month_growth", "trailing_mean"
    ) == [
        ("00001", JANUARY, None, 100),
        ("00001", APRIL, None, 250),
        ("00002", FEBRUARY, None, 200),
        ("00002", APRIL, None, 150),
        ("00002", MAY, 0.5, 150),
    ]


def test_gaps_are_measured_in_calendar_months(series):
    assert collect_sorted(fill_gaps(series)) == [
        ("00001", FEBRUARY, 200, "interpolated", 1),
        ("00001", MAY, 400, "carried", 1),
    ]


def test_max_drawdown_is_retained_after_recovery(series):
    assert collect_sorted(compute_drawdowns(series)) == [
        ("00001", APRIL, 400, APRIL, 400, 0, 0),
        ("00002", FEBRUARY, 200, MAY, 150, 0.25, 0.5),
    ]


def create_tables_with_rents(spark, rents_by_zip):
    """Create tables with one county per ZIP, the given rents, income 500 and home value 100."""
    rows_by_table = {
        STATES: [("s", "state")],
        COUNTIES: [(code, "county", "s") for code in rents_by_zip],
        INCOMES: [(code, 500) for code in rents_by_zip],
        ZIPS: [
            {"zip": code, "fips": code, "median_home_value": 100}
            for code in rents_by_zip
        ],
        RENTS: [
            (f"area {rent}", code, None, rent)
            for code in rents_by_zip
            for rent in rents_by_zip[code]
        ],
    }
    return {
        table: create_df(spark, table.schema, rows)
        for table, rows in rows_by_table.items()
    }


def compute_mean_index(home_value, rents):
    indexes = [
        100 / (0.6 * (home_value / 500) + 0.4 * (rent * 12 / 500)) for rent in rents
    ]
    return reduce(add, sorted(indexes)) / len(indexes)


def test_monthly_index_is_correct_for_zip_with_many_rent_areas(spark, series):
    rents_by_zip = {"00001": range(1, 700), "00002": [7, 9, 11]}
    indexes_df = compute_monthly_indexes(
        create_tables_with_rents(spark, rents_by_zip), series
    ).exploded(name="index")
    home_values = collect_sorted(series.exploded(), "zip", "month_end", "home_value")
    assert collect_sorted(indexes_df, "zip", "month_end", "index") == [
        (code, month, compute_mean_index(value, rents_by_zip[code]))
        for code, month, value in home_values
    ]


def test_zips_with_same_rents_tie_exactly_regardless_of_order(spark, store):
    rng = random.Random(1)
    rents = [rng.uniform(1, 90) for _ in range(700)]
    rents_by_zip = {f"0000{n}": rng.sample(rents, 700) for n in range(10)}
    tables = create_tables_with_rents(spark, rents_by_zip)
    home_rows = [(code, "a", "100") for code in rents_by_zip]
    wide_df = create_df(
        spark, "regionname string, state string, m_2022_01_31 string", home_rows
    )
    tiers_table = store_monthly_tiers(
        store, compute_monthly_indexes(tables, MonthlySeries.from_wide(wide_df))
    )
    for scores_df in (rank_zips(score_areas(join_areas(tables))), tiers_table.read()):
        assert (
            collect_sorted(scores_df, INDEX, TIER)
            == [(compute_mean_index(100, rents), 3)] * 10
        )


def test_history_stores_all_dates_and_monthly_series_uses_latest_per_month(
    spark, store
):
    schema = "regionname string, state string, m_2022_01_31 string, m_2022_01_15 string"
    wide_df = create_df(spark, schema, [("1", "a", "20", "10")])
    history_df = store_history(store, MonthlySeries.of_every_date(wide_df)).read()
    assert collect_sorted(history_df, "month_end", "home_value") == [
        (date(2022, 1, 15), 10),
        (JANUARY, 20),
    ]
    monthly_df = MonthlySeries.from_wide(wide_df).exploded()
    assert collect_sorted(monthly_df, "month_end", "home_value") == [(JANUARY, 20)]


def test_history_rows_per_write_task_stay_bounded_as_source_grows(
    spark, store, configure
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
    )
    months = [
        f"m_{year}_{month:02d}_28"
        for year in (2020, 2021, 2022)
        for month in range(1, 13)
    ]
    select_exprs = [
        "string(id) regionname",
        "'a' state",
        *(f"'100' {month}" for month in months),
    ]

    def measure_max_rows_per_task(num_zips):
        wide_df = spark.range(num_zips, numPartitions=num_zips // 1000).selectExpr(
            *select_exprs
        )
        history_df = store_history(store, MonthlySeries.of_every_date(wide_df)).read()
        task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1).alias("task")
        row_counts = [
            row["count"]
            for row in history_df.select(task_id).groupBy("task").count().collect()
        ]
        assert sum(row_counts) == num_zips * len(months)
        return max(row_counts)

    assert measure_max_rows_per_task(2000) * 2 > measure_max_rows_per_task(10_000)


def test_single_month_backfill_overwrites_only_that_partition(spark, small_data, store):
    initial_df = monthly_tier_backfill(spark, small_data, store.root)
    rows_before = collect_sorted(initial_df)
    files_before = set(initial_df.inputFiles())
    rerun_df = monthly_tier_backfill(spark, small_data, store.root, months=[APRIL])
    assert collect_sorted(rerun_df) == rows_before
    changed_files = files_before ^ set(rerun_df.inputFiles())
    assert {path.split("/")[-2] for path in changed_files} == {"month_end=2022-04-30"}
