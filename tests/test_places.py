import random

from homereach.analysis.alternatives import find_better_zips
from homereach.model.scoring import zip_scores
from homereach.quality.crosswalk import build_crosswalk, recoded_zip_scores
from tests.building import create_df, collect_sorted


def test_find_better_zips_matches_brute_force_search(spark, many_tasks):
    rng = random.Random(4)
    prices = [90.0, 100.0, 110.0, 1.1 * 100, 99.0, 121.0, 1.7e308, 1.6e308, 1e-300]
    prices += [rng.uniform(50, 400) for _ in range(300)]
    prices += [10 * rng.randint(5, 40) for _ in range(300)]
    zips = [
        (
            f"{n:03}",
            rng.choice(["big", "big", f"small {n % 30}"]),
            price,
            rng.randint(-5, 90),
        )
        for n, price in enumerate(prices * 2)
    ]
    schema = (
        "zip string, metro string, median_home_value double, affordability_index double"
    )
    result_df = find_better_zips(
        create_df(spark, schema, [*zips, ("a", None, 5, 1), ("b", "big", 0, 99)])
    )

    def find_best_alternative(metro, price, index):
        candidates = (
            row
            for row in zips
            if row[1] == metro and 0.9 * price <= row[2] <= 1.1 * price
        )
        return min(
            ((-row[3], row[0]) for row in candidates if row[3] > index),
            default=(0, None),
        )[1]

    assert collect_sorted(result_df, "zip", "better_zip") == sorted(
        (row[0], find_best_alternative(*row[1:])) for row in zips
    )


def test_crosswalk_matches_recoded_counties_by_highest_priority_method(spark):
    county_schema = "state string, county string, fips string"
    rent_rows = [
        ("aa", "kept county", "01001"),
        ("aa", "noticed county", "01003"),
        ("aa", "named county", "01005"),
        ("aa", "renamed county", "01007"),
        ("aa", None, "01007"),
        ("aa", "split county", "01009"),
        ("aa", "missing county", "01011"),
        ("aa", "neighbour county", "01013"),
        ("aa", "uncoded county", None),
    ]
    income_rows = [
        ("01001", "kept county"),
        ("01004", "decoy region"),
        ("01110", "capital region"),
        ("01120", "named region"),
        ("01008", "new region"),
        ("01130", "split region"),
        ("01140", "split city"),
        ("02011", "missing county"),
        ("01014", "newcomer county"),
    ]
    notice_rows = [
        ("aa", "noticed county", "01110"),
        ("aa", "missing county", "01001"),
        ("aa", "newcomer county", "01014"),
    ]
    crosswalk_df = build_crosswalk(
        create_df(spark, county_schema, rent_rows),
        create_df(spark, "fips string, county_name string", income_rows),
        create_df(spark, county_schema, notice_rows),
    )
    assert collect_sorted(
        crosswalk_df, "rent_fips", "county", "income_fips", "method"
    ) == [
        ("01003", "noticed county", "01110", "rent_notice"),
        ("01005", "named county", "01120", "same_name"),
        ("01007", "renamed county", "01008", "next_code"),
        ("01009", "split county", None, "ambiguous"),
        ("01011", "missing county", None, "unresolved"),
        ("01013", "neighbour county", None, "unresolved"),
    ]


def test_linking_recoded_counties_only_adds_scored_zips(spark, medium_data):
    scores = recoded_zip_scores(spark, medium_data).collect()
    baseline_zips = {row.zip for row in zip_scores(spark, medium_data).collect()}
    assert {row.zip for row in scores if not row.recoded} == baseline_zips
    assert any(row.recoded for row in scores)
