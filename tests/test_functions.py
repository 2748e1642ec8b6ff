import math
import random
import re
import sys
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homereach.functions import affordability, codes, numbers, text
from tests.building import evaluate_expression, create_df


def assert_expression_results(spark, expression, cases, input_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, input_type)))
        == cases
    )


def test_whitespace_matches_unicode_definition():
    whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == whitespace - set("\x1c\x1d\x1e\x1f")


def test_stripped_returns_null_for_blank_strings(spark):
    cases = {
        "\t a  B\xa0\u3000": "a  B",
        "": None,
        "\n\xa0": None,
        None: None,
        "NA": "NA",
    }
    assert_expression_results(spark, text.stripped("x"), cases)


def test_county_key_preserves_accents_and_punctuation(spark):
    cases = {
        "\t De \xa0Kalb County ": "de kalb county",
        "ST. ÉVE'S": "st. éve's",
        " ": None,
    }
    assert_expression_results(spark, text.county_key("x"), cases)


def test_split_place_splits_on_first_comma(spark):
    cases = {"A County, Big State": ["a county", "big state"], "A, B, C": ["a", "b, c"]}
    cases |= {"Solo": ["solo", None], " ,": [None, None]}
    assert_expression_results(spark, F.array(*text.split_place("x")), cases)


def test_normalize_zip_pads_without_truncating(spark):
    cases = {
        "417": "00417",
        " 00417\t": "00417",
        "1234567": "1234567",
        " ": None,
        "é": "0000é",
    }
    assert_expression_results(spark, codes.normalize_zip("x"), cases)


def test_fips_from_rent_code_drops_town_suffix(spark):
    cases = {
        "100199999": "01001",
        "100199999.0": "01001",
        "2500300555": "25003",
        "5": "00000",
    }
    cases |= {
        "999999999999999": "9999999999",
        "1e15": None,
        "-1": None,
        "pending": None,
    }
    assert_expression_results(
        spark, codes.fips_from_rent_code("x"), cases | {"1e300": None, None: None}
    )


def test_fips_from_parts_concatenates_zero_padded_codes(spark):
    fips = codes.fips_from_parts(F.col("x"), F.col("x"))
    assert_expression_results(
        spark, fips, {"1": "01001", "4567": "45674567", None: None}
    )


def test_number_parses_only_finite_decimals(spark):
    cases = {
        " 12 ": 12,
        "+950": 950,
        "2.35E+05": 235000,
        ".5": 0.5,
        "5.": 5,
        "\xa0-1\t": -1,
    }
    invalid = [
        "1,200",
        "$950",
        "12d",
        "1f",
        "nan",
        "inf",
        "Infinity",
        "0x1p3",
        "１２",
        "",
        ".",
        "1e",
    ]
    assert_expression_results(
        spark,
        numbers.number("x"),
        cases | dict.fromkeys([*invalid, "1e999", "9" * 400, None]),
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789.eE+- d", max_size=7), min_size=50, max_size=50))
def test_number_parsing_matches_decimal_grammar(spark, cells):
    def parse(cell):
        is_decimal = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell.strip()
        )
        return float(cell) if is_decimal and math.isfinite(float(cell)) else None

    assert evaluate_expression(spark, numbers.number("x"), cells) == [
        parse(cell) for cell in cells
    ]


def test_amount_formatting_matches_python(spark):
    rng = random.Random(1)
    amounts = [
        0.125,
        0.375,
        0.005,
        0.015,
        2.675,
        -0.001,
        1e7,
        123456789012.5,
        1e-7,
        950.0,
    ]
    amounts += [rng.randrange(10**7) / 1000 for _ in range(2000)]
    amounts += [rng.uniform(-1e6, 1e6) for _ in range(2000)]
    two_decimals = evaluate_expression(
        spark, numbers.with_two_decimals(F.col("x")), amounts, "double"
    )
    fewest_decimals = evaluate_expression(
        spark, numbers.with_fewest_decimals(F.col("x")), amounts, "double"
    )
    assert two_decimals == [f"{amount:.2f}" for amount in amounts]
    assert fewest_decimals == [
        f"{Decimal(repr(amount)).normalize():f}" for amount in amounts
    ]


def test_large_amounts_are_formatted_without_precision_loss(spark):
    rng = random.Random(5)
    amounts = [
        1e15 + 0.25,
        -1e15 - 0.125,
        1e12 + 0.999,
        2.0**62,
        -1e23,
        1.7976931348623157e308,
    ]
    amounts += [
        rng.uniform(-1, 1) * 10.0**exponent for exponent in [*range(10, 22)] * 50
    ]
    amounts += [rng.random() * 10.0**exponent for exponent in range(22, 309)]
    formatted = evaluate_expression(
        spark, numbers.with_two_decimals(F.col("x")), [*amounts, None], "double"
    )
    assert formatted == [*(f"{amount:.2f}" for amount in amounts), None]


@pytest.mark.parametrize(
    ("value", "rent", "income", "index"),
    [
        (320000, 1450, 65000, pytest.approx(32.669883)),
        (0, 1000, 60000, pytest.approx(1250)),
        (320000, 1450, 0, None),
        (320000, 1450, -666666666, None),
        (320000, None, 65000, None),
        (0, 0, 65000, None),
        (1e308, 1000, 1e-9, None),
        (1000, 1e308, 65000, None),
        (1e-320, 0, 1, None),
    ],
)
def test_affordability_index_is_finite_or_null(spark, value, rent, income, index):
    input_df = create_df(
        spark, "value double, rent double, income double", [(value, rent, income)]
    )
    index_expr = affordability.affordability_index(*map(F.col, input_df.columns))
    assert input_df.select(index_expr).first()[0] == index


def test_tier_upper_bound_is_inclusive(spark):
    cases = {
        0.0: 1,
        0.1: 1,
        0.100001: 2,
        0.4: 2,
        0.6: 3,
        0.9: 4,
        0.900001: 5,
        1.0: 5,
        None: None,
    }
    assert_expression_results(
        spark, affordability.tier_from_percentile(F.col("x")), cases, "double"
    )
