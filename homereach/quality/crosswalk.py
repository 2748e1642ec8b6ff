"""Crosswalk for counties whose FIPS code differs between the rent and income sources.

When a county is recoded or becomes a region, the two publishers switch at different times. Until
both have, its ZIPs fail the income join and go unscored. Three methods map an unmatched rent code
to an unmatched income code (one with income but no rents), in descending order of confidence:

``rent_notice``
    A rent notice lists the county under the income code.
``same_name``
    The income code has the same state and county name, ignoring the last word of the name.
``next_code``
    The income code is the rent code plus one. Counties have odd codes, and even codes are reserved
    for successors. A notice that assigns the code to another county rules out this match.

A county is reported as ``ambiguous`` if its best method yields multiple candidate codes, and as
``unresolved`` if no method yields any.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.text import county_key, drop_last_word, zero_pad
from homereach.model.scoring import INDEX, TIER, score_zips
from homereach.model.tables import normalize
from homereach.operators.joins import skew_join, union_all
from homereach.operators.ordering import first_row_per_group
from homereach.sources.cleaning import (
    Sources,
    build_county_code_lookup,
    typed_income,
    typed_rents,
)
from homereach.sources.inputs import read_input
from homereach.workspace import materialize, materialize_all

MATCH_METHODS = ("rent_notice", "same_name", "next_code")


def build_crosswalk(
    rents: DataFrame, income: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return one row per rent FIPS code absent from ``income``, with ``income_fips`` if matched."""
    income_codes = income.groupBy("fips").agg(
        F.min("county_name").alias("income_county")
    )
    rent_codes, income_codes, notice_codes = materialize_all(
        [
            build_county_code_lookup(rents),
            income_codes,
            build_county_code_lookup(notices),
        ]
    )
    rent_only, income_only = materialize_all(
        [
            rent_codes.join(income_codes, "fips", "left_anti"),
            income_codes.join(rent_codes, "fips", "left_anti"),
        ]
    )
    matches = _select_best_matches(
        _build_rent_match_keys(rent_only),
        _build_income_match_keys(income_only, notice_codes),
    )
    counties = first_row_per_group(
        rent_only, ["fips"], [F.asc_nulls_last("county"), F.asc_nulls_last("state")]
    )
    income_names = income_only.withColumnRenamed("fips", "income_fips")
    joined = skew_join(
        counties.join(matches, "fips", "left"), income_names, ["income_fips"], "left"
    )
    match_status = (
        F.when(F.col("method").isNull(), "unresolved")
        .when(F.col("income_fips").isNull(), "ambiguous")
        .otherwise(F.col("method"))
    )
    return joined.select(
        F.col("fips").alias("rent_fips"),
        "state",
        "county",
        "income_fips",
        "income_county",
        match_status.alias("method"),
    )


def apply_crosswalk(sources: Sources, crosswalk: DataFrame) -> Sources:
    """Return the sources with each matched rent FIPS code replaced by its income FIPS code."""
    fips_mapping = crosswalk.select(F.col("rent_fips").alias("fips"), "income_fips")
    rents = skew_join(sources.rents, fips_mapping, ["fips"], "left")
    recoded = rents.withColumn("fips", F.coalesce("income_fips", "fips")).drop(
        "income_fips"
    )
    return replace(sources, rents=recoded)


def lowest_confidence_method() -> Column:
    """Aggregate to a group's least reliable ``method``, so confidence is never overstated."""
    return F.max_by("method", _method_rank()).alias("recode_method")


def _build_rent_match_keys(rent_only: DataFrame) -> DataFrame:
    code = F.col("fips").cast("long")
    next_code = zero_pad(F.when(code % 2 == 1, code + 1).cast("string"), 5)
    return union_all(
        [
            _build_match_keys(
                rent_only, "rent_notice", F.col("state"), F.col("county")
            ),
            _build_match_keys(
                rent_only, "same_name", _state_code(), drop_last_word("county")
            ),
            _build_match_keys(rent_only, "next_code", _state_code(), next_code),
        ]
    )


def _build_income_match_keys(
    income_only: DataFrame, notice_codes: DataFrame
) -> DataFrame:
    with_notice = notice_codes.dropna().join(income_only, "fips", "left_semi")
    without_notice = income_only.join(with_notice, "fips", "left_anti")
    base_name = drop_last_word(county_key("income_county"))
    return union_all(
        [
            _build_match_keys(
                with_notice, "rent_notice", F.col("state"), F.col("county")
            ),
            _build_match_keys(income_only, "same_name", _state_code(), base_name),
            _build_match_keys(
                without_notice, "next_code", _state_code(), F.col("fips")
            ),
        ]
    )


def _build_match_keys(
    codes: DataFrame, method: str, state: Column, key: Column
) -> DataFrame:
    return codes.select("fips", F.lit(method), state, key).toDF(
        "fips", "method", "state", "clue"
    )


def _state_code() -> Column:
    return F.substring("fips", 1, 2)


def _select_best_matches(rent_keys: DataFrame, income_keys: DataFrame) -> DataFrame:
    """Return each rent code's best matching ``method``, with the income code if it is unique."""
    join_keys = ["method", "state", "clue"]
    # Comparing the min and max codes detects ambiguity without joining every candidate pair.
    candidates = income_keys.groupBy(*join_keys).agg(
        F.min("fips").alias("least"), F.max("fips").alias("greatest")
    )
    unique_code = F.when(F.min("least") == F.max("greatest"), F.min("least")).alias(
        "income_fips"
    )
    matches = (
        skew_join(rent_keys, candidates, join_keys)
        .groupBy("fips", "method")
        .agg(unique_code)
    )
    return first_row_per_group(matches, ["fips"], [_method_rank()])


def _method_rank() -> Column:
    return F.array_position(F.lit(list(MATCH_METHODS)), F.col("method"))


def county_code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rent-to-income FIPS crosswalk from the inputs in ``data_dir``."""
    return build_crosswalk(
        typed_rents(read_input(spark, data_dir, "county_rents")),
        typed_income(read_input(spark, data_dir, "county_income")),
        typed_rents(read_input(spark, data_dir, "rent_revisions")),
    )


def recoded_zip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national ZIP scores after applying the county crosswalk.

    ``recoded`` flags the ZIPs recovered by the crosswalk, and ``recode_method`` is the
    lowest-confidence method used to match their county.
    """
    crosswalk = materialize(county_code_crosswalk(spark, data_dir))
    sources = apply_crosswalk(Sources.current(spark, data_dir), crosswalk)
    scores = score_zips(normalize(sources), ["fips"]).select("zip", "fips", INDEX, TIER)
    new_codes = crosswalk.groupBy(F.col("income_fips").alias("fips")).agg(
        F.lit(True).alias("recoded"), lowest_confidence_method()
    )
    return skew_join(scores, new_codes, ["fips"], "left").fillna({"recoded": False})
