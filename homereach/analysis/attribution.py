"""Attribute each ZIP's index change between two releases to home value, rent and income."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.analysis.years import CURRENT_YEAR, load_source_tables_for_year
from homereach.functions.affordability import affordability_index
from homereach.functions.numbers import safe_divide
from homereach.model.scoring import INDEX, average_by_zip, join_areas, score_areas
from homereach.model.tables import Tables, load_current_tables
from homereach.operators.joins import skew_join, union_all
from homereach.operators.means import compute_ordered_means
from homereach.workspace import materialize_all

_VALUE = "median_home_value"
_RENT = "fmr_2br"
_INCOME = "median_household_income"


def attribute_changes(old_tables: Tables, new_tables: Tables) -> DataFrame:
    """Decompose the index ratio of each ZIP scored in both releases into three factors.

    Old inputs are replaced with new ones in order: home value, rents, then income. Each factor
    is the multiplicative effect of one substitution on the index.
    """
    old_areas, new_areas = materialize_all(
        [_scored_areas(old_tables), _scored_areas(new_tables)]
    )
    old_indexes = average_by_zip(old_areas, [_INCOME]).withColumnRenamed(
        INDEX, "old_index"
    )
    new_indexes = average_by_zip(new_areas, [_VALUE]).withColumnRenamed(
        INDEX, "new_index"
    )
    rents = union_all(
        areas.select("zip", F.col(_RENT).alias(name))
        for name, areas in (("old_rent", old_areas), ("new_rent", new_areas))
    )
    step_exprs = {
        step: affordability_index(F.col(_VALUE), F.col(rent_column), F.col(_INCOME))
        for step, rent_column in (
            ("value_swapped", "old_rent"),
            ("rents_swapped", "new_rent"),
        )
    }
    step_indexes = skew_join(
        rents, old_indexes.join(new_indexes, "zip"), ["zip"]
    ).withColumns(step_exprs)
    index_aggs = [F.min(name).alias(name) for name in ("old_index", "new_index")]
    return compute_ordered_means(
        step_indexes, ["zip"], list(step_exprs), index_aggs
    ).select(
        "zip",
        "old_index",
        "new_index",
        safe_divide(F.col("value_swapped"), F.col("old_index")).alias("value_factor"),
        safe_divide(F.col("rents_swapped"), F.col("value_swapped")).alias(
            "rent_factor"
        ),
        safe_divide(F.col("new_index"), F.col("rents_swapped")).alias("income_factor"),
    )


def _scored_areas(tables: Tables) -> DataFrame:
    scored = score_areas(join_areas(tables)).dropna(subset=["zip", INDEX])
    return scored.select("zip", _VALUE, _RENT, _INCOME, INDEX)


def explain_index_changes(
    spark: SparkSession, data_dir: str, next_year: int = CURRENT_YEAR + 1
) -> DataFrame:
    """Attribute each ZIP's index change between the current release and next year's deliveries."""
    new_tables = load_source_tables_for_year(spark, data_dir, next_year)
    return attribute_changes(load_current_tables(spark, data_dir), new_tables)
