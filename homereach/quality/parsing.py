"""Profiling of lenient numeric parsing on the raw amount columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.numbers import number
from homereach.functions.text import stripped
from homereach.operators.joins import union_all
from homereach.sources.inputs import read_input
from homereach.sources.layout import get_period_columns, select_string_columns


def profile_amounts(
    raw: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's blank, unparseable and numeric counts and value range in one scan."""
    amounts = select_string_columns(raw, columns, table_name)
    cells = amounts.select(F.posexplode(F.array(*columns)).alias("slot", "cell"))
    value = F.col("value")
    conditions = {
        "blank": value.isNull() & stripped("cell").isNull(),
        "unreadable": value.isNull() & stripped("cell").isNotNull(),
        "numbers": value.isNotNull(),
        "not_positive": value <= 0,
    }
    profile = (
        cells.withColumn("value", number("cell"))
        .groupBy("slot")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.min(value).alias("least_value"),
            F.max(value).alias("greatest_value"),
        )
    )
    # An empty table has no cells, but its columns are still reported.
    all_columns = raw.sparkSession.range(1, numPartitions=1).select(
        F.lit(table_name).alias("table_name"),
        F.posexplode(F.lit(list(columns))).alias("slot", "column_name"),
    )
    return (
        all_columns.join(profile, "slot", "left")
        .drop("slot")
        .fillna(0, subset=list(conditions))
    )


def number_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile parse failures and placeholder values in every source amount column."""
    homes, rents, income = (
        read_input(spark, data_dir, name)
        for name in ("home_values", "county_rents", "county_income")
    )
    return union_all(
        [
            profile_amounts(
                homes, "home_values", list(get_period_columns(homes).values())
            ),
            profile_amounts(rents, "county_rents", ["fmr_1", "fmr_2", "fmr_3"]),
            profile_amounts(income, "county_income", ["b19013_001e"]),
        ]
    )
