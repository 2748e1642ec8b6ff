"""Reports on county name matching between the home value and rent sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.text import drop_last_word
from homereach.operators.joins import skew_join
from homereach.operators.spelling import fuzzy_match_names
from homereach.sources.cleaning import build_county_code_lookup, load_homes_and_rents
from homereach.workspace import materialize

PREVIEW_COUNTIES = 10

_COUNTY_NAME_KEY = ["state", "county"]


def match_by_name(homes: DataFrame, rents: DataFrame) -> DataFrame:
    """Count the home value ``rows`` and matching FIPS ``codes`` per state and county name."""
    row_counts = homes.groupBy(*_COUNTY_NAME_KEY).agg(F.count("*").alias("rows"))
    code_counts = (
        build_county_code_lookup(rents)
        .groupBy(*_COUNTY_NAME_KEY)
        .agg(F.count("*").alias("codes"))
    )
    return row_counts.join(code_counts, _COUNTY_NAME_KEY, "left").fillna({"codes": 0})


def summarize_matches(counts: DataFrame) -> DataFrame:
    """Sum `match_by_name` output into one row. A source row matching two codes counts twice."""
    rows, codes = F.col("rows"), F.col("codes")
    metrics = {
        "source_rows": rows,
        "matched": rows * codes,
        "unmatched": F.when(codes == 0, rows),
    }
    return counts.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    )


def preview_counties(unmatched: DataFrame) -> DataFrame:
    """Return the first few unmatched county names, used as the sample in the load report."""
    return (
        unmatched.select(*_COUNTY_NAME_KEY)
        .orderBy(*map(F.asc_nulls_last, _COUNTY_NAME_KEY))
        .limit(PREVIEW_COUNTIES)
    )


def find_unmatched_names(homes: DataFrame, rents: DataFrame) -> DataFrame:
    """Return county names with no FIPS code, with the number of ``zips`` each leaves unscored."""
    unmatched_homes = skew_join(
        homes.select(*_COUNTY_NAME_KEY, "zip"),
        build_county_code_lookup(rents),
        _COUNTY_NAME_KEY,
        "left_anti",
    )
    unmatched = materialize(
        unmatched_homes.groupBy(*_COUNTY_NAME_KEY).agg(
            F.count_distinct("zip").alias("zips")
        )
    )
    preview = F.broadcast(
        preview_counties(unmatched).withColumn("in_preview", F.lit(True))
    )
    flagged = skew_join(unmatched, preview, _COUNTY_NAME_KEY, "left", match_nulls=True)
    return flagged.fillna({"in_preview": False})


def suggest_counties(homes: DataFrame, rents: DataFrame) -> DataFrame:
    """Suggest the closest same-state county within edit distance 2, if any, per unmatched name.

    County names are also matched without their last word, e.g. 'lorne' for 'lorne county'.
    """
    codes = materialize(build_county_code_lookup(rents)).dropna()
    unmatched = materialize(
        homes.select(*_COUNTY_NAME_KEY)
        .distinct()
        .join(codes, _COUNTY_NAME_KEY, "left_anti")
    )
    input_names = unmatched.dropna().select("state", F.col("county").alias("typed"))
    aliases = codes.withColumn(
        "known", F.explode(F.array("county", drop_last_word("county")))
    )

    best_matches = (
        fuzzy_match_names(
            input_names, aliases.select("state", "known").distinct(), ["state"]
        )
        .join(aliases, ["state", "known"])
        .groupBy("state", "typed")
        .agg(F.min(F.struct("distance", "county", "fips")).alias("best"))
    )
    return input_names.join(best_matches, ["state", "typed"], "left").select(
        "state",
        F.col("typed").alias("county"),
        F.col("best.county").alias("suggested_county"),
        F.col("best.fips").alias("suggested_fips"),
        "best.distance",
    )


def fips_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count home value rows with and without a matching FIPS code, before deduplication."""
    return summarize_matches(match_by_name(*load_homes_and_rents(spark, data_dir)))


def unmatched_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every county name with no FIPS match, with the number of affected ZIPs."""
    return find_unmatched_names(*load_homes_and_rents(spark, data_dir))


def county_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a county and FIPS code for every name that failed the exact match."""
    return suggest_counties(*load_homes_and_rents(spark, data_dir))
