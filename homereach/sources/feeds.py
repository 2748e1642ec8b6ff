"""Cleaning of the change feeds and the request log, for both streaming and batch DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.codes import normalize_zip
from homereach.functions.numbers import number
from homereach.operators.ordering import first_row_per_group
from homereach.sources.cleaning import clean_rent_columns
from homereach.sources.inputs import read_input


def validate_updates(raw: DataFrame) -> DataFrame:
    """Clean home value updates and add a rejection ``reason``, which is null for valid rows."""
    reason = (
        F.when(F.col("zip").isNull(), "no_zip")
        .when(F.col("month_end").isNull(), "no_month")
        .when(F.col("home_value").isNull(), "no_number")
    )
    return raw.select(
        "update_id",
        normalize_zip("regionname").alias("zip"),
        "month_end",
        number("home_value").alias("home_value"),
        "published_at",
        "received_at",
    ).withColumn("reason", reason)


def validate_revisions(raw: DataFrame) -> DataFrame:
    """Clean rent revisions and add a rejection ``reason`` for rows with an incomplete key."""
    revisions = raw.select("revision_id", "published_at", *clean_rent_columns())
    return revisions.withColumn("reason", missing_rent_key_reason())


def missing_rent_key_reason() -> Column:
    """Return the rejection reason for an incomplete rent merge key, or null if it is complete."""
    missing_fips = F.col("fips").isNull()
    missing_area_name = F.col("hud_area_name").isNull()
    return F.when(missing_fips, "no_county_code").when(
        missing_area_name, "no_area_name"
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, and drop that column."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_invalid(validated: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their rejection ``reason``."""
    return validated.filter(F.col("reason").isNotNull())


def newest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each ZIP, by month, then publication time, then update ID."""
    latest_first = [F.desc("month_end"), F.desc("published_at"), F.desc("update_id")]
    return first_row_per_group(updates, ["zip"], latest_first)


def clean_requests(raw: DataFrame) -> DataFrame:
    """Normalize requested ZIP codes to the stored format, without deduplicating."""
    return raw.select(
        "request_id", "requested_at", normalize_zip("zip_code").alias("zip")
    )


def load_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, deduplicate and clean the logged ZIP requests."""
    return clean_requests(read_input(spark, data_dir, "zip_requests").distinct())


def load_distinct_top_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the logged top-N requests, leaving values as entered."""
    requests = read_input(spark, data_dir, "top_requests")
    return requests.select("request_id", "state_name", "top_n").distinct()
