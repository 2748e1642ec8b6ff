"""Reconcile record counts for each delivery to detect silent data loss during ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.operators.joins import skew_join, union_all
from homereach.sources.cleaning import clean_income_columns
from homereach.sources.deliveries import DeliveredLines
from homereach.sources.inputs import read_input
from homereach.sources.responses import ResponseRows
from homereach.workspace import run_concurrently

_DELIVERY_COLUMNS = ("delivery_id", "source_name", "data_year", "arrived_at")
_OUTCOME_COLUMNS = ("delivery_id", "place", "reason")


def reconcile_files(files: DataFrame) -> DataFrame:
    """Reconcile record counts for each delivered file; see `reconcile_deliveries`."""
    parsed = DeliveredLines.split(files).materialized()
    return _build_reconciliation_report(
        files.select("file_id", "source_name", "data_year", "received_at").toDF(
            *_DELIVERY_COLUMNS
        ),
        parsed.lines.select("file_id", "line_no", "reason").toDF(*_OUTCOME_COLUMNS),
        [
            records.drop("line_no", "period").withColumnRenamed(
                "file_id", "delivery_id"
            )
            for records in (parsed.home_values(), parsed.rents())
        ],
    )


def reconcile_responses(responses: DataFrame) -> DataFrame:
    """Reconcile record counts for each saved income response; see `reconcile_deliveries`."""
    decoded = ResponseRows.decode(responses).materialized()
    delivery_id = F.col("response_id").alias("delivery_id")
    return _build_reconciliation_report(
        responses.select(delivery_id, F.lit("income"), "data_year", "fetched_at").toDF(
            *_DELIVERY_COLUMNS
        ),
        decoded.rows.select(delivery_id, "row_no", "reason").toDF(*_OUTCOME_COLUMNS),
        [decoded.raw().select(delivery_id, "data_year", *clean_income_columns())],
    )


def _build_reconciliation_report(
    deliveries: DataFrame, outcomes: DataFrame, cleaned_dfs: list[DataFrame]
) -> DataFrame:
    # A rejected delivery has a single outcome row with a null `place`.
    outcome_counts = outcomes.groupBy("delivery_id").agg(
        F.every(F.isnotnull("place")).alias("accepted"),
        F.count("place").alias("records"),
        F.count_if(F.isnotnull("place") & F.isnotnull("reason")).alias("set_aside"),
    )
    first_deliveries = union_all(
        _find_first_deliveries(records, deliveries) for records in cleaned_dfs
    )
    fresh_counts = first_deliveries.groupBy("delivery_id").agg(
        F.count("*").alias("fresh")
    )
    joined = deliveries.join(outcome_counts, "delivery_id", "left").join(
        fresh_counts, "delivery_id", "left"
    )
    filled = joined.fillna({"accepted": True, "records": 0, "set_aside": 0, "fresh": 0})
    return filled.drop("arrived_at").selectExpr(
        "* EXCEPT (fresh)", "records - set_aside - fresh AS repeated", "fresh"
    )


def _find_first_deliveries(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the ``delivery_id`` of the earliest delivery containing each distinct record."""
    timestamped = skew_join(
        records, deliveries.select("delivery_id", "arrived_at"), ["delivery_id"]
    )
    first_delivery = F.min(F.struct("arrived_at", "delivery_id")).alias("first")
    dedup_columns = records.drop("delivery_id").columns
    return (
        timestamped.groupBy(*dedup_columns)
        .agg(first_delivery)
        .select("first.delivery_id")
    )


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file or response was ``accepted`` and count its ``records`` by outcome.

    A record is ``set_aside`` if it cannot be parsed, ``repeated`` if after cleaning it duplicates
    an earlier record from the same source and year, and ``fresh`` otherwise.
    """
    file_report, response_report = run_concurrently(
        spark,
        [
            lambda: reconcile_files(read_input(spark, data_dir, "source_files")),
            lambda: reconcile_responses(
                read_input(spark, data_dir, "income_responses")
            ),
        ],
    )
    reports = {"file": file_report, "response": response_report}
    return union_all(
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in reports.items()
    )
