"""Single, batch and point-in-time ZIP lookups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.functions.codes import normalize_zip
from homereach.model.scoring import INDEX, join_areas, score_areas
from homereach.model.tables import Tables, load_current_tables
from homereach.operators.joins import skew_join, union_all
from homereach.operators.ordering import SlicedWindow
from homereach.serving.view import (
    select_answer_columns,
    serving_order,
    read_view_for_zip,
    build_zip_answers,
)
from homereach.sources.cleaning import typed_homes
from homereach.sources.feeds import (
    validate_updates,
    load_distinct_requests,
    filter_valid,
)
from homereach.sources.inputs import read_input
from homereach.sources.layout import newest_period
from homereach.store.catalog import Store


def look_up_zip(store: Store, zip_code: str) -> DataFrame:
    """Return one row for the ZIP, or no rows if unknown or unscored. Leading zeros are optional."""
    matches = read_view_for_zip(store, normalize_zip(F.lit(zip_code)))
    return select_answer_columns(matches).orderBy(*serving_order()).limit(1)


def answer_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Left join requests to ``answers`` on the already normalized ``zip`` and add a ``found`` flag."""
    value_columns = [name for name in answers.columns if name != "zip"]
    return skew_join(requests, answers, ["zip"], "left").select(
        *requests.columns, F.col(INDEX).isNotNull().alias("found"), *value_columns
    )


def summarize_missed_lookups(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return the miss reason, request count and first/last request time per ZIP without a score."""
    request_stats = requests.groupBy("zip").agg(
        F.count("*").alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    areas = score_areas(join_areas(tables, how="left"))
    known_zips = areas.groupBy("zip").agg((F.count(INDEX) > 0).alias("scored"))
    reason = (
        F.when(F.col("zip").isNull(), "blank")
        .when(F.col("scored").isNotNull(), "unscored")
        .when(F.col("zip").rlike(r"\A[0-9]+\z"), "unknown")
        .otherwise("malformed")
    )
    misses = request_stats.join(known_zips, "zip", "left").filter(
        ~F.col("scored").eqNullSafe(True)
    )
    return misses.select("zip", reason.alias("reason"), *request_stats.columns[1:])


def get_values_as_of(
    requests: DataFrame, updates: DataFrame, homes: DataFrame, base_month: date
) -> DataFrame:
    """Return the latest home value received as of each request's timestamp.

    Joining requests to updates would cause a row explosion for hot ZIPs. Instead, both are unioned
    into one timeline per ZIP, starting with the release's baseline value, and a running maximum
    forward-fills the highest-precedence update to each request.
    """
    baseline = homes.groupBy("zip").agg(F.max("median_home_value").alias("home_value"))
    values = union_all(
        [
            baseline.dropna(subset=["home_value"]).withColumn(
                "month_end", F.lit(base_month)
            ),
            updates.filter(F.col("month_end") >= base_month).distinct(),
        ]
    )
    precedence = F.struct("month_end", "published_at", "update_id", "home_value")
    # Nulls sort first, so the baseline (no timestamp) leads and updates precede requests on ties.
    timeline = union_all(
        [
            values.select(
                "zip", F.col("received_at").alias("at"), precedence.alias("news")
            ),
            requests.select("zip", F.col("requested_at").alias("at"), "request_id"),
        ]
    )
    zip_window = SlicedWindow(by=["zip"], order=["at", "request_id", "news"])
    value_update = F.when(F.col("zip").isNotNull(), F.col("news"))
    forward_filled = zip_window.max_before(
        zip_window.slice(timeline), "known", value_update
    )
    return forward_filled.filter(F.col("request_id").isNotNull()).select(
        "request_id", "zip", "known.update_id", "known.month_end", "known.home_value"
    )


def zip_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup result for every logged ZIP request, flagging those with no match."""
    requests = load_distinct_requests(spark, data_dir).select("request_id", "zip")
    return answer_requests(
        requests, build_zip_answers(load_current_tables(spark, data_dir))
    )


def missed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested ZIPs with no result, so that coverage gaps can be ranked by demand."""
    return summarize_missed_lookups(
        load_distinct_requests(spark, data_dir), load_current_tables(spark, data_dir)
    )


def lookup_value_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home value known at the time of each logged request."""
    raw_homes = read_input(spark, data_dir, "home_values")
    updates = filter_valid(
        validate_updates(read_input(spark, data_dir, "home_value_updates"))
    )
    base_month, _ = newest_period(raw_homes)
    requests = load_distinct_requests(spark, data_dir)
    return get_values_as_of(requests, updates, typed_homes(raw_homes), base_month)
