"""Streaming jobs over the ZIP request log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homereach.functions.affordability import MIN_AFFORDABLE_TIER
from homereach.model.scoring import INDEX, TIER, score_zips
from homereach.model.tables import Table, load_current_tables
from homereach.operators.joins import skew_join
from homereach.plans.refresh import create_scratch_store
from homereach.serving.lookups import answer_requests
from homereach.serving.view import first_answer_per_zip, read_view
from homereach.sources.feeds import clean_requests
from homereach.store.catalog import Store
from homereach.streaming import runner
from homereach.streaming.replay import replay
from homereach.streaming.runner import CATCH_UP, StreamOptions
from homereach.workspace import materialize

ANSWERED_REQUESTS = Table(
    "answered_requests",
    "request_id bigint, requested_at timestamp_ntz, zip string, found boolean, city string, "
    "state_name string, median_home_value double, fmr_1br double, fmr_2br double, "
    "fmr_3br double, median_household_income double, affordability_index double, "
    "tier_description string, batch_id bigint",
    ("request_id",),
    partitions=(runner.BATCH_ID,),
)
DAILY_DEMAND = Table(
    "daily_demand",
    "day date, found boolean, state_name string, requests bigint, affordable_requests bigint, "
    "index_total double, batch_id bigint, month date",
    ("day", "found", "state_name"),
    partitions=("month",),
)


def serve_lookups(
    store: Store, answers: DataFrame, log: DataFrame, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Look up each request in ``answers`` (one row per ZIP) and append the result to the store."""
    response_table = store.partitioned(ANSWERED_REQUESTS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        runner.append_batch(response_table, answer_requests(batch, answers), batch_id)

    requests = _deduplicate_requests(log, options)
    return runner.start(requests, store, ANSWERED_REQUESTS.name, process_batch, options)


def count_demand(
    store: Store, scores: DataFrame, log: DataFrame, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Maintain request counts per day and state. Late rows count toward their event date."""
    demand_table = store.partitioned(DAILY_DEMAND)
    request_count = F.col("count")
    metrics = {
        "requests": request_count,
        "affordable_requests": F.when(
            F.col(TIER) >= MIN_AFFORDABLE_TIER, request_count
        ).otherwise(0),
        "index_total": request_count * F.col(INDEX),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate before the join to reduce each hot ZIP to one row per day.
        zip_counts = batch.groupBy(
            F.to_date("requested_at").alias("day"), "zip"
        ).count()
        delta = (
            skew_join(zip_counts, scores, ["zip"], "left")
            .groupBy("day", F.col(INDEX).isNotNull().alias("found"), "state_name")
            .agg(*(F.sum(expr).alias(name) for name, expr in metrics.items()))
            .withColumn("month", F.trunc("day", "month"))
        )
        runner.accumulate_batch(
            demand_table, delta, batch_id, [F.sum(n).alias(n) for n in metrics]
        )

    requests = _deduplicate_requests(log, options)
    return runner.start(requests, store, DAILY_DEMAND.name, process_batch, options)


def read_daily_demand(store: Store) -> DataFrame:
    """Read the daily request counts with the request-weighted mean affordability index."""
    mean_index = (F.col("index_total") / F.col("requests")).alias("mean_index")
    counts = store.partitioned(DAILY_DEMAND).read()
    return counts.select(
        *DAILY_DEMAND.key, "requests", "affordable_requests", mean_index
    )


def _deduplicate_requests(log: DataFrame, options: StreamOptions) -> DataFrame:
    return clean_requests(
        runner.deduplicate_stream(log, ["request_id"], "requested_at", options)
    )


def stream_zip_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log and return each request's response from the stored view."""
    store = create_scratch_store(load_current_tables(spark, data_dir))
    answers = materialize(first_answer_per_zip(read_view(store)))
    replay(store, data_dir, ["zip_requests"], partial(serve_lookups, store, answers))
    return store.partitioned(ANSWERED_REQUESTS).read().drop(runner.BATCH_ID)


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log and return the request counts per day and state."""
    store = Store.at(spark)
    scores = score_zips(load_current_tables(spark, data_dir), ["state_name"])
    replay(store, data_dir, ["zip_requests"], partial(count_demand, store, scores))
    return read_daily_demand(store)
