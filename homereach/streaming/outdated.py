"""Detection of stale responses, where a home value update arrived within 24 hours of the request.

Both requests and updates can be arbitrarily late, so a stream-stream join could never evict
state, and would hold all rows of a hot ZIP in one task. Instead, both feeds are written to one
event table, and each micro-batch is joined to only the day partitions that it can match.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homereach.model.tables import Table
from homereach.operators.joins import skew_join, union_all
from homereach.sources.feeds import validate_updates, clean_requests, filter_valid
from homereach.store.catalog import Store
from homereach.store.partitioned import PartitionedTable
from homereach.streaming import runner
from homereach.streaming.replay import replay
from homereach.streaming.runner import CATCH_UP, StreamOptions

ZIP_EVENTS = Table(
    "zip_events",
    "request_id bigint, update_id bigint, zip string, at timestamp_ntz, day date, "
    "month_end date, home_value double, batch_id bigint",
    ("request_id", "update_id"),
    partitions=("day", runner.BATCH_ID),
)
OUTDATED_ANSWERS = Table(
    "outdated_answers",
    "request_id bigint, update_id bigint, zip string, requested_at timestamp_ntz, "
    "received_at timestamp_ntz, month_end date, home_value double, batch_id bigint",
    ("request_id", "update_id"),
    partitions=(runner.BATCH_ID,),
)


def filter_events_in_window(events: PartitionedTable, batch: DataFrame) -> DataFrame:
    """Read the event partitions within one day of any date in the batch."""
    # Safe to collect: the number of distinct dates is bounded regardless of the batch size.
    days = [row.day for row in batch.select("day").distinct().collect()]
    return events.read_partitions(
        {day + timedelta(offset) for day in days for offset in (-1, 0, 1)}
    )


def find_new_request_update_pairs(
    batch: DataFrame, stored_events: DataFrame, batch_id: int
) -> DataFrame:
    """Return the batch's new pairs of a request and an update received in the next 24 hours.

    ``stored_events`` includes the batch and is scanned once. New requests are joined to updates
    from the same or next day. New updates are joined to earlier batches' requests from the same
    or previous day.
    """
    is_request = F.col("request_id").isNotNull()
    event = F.struct("request_id", "update_id", "at", "month_end", "home_value")
    adjacent_day = F.date_add("day", F.when(is_request, 1).otherwise(-1))
    new_events = batch.select(
        "zip",
        F.explode(F.array("day", adjacent_day)).alias("day"),
        (~is_request).alias("finds_request"),
        event.alias("own"),
    )
    candidates = stored_events.filter(
        ~is_request | (F.col(runner.BATCH_ID) < batch_id)
    ).select("zip", "day", is_request.alias("finds_request"), event.alias("found"))
    request = F.expr("if(finds_request, found, own)")
    update = F.expr("if(finds_request, own, found)")
    pairs = skew_join(new_events, candidates, ["zip", "day", "finds_request"]).select(
        "zip",
        request.request_id.alias("request_id"),
        request.at.alias("requested_at"),
        update.at.alias("received_at"),
        *(
            update[name].alias(name)
            for name in ("update_id", "month_end", "home_value")
        ),
    )
    requested_at = F.col("requested_at")
    received_at = F.col("received_at")
    return pairs.filter(
        (received_at > requested_at)
        & (received_at <= requested_at + F.expr("INTERVAL 24 HOURS"))
    )


def flag_outdated_answers(
    store: Store, log: DataFrame, feed: DataFrame, options: StreamOptions = CATCH_UP
) -> StreamingQuery:
    """Append each matching request-update pair to the store once both events have arrived."""
    events = store.partitioned(ZIP_EVENTS)
    pairs = store.partitioned(OUTDATED_ANSWERS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        runner.append_batch(events, batch.hint("rebalance", "day"), batch_id)
        new_pairs = find_new_request_update_pairs(
            batch, filter_events_in_window(events, batch), batch_id
        )
        runner.append_batch(pairs, new_pairs, batch_id)

    event_stream = union_all(
        [
            clean_requests(log).withColumnRenamed("requested_at", "at"),
            filter_valid(validate_updates(feed)).withColumnRenamed("received_at", "at"),
        ]
    ).withColumn("day", F.to_date("at"))
    timestamped = event_stream.dropna(subset=["at"])
    deduped = runner.deduplicate_stream(timestamped, ZIP_EVENTS.key, "at", options)
    return runner.start(deduped, store, OUTDATED_ANSWERS.name, process_batch, options)


def stream_outdated_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log and update feed, and return responses that went stale within a day."""
    store = Store.at(spark)
    feed_names = ["zip_requests", "home_value_updates"]
    replay(store, data_dir, feed_names, partial(flag_outdated_answers, store))
    return store.partitioned(OUTDATED_ANSWERS).read().drop(runner.BATCH_ID)
