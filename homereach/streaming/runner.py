"""Shared streaming utilities: the file source, deduplication and idempotent sinks.

After a failure, Spark retries the last micro-batch with the same batch ID. Both sinks use that
ID, so a retried batch produces the same result as a single run.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homereach.operators.joins import skew_join
from homereach.sources.inputs import DECLARED_SCHEMAS
from homereach.store.catalog import Store
from homereach.store.partitioned import PartitionedTable

BATCH_ID = "batch_id"

# Keep deduplication state on disk rather than on the heap, unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    ``interval``
        Trigger interval, such as '1 minute'. By default the query stops once caught up.
    ``max_lateness``
        Watermark delay for deduplication, such as '45 days'; later rows may be dropped. By
        default state is retained indefinitely, and no row is dropped for being late.
    ``tasks``
        Number of shuffle partitions. Defaults to the session's setting.

    ``tasks``, and whether ``max_lateness`` is set, cannot change after the query's first start.
    """

    interval: str | None = None
    max_lateness: str | None = None
    tasks: int | None = None


CATCH_UP = StreamOptions()


def read_feed(
    spark: SparkSession, path: str, input_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, with the declared schema of ``input_name``."""
    reader = spark.readStream.schema(DECLARED_SCHEMAS[input_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def deduplicate_stream(
    stream: DataFrame,
    key_cols: Sequence[str],
    event_time_col: str,
    options: StreamOptions,
) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, within a watermark if ``max_lateness`` is set."""
    if options.max_lateness is None:
        return stream.dropDuplicates(list(key_cols))
    timestamped = stream.withColumn("_time", F.col(event_time_col).cast("timestamp"))
    watermarked = timestamped.withWatermark("_time", options.max_lateness)
    return watermarked.dropDuplicatesWithinWatermark(list(key_cols)).drop("_time")


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query from its checkpoint and call ``process_batch`` on each non-empty batch."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # count() consumes every row, so state is committed even if a join would skip its input.
        # Stateful streams disable adaptive query execution; re-enable it to handle skewed ZIPs.
        with _cached(batch), _temporary_conf(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            if batch.count():
                process_batch(batch, batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(run_batch).trigger(**trigger)
    query_conf = {
        key: store.spark.conf.get(key, default)
        for key, default in _STATE_STORE_DEFAULTS.items()
    }
    if options.tasks:
        query_conf["spark.sql.shuffle.partitions"] = str(options.tasks)
    # A query copies the session config at startup, so the overrides are only needed until then.
    with _start_lock, _temporary_conf(store.spark, query_conf):
        return writer.start(checkpointLocation=store.checkpoint_folder(name))


def append_batch(target: PartitionedTable, rows: DataFrame, batch_id: int) -> None:
    """Append rows to a table partitioned by batch ID. A retry overwrites its own partitions."""
    target.replace_partitions(rows.withColumn(BATCH_ID, F.lit(batch_id)))


def accumulate_batch(
    target: PartitionedTable,
    delta: DataFrame,
    batch_id: int,
    aggregates: Sequence[Column],
) -> None:
    """Merge a batch's partial aggregates into a table of running totals, by the table's key.

    Each row records the last batch that updated it. Partitions are replaced whole, so one that
    contains this batch ID already has all of the batch's changes, and a retry doesn't reapply them.
    """
    partition_cols = list(target.table.partitions)
    group_cols = dict.fromkeys([*target.table.key, *partition_cols])

    def merge_totals(existing: DataFrame, changes: DataFrame) -> DataFrame:
        # Safe to broadcast: at most one row per affected partition.
        committed = (
            existing.filter(F.col(BATCH_ID) == batch_id)
            .select(partition_cols)
            .distinct()
        )
        pending = skew_join(
            changes,
            F.broadcast(committed),
            partition_cols,
            "left_anti",
            match_nulls=True,
        )
        combined = existing.unionByName(pending.withColumn(BATCH_ID, F.lit(batch_id)))
        return combined.groupBy(*group_cols).agg(
            *aggregates, F.max(BATCH_ID).alias(BATCH_ID)
        )

    with _cached(delta):
        target.merge(delta, merge_totals)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def _temporary_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
